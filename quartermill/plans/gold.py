"""Gold tables: the three published reports, implemented in Spark SQL.

`gold_twins` provides independent implementations of the same reports for parity checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quartermill.functions.numbers import DECIMALS
from quartermill.operators.joins import COPIES_PER_CHUNK
from quartermill.plans.dataset import Dataset

# Default report parameters, and the fallback label for series missing from the registry.
NATION = "United States"
FIRST_YEAR = 2013
LAST_YEAR = 2018
SERIES_ID = "PRS30006032"
PERIOD = "Q01"
UNKNOWN_SERIES = "Unknown series"


@dataclass(frozen=True)
class Focus:
    """Parameters for the gold reports.

    If `nation` is None, population statistics use the default nation and the series is joined to
    the population records of all nations.
    """

    series_id: str = SERIES_ID
    period: str = PERIOD
    nation: str | None = None
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR


POPULATION_STATS = Dataset(
    "gold_population_stats",
    "Mean and sample standard deviation of one nation's population over a range of years.",
)
SERIES_BEST_YEAR = Dataset(
    "gold_series_best_year",
    "Each series with its label and the year in which its quarterly values add up to the most.",
)
SERIES_VS_POPULATION = Dataset(
    "gold_series_vs_population",
    "One series' values of one period beside each population record of their year, if any.",
)

POPULATION_STATS_SQL = """
SELECT mean(population) AS mean_population,
       if(:sample, stddev_samp(population), stddev_pop(population)) AS stddev_population,
       count(1) AS num_years
FROM {population}
WHERE nation = :nation AND year BETWEEN :first_year AND :last_year
"""

# Aggregate both sides before the join so that a hot series in the observations or the registry
# does not cause skew. Duplicate registry rows are then restored in chunks.
SERIES_BEST_YEAR_SQL = """
WITH totals AS (
  SELECT series_id, year, round(sum(value), :decimals) AS total
  FROM {observations}
  WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
  GROUP BY ALL
), peaks AS (
  SELECT series_id, max_by(year, struct(total, -bigint(year))) AS best_year,
         max(total) AS summed_value
  FROM totals
  GROUP BY ALL
), labels AS (
  SELECT series_id, series_label, count(1) AS copies FROM {series} GROUP BY ALL
), chunks AS (
  SELECT /*+ REBALANCE */ *, explode(sequence(nvl(copies, 1), 1, -:chunk)) AS remaining
  FROM peaks LEFT JOIN labels USING (series_id)
)
SELECT series_id, nvl(series_label, :unknown) AS series_label, best_year, summed_value
FROM chunks
LATERAL VIEW explode(sequence(1, least(remaining, :chunk))) AS copy
"""

# Year is a low-cardinality join key, so a left join would run in few tasks: Spark can neither
# broadcast its left side nor split skewed partitions on its right. An inner join allows both,
# and an anti join adds the unmatched rows back.
SERIES_VS_POPULATION_SQL = """
WITH chosen AS (
  SELECT year, value AS q1_value
  FROM {observations}
  WHERE series_id = :series_id AND period = :period
)
SELECT year, q1_value, population FROM chosen JOIN {population} USING (year)
UNION ALL
SELECT year, q1_value, NULL
FROM chosen ANTI JOIN (SELECT DISTINCT year FROM {population}) USING (year)
"""


def build_population_stats(
    population: DataFrame,
    nation: str = NATION,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    sample: bool = True,
) -> DataFrame:
    """Return one row of population statistics for a nation.

    With `sample=False`, the standard deviation uses a denominator of n instead of n - 1.
    """
    params = {
        "nation": nation,
        "first_year": first_year,
        "last_year": last_year,
        "sample": sample,
    }
    return population.sparkSession.sql(
        POPULATION_STATS_SQL, params, population=population
    )


def build_series_best_year(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return each series' best year, repeated for each registry row. The earlier year wins ties."""
    params = {
        "decimals": DECIMALS,
        "chunk": COPIES_PER_CHUNK,
        "unknown": UNKNOWN_SERIES,
    }
    return observations.sparkSession.sql(
        SERIES_BEST_YEAR_SQL, params, observations=observations, series=series
    )


def build_series_vs_population(
    observations: DataFrame,
    population: DataFrame,
    series_id: str = SERIES_ID,
    period: str = PERIOD,
    nation: str | None = None,
) -> DataFrame:
    """Left join one series' values for `period` to the population records on year.

    If `nation` is given, only its records are joined. The result is unordered.
    """
    if nation is not None:
        population = population.filter(population["nation"] == nation)
    return observations.sparkSession.sql(
        SERIES_VS_POPULATION_SQL,
        {"series_id": series_id, "period": period},
        observations=observations,
        population=population,
    )
