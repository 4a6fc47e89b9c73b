"""Silver tables: typed rows that pass their expectations. Duplicates and revisions are retained.

The `cast_*` functions pass extra columns through, so jobs that need ingestion metadata share the
same type definitions as the published tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, mode, nullif, trim

from quartermill.functions.text import parse_double, parse_int
from quartermill.operators.columns import prevent_filter_pushdown
from quartermill.operators.expectations import Expectation, enforce
from quartermill.plans import bronze
from quartermill.plans.dataset import Dataset
from quartermill.sources.documents import response_records
from quartermill.sources.tables import CODE_LISTS, OBSERVATION_CELLS

# Separator between the descriptions in a series label.
LABEL_SEPARATOR = " — "
SPAN_COLUMNS = ("begin_year", "begin_period", "end_year", "end_period")
POPULATION_COLUMNS = ("year", "nation", "population")

VALID_SERIES_ID = Expectation("valid_series_id", "series_id != ''")
VALID_YEAR = Expectation("valid_year", "year IS NOT NULL")
VALID_PERIOD = Expectation("valid_period", "period != ''")
VALID_VALUE = Expectation("valid_value", "value IS NOT NULL", on_violation="warn")
VALID_POPULATION = Expectation("valid_population", "population > 0")

OBSERVATIONS = Dataset(
    "silver_observations",
    "Typed values that have a series, a year and a period; every delivery of a figure is a row.",
    (VALID_SERIES_ID, VALID_YEAR, VALID_PERIOD, VALID_VALUE),
)
SERIES = Dataset(
    "silver_series",
    "Registered series with the descriptions of their codes and a readable label.",
    (VALID_SERIES_ID,),
)
POPULATION = Dataset(
    "silver_population",
    "Population records that have a year and a positive head count.",
    (VALID_YEAR, VALID_POPULATION),
)
TABLES = (OBSERVATIONS, SERIES, POPULATION)
REJECTED_DESCRIPTIONS = Dataset(
    "quarantine_descriptions",
    "Descriptions that lost to another when code lists were merged.",
)


def cast_observations(raw_df: DataFrame) -> DataFrame:
    """Trim and cast the five observation columns. Invalid numbers become null without raising."""
    trimmed_cols = {name: trim(name) for name in OBSERVATION_CELLS}
    return raw_df.withColumns(
        {
            **trimmed_cols,
            "year": parse_int(trimmed_cols["year"]),
            "value": parse_double(trimmed_cols["value"]),
            "footnote_codes": nullif(trimmed_cols["footnote_codes"], lit("")),
        }
    )


def clean_observations(raw_df: DataFrame) -> DataFrame:
    """Cast raw observations and drop rows missing a series ID, year or period."""
    typed_df = prevent_filter_pushdown(
        cast_observations(raw_df), "series_id", "year", "period"
    )
    return enforce(typed_df, OBSERVATIONS.expectations)


def build_observation_candidates(raw_df: DataFrame) -> DataFrame:
    """Build the silver observation rows without applying expectations."""
    return cast_observations(raw_df).select(*OBSERVATION_CELLS)


def deduplicate_code_list(lookup_df: DataFrame, lookup_name: str) -> DataFrame:
    """Deduplicate a lookup table, keeping the most frequent description for each code."""
    name_col = f"{lookup_name}_name"
    return lookup_df.groupBy(f"{lookup_name}_code").agg(
        mode(name_col, deterministic=True).alias(name_col)
    )


def get_rejected_descriptions(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the descriptions that `deduplicate_code_list` discards.

    The output columns are `lookup`, `code`, `name`, `lines` (the row count) and `kept_name`.
    """

    def find_rejected(lookup_name: str, lookup_df: DataFrame) -> DataFrame:
        counts_df = lookup_df.groupBy(
            f"{lookup_name}_code", f"{lookup_name}_name"
        ).count()
        deduplicated_df = deduplicate_code_list(lookup_df, lookup_name).toDF(
            "code", "kept_name"
        )
        rejected_df = (
            counts_df.toDF("code", "name", "lines")
            .join(deduplicated_df, "code")
            .filter("name != kept_name")
        )
        return rejected_df.select(lit(lookup_name).alias("lookup"), "*")

    return reduce(DataFrame.union, (find_rejected(*entry) for entry in lookups.items()))


def build_series_candidates(
    registry_df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the silver series rows without applying expectations.

    Codes without a description are omitted from the label, and duplicate lookup codes produce
    duplicate rows. Spark broadcasts each lookup table as long as its files are small enough.
    """
    enriched_df = registry_df
    lookup_cols = []
    for lookup_name, code_col in CODE_LISTS.items():
        lookup_df = lookups[lookup_name].selectExpr(
            f"{lookup_name}_code AS {code_col}", f"{lookup_name}_name"
        )
        enriched_df = enriched_df.join(lookup_df, code_col, "left")
        lookup_cols += lookup_df.columns
    label = concat_ws(
        LABEL_SEPARATOR, *(f"{lookup_name}_name" for lookup_name in CODE_LISTS)
    )
    return enriched_df.select(
        "series_id", *lookup_cols, *SPAN_COLUMNS, label.alias("series_label")
    )


def cast_population(bronze_df: DataFrame) -> DataFrame:
    """Derive integer years and populations from bronze records. Out-of-range values are null."""
    return bronze_df.withColumns(
        {
            "year": col("Year").try_cast("int"),
            "nation": col("Nation"),
            "population": col("Whole_Population"),
        }
    )


def build_population_candidates(bronze_df: DataFrame) -> DataFrame:
    """Build the silver population rows without applying expectations."""
    return cast_population(bronze_df).select(*POPULATION_COLUMNS)


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse accepted responses into typed records, keeping response ID and position for lineage."""
    typed_df = cast_population(
        bronze.flatten_population_records(response_records(responses_df))
    )
    fields = ("nation", "year", "population")
    return prevent_filter_pushdown(
        typed_df.select("response_id", "fetched_at", "record_no", *fields), *fields
    )


def clean_population(responses_df: DataFrame) -> DataFrame:
    """Parse accepted responses and keep records with a year and a positive population."""
    return enforce(parse_responses(responses_df), POPULATION.expectations)
