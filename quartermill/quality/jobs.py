"""Data-quality jobs that run on the raw tables in a data directory.

Jobs that publish a table use a new scratch warehouse unless a warehouse is provided.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quartermill.functions.periods import ANNUAL_AVERAGE, QUARTERS
from quartermill.operators import expectations
from quartermill.operators.quarters import OBSERVATION_KEY
from quartermill.plans import inputs, silver
from quartermill.plans.dataset import Dataset
from quartermill.quality import (
    cells,
    conflicts,
    files,
    keys,
    quarantine,
    repairs,
    series,
)
from quartermill.sources.tables import OBSERVATION_CELLS, read_table
from quartermill.sources.warehouse import Warehouse
from quartermill.workspace import run_concurrently

EXPECTATION_REPORT = Dataset(
    "expectation_report",
    "Passed and failed rows for each expectation of the silver tables.",
)


def _union_with_labels(dfs_by_label: dict[str, DataFrame], label_col: str) -> DataFrame:
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(DataFrame.union, labelled_dfs)


def expectation_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish passed and failed row counts per expectation without building the silver tables."""
    reports = {
        table.name: expectations.build_report(
            inputs.load_silver_candidates(spark, data_dir, table), table.expectations
        )
        for table in silver.TABLES
    }
    warehouse = warehouse or Warehouse.scratch(spark)
    return EXPECTATION_REPORT.publish(warehouse, _union_with_labels(reports, "dataset"))


def quarantine_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split observations into the silver and quarantine tables, and return the quarantined rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = read_table(spark, data_dir, "observations")
    write_tasks = [
        partial(
            quarantine.OBSERVATIONS.publish,
            warehouse,
            quarantine.get_dropped_observations(raw_df),
        ),
        partial(
            silver.OBSERVATIONS.publish,
            warehouse,
            silver.build_observation_candidates(raw_df),
        ),
    ]
    return run_concurrently(spark, write_tasks)[0]


def quarantine_population(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the population records that fail validation, with their source response IDs."""
    dropped_df = quarantine.get_dropped_population(
        read_table(spark, data_dir, "population_responses")
    )
    return quarantine.POPULATION.publish(
        warehouse or Warehouse.scratch(spark), dropped_df
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts for the natural key of each input table."""
    population_df = inputs.load_population(spark, data_dir).filter("nation IS NOT NULL")
    periods = (*QUARTERS, ANNUAL_AVERAGE)
    audits = {
        "observations": keys.summarise_duplicate_keys(
            inputs.load_observations(spark, data_dir), OBSERVATION_KEY, periods
        ),
        "population_responses": keys.summarise_duplicate_keys(
            population_df, ["nation", "year"]
        ),
        "series_registry": keys.summarise_duplicate_keys(
            inputs.load_registry(spark, data_dir), ["series_id"]
        ),
    }
    for name, lookup_df in inputs.load_lookups(spark, data_dir).items():
        code_col = f"{name}_code"
        audits[f"{name}_codes"] = keys.summarise_duplicate_keys(
            lookup_df.filter(col(code_col) != ""), [code_col]
        )
    return _union_with_labels(audits, "table_name")


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that have observations but no registry entry, and vice versa."""
    return keys.find_orphans(
        inputs.load_observations(spark, data_dir), inputs.load_registry(spark, data_dir)
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values among registry rows for the same series."""
    return conflicts.find_registry_conflicts(inputs.load_registry(spark, data_dir))


def nation_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical nation names, which cause reports to miss records."""
    return conflicts.find_nation_name_variants(inputs.load_population(spark, data_dir))


def undescribed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry codes that have no description and so leave series labels incomplete."""
    return keys.find_undescribed_codes(
        inputs.load_registry(spark, data_dir), inputs.load_lookups(spark, data_dir)
    )


def coverage_vs_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' date range in the registry with the quarters that have values."""
    return series.compute_coverage(
        inputs.load_year_grid(spark, data_dir), inputs.load_registry(spark, data_dir)
    )


def missing_quarter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps within each series, which cause its yearly sums to be understated."""
    return series.find_gaps(inputs.load_year_grid(spark, data_dir))


def annual_average_check(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = series.ANNUAL_AVERAGE_TOLERANCE,
) -> DataFrame:
    """Find published annual averages that do not match the mean of their four quarters."""
    return series.find_annual_average_mismatches(
        inputs.load_observations(spark, data_dir), tolerance
    )


def value_outliers(
    spark: SparkSession, data_dir: str, spreads: float = 10.0
) -> DataFrame:
    """Find outliers in each series' quarterly values, such as misplaced decimal points.

    `spreads` is the outlier threshold, in median absolute deviations.
    """
    return series.find_outliers(inputs.load_year_grid(spark, data_dir), spreads)


def decimal_shift_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers explained by a misplaced decimal point and propose corrected values."""
    return series.find_decimal_shift_errors(inputs.load_year_grid(spark, data_dir))


def residual_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys padded with tabs or no-break spaces, which silently split series and periods."""
    raw_df = read_table(spark, data_dir, "observations")
    return cells.find_residual_padding(raw_df, ["series_id", "period"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw observation columns for nulls, blanks, padding, distinct values and length."""
    return cells.profile_columns(
        read_table(spark, data_dir, "observations"), OBSERVATION_CELLS
    )


def repaired_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that unambiguous repairs would recover or reassign to the correct series."""
    return repairs.get_recovered_rows(read_table(spark, data_dir, "observations"))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed, dropped, unparseable, valid and missing rows for each ingested file."""
    return files.reconcile(read_table(spark, data_dir, "observations"))
