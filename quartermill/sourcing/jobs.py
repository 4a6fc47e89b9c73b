"""Jobs that process the fetch logs in a data folder.

Jobs that write files or tables default to a new scratch folder when no target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if

from quartermill.sources.landing import list_files, source_name
from quartermill.sources.tables import read_table
from quartermill.sources.warehouse import Warehouse
from quartermill.sourcing import (
    downloads,
    drift,
    evolution,
    listings,
    mirror,
    responses,
)
from quartermill.workspace import new_scratch_path


def listed_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract file names from each listing's relative links, falling back to its plain text."""
    return listings.extract_file_names(read_table(spark, data_dir, "index_pages"))


def listed_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data file links from each directory listing, with file names and full URLs."""
    return listings.extract_file_links(read_table(spark, data_dir, "index_pages"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files the publisher added to or removed from each directory between fetches."""
    return listings.diff_listings(read_table(spark, data_dir, "index_pages"))


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved, failed and skipped files and downloaded bytes for each listing fetch."""
    pages_df = read_table(spark, data_dir, "index_pages")
    return downloads.outcomes(pages_df, read_table(spark, data_dir, "downloads"))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that a restarted download run still needs to fetch."""
    pages_df = read_table(spark, data_dir, "index_pages")
    return downloads.pending(pages_df, read_table(spark, data_dir, "downloads"))


def fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending files, whether listed as absolute links, relative links or plain text."""
    pages_df = read_table(spark, data_dir, "index_pages")
    return downloads.to_fetch(pages_df, read_table(spark, data_dir, "downloads"))


def withdrawn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloaded files that the publisher no longer lists but a refresh still reads."""
    pages_df = read_table(spark, data_dir, "index_pages")
    return mirror.find_withdrawn_files(
        pages_df, read_table(spark, data_dir, "downloads")
    )


def refetched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downloads, distinct versions and redundant bytes of each refetched file."""
    return mirror.summarise_refetches(read_table(spark, data_dir, "downloads"))


def parse_downloaded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ragged rows of the downloaded values files into trimmed string columns."""
    return downloads.parse_values(read_table(spark, data_dir, "downloads"))


def land_downloads(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Land the latest download of each file unchanged, and list the landed files."""
    landing = landing or new_scratch_path(spark, "landing")
    return downloads.land(read_table(spark, data_dir, "downloads"), landing)


def land_population_json(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Land well-formed population responses as indented JSON, and report on every response."""
    landing = landing or new_scratch_path(spark, "landing")
    return responses.land(read_table(spark, data_dir, "population_responses"), landing)


def landing_manifest(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Land both sources, then count the files, empty files and bytes under each source name."""
    landing = landing or new_scratch_path(spark, "landing")
    land_downloads(spark, data_dir, landing)
    land_population_json(spark, data_dir, landing)
    return (
        list_files(spark, landing)
        .groupBy(source_name().alias("source_name"))
        .agg(
            count("*").alias("file_count"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the header variants seen for each kind of source file."""
    return drift.summarise_header_variants(read_table(spark, data_dir, "downloads"))


def population_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every field and JSON type returned by the population API."""
    return drift.summarise_field_types(
        read_table(spark, data_dir, "population_responses")
    )


def population_schema_evolution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill and return the population table with schema evolution, one load per fetch year."""
    warehouse = warehouse or Warehouse.scratch(spark)
    responses_df = read_table(spark, data_dir, "population_responses")
    fetch_year = F.year("fetched_at")
    years = responses_df.agg(collect_set(fetch_year)).first()[0]
    for year in sorted(years) or [0]:
        evolution.load(warehouse, responses_df.filter(fetch_year == year), load_no=year)
    return evolution.read_widened(warehouse)
