"""Audit the mirror of the publisher's directories for withdrawn files and redundant downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from quartermill.functions.web import is_complete_download
from quartermill.sourcing import listings


def find_withdrawn_files(pages_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Return downloaded files that were once listed but are in no directory's latest listing.

    Landing never deletes files, so every refresh reads these until they are removed manually.
    """
    visits_df = listings.filter_successful_visits(pages_df)
    latest_df = visits_df.groupBy("url").agg(
        F.max(struct(*listings.VISIT_ORDER)).alias("visit")
    )
    listed_df = (
        visits_df.select(
            "page_id", "fetched_at", listings.data_urls().alias("file_urls")
        )
        .join(
            latest_df.selectExpr("visit.page_id", "true AS is_latest"),
            "page_id",
            "left",
        )
        .withColumn("file_url", explode("file_urls"))
        .groupBy("file_url")
        .agg(
            F.max("fetched_at").alias("last_listed_at"),
            count("is_latest").alias("links_now"),
        )
    )
    downloaded_df = (
        downloads_df.filter(is_complete_download(col("status")))
        .groupBy(col("url").alias("file_url"))
        .agg(F.max("fetched_at").alias("last_delivered_at"))
    )
    return (
        listed_df.filter("links_now = 0")
        .drop("links_now")
        .join(downloaded_df, "file_url")
    )


def summarise_refetches(downloads_df: DataFrame) -> DataFrame:
    """Count distinct versions and redundant bytes for each URL downloaded more than once.

    Bodies are compared by hash to avoid shuffling them. A null body is treated as an empty file.
    """
    body = coalesce("body", lit(""))
    return (
        downloads_df.filter(is_complete_download(col("status")))
        .groupBy("url", sha2(body, 256), octet_length(body).alias("size_bytes"))
        .agg(count("*").alias("copies"))
        .groupBy("url")
        .agg(
            expr("sum(copies) AS delivery_count"),
            expr("count(*) AS version_count"),
            expr("sum((copies - 1) * size_bytes) AS repeated_bytes"),
        )
        .filter("delivery_count > 1")
    )
