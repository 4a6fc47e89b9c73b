"""Schema drift reports that catch source changes before they break a load."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_replace,
    split,
    substring_index,
    transform,
    when,
)

from quartermill.functions.json_values import json_type, get_object_fields
from quartermill.functions.web import is_complete_download, file_name
from quartermill.plans.bronze import LOOKUP_FILES, SERIES_FILE
from quartermill.sources.documents import response_records
from quartermill.sourcing.downloads import VALUES_FILE_PREFIX

_LEADING_BYTE_ORDER_MARK = "^\ufeff"


def summarise_header_variants(downloads_df: DataFrame) -> DataFrame:
    """Count downloads per file kind and pipe-joined header, with first and last seen times."""
    name = file_name(col("url"))
    file_kind = when(
        name.startswith(VALUES_FILE_PREFIX), VALUES_FILE_PREFIX.rstrip(".")
    ).when(name.isin(SERIES_FILE, *LOOKUP_FILES.values()), name)
    header_line = regexp_replace(
        substring_index("body", "\n", 1), _LEADING_BYTE_ORDER_MARK, ""
    )
    column_names = transform(
        split(header_line, "\t"), lambda field: btrim(field, lit(string.whitespace))
    )
    return (
        downloads_df.filter(
            is_complete_download(col("status"))
            & (col("body") != "")
            & file_kind.isNotNull()
        )
        .groupBy(
            file_kind.alias("file_kind"), array_join(column_names, "|").alias("header")
        )
        .agg(
            count("*").alias("download_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def explode_record_fields(records_df: DataFrame) -> DataFrame:
    """Explode `record` into one row per field, with its `field_name` and `field_value`."""
    fields = explode(get_object_fields(col("record"))).alias(
        "field_name", "field_value"
    )
    return records_df.select("*", fields).drop("record")


def summarise_field_types(responses_df: DataFrame) -> DataFrame:
    """Count records and responses per field and JSON type, with the time each was first seen."""
    return (
        explode_record_fields(response_records(responses_df))
        .groupBy("field_name", json_type(col("field_value")).alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            count_distinct("response_id").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
