"""Readers for JSON documents that store their records in a top-level array field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    raise_error,
    try_variant_get,
    when,
)

from quartermill.functions.json_values import with_parsed_json
from quartermill.functions.web import is_successful_response
from quartermill.sources.landing import read_files, repartition_files


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Parse each of the listed `files` into a variant `document`. Supports multiline JSON.

    Variants avoid a schema inference pass, and type drift in one file cannot affect the others.
    A malformed or empty file fails the read instead of being silently dropped.
    """
    contents = read_files(repartition_files(files.select("relative_path")), folder)
    texts = contents.select(
        "relative_path", col("content").cast("string").alias("text")
    )
    parsed = with_parsed_json(texts, "text", "document")
    parse_error = raise_error(concat(lit("Not well-formed JSON: "), "relative_path"))
    return parsed.select(coalesce("document", parse_error).alias("document"))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add `outcome` to logged responses: 'saved', 'invalid_json' or 'http_error'."""
    parse_outcome = when(col("document").isNotNull(), "saved").otherwise("invalid_json")
    return (
        with_parsed_json(responses, "body", "document")
        .withColumn(
            "outcome",
            when(is_successful_response(col("status")), parse_outcome).otherwise(
                "http_error"
            ),
        )
        .drop("document")
    )


def explode_records(documents: DataFrame, array_field: str = "data") -> DataFrame:
    """Explode `document` into one `record` per array element, with a 1-based `record_no`.

    Documents whose array is missing, null or empty produce no rows.
    """
    elements = try_variant_get("document", f'$["{array_field}"]', "array<variant>")
    return (
        documents.select("*", posexplode(elements).alias("record_no", "record"))
        .withColumn("record_no", col("record_no") + 1)
        .drop("document")
    )


def response_records(responses: DataFrame) -> DataFrame:
    """Extract records from logged responses with a non-error status and a valid JSON body."""
    documents = with_parsed_json(
        responses.filter(is_successful_response(col("status"))), "body", "document"
    )
    return explode_records(documents.select("response_id", "fetched_at", "document"))
