"""Schema evolution for the raw population table as the API adds fields or changes their types.

Every field is a variant column, so stored values keep their original types and files are never
rewritten. Each load adds a partition and a column for each new field; new columns read as null
in older partitions. `read_widened` casts each field to the narrowest type that fits all of its
observed values: bigint widens to double, and any other mix to string.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    lit,
    schema_of_variant,
    try_element_at,
    when,
)

from quartermill.functions.json_values import json_type, get_object_fields
from quartermill.sources.documents import response_records
from quartermill.sources.warehouse import Warehouse
from quartermill.sourcing.drift import explode_record_fields

TABLE = "bronze_population_fields"
COMMENT = (
    "Population records with one column for each field that the service has ever sent."
)
# Exceeding this limit indicates that the API uses data values as field names, and fails the load.
MAX_FIELD_COLUMNS = 10_000

_RECORD_COLUMNS = ("response_id", "record_no", "fetched_at")
_RESERVED_COLUMNS = (*_RECORD_COLUMNS, "load_no")

# Maps each field name to its `column` name and the widest `type` seen so far.
Fields = dict[str, dict[str, str]]


def load(
    warehouse: Warehouse,
    responses_df: DataFrame,
    load_no: int,
    max_columns: int = MAX_FIELD_COLUMNS,
) -> None:
    """Append the records in `responses_df` to the table. Reusing a `load_no` overwrites that load.

    Raises ValueError, leaving the table unchanged, if the field count would exceed `max_columns`.
    """
    records_df = response_records(responses_df)
    current_version = warehouse.current(TABLE)
    fields = _evolve_schema(
        current_version.notes["fields"] if current_version else {},
        records_df,
        max_columns,
    )
    field_values = col("members")
    output_df = records_df.withColumn(
        "members", get_object_fields(col("record"))
    ).select(
        *_RECORD_COLUMNS,
        *(
            try_element_at(field_values, lit(name)).alias(fields[name]["column"])
            for name in fields
        ),
        lit(load_no).alias("load_no"),
    )
    warehouse.replace_partitions(TABLE, output_df, "load_no", COMMENT, fields=fields)


def read_widened(warehouse: Warehouse) -> DataFrame:
    """Read the records from all loads, casting each field to its widened type."""
    fields: Fields = warehouse.current(TABLE).notes["fields"]
    column_types = {
        field["column"]: field["type"].replace("void", "string")
        for field in fields.values()
    }
    return warehouse.read(TABLE).select(
        "load_no",
        *_RECORD_COLUMNS,
        *(col(column).cast(data_type) for column, data_type in column_types.items()),
    )


def widest_type(types: Iterable[str]) -> str:
    """Return the narrowest common supertype of `types`; 'void' means all values are null."""
    non_null_types = set(types) - {"void"}
    if len(non_null_types) > 1:
        return "double" if non_null_types == {"bigint", "double"} else "string"
    return non_null_types.pop() if non_null_types else "void"


def _infer_value_type(value: Column) -> Column:
    value_type = json_type(value)
    return (
        when(schema_of_variant(value) == "BIGINT", "bigint")
        .when(value_type == "number", "double")
        .when(value_type == "boolean", "boolean")
        .when(value_type == "null", "void")
        .otherwise("string")
    )


def _evolve_schema(
    existing_fields: Fields, records_df: DataFrame, max_columns: int
) -> Fields:
    """Widen the types of existing fields and append new fields, most frequent first."""
    field_name = col("field_name")
    observed_fields = (
        explode_record_fields(records_df)
        .groupBy(field_name)
        .agg(
            collect_set(_infer_value_type(col("field_value"))), count("*").alias("uses")
        )
        .orderBy(desc("uses"), field_name)
        .take(max_columns + 1)
    )
    if (
        len({*existing_fields, *(field for field, _, _ in observed_fields)})
        > max_columns
    ):
        raise ValueError(
            f"The records have more than {max_columns} fields; raise max_columns."
        )
    fields = dict(existing_fields)
    for field, types, _ in observed_fields:
        if field in fields:
            fields[field] = {
                **fields[field],
                "type": widest_type([fields[field]["type"], *types]),
            }
        else:
            fields[field] = {
                "column": _make_unique_column_name(field, fields),
                "type": widest_type(types),
            }
    return fields


def _make_unique_column_name(field_name: str, fields: Fields) -> str:
    """Sanitise `field_name` into a column name that is unique, ignoring case."""
    used_names = {
        *_RESERVED_COLUMNS,
        *(field["column"].lower() for field in fields.values()),
    }
    base_name = re.sub(r"[^A-Za-z0-9_]", "_", field_name) or "field"
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    )
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
