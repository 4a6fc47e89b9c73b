"""Strict JSON parsing into variants, and inspection of the parsed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
)

from quartermill.functions.text import quoted_name, quoted_text

# The longest string Spark's parser accepts, and the longest outline guaranteed to fit in a
# variant. An outline is the JSON text with its strings emptied and its numbers truncated.
MAX_STRING_CHARS = 20_000_000
MAX_OUTLINE_CHARS = 16 << 20

# Regexes as SQL literals: the well-formed prefix of a JSON string; a string chunk that never splits
# an escape or surrogate pair; and a run of digits (the first two suffice to validate a number).
_STRING_PATTERN = quoted_text(
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+("?)'
)
_STRING_CHUNK_PATTERN = quoted_text(
    r"(?:[^\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000000}+"
)
_DIGITS_PATTERN = quoted_text(r"(\d\d)\d+")

# Spark variant type -> JSON type name, excluding numeric types.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into variant `output_col`; null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The hash is parsed as the second
    element only if the text is a single value.

    Exceeding the parser's size limits never marks a text as malformed. Oversized strings are
    stored as arrays of consecutive chunks, and exceeding any other size limit fails the job.
    Nesting deeper than 1,000 levels is treated as malformed.

    JSON allows duplicate keys in an object. As a side effect, this function enables the session
    config that accepts them; the last value for a key is used.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = quoted_name(input_col)
    outline = f"""regexp_replace(regexp_replace({text}, {_STRING_PATTERN}, '"$1'), {_DIGITS_PATTERN}, '$1')"""
    may_be_valid = f"{_parse_json_sql(outline)} IS NOT NULL OR length({outline}) > {MAX_OUTLINE_CHARS}"
    size_error = (
        f"raise_error('A JSON document is too large to be held: ' || left({text}, 200))"
    )
    fallback = f"if({may_be_valid}, coalesce({_parse_json_sql(_split_long_strings_sql(text))}, {size_error}), NULL)"
    # A generator's output is not inlined into later filters, so each text is parsed only once.
    return df.withColumn(
        output_col,
        expr(f"explode(array(coalesce({_parse_json_sql(text)}, {fallback})))"),
    )


def _parse_json_sql(text: str) -> str:
    sentinel = f"string(xxhash64({text}))"
    return f"""transform(
        array(try_parse_json('[' || {text} || ',' || {sentinel} || ']')),
        pair -> if(
          try_variant_get(pair, '$[1]', 'string') = {sentinel}, try_variant_get(pair, '$[0]'), NULL
        ))[0]"""


def _split_long_strings_sql(text: str) -> str:
    chunks = f"regexp_extract_all(substr(token, 2, length(token) - 2), {_STRING_CHUNK_PATTERN}, 0)"
    return f"""concat_ws('', transform(
        regexp_extract_all({text}, {_STRING_PATTERN} || '|[^"]+', 0),
        token -> if(
          startswith(token, '"') AND octet_length(token) > {MAX_STRING_CHARS},
          '["' || concat_ws('","', {chunks}) || '"]',
          token
        )))"""


def may_contain_text(raw_json: Column, text: str) -> Column:
    """Return false if the raw JSON cannot contain `text`, either literally or escaped."""
    return raw_json.contains(text) | raw_json.contains("\\")


def get_object_fields(value: Column) -> Column:
    """Return an object's fields as a map of variants, or null for any other JSON value."""
    return try_variant_get(value, "$", "map<string, variant>")


def get_field_text(value: Column, name: str) -> Column:
    """Return an object's field as a string, or null if it is missing or null."""
    return try_variant_get(value, f'$["{name}"]', "string")


def json_type(value: Column) -> Column:
    """Return the value's JSON type: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_map, spark_type), lit("number"))
