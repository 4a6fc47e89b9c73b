"""Test column expressions against pure Python equivalents. Malformed inputs are synthetic."""

import itertools
import json
import re
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quartermill.functions.json_values import (
    json_type,
    may_contain_text,
    get_field_text,
    with_parsed_json,
)
from quartermill.functions.periods import quarter_index, year_and_quarter
from quartermill.functions.text import parse_double, parse_int, quoted_text
from tests.comparing import assert_rows_equal

DECIMAL_PATTERN = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_number_parsers_accept_exactly_their_grammar(spark):
    cases = [
        "".join(c) for n in range(5) for c in itertools.product("10+-.e/d \t", repeat=n)
    ]
    cases += [
        "NaN",
        "nan",
        "+NaN",
        "inf",
        "-Infinity",
        "0x1p3",
        "0X1P3",
        "1f",
        "١٢",
        "1\u00a0",
    ]
    cases += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e999",
        "1_000",
        "1\x7f",
        "1\u0085",
    ]

    def get_expected_row(text):
        is_int = re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        decimal_match = re.fullmatch(DECIMAL_PATTERN, text)
        return (
            text,
            int(text) if is_int else None,
            float(text) if decimal_match else None,
        )

    text_col = col("text")
    parsed_df = create_text_df(spark, cases).select(
        text_col, parse_int(text_col), parse_double(text_col)
    )
    assert_rows_equal(parsed_df, [get_expected_row(case) for case in cases])


def test_quarter_index_round_trips_for_any_year(spark):
    rows = list(itertools.product([-(2**31), -1, 0, 2019, 2**31 - 1], [1, 2, 3, 4]))
    quarters_df = spark.createDataFrame(rows, "year int, quarter int")
    index = quarter_index(col("year"), col("quarter"))
    assert_rows_equal(quarters_df.select(*year_and_quarter(index)), rows)


def test_quoted_text_round_trips_through_sql(spark):
    text = "it's \\' a \\n \"test\""
    assert spark.sql(f"SELECT {quoted_text(text)}").first()[0] == text


def test_parses_only_a_single_complete_json_value(spark):
    valid = ['{"a": 1}', " [1, 2]\n", "null", "7", '"x"', '{"a": 1, "a": 2}']
    invalid = [None, "", " ", "{", '{"a": 1} x', "{}{}", "1,2", "1],[2", "[1,]"]
    invalid += [
        "{'a': 1}",
        "NaN",
        "01",
        "0123",
        '["a\\x"]',
        '["a\nb"]',
        '"' + '\\"a' * 200_000,
    ]
    parsed_df = with_parsed_json(
        create_text_df(spark, valid + invalid), "text", "document"
    )
    expected = [(text, text in valid) for text in valid + invalid]
    assert_rows_equal(parsed_df.select("text", col("document").isNotNull()), expected)


def test_json_type_detection_and_field_extraction(spark):
    cases = {
        '{"A b": "\\u00e9"}': "object",
        "[1]": "array",
        '"1"': "string",
        "true": "boolean",
    }
    cases |= {"null": "null", "1": "number", "1.5": "number", "1e30": "number"}
    parsed_df = with_parsed_json(create_text_df(spark, cases), "text", "value")
    value_col = col("value")
    assert_rows_equal(
        parsed_df.select(
            "text",
            json_type(value_col),
            get_field_text(value_col, "A b"),
            get_field_text(value_col, "a b"),
        ),
        [
            (text, type_name, "é" if type_name == "object" else None, None)
            for text, type_name in cases.items()
        ],
    )


def test_may_contain_text_handles_unicode_escapes(spark):
    cases = {'["Ås"]': True, '["\\u00c5s"]': True, '["As"]': False}
    assert_rows_equal(
        create_text_df(spark, cases).select("*", may_contain_text(col("text"), "Ås")),
        cases.items(),
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(), children, max_size=4),
)
