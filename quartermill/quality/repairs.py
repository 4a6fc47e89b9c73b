"""Unambiguous repairs for raw values. The silver layer never applies them automatically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from quartermill.functions.text import ANY_PADDING
from quartermill.operators.columns import prevent_filter_pushdown
from quartermill.plans import silver
from quartermill.sources.tables import OBSERVATION_CELLS

# Patterns for a period missing its leading zero, a footnote asterisk and a decimal comma.
# A comma followed by exactly three digits could be a thousands separator, so it is not matched.
SHORT_PERIOD = r"^Q([1-5])\z"
STARRED_VALUE = r"([0-9])\*\z"
DECIMAL_COMMA = r"^([+-]?[0-9]+),([0-9]{1,2}|[0-9]{4,})\z"


def _build_repair_expressions() -> dict[str, Column]:
    series_id, year, period, value = (
        btrim(trim(name), lit(ANY_PADDING)) for name in OBSERVATION_CELLS[:4]
    )
    value_without_asterisk = regexp_replace(value, STARRED_VALUE, "$1")
    return {
        "series_id": upper(series_id),
        "year": year,
        "period": regexp_replace(upper(period), SHORT_PERIOD, "Q0$1"),
        "value": regexp_replace(value_without_asterisk, DECIMAL_COMMA, "$1.$2"),
    }


def repair(raw_df: DataFrame) -> DataFrame:
    """Apply the repairs to all raw rows and list the changed columns in `repaired`.

    Strips all padding, uppercases keys, and normalises `Q1` to `Q01` and `3.5*` or `3,5` to
    `3.5`. The result is a drop-in replacement for the raw observations in any job.
    """
    repair_exprs = _build_repair_expressions()
    changed_cols = (
        when(expr != trim(name), name) for name, expr in repair_exprs.items()
    )
    return raw_df.withColumns(
        {**repair_exprs, "repaired": concat_ws(",", *changed_cols)}
    )


def get_recovered_rows(raw_df: DataFrame) -> DataFrame:
    """Return the typed rows that are changed by `repair` and then pass validation."""
    changed_df = prevent_filter_pushdown(
        repair(raw_df), *_build_repair_expressions(), "repaired"
    ).filter("repaired != ''")
    valid_df = silver.clean_observations(changed_df)
    return valid_df.select("file_id", "line_no", *OBSERVATION_CELLS, "repaired")
