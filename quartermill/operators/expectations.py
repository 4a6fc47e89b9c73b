"""Row-level data quality rules: enforce them, count violations and quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

ROWS_CHECKED = "rows_checked"


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that every row should satisfy. A null result counts as a violation.

    Rows that violate a 'drop' rule are removed. Violations of a 'warn' rule are only counted.
    """

    name: str
    condition: str
    on_violation: Literal["drop", "warn"] = "drop"

    def __post_init__(self) -> None:
        if self.on_violation not in ("drop", "warn"):
            raise ValueError(
                f"on_violation must be 'drop' or 'warn', not {self.on_violation!r}"
            )

    def violated(self) -> Column:
        """Return a non-null boolean column that is true for rows violating this rule."""
        return expr(f"({self.condition}) IS NOT TRUE")


def _get_drop_rules(rules: Sequence[Expectation]) -> list[Expectation]:
    return [rule for rule in rules if rule.on_violation == "drop"]


def _build_keep_condition(rules: Sequence[Expectation]) -> str:
    return (
        " AND ".join(f"({rule.condition})" for rule in _get_drop_rules(rules)) or "true"
    )


def is_dropped(rules: Sequence[Expectation]) -> Column:
    """Return a non-null boolean column that is true for rows violating any 'drop' rule."""
    return expr(f"({_build_keep_condition(rules)}) IS NOT TRUE")


def enforce(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Keep only the rows that satisfy every 'drop' rule."""
    return df.filter(_build_keep_condition(rules))


def get_rejected_rows(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that `enforce` drops, with a comma-separated `broken_rules` column."""
    violated_names = [
        when(rule.violated(), rule.name) for rule in _get_drop_rules(rules)
    ]
    return df.filter(is_dropped(rules)).withColumn(
        "broken_rules", concat_ws(",", *violated_names)
    )


def build_count_aggregates(rules: Sequence[Expectation]) -> list[Column]:
    """Build `agg` or `observe` expressions that count checked rows and violations by rule name."""
    violation_counts = [count_if(rule.violated()).alias(rule.name) for rule in rules]
    return [count(lit(1)).alias(ROWS_CHECKED), *violation_counts]


def unpivot_counts(counts_df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Unpivot a `build_count_aggregates` row into one row per rule with `passed` and `failed`."""
    rule_metrics = [
        struct(
            lit(rule.name).alias("expectation"),
            lit(rule.on_violation).alias("on_violation"),
            (col(ROWS_CHECKED) - col(rule.name)).alias("passed"),
            col(rule.name).alias("failed"),
        )
        for rule in rules
    ]
    return counts_df.select(inline(array(*rule_metrics)))


def build_report(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Count passed and failed rows for each rule independently, in a single pass over `df`."""
    return unpivot_counts(df.agg(*build_count_aggregates(rules)), rules)
