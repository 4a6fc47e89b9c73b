"""An ad hoc SQL query that counts footnote code usage in a published table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quartermill.plans import silver
from quartermill.sources.warehouse import Warehouse

FOOTNOTE_USAGE_SQL = """
SELECT year, code, count(1) AS row_count, count(DISTINCT series_id) AS series_count
FROM {table}
LATERAL VIEW explode(array_distinct(transform(split(footnote_codes, ','), c -> trim(c)))) AS code
WHERE footnote_codes IS NOT NULL AND code != ''
GROUP BY year, code
"""


def count_footnote_usage(warehouse: Warehouse) -> DataFrame:
    """Count silver observations and distinct series per year and footnote code.

    Queries the table by its unqualified name, as an analyst would. A temporary view can shadow
    that name, so the fully qualified name is used whenever the two resolve differently.
    """
    table = silver.OBSERVATIONS.name
    unqualified_df = warehouse.sql(FOOTNOTE_USAGE_SQL.format(table=table))
    qualified_df = warehouse.spark.sql(
        FOOTNOTE_USAGE_SQL.format(table=warehouse.qualified(table))
    )
    return (
        unqualified_df if unqualified_df.sameSemantics(qualified_df) else qualified_df
    )
