"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the iteration count is logarithmic in the length of the longest
path. Edges are stored as (`node`, `parent`), where `parent` is the smaller ID.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from quartermill.operators.joins import with_group_aggregate
from quartermill.workspace import truncate_lineage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated `node` with the smallest node ID in its `component`."""
    forest = _contract_edges(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(forest):
        forest = _contract_edges(_small_star(truncate_lineage(_large_star(forest))))
    members = forest.select("node", col("parent").alias("component"))
    return members.union(members.select("component", "component").distinct())


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    min_node = F.min(least("centre", "neighbour")).alias("least")
    edges_with_min = with_group_aggregate(
        symmetric_edges, ["centre"], min_node, spread_by="neighbour"
    )
    return _orient_edges(
        edges_with_min.filter("neighbour > centre"), "neighbour", "least"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    edges_with_min = with_group_aggregate(
        edges, ["node"], F.min("parent").alias("least"), "parent"
    )
    new_edges = edges_with_min.selectExpr(
        "if(parent = least, node, parent) AS member", "least"
    )
    return _orient_edges(new_edges, "member", "least")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch to reduce the number of distributed iterations."""
    return truncate_lineage(edges.mapInArrow(_flatten_batches, edges.schema))


def _flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents: dict = {}
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], batch.schema
        )


def _find_root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    node_status = endpoints.groupBy("member").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS open")
    )
    return node_status.filter("open").isEmpty()
