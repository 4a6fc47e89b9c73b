"""Find pairs of 64-bit values within a given Hamming distance using a binary trie self-join.

Pairs of nodes at the same depth are expanded while their prefixes stay within the distance.
Spark joins traverse the upper levels of the trie until both nodes of a pair are small, then a
single task searches their subtrees. A dense cluster of values only adds more join levels, so no
task needs more than two small nodes at once, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from quartermill.llm.corpus import staged
from quartermill.operators.joins import Lookup

BITS = 64
BITS_PER_JOIN = 4
MAX_NODE_LEAVES = 1 << 15
PAIRS_PER_STEP = 1 << 16


def find_near_pairs(
    df: DataFrame,
    column: str,
    max_distance: int,
    max_node_leaves: int = MAX_NODE_LEAVES,
) -> DataFrame:
    """Return all pairs (`one`, `other`) of distinct values differing in at most `max_distance` bits.

    Nulls and duplicates are ignored. The distance alone bounds the number of neighbors per value
    (2,080 at distance 2), so the output size is at most linear in the input size.
    """
    if max_node_leaves < 1:
        raise ValueError("A task must be allowed nodes of at least one leaf.")
    spark = df.sparkSession
    leaves = staged(df.select(col(column).alias("leaf")).dropna().distinct())
    pending_pairs = spark.range(1).selectExpr("id AS one", "id AS other", "0 AS errors")
    small_pair_dfs = []
    for depth in range(BITS_PER_JOIN, BITS + 1, BITS_PER_JOIN):
        node_leaves = leaves.withColumn(
            "node", shiftrightunsigned("leaf", BITS - depth)
        )
        nodes = staged(
            node_leaves.groupBy("node").agg(
                (count("*") > max_node_leaves).alias("large")
            )
        )
        pairs = staged(_expand_node_pairs(pending_pairs, nodes, max_distance))
        small_pairs = pairs.filter("NOT large")
        pending_pairs = pairs.filter("large")
        if pending_pairs.isEmpty():
            small_pair_dfs.append(_with_leaves(small_pairs, node_leaves, depth))
            break
        small_pair_dfs.append(
            _with_leaves(
                small_pairs, _filter_paired_leaves(small_pairs, node_leaves), depth
            )
        )
        leaves = staged(
            _filter_paired_leaves(pending_pairs, node_leaves).select("leaf")
        )
    # Pairs are small but CPU-intensive, so set the partition count instead of sizing by bytes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = reduce(DataFrame.unionByName, small_pair_dfs).repartition(
        num_partitions, "depth", "one", "other"
    )
    return candidates.mapInArrow(
        partial(_search_node_pairs, max_distance=max_distance), "one long, other long"
    )


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand `pairs` to descendant pairs within `max_distance`, flagging those with a large node."""
    flip_mask = explode(sequence(lit(0), lit((1 << BITS_PER_JOIN) - 1)))
    right_suffix = (
        col("node").bitwiseAND((1 << BITS_PER_JOIN) - 1).bitwiseXOR(col("flips"))
    )
    candidates = (
        pairs.select("one", "other", "errors")
        .join(nodes, col("one") == shiftrightunsigned("node", BITS_PER_JOIN))
        .withColumn("flips", flip_mask)
        .select(
            col("node").alias("one"),
            shiftleft("other", BITS_PER_JOIN).bitwiseOR(right_suffix).alias("other"),
            (col("errors") + bit_count("flips")).alias("errors"),
            col("large").alias("one_large"),
            (col("errors") == 0).alias("siblings"),
        )
        .filter((col("errors") <= max_distance) & expr("NOT siblings OR one <= other"))
    )
    matched_pairs = candidates.join(nodes, col("other") == col("node"))
    return matched_pairs.selectExpr(
        "one", "other", "errors", "one_large OR large AS large"
    )


def _filter_paired_leaves(pairs: DataFrame, node_leaves: DataFrame) -> DataFrame:
    """Filter `node_leaves` to rows whose node appears in `pairs`."""
    nodes = pairs.select(explode(array("one", "other")).alias("node")).distinct()
    return Lookup(nodes, "node").attach_to(node_leaves)


def _with_leaves(pairs: DataFrame, node_leaves: DataFrame, depth: int) -> DataFrame:
    leaves_by_node = node_leaves.groupBy("node").agg(collect_list("leaf"))
    return (
        pairs.join(leaves_by_node.toDF("one", "one_leaves"), "one")
        .join(leaves_by_node.toDF("other", "other_leaves"), "other")
        .withColumn("depth", lit(depth))
    )


def _search_node_pairs(
    pairs: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for *leaf_lists, depth, prefix_distance in zip(
            batch["one_leaves"], batch["other_leaves"], batch["depth"], batch["errors"]
        ):
            left, right = (
                np.sort(leaves.values.to_numpy().view(np.uint64))
                for leaves in leaf_lists
            )
            for left_idx, right_idx in _find_near_leaves(
                left, right, depth.as_py(), prefix_distance.as_py(), max_distance
            ):
                columns = [
                    left[left_idx].view(np.int64),
                    right[right_idx].view(np.int64),
                ]
                yield pa.record_batch(columns, ["one", "other"])


def _find_near_leaves(
    left_leaves: np.ndarray,
    right_leaves: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs within `max_distance` under two nodes at `depth`.

    The nodes' prefixes differ in `prefix_distance` bits. Each node is identified by the index of
    its first leaf. Pairs are traversed depth-first in bounded batches. Once both nodes have a
    single leaf, their remaining bits are compared in one step.
    """
    left_trie = _Trie(left_leaves)
    right_trie = _Trie(right_leaves)
    stack = [(depth, np.array([[0], [0], [prefix_distance]], np.int32))]
    while stack:
        depth, pairs = stack.pop()
        (left_children, left_is_leaf), (right_children, right_is_leaf) = (
            left_trie[depth],
            right_trie[depth],
        )
        is_leaf_pair = left_is_leaf[pairs[0]] & right_is_leaf[pairs[1]]
        left_idx, right_idx, _ = pairs[:, is_leaf_pair]
        distances = np.bitwise_count(left_leaves[left_idx] ^ right_leaves[right_idx])
        if (is_near := (distances > 0) & (distances <= max_distance)).any():
            yield left_idx[is_near], right_idx[is_near]
        left_idx, right_idx, prefix_distance = pairs[:, ~is_leaf_pair]
        child_pairs = []
        for left_bit, right_bit in np.ndindex(2, 2):
            child_distance = prefix_distance + (left_bit != right_bit)
            candidates = np.stack(
                [
                    left_children[left_bit, left_idx],
                    right_children[right_bit, right_idx],
                    child_distance,
                ]
            )
            # At distance 0 a node is paired with itself, so skip the symmetric duplicate.
            is_duplicate = (prefix_distance == 0) & (left_bit > right_bit)
            both_exist = (candidates[0] >= 0) & (candidates[1] >= 0)
            child_pairs.append(
                candidates[
                    :, both_exist & (child_distance <= max_distance) & ~is_duplicate
                ]
            )
        pairs = np.concatenate(child_pairs, axis=1)
        for start in range(0, pairs.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, pairs[:, start : start + PAIRS_PER_STEP]))


class _Trie(dict):
    """Lazy trie over sorted `leaves`, mapping depth to child indices (-1 if absent) and single-leaf flags."""

    def __init__(self, leaves: np.ndarray):
        self.leaves = leaves

    def __missing__(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = self._nodes(depth)
        child_nodes = self._nodes(min(depth + 1, BITS))
        has_single_leaf = np.zeros(len(self.leaves), bool)
        has_single_leaf[nodes] = np.diff(nodes, append=len(self.leaves)) == 1
        children = np.full((2, len(self.leaves)), -1, np.int32)
        branch_bits = self.leaves[child_nodes] >> max(BITS - depth - 1, 0) & 1
        children[
            branch_bits, nodes[np.searchsorted(nodes, child_nodes, "right") - 1]
        ] = child_nodes
        return self.setdefault(depth, (children, has_single_leaf))

    def _nodes(self, depth: int) -> np.ndarray:
        prefixes = self.leaves >> BITS - depth
        return np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
