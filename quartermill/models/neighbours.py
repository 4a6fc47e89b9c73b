"""Approximate nearest-neighbour search over series, with roughly constant cost per series.

Shapes are sorted by a locality-sensitive hash, then split by a random projection tree into leaves
of bounded size, each of which is searched exhaustively. A few such trees give every series a list
of candidates. The lists are then refined through neighbours of neighbours (NN-Descent, Dong et
al., 2011) until they converge. There are no centroids to store or search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    desc,
    every,
    lit,
    row_number,
    sort_array,
    struct,
)

from quartermill.models.arrays import CHUNK_ROWS, map_chunks, to_matrix, parent_indices
from quartermill.operators.skew import get_salt_count
from quartermill.workspace import truncate_lineage

TREE_COUNT = 3
CELL_SIZE = 2048
# Number of consecutive shapes that are split into leaves together.
BLOCK_ROWS = 65_536
# Approximate number of consecutive shapes whose neighbour lists are refined together.
ROWS_PER_BUCKET = 8192
# Keep more neighbours than requested, since distant neighbours help to find closer ones.
EXTRA_NEIGHBOURS = 10
SIGNATURE_BITS = 62

_PAIR_SCHEMA = "series_id string, neighbour_id string, correlation double"


def find_nearest_neighbours(
    shapes: DataFrame, count: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return `count` neighbours per series, ranked in `place` by descending `correlation`.

    Correlations are exact, but a true neighbour may be missed and replaced by the next best.
    The search stops once an iteration replaces at most a `tolerance` fraction of the neighbours.
    """
    shapes = truncate_lineage(shapes.select("series_id", "shape"))
    length = count + EXTRA_NEIGHBOURS
    series_count = shapes.count()
    candidates = _find_pairs_in_leaves(shapes, series_count, length).withColumn(
        "is_new", lit(True)
    )
    neighbours = truncate_lineage(_select_top_pairs(candidates, length))
    get_buckets = cache(partial(_assign_buckets, shapes, series_count))
    is_top_k = col("place") <= count
    # If all series fit in one leaf, the search was exhaustive and needs no refinement.
    stop_threshold = (
        series_count * count * (tolerance if series_count > CELL_SIZE else 1)
    )
    while neighbours.filter(is_top_k & col("is_new")).count() > stop_threshold:
        candidates = _find_pairs_among_neighbours(
            shapes, get_buckets(), neighbours, length
        )
        candidates = candidates.withColumn("is_new", lit(True))
        existing = neighbours.drop("place").withColumn("is_new", lit(False))
        neighbours = truncate_lineage(
            _select_top_pairs(existing.unionByName(candidates), length)
        )
    return neighbours.filter(is_top_k).select(
        "series_id", "place", "neighbour_id", "correlation"
    )


def _select_top_pairs(pairs: DataFrame, length: int) -> DataFrame:
    """Keep the top `length` distinct pairs per series. Tasks prune locally before the shuffle."""
    rank_window = Window.partitionBy("series_id").orderBy(
        desc("correlation"), "neighbour_id"
    )
    return (
        pairs.withColumn("place", dense_rank().over(rank_window))
        .filter(col("place") <= length)
        .groupBy("series_id", "place", "neighbour_id", "correlation")
        .agg(every("is_new").alias("is_new"))
    )


def _partition_by_signature(
    shapes: DataFrame, tree: int, partition_count: int
) -> DataFrame:
    """Range-partition the shapes by a random-hyperplane LSH signature, seeded by `tree`."""

    def add_signature(chunk: pa.RecordBatch) -> dict:
        block = to_matrix(chunk["shape"])
        planes = np.random.default_rng(tree).normal(
            size=(block.shape[1], SIGNATURE_BITS)
        )
        signature = (block @ planes > 0) @ (1 << np.arange(SIGNATURE_BITS))
        return {
            "series_id": chunk["series_id"],
            "shape": chunk["shape"],
            "signature": signature,
        }

    hashed = map_chunks(
        shapes, add_signature, "series_id string, shape array<double>, signature bigint"
    )
    return hashed.repartitionByRange(partition_count, "signature", "series_id")


def _assign_buckets(shapes: DataFrame, series_count: int) -> DataFrame:
    """Assign each series (`centre`) to a bucket of similar shapes (`area`)."""
    partitioned = _partition_by_signature(
        shapes, 0, max(get_salt_count(shapes), 1 + series_count // ROWS_PER_BUCKET)
    )
    return truncate_lineage(
        partitioned.selectExpr("series_id AS centre", "spark_partition_id() AS area")
    )


def _find_pairs_in_leaves(
    shapes: DataFrame, series_count: int, length: int
) -> DataFrame:
    """Pair each series with its nearest neighbours within its leaf of each tree."""

    def search_partition(
        batches: Iterator[pa.RecordBatch], tree: int
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_blocks(batches):
            block = to_matrix(rows["shape"])
            max_leaf_size = max(CELL_SIZE, 2 * length + 2)
            for leaf in _split_into_leaves(
                block, np.arange(len(block)), max_leaf_size, np.random.default_rng(tree)
            ):
                pairs = _closest(
                    rows["series_id"], block, leaf[None], leaf[None], length
                )
                yield pa.record_batch(pairs)

    def search_tree(tree: int) -> DataFrame:
        partitioned = _partition_by_signature(
            shapes, tree, 1 + series_count // BLOCK_ROWS
        )
        ordered = partitioned.sortWithinPartitions("signature", "series_id")
        return ordered.mapInArrow(partial(search_partition, tree=tree), _PAIR_SCHEMA)

    return reduce(DataFrame.union, map(search_tree, range(TREE_COUNT)))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of `BLOCK_ROWS` rows; the last includes the remainder to avoid a small block."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= 2 * BLOCK_ROWS:
            combined = pa.concat_batches(buffer)
            buffer = [combined[BLOCK_ROWS:]]
            yield combined[:BLOCK_ROWS]
    if buffer:
        yield pa.concat_batches(buffer)


def _split_into_leaves(
    block: np.ndarray, rows: np.ndarray, max_leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Recursively bisect `rows` into leaves by projecting onto the line through two random rows."""
    if len(rows) <= max_leaf_size:
        yield rows
        return
    pivot_a, pivot_b = block[rng.choice(rows, 2, replace=False)]
    for half in np.array_split(
        rows[np.argsort(block[rows] @ (pivot_a - pivot_b), kind="stable")], 2
    ):
        yield from _split_into_leaves(block, half, max_leaf_size, rng)


def _closest(
    ids: pa.Array,
    block: np.ndarray,
    seekers: np.ndarray,
    fellows: np.ndarray,
    length: int,
) -> dict:
    """Pair each query (`seekers`) with the nearest candidates (`fellows`) in its group.

    Both arrays hold row indices into `block`, padded with -1. Candidates are ranked in single
    precision; the correlations of the selected pairs are exact.
    """
    scores = block[seekers].astype(np.float32) @ block[fellows].astype(np.float32).mT
    np.copyto(scores, -np.inf, where=(fellows < 0)[:, None])
    kth = max(fellows.shape[1] - length - 1, 0)
    top_indices = scores.argpartition(kth, axis=2)[:, :, kth:]
    neighbour_rows = np.take_along_axis(fellows[:, None], top_indices, axis=2)
    query_rows = np.broadcast_to(seekers[..., None], neighbour_rows.shape)
    is_pair = (query_rows >= 0) & (neighbour_rows >= 0) & (query_rows != neighbour_rows)
    query_rows = query_rows[is_pair]
    neighbour_rows = neighbour_rows[is_pair]
    return {
        "series_id": ids.take(query_rows),
        "neighbour_id": ids.take(neighbour_rows),
        "correlation": (block[query_rows] * block[neighbour_rows])
        .mean(axis=1)
        .clip(-1, 1),
    }


def _find_pairs_among_neighbours(
    shapes: DataFrame, buckets: DataFrame, neighbours: DataFrame, length: int
) -> DataFrame:
    """Find the pairs within each neighbourhood that correlate enough to enter a neighbour list.

    Neighbourhoods in a bucket overlap, so each shape is shuffled once per bucket rather than once
    per neighbourhood, and the resulting pairs are deduplicated within the bucket.
    """
    neighbourhoods = truncate_lineage(
        _build_neighbourhoods(neighbours, length).join(buckets, "centre").drop("centre")
    )
    bucket_members = neighbourhoods.selectExpr(
        "area AS visited", "explode(members) AS series_id"
    ).distinct()
    thresholds = neighbours.filter(col("place") == length).selectExpr(
        "series_id", "correlation AS to_reach"
    )
    member_shapes = bucket_members.join(
        shapes.join(thresholds, "series_id", "left"), "series_id"
    )

    def search_bucket(bucket: pa.Table, members: pa.Table) -> pa.Table:
        ids = members["series_id"].combine_chunks()
        block = to_matrix(members["shape"])
        candidates = []
        for chunk in bucket.to_batches(CHUNK_ROWS):
            group_ids = parent_indices(chunk["members"])
            rows = np.append(pc.index_in(chunk["members"].flatten(), ids), -1)
            query_rows = rows[
                _to_padded_groups(np.flatnonzero(chunk["is_new"].flatten()), group_ids)
            ]
            candidate_rows = rows[
                _to_padded_groups(np.arange(len(group_ids)), group_ids)
            ]
            candidates.append(
                _closest(
                    np.arange(len(ids)), block, query_rows, candidate_rows, length // 3
                )
            )
        left, right, scores = map(
            np.concatenate, zip(*(pairs.values() for pairs in candidates))
        )
        src = np.append(left, right)
        dst = np.append(right, left)
        scores = np.tile(scores, 2)
        eligible = np.flatnonzero(
            ~(scores < members["to_reach"].fill_null(-1).to_numpy()[src])
        )
        deduplicated = eligible[
            np.unique(src[eligible] * len(ids) + dst[eligible], return_index=True)[1]
        ]
        columns = [
            ids.take(src[deduplicated]),
            ids.take(dst[deduplicated]),
            scores[deduplicated],
        ]
        return pa.table(columns, ["series_id", "neighbour_id", "correlation"])

    cogrouped = neighbourhoods.groupBy("area").cogroup(member_shapes.groupBy("visited"))
    return cogrouped.applyInArrow(search_bucket, _PAIR_SCHEMA)


def _build_neighbourhoods(neighbours: DataFrame, length: int) -> DataFrame:
    """Collect the neighbours and nearest reverse neighbours of each `centre` into `members`.

    Two members that shared a neighbourhood in the previous iteration have already been compared.
    """
    reverse_window = Window.partitionBy("neighbour_id").orderBy(
        desc("correlation"), "series_id"
    )
    reverse_neighbours = neighbours.withColumn(
        "place", row_number().over(reverse_window)
    )
    members = neighbours.selectExpr(
        "series_id AS centre", "neighbour_id AS series_id", "is_new"
    ).union(
        reverse_neighbours.filter(col("place") <= length).select(
            "neighbour_id", "series_id", "is_new"
        )
    )
    return (
        members.filter("series_id IS NOT NULL")
        .groupBy("centre")
        .agg(sort_array(collect_set(struct("series_id", "is_new"))).alias("circle"))
        .selectExpr("centre", "circle.series_id AS members", "circle.is_new AS is_new")
        .filter("array_contains(is_new, true)")
    )


def _to_padded_groups(rows: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Arrange the ascending `rows` into a matrix with one row per group, padded with -1."""
    sizes = np.bincount(group_ids[rows])
    padded = np.full((len(sizes), sizes.max()), -1)
    padded[np.arange(sizes.max()) < sizes[:, None]] = rows
    return padded
