"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Implements best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Pieces are
placed longest first, each into the open sequence with the tightest fit. If a piece fits in none, a
new sequence is opened at the length with the lowest cost per token that can hold it. Finally, each
sequence is downsized to the cheapest length that holds its contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quartermill.llm.corpus import staged
from quartermill.llm.tokens import Vocabulary

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_GROUP = 20_000
_PIECE_COLUMNS = ["row", "doc_id", "piece_start", "n_tokens"]
_PLACEMENT_COLUMNS = ["sequence_id", "capacity", "offset"]


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    model_width: int = 4096,
    overhead: int = 256,
) -> dict[int, float]:
    """Return each length's cost in tokens: fixed `overhead`, the length and an attention term.

    Attention costs as much as the rest of a transformer at a length of six times `model_width`.
    """
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def plan_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign document pieces to sequences, using the `doc_id` and `n_tokens` columns.

    Returns one row per piece with its source (`doc_id`, `piece_start`, `n_tokens`) and placement
    (`sequence_id`, `capacity`, `offset`). The keys of `costs` are the allowed lengths. A document
    is split only if it exceeds the maximum length, into pieces of that length plus a remainder.

    Every token is placed exactly once. Each row is a separate document regardless of its id; rows
    with a null or non-positive `n_tokens` produce no pieces. Pieces of equal length are placed in
    id order. Empty input returns no rows, and other columns are ignored.
    """
    token_counts = docs.select("doc_id", col("n_tokens").cast("long"))
    return _assign_pieces_to_sequences(
        _stage_with_row_ids(token_counts), costs or training_costs(), pieces_per_group
    ).drop("row")


def pack_sequences(
    tokens: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Build the sequences described by `plan_sequences` from the output of `tokenize`.

    Returns one row per sequence: `sequence_id`, `capacity`, its ordered `pieces`, and their
    `token_ids` packed as `vocabulary.id_type`, without padding.
    """
    staged_df = _stage_with_row_ids(tokens.select("doc_id", "n_tokens", "token_ids"))
    placements = _assign_pieces_to_sequences(
        staged_df.drop("token_ids"), costs or training_costs(), pieces_per_group
    )
    token_ids = _slice_token_ids("piece_start", vocabulary).alias("ids")
    piece = struct("offset", "doc_id", "piece_start", "n_tokens", token_ids)
    return (
        placements.join(staged_df.select("row", "token_ids"), "row")
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .withColumn(
            "token_ids",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
        )
        .withColumn(
            "pieces", transform("pieces", lambda entry: entry.dropFields("ids"))
        )
    )


def unpack_sequences(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode `pack_sequences` output into the rows of `plan_sequences`, each with `token_ids`.

    Concatenating the pieces' token ids in `offset` order reproduces the sequence.
    """
    pieces = sequences.select("sequence_id", "capacity", "token_ids", inline("pieces"))
    token_ids = _slice_token_ids("offset", vocabulary).alias("token_ids")
    return pieces.select(
        "doc_id", "piece_start", "n_tokens", *_PLACEMENT_COLUMNS, token_ids
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack `sizes` in the given order and return each item's bin id, bin capacity and offset."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bin_ids, offsets, loads = [], [], []
    # Bit n of `free_space_mask` is set while some bin has exactly n tokens of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    capacities = [
        next(length for length in by_cost if length >= load) for load in loads
    ]
    return np.array(bin_ids), np.array(capacities)[bin_ids], np.array(offsets)


def _slice_token_ids(start_col: str, vocabulary: Vocabulary) -> Column:
    """Slice `n_tokens` ids from `token_ids`, starting at the token offset in `start_col`."""
    start, length = (
        (col(name) * vocabulary.id_type.itemsize).cast("int")
        for name in (start_col, "n_tokens")
    )
    return col("token_ids").substr(start + 1, length)


def _stage_with_row_ids(docs: DataFrame) -> DataFrame:
    return staged(docs.withColumn("row", monotonically_increasing_id())).filter(
        "n_tokens > 0"
    )


def _assign_pieces_to_sequences(
    docs: DataFrame, costs: Mapping[int, float], pieces_per_group: int
) -> DataFrame:
    """Hash-partition the pieces into groups of bounded size and pack each group independently.

    Each group is a representative sample of lengths, so only its last few sequences are underfilled.
    """
    if min(costs) < 1:
        raise ValueError("Sequence lengths must be positive.")
    max_length = lit(max(costs))
    pieces = docs.withColumn(
        "piece_start", explode(sequence(lit(0), col("n_tokens") - 1, max_length))
    ).withColumn("n_tokens", least(col("n_tokens") - col("piece_start"), max_length))
    n_groups = 1 + pieces.count() // pieces_per_group
    group_id = pmod(xxhash64("row", "piece_start"), n_groups)

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreak_cols = ["doc_id", "piece_start", "row"]
        group = group.sort_by(
            [("n_tokens", "descending"), *((c, "ascending") for c in tiebreak_cols)]
        )
        bin_ids, capacities, offsets = pack_best_fit(
            group["n_tokens"].to_pylist(), costs
        )
        placement_arrays = [
            bin_ids * n_groups + group["group"][0].as_py(),
            capacities,
            offsets,
        ]
        return pa.table(
            [*group.select(_PIECE_COLUMNS).columns, *placement_arrays],
            _PIECE_COLUMNS + _PLACEMENT_COLUMNS,
        )

    keyed_pieces = pieces.select(
        *(col(name).cast("long") for name in _PIECE_COLUMNS), group_id.alias("group")
    )
    schema = ", ".join(f"{name} long" for name in _PIECE_COLUMNS + _PLACEMENT_COLUMNS)
    return keyed_pieces.groupBy("group").applyInArrow(pack_group, schema)
