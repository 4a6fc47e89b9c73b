"""Detect benchmark contamination in training text using only built-in DataFrame functions.

Texts are tokenized into words by lowercasing A-Z and splitting on non-alphanumeric ASCII
characters. The hashes of the benchmark's windows (word n-grams) are broadcast and used to filter
every document window, then the few candidates are verified by exact text match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from quartermill.llm.corpus import (
    ascii_lower,
    document_key,
    keeping_other_columns,
    staged,
    text_or_empty,
)
from quartermill.operators.columns import prevent_filter_pushdown
from quartermill.operators.joins import Lookup

# Non-alphanumeric ASCII characters, listed individually. Java's regex engine uses a lookup table
# for individual characters but tests ranges sequentially, which is several times slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WINDOW_WORDS = 13
MAX_BROADCAST_WINDOWS = 4_000_000


@keeping_other_columns
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Flag documents that overlap a benchmark of (`item_id`, `text`) rows.

    Adds `n_words`, `hit_words`, `item_ids` and `contaminated`. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. `hit_words` holds the
    zero-based indices of the words covered by a matching window, and `item_ids` the matched items;
    both are sorted and never null. A document is contaminated if it has at least one match and the
    matches cover at least `min_percent` percent of its words.

    Items without words never match. Benchmark rows with the same id count as one item. Items with
    a null id contribute to `hit_words` but not to `item_ids`. If the benchmark has more than
    `max_broadcast_windows` distinct windows, a shuffle join is used instead, with the same result.

    Null or empty texts are never contaminated, and long texts are not truncated. Every input row
    gets a result, regardless of its id or of duplicates. Empty `docs` yields no rows, and an empty
    benchmark yields no matches. Other columns are preserved unless they clash with an added column.
    """
    keyed_df = docs.withColumn("key", document_key())
    windows_df = staged(_build_benchmark_windows(benchmark, window_words))
    matches_df = _find_window_matches(
        keyed_df.select("key", "text"), windows_df, max_broadcast_windows
    )
    doc_matches_df = matches_df.groupBy("key").agg(
        _collect_array_union(sequence("start", expr("start + length - 1"))).alias(
            "hit_words"
        ),
        _collect_array_union(col("item_ids")).alias("item_ids"),
    )
    annotated_df = keyed_df.withColumn(
        "n_words", size(_extract_words(text_or_empty())).cast("long")
    )
    annotated_df = annotated_df.join(doc_matches_df, "key", "left").select(
        *docs.columns,
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")),
    )
    n_hit = size("hit_words").cast("long")
    return annotated_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


@keeping_other_columns
def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop contaminated documents. `settings` are forwarded to `find_contamination`."""
    annotated_df = find_contamination(docs, benchmark, **settings)
    return annotated_df.filter(~col("contaminated")).select(*docs.columns)


@keeping_other_columns
def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all rows."""
    annotated_df = find_contamination(docs, benchmark, **settings)
    has_hits = size("hit_words") > 0
    segments = regexp_extract_all("text", lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    annotated_df = prevent_filter_pushdown(
        annotated_df.withColumn("pieces", when(has_hits, segments)), "pieces"
    )
    unmatched_indices = array_except(sequence(lit(0), size("pieces") - 1), "hit_words")
    prefix = regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    cleaned_text = concat_ws(
        "", prefix, transform(unmatched_indices, lambda i: col("pieces")[i])
    )
    cleaned_df = annotated_df.withColumn(
        "text", when(has_hits, cleaned_text).otherwise(col("text"))
    )
    return cleaned_df.select(*docs.columns)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{SEPARATORS}]+"), 0)


def _with_words(df: DataFrame) -> DataFrame:
    """Replace `text` with its normalised `words` and their `hashes`."""
    words_df = df.withColumn(
        "words", _extract_words(ascii_lower(text_or_empty()))
    ).drop("text")
    hashed_df = words_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    return prevent_filter_pushdown(hashed_df, "words", "hashes")


def _explode_windows(df: DataFrame) -> DataFrame:
    """Emit one row per sliding window of `length` words, with its `start` and `window_hash`."""
    last_start = size("hashes") - col("length")
    exploded_df = df.filter(last_start >= 0).withColumn(
        "start", explode(sequence(lit(0), last_start))
    )
    return exploded_df.withColumn("window_hash", xxhash64(_slice_window("hashes")))


def _slice_window(column: str) -> Column:
    return F.slice(column, col("start") + 1, col("length"))


def _window_text() -> Column:
    return concat_ws(" ", _slice_window("words")).alias("window")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items_df = _with_words(benchmark.select("item_id", col("text").cast("string")))
    items_df = items_df.withColumn("length", least(size("words"), lit(window_words)))
    return (
        _explode_windows(items_df.filter("length > 0"))
        .groupBy("window_hash", "length", _window_text())
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_window_matches(
    texts_df: DataFrame, windows_df: DataFrame, max_broadcast_windows: int
) -> DataFrame:
    """Return the `key`, `start`, `length` and `item_ids` of each window match in `texts_df`."""
    counts_by_length = dict(windows_df.groupBy("length").count().collect())
    lengths = lit(sorted(counts_by_length)).cast("array<int>")
    candidates_df = _explode_windows(
        _with_words(texts_df).withColumn("length", explode(lengths))
    )
    if sum(counts_by_length.values()) <= max_broadcast_windows:
        candidates_df = candidates_df.join(
            broadcast(windows_df.select("window_hash")), "window_hash", "semi"
        )
    window_lookup = Lookup(windows_df, "window", is_stored=True)
    return window_lookup.attach_to(candidates_df.select("key", "start", _window_text()))


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
