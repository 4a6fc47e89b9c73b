"""Small test corpora. All text here is synthetic, including the credentials."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "sk fj or hav ström lig tt ø berg vind".split(),
    "south": "la mi ño que ara os ción bel ta ue".split(),
    "east": "ка ро ми ст вы же но при ла ть".split(),
}
# Names that the operators use for their own intermediate columns.
INTERMEDIATE_COLUMN_NAMES = (
    "key row lane copy group words hashes span spans firsts sentences trimmed pieces start length "
    "blob bytes origin cut known rare answers component other_0 other_3"
).split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words; texts from different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    text = "".join(
        word + rng.choice([" "] * 12 + [". ", ", ", ".\n"]) for word in words
    )
    return text.rstrip(" .,\n") + "."


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in `text`, treating None as an empty string."""
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    """Lowercase the ASCII letters in `text` and split it on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


PASSAGE = generate_text(100, 90)
QUESTION = generate_text(101, 30, "south")
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION),
    (11, "Tiny item"),
    (12, None),
    (None, generate_text(102, 15)),
]

# Covers nulls, empty and long texts, duplicate texts, rows and IDs, and multi-byte characters.
EDGE_CASE_ROWS = [
    *((n, generate_text(n, 20 + 9 * n, list(SYLLABLES)[n % 3])) for n in range(24)),
    (30, None),
    (31, ""),
    (32, " \t\n\x0b\x0c\r "),
    (33, "12345 -- 678 ..."),
    (34, "One"),
    (35, "ÄB İ ß 😀 漢字。 café x y \x00 ^ a^b <|endoftext|> It's A TINY ITEM"),
    (40, f"{generate_text(40, 40)} {PASSAGE} {generate_text(41, 30)}"),
    (41, f"{generate_text(42, 25)}\n{PASSAGE}"),
    (42, f"{generate_text(43, 80)} {generate_text(44, 10)} {generate_text(43, 80)}"),
    (43, generate_text(20, 200, "east")),
    (44, generate_text(45, 900)),
    (45, generate_text(45, 900) + " more"),
    (50, f"{generate_text(50, 30, 'south')} {QUESTION.replace('la', 'LA')}"),
    (51, f"{generate_text(51, 900)} {QUESTION} {generate_text(102, 15)}"),
    (
        52,
        f'{generate_text(52, 60)} é😀 Token = "{"0f" * 20}" and AKIA{"Z7" * 8} {generate_text(53, 20)}',
    ),
    *[(60, generate_text(60, 70))] * 3,
    (61, generate_text(61, 30)),
    (61, generate_text(62, 30)),
    (None, generate_text(63, 70)),
    (None, None),
    (-7, "xy" * 700 + "." * 900),
    (2**62 + 1, generate_text(64, 40_000)),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with an ID column and a `text` column, in three partitions."""
    ids, texts = map(list, zip(*rows)) if rows else ([], [])
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], [id_col, "text"]
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs_df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with intermediate columns and `output_cols`, each set to its name."""
    names = [*INTERMEDIATE_COLUMN_NAMES, "a.b", *(name.upper() for name in output_cols)]
    return docs_df.select("*", *(lit(name).alias(name) for name in names))


def assert_extra_columns_preserved(df: DataFrame) -> list:
    """Assert that the extra columns from `with_clashing_columns` are unchanged; return the rows."""
    rows = df.collect()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == name
        for row in rows
        for name in [*INTERMEDIATE_COLUMN_NAMES, "a.b"]
    )
    return rows


def write_tables(data_dir: Path, rows: list[tuple]) -> str:
    """Write `rows` as `documents` and `BENCHMARK` as `benchmark`. IDs 0-23 get language labels."""
    ids, texts = map(list, zip(*rows)) if rows else ([], [])
    labels = [
        list(SYLLABLES)[doc_id % 3] if doc_id in range(24) else None for doc_id in ids
    ]
    documents = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(labels, pa.string()),
        "source": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    pq.write_table(
        pa.table(documents), data_dir / "documents.parquet", row_group_size=10
    )
    benchmark_table = pa.table(list(map(list, zip(*BENCHMARK))), ["item_id", "text"])
    pq.write_table(benchmark_table, data_dir / "benchmark.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a table as a list of (ID, text) tuples."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns)))
