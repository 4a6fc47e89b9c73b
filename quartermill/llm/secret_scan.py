"""Incrementally scan every historical version of every document for secrets.

Each text is a blob addressed by its SHA-256. A ledger records the rule versions each blob has
been scanned with, and their findings. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins all findings back to every row that contains the blob.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from quartermill.llm.corpus import (
    document_key,
    frugal_writes,
    keeping_other_columns,
    staged,
    temporary_folder,
    text_or_empty,
)
from quartermill.llm.secret_rules import RULES, Rule
from quartermill.operators.joins import Lookup
from quartermill.sources.folders import Folder

PLACEHOLDER = "[REDACTED]"
_FINDINGS_TYPE = (
    "array<struct<rule_version: string, start: long, end: long, secret_start: long>>"
)
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"


class BlobLedger:
    """An append-only scan log stored in a folder. It records secret offsets, never their values.

    Each run appends one Parquet part, which is visible only once complete. An interrupted run
    therefore leaves its blobs unscanned, and concurrent runs at worst record some blobs twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per `blob` and run, with the applied `rule_versions` and `findings`."""
        parts = [
            name for name in self.folder.names("complete") if not name.startswith(".")
        ]
        if not parts:
            return self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        paths = [f"{self.folder.path}/parts/{part}" for part in parts]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def update(self, versions: DataFrame, rules: Sequence[Rule] = RULES) -> int:
        """Scan and record the new (blob, rule version) pairs in `versions`; return their count."""
        texts = versions.select("doc_id", col("text").cast("string"))
        texts = texts.select(document_key().alias("key"), "text")
        with temporary_folder(self.spark, "unseen") as temp_dir:
            # Stage so Spark knows the size and can broadcast a small result, avoiding a text shuffle.
            pending_df = staged(self._unseen(texts, rules), temp_dir)
            n_pairs = pending_df.agg(F.sum(size("rule_versions"))).first()[0] or 0
            if n_pairs:
                scan_df = texts.join(pending_df, "key").select(
                    _blob_hash(), "rule_versions", "text"
                )
                self._append(
                    scan_df.mapInArrow(
                        partial(_scan_batches, rules=rules), _LEDGER_SCHEMA
                    )
                )
        return n_pairs

    def findings(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return each `blob` matched by `rules`, with its `secrets` sorted by start, then rule."""
        rule_position = array_position(_rule_versions(rules), col("rule_version")).cast(
            "int"
        )
        kind = element_at(
            lit([rule.kind for rule in rules]).cast("array<string>"), rule_position
        )
        findings_df = (
            self.entries().select("blob", inline("findings")).filter(rule_position > 0)
        )
        secret = struct(
            "start",
            rule_position.alias("place"),
            "end",
            kind.alias("kind"),
            "secret_start",
        )
        sorted_secrets = sort_array(collect_set(secret))
        secrets = transform(sorted_secrets, lambda entry: entry.dropFields("place"))
        return findings_df.groupBy("blob").agg(secrets.alias("secrets"))

    def _unseen(self, texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return one row's `key` and the missing `rule_versions` for each blob that needs a scan."""
        blobs_df = texts.groupBy(_blob_hash()).agg(F.min("key").alias("key"))
        applied_versions = flatten(collect_set("rule_versions")).alias("applied")
        joined_df = blobs_df.join(
            self.entries().groupBy("blob").agg(applied_versions), "blob", "left"
        )
        missing_versions = array_except(
            _rule_versions(rules), coalesce("applied", array())
        )
        return joined_df.select("key", missing_versions.alias("rule_versions")).filter(
            "size(rule_versions) > 0"
        )

    def _append(self, entries: DataFrame) -> None:
        part_id = uuid.uuid4().hex
        with frugal_writes(self.spark):
            entries.write.parquet(f"{self.folder.path}/parts/{part_id}")
        self.folder.add_text(f"complete/{part_id}", "")


@keeping_other_columns
def find_secrets(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update `ledger` and add `secrets`, an array of (`start`, `end`, `kind`) structs.

    Each row is a document version. Other columns, such as a path or revision, are preserved.
    Offsets are in code points, end-exclusive. Secrets are sorted by start, then by rule order,
    and matches from different rules may overlap. An assignment match starts at the variable name,
    so each entry also has `secret_start`, the offset where redaction must begin.

    Text without secrets, including null or empty text, gets an empty array. Long texts are not
    truncated. Every row gets a result regardless of its id, including duplicates. Empty input
    returns no rows and leaves the ledger unchanged. An existing `secrets` column is replaced.
    """
    ledger.update(versions, rules)
    findings_lookup = Lookup(
        ledger.findings(rules).withColumn("blob", F.hex("blob")), "blob"
    )
    joined_df = findings_lookup.attach_to(
        versions.withColumn("blob", F.hex(_blob_hash())), "left"
    )
    return joined_df.select(
        *versions.columns, coalesce("secrets", array()).alias("secrets")
    )


@keeping_other_columns
def redact_secrets(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return all rows with the secrets in `text` replaced by '[REDACTED]', merging overlaps."""
    text_to_redact = when(size("secrets") > 0, col("text"))
    redacted_text = arrow_udf(_redact, "string")(text_to_redact, "secrets")
    scanned_df = find_secrets(versions, ledger, rules)
    return scanned_df.withColumn("text", coalesce(redacted_text, "text")).select(
        *versions.columns
    )


def _blob_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _decode_text(text: pa.Scalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")


def _scan_batches(
    work: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    offset_fields = dict.fromkeys(("start", "end", "secret_start"), pa.int64())
    finding_type = pa.struct({"rule_version": pa.string(), **offset_fields})
    for batch in work:
        findings = [[] for _ in range(len(batch))]
        pending_versions = batch["rule_versions"].flatten()
        parent_indices = pc.list_parent_indices(batch["rule_versions"])
        for rule in rules:
            version = rule.version
            row_indices = parent_indices.filter(pc.equal(pending_versions, version))
            has_match = pc.match_substring_regex(
                batch["text"].take(row_indices), rule.pattern
            )
            for row_idx in row_indices.filter(has_match).to_pylist():
                spans = rule.spans(_decode_text(batch["text"][row_idx]))
                findings[row_idx].extend((version, *span) for span in spans)
        entries = batch.drop_columns("text")
        yield entries.append_column(
            "findings", pa.array(findings, pa.list_(finding_type))
        )


def _redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    redacted_texts = [None] * len(texts)
    for row_idx in np.flatnonzero(texts.is_valid()):
        text = _decode_text(texts[row_idx])
        segments = []
        cursor = 0
        for start, end in sorted(
            (s["secret_start"], s["end"]) for s in secrets[row_idx].as_py()
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        redacted_texts[row_idx] = PLACEHOLDER.join([*segments, text[cursor:]])
    return pa.array(redacted_texts, pa.string())
