"""Tests for running a corpus job from the command line."""

from quartermill.llm.__main__ import main
from quartermill.llm.secret_scan import BlobLedger
from tests.llm.corpora import EDGE_CASE_ROWS


def test_cli_writes_output_and_ledger_to_given_directories(
    spark, odd_corpus_dir, tmp_path
):
    output_dir = str(tmp_path / "findings")
    ledger_dir = str(tmp_path / "ledger")
    main(["secret_findings", odd_corpus_dir, output_dir, "--ledger-dir", ledger_dir])
    assert spark.read.parquet(output_dir).count() == len(EDGE_CASE_ROWS)
    blobs_df = BlobLedger(spark, ledger_dir).entries().select("blob").distinct()
    assert blobs_df.count() == len({text or "" for _, text in EDGE_CASE_ROWS})
