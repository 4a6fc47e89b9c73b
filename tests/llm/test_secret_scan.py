"""Test secret scanning against reference regexes, and ledger-backed redaction. All credentials are fake."""

import hashlib
import re

import pytest

from quartermill.llm import jobs
from quartermill.llm.secret_scan import BlobLedger, find_secrets, redact_secrets
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    read_rows,
    with_clashing_columns,
    write_tables,
)

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
EDGE_CASE_TEXTS = [
    "secret=token: abcdefghij",
    "😀 PassWord' : 'abc.defg' apikey=1234567 API_KEY=12345678",
    "toKen=abcdefghij paſſwd=abcdefghij token\t=abcdefghij",
    f"AKIA{'A' * 11} AKIA{'A' * 12} token=AKIAAKIA{'9' * 20}",
    f"{'a' * 31} {'b' * 32}G{'0' * 5000}",
]


def brute_force_secret_scan(doc_id, text):
    findings = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            [
                ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 8),
                ("access", "AKIA[A-Z0-9]+", 0, 16),
                ("hex", "[0-9a-f]+", 0, 32),
            ]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in sorted(findings)
    )
    counts = [
        sum(finding[1] == rule_index for finding in findings) for rule_index in range(3)
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_job_matches_brute_force(spark, corpus_dir):
    expected = [brute_force_secret_scan(*row) for row in read_rows(corpus_dir)]
    assert_rows_equal(jobs.secret_findings(spark, corpus_dir), expected)


def test_rule_edge_cases_match_brute_force(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    findings_df = jobs.secret_findings(spark, write_tables(tmp_path, rows))
    assert_rows_equal(findings_df, [brute_force_secret_scan(*row) for row in rows])


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    findings_df = jobs.secret_findings(
        spark, write_tables(tmp_path, [(1, f'😀 token = "{"a" * 32}"')])
    )
    spans = "assign:2:43,hex:11:43"
    assert_rows_equal(
        findings_df, [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    )


def test_detects_known_secret_formats(spark, ledger):
    secrets = {
        "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{'Q' * 64}\n-----END EC PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
        "service_token": f"ghp_{'X' * 36}",
        "url_password": "hunter22",
        "bearer": "Z" * 20,
    }
    text = "{} and {}, {}; db://me:{}@host Authorization: Bearer {}".format(
        *secrets.values()
    )
    findings = (
        find_secrets(create_documents_df(spark, [(1, text)]), ledger).first().secrets
    )
    assert [(s.kind, text[s.start : s.end]) for s in findings] == list(secrets.items())


def test_redaction_masks_all_secrets_and_preserves_other_data(spark, ledger):
    text = f'é token="{"ab" * 20}" and {"0" * 32}'
    rows = [(1, text), (1, text), (None, text), (2, "plain"), (3, None), (4, "")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "secrets")
    redacted_df = redact_secrets(docs_df, ledger)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (n, 'é token="[REDACTED]" and [REDACTED]' if t == text else t) for n, t in rows
    ]
    assert_rows_equal(
        [row[:2] for row in assert_extra_columns_preserved(redacted_df)], expected
    )
