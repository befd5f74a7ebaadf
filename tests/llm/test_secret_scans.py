"""Test secret scanning against a Python regex reference. All credentials here are fake test data."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.corpora import create_corpus_df, edge_case_documents, read_input_rows
from tests.support.compare import assert_rows_equal
from tillhouse.llm import queries
from tillhouse.llm.secret_scans import RULES, SecretLedger, SecretRule, redacted

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X7" * 6
# Secret kind -> (pattern, capture group, minimum length of that group).
REFERENCE_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def brute_force_scan(text: str | None) -> str:
    findings = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in findings)


def listed(scanned_df):
    spans_expr = "array_join(transform(secrets, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return scanned_df.selectExpr("doc_id", spans_expr)


def test_edge_cases_and_length_boundaries(spark, tmp_path):
    texts = [
        f'😀é token = "{HEX}" and {ACCESS}',
        f"{HEX[1:]} {ACCESS[:-1]} password=1234567",
        "ApiKey':'12345678",
        "token=token = abcdefghij secret:  abcdefgh",
        "ſecret=abcdefgh toKen=abcdefgh",
        f"é {HEX} " * 5000,
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(texts, 20),
        (20, texts[0]),
        (None, texts[0]),
    ]
    scanned_df = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        create_corpus_df(spark, rows)
    )
    assert_rows_equal(
        listed(scanned_df), [(doc_id, brute_force_scan(text)) for doc_id, text in rows]
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path, as_if_large):
    ledger_path = str(tmp_path / "ledger")
    pin_rule = SecretRule("pin", "PIN[0-9]{4}")
    initial_rows = [(1, "PIN12345"), (2, "PIN12345"), (3, "clean")]
    history_df = create_corpus_df(spark, [*initial_rows, (1, "clean"), (3, HEX)])
    ledger = SecretLedger(spark, ledger_path, [pin_rule, RULES[2]])
    assert [
        ledger.update(df)
        for df in (create_corpus_df(spark, initial_rows), history_df, history_df)
    ] == [4, 2, 0]

    revised_ledger = SecretLedger(
        spark, ledger_path, [SecretRule("pin", "PIN[0-9]{5}"), RULES[2]]
    )
    assert revised_ledger.update(history_df) == 3
    assert_rows_equal(
        listed(revised_ledger.scan(history_df)),
        [(1, "pin:0:8"), (2, "pin:0:8"), (3, ""), (1, ""), (3, "hex:0:32")],
    )


def test_redacts_every_secret_kind(spark, tmp_path):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    secrets = [
        f"token={HEX}",
        ACCESS,
        private_key,
        "eyJmadeupone.madeuptwo.madeupthree",
        "ghp_" + "z" * 36,
        "://me:madeup@",
    ]
    rows = [
        *((doc_id, f"😀 {secret} b {secret}") for doc_id, secret in enumerate(secrets)),
        (8, None),
        (9, "clean"),
    ]
    scanned_df = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        create_corpus_df(spark, rows)
    )
    expected = [
        *((doc_id, "😀 [REDACTED] b [REDACTED]") for doc_id in range(6)),
        (8, None),
        (9, "clean"),
    ]
    assert_rows_equal(
        scanned_df.select("doc_id", redacted(F.col("text"), F.col("secrets"))), expected
    )


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        SecretLedger(spark, str(tmp_path / "ledger")).scan(create_corpus_df(spark, [])),
        [],
    )


def test_query_matches_reference(spark, data_dir):
    findings = [
        (doc_id, brute_force_scan(text))
        for doc_id, text in read_input_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            *map(spans.count, REFERENCE_SECRET_PATTERNS),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in findings
    ]
    assert_rows_equal(queries.secret_findings(spark, data_dir), expected)
