"""Tests for secret scanning and redaction. All credentials are synthetic."""

import re
from hashlib import sha256

import pytest

from skylag.llm import queries
from skylag.llm.secret_scan import redact_secrets, scan_secrets, find_secret_candidates
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    uses_python_udf,
    read_stored_rows,
)

MANUAL_KEY, OWN_KEY, HANDED_KEY = (
    f"ghp_{sha256(seed).hexdigest()[:24].upper()}" for seed in (b"a", b"b", b"c")
)
SECRET_SAMPLES = [
    'é🙂 PassWord\' :  "hunter2+hunter2" and api_key=short, APIKEY=0123456789abcdef0123456789abcdef',
    'token=secret: "swallowed-by-the-failed-match"',
    "AKIA12345678901 AKIA123456789012 xAKIAAKIAQQQQQQQQ",
    "f" * 31 + " " + "e" * 32 + "\n" + "0a" * 100_000,
    "secret=abcdefgh " * 3000,
]
SECRET_OWNER_ROWS = [
    *(
        (100 + n, f"use {MANUAL_KEY} or token=k3Jd9vQx7LmZ", "en", f"owner{n}")
        for n in range(5)
    ),
    *((200 + n, f"ours is {OWN_KEY}", "en", "owner0") for n in range(8)),
    *(
        (300 + n, f"got {HANDED_KEY}", "en", source)
        for n, source in enumerate(("owner1", None))
    ),
    (400, "password=your_password_here sk-xxxxxxxxxxxxxxxxxxxxxxxx", "en", "owner2"),
    (
        401,
        "postgres://app:Zk8q2LwP0vTn@db.test/x and Bearer q8Zr2Lk0Pv7Tn3Xw9",
        "en",
        "owner2",
    ),
]


def find_reference_spans(text):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        *make_document_rows(SECRET_SAMPLES),
        *make_document_rows(SECRET_SAMPLES[:1]),
        (None, SECRET_SAMPLES[2], None, None),
        *SECRET_OWNER_ROWS,
        *make_edge_case_rows(),
    ]
    scanned_rows = collect_and_check_passthrough(
        scan_secrets(make_documents_df(spark, rows, "secrets"))
    )
    assert len(scanned_rows) == len(rows)
    return scanned_rows


def test_base_rule_spans_match_reference_regexes(scanned):
    for row in scanned:
        spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["secrets"]
            if s["kind"] in ("assign", "access", "hex")
        ]
        assert spans == find_reference_spans(row["text"])


def test_owner_count_distinguishes_examples_from_live_keys(scanned):
    findings = {
        row["doc_id"]: [
            (s["kind"], s["verdict"], s["n_owners"], s["n_repositories"])
            for s in row["secrets"]
        ]
        for row in scanned
    }
    assert findings[100] == [("assign", "example", 5, 5)]
    assert findings[200] == [("vendor", "live", 1, 8)]
    assert findings[300] == [("vendor", "shared", 2, 2)]
    assert findings[400] == [("assign", "placeholder", 1, 1)]
    assert findings[401] == [("url_password", "live", 1, 1), ("bearer", "live", 1, 1)]
    assert findings[9000] == findings[9005] == []


def test_redacts_live_and_shared_keys_and_preserves_examples(spark):
    redacted_df = redact_secrets(
        scan_secrets(
            make_documents_df(spark, [*SECRET_OWNER_ROWS, (0, None, None, None)])
        )
    )
    texts = {
        row["doc_id"]: row["text"] for row in collect_and_check_passthrough(redacted_df)
    }
    assert [texts[doc_id] for doc_id in (0, 100, 200, 300)] == [
        "",
        SECRET_OWNER_ROWS[0][1],
        "ours is <VENDOR>",
        "got <VENDOR>",
    ]
    assert not uses_python_udf(redacted_df)


def test_handles_empty_input_and_finds_candidates_without_python_udfs(spark):
    assert scan_secrets(make_documents_df(spark, [])).count() == 0
    assert not uses_python_udf(
        find_secret_candidates(make_documents_df(spark, make_document_rows(["text"])))
    )


def test_secret_findings_query_reports_spans_and_hash_per_document(spark, small_data):
    report = {
        row["doc_id"]: row
        for row in queries.secret_findings(spark, small_data).collect()
    }
    for document in read_stored_rows(small_data, "documents"):
        spans, row = find_reference_spans(document["text"]), report.pop(
            document["doc_id"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["base_sha256"], row["spans"]) == (
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
    assert not report
