"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pytest

from skylag.errors import NoDataError
from skylag.llm.pii import train_pii_model
from skylag.llm.pii_training_set import generate_training_texts
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    read_stored_rows,
)

PII_SAMPLES = [
    "é🙂 a.b+c@d-e.f.g, a@b.c_d@e.f, no@dot, x@y.z.",
    "1.2.3.4.5 256.1.1.1 0255.00.1.000000000000000000001 1.2.3.99999999999999999999 1.2.3",
    "4111 1111-1111 1111, 4111111111111112, 4111111111111111 7 7 7 7, 00000000000000, 0000000000000",
    "+1 (555) 010-9999. +123456789 +1234567890123456 +1 555 010 9999 10.0.0.1",
    "1" * 50_000 + " and " + "1 " * 20_000 + "and x@y" + ".z" * 20_000,
]
REDACTIONS = {
    "mail jo@mail.example.com or +1 (555) 010-9999 now": "mail <EMAIL> or <PHONE> now",
    "please call me at 555-010-9999 tonight": "please call me at <PHONE> tonight",
    "this is order 555-010-9999 of ours": "this is order 555-010-9999 of ours",
    "see jo [at] example [dot] com for more": "see <EMAIL> for more",
    "the SSN 123-45-6789 and 2001:db8::8a2e:7334 too": "the SSN <SSN> and <IP> too",
    "pay to DE89 3704 0044 0532 0130 00 today": "pay to <IBAN> today",
    "my card 4111 1111 1111 1112 has a typo": "my card <CARD> has a typo",
    "some 4111111111111112 and 9807915762804490 things": "some 4111111111111112 and 9807915762804490 things",
    "on 2026-01-07 at 12:30:05, version 2.0.": "on 2026-01-07 at 12:30:05, version 2.0.",
}


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    # Mask long digit runs: these naive regexes take quadratic time on them, and they match no PII type anyway.
    text = re.sub("[0-9]{1000,}", lambda run: "#" * len(run[0]), text or "")
    matches = (
        (kind, m)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def to_span_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_training_texts(spark))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rows = [
        *make_document_rows(PII_SAMPLES),
        *make_document_rows(PII_SAMPLES[:1]),
        (None, PII_SAMPLES[1], None, None),
        *make_edge_case_rows(),
    ]
    actual = collect_and_check_passthrough(
        model.find(
            make_documents_df(spark, rows, "personal_data", "features", "probability")
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert to_span_tuples(
            span for span in row["personal_data"] if span["certain"]
        ) == find_reference_spans(row["text"])


def test_redacts_ambiguous_matches_based_on_context(spark, model):
    actual = collect_and_check_passthrough(
        model.redact(
            make_documents_df(spark, make_document_rows([*REDACTIONS, None]))
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [*REDACTIONS.values(), ""]


def test_model_outperforms_rule_baseline_on_held_out_data(spark, model):
    rows = model.find(generate_training_texts(spark, 1500, seed=1)).collect()
    expected, predicted = (
        {(row["doc_id"], *s) for row in rows for s in to_span_tuples(row[c])}
        for c in ("spans", "personal_data")
    )
    baseline = {
        (row["doc_id"], *span)
        for row in rows
        for span in find_reference_spans(row["text"])
    }
    assert len(expected & baseline) / len(expected) < 0.5
    assert len(expected & predicted) / len(expected) > 0.95
    assert len(expected & predicted - baseline) / len(predicted - baseline) > 0.95


def test_flags_only_stored_documents_containing_pii(spark, model, medium_data):
    findings_df = model.find(
        spark.read.parquet(f"{medium_data}/documents.parquet")
    ).select("doc_id", "personal_data")
    flagged_ids = {doc_id for doc_id, spans in findings_df.collect() if spans}
    assert flagged_ids == {
        row["doc_id"]
        for row in read_stored_rows(medium_data, "documents")
        if find_reference_spans(row["text"])
    }


def test_empty_input_redacts_no_rows_and_fails_training(spark, model):
    assert (
        collect_and_check_passthrough(model.redact(make_documents_df(spark, []))) == []
    )
    with pytest.raises(NoDataError):
        train_pii_model(generate_training_texts(spark, 0))
