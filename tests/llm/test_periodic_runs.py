from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylag.llm.arrays import find_run_bounds
from skylag.llm.periodic_runs import collapse_texts, collapse_runs
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# Synthetic texts with nested repetitions over a very small vocabulary.
PERIODIC_TEXT_STRATEGY = st.recursive(
    st.sampled_from(["a ", "b ", "é\n", "a", "\t"]),
    lambda children: st.builds(
        lambda parts, n: "".join(parts) * n,
        st.lists(children, max_size=4),
        st.integers(1, 5),
    ),
    max_leaves=10,
).map(lambda text: text[:900])


def find_runs_brute_force(text, min_repeats=4, min_words=6):
    """Try every period and return the (start, length, period) runs and the words left after collapsing them."""
    words = (text or "").encode().split()
    word_ids = {word: i for i, word in enumerate(words)}
    codes = np.array([word_ids[word] for word in words], np.int32)
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        starts, ends = find_run_bounds(codes[period:] == codes[:-period])
        is_long = ends - starts + period >= max(min_words, min_repeats * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            periods.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in dropped_positions]


def extract_runs_and_words(row):
    return [tuple(run.values()) for run in row["runs"]], row["text"].split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(PERIODIC_TEXT_STRATEGY, min_size=1, max_size=4),
    st.integers(3, 5),
    st.integers(1, 8),
)
def test_runs_and_retained_words_match_brute_force(texts, min_repeats, min_words):
    actual = collapse_texts(
        pa.array(texts).cast(pa.binary()), min_repeats, min_words
    ).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        assert extract_runs_and_words(row) == find_runs_brute_force(
            text, min_repeats, min_words
        )
        assert row["n_dropped"] == len(text.encode().split()) - len(row["text"].split())


def test_detection_requires_four_full_repeats_for_every_period():
    units = [[f"w{n}" for n in range(period)] for period in range(2, 70)]
    texts = [
        " ".join(["start", *(unit * 4)[offset:], "end"])
        for unit in units
        for offset in (0, 1)
    ]
    actual = [
        extract_runs_and_words(row)[0]
        for row in collapse_texts(pa.array(texts), 4, 6).to_pylist()
    ]
    assert actual == [
        runs for unit in units for runs in ([(1, 4 * len(unit), len(unit))], [])
    ]


def test_finds_overlapping_runs_in_fibonacci_word():
    previous, text = "a ", "a b "
    while len(text) < 3000:
        previous, text = text, text + previous
    (row,) = collapse_texts(pa.array([text]), 3, 1).to_pylist()
    assert len(row["runs"]) > 100 and extract_runs_and_words(
        row
    ) == find_runs_brute_force(text, 3, 1)


def test_collapses_periodic_runs_and_preserves_other_text(spark):
    unit = generate_text("unit", 3000)
    collapsed = {
        " Intro:\n\nbuy now\tbuy now buy now\nbuy now buy  it\n": " Intro:\n\nbuy now  it\n",
        "no no no no no": "no no no no no",
        "no no no no no no": "no",
        "x\xa0x\xa0x\xa0x\xa0x\xa0x\xa0x": "x\xa0x\xa0x\xa0x\xa0x\xa0x\xa0x",
        "ha " * 200_000: "ha ",
        " ".join([unit] * 4): unit,
    }
    rows = [*make_document_rows(collapsed), *make_edge_case_rows()]
    actual = collect_and_check_passthrough(
        collapse_runs(make_documents_df(spark, rows, "runs", "n_dropped"))
    )
    expected = Counter(
        (doc_id, collapsed.get(text, text or "")) for doc_id, text, _, _ in rows
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == expected
    assert [row["runs"] for row in actual if row["doc_id"] == 5] == [
        [{"start": 0, "length": 12_000, "period": 3000}]
    ]


def test_handles_empty_input_and_rejects_min_repeats_below_three(spark):
    assert (
        collect_and_check_passthrough(collapse_runs(make_documents_df(spark, []))) == []
    )
    with pytest.raises(ValueError, match="three times"):
        collapse_runs(make_documents_df(spark, []), min_repeats=2)
