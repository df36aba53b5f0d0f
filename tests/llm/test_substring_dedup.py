import os
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skylag.llm import queries, substring_dedup
from skylag.llm.arrays import find_run_bounds
from skylag.llm.induced_sorting import sort_suffixes_descending
from skylag.llm.spill_queue import SpillFolder
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    perturb_text,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

RUN_LENGTH_STRATEGY = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 20)), min_size=1, max_size=25
)


def deduplicate_brute_force(texts, min_bytes):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[start : start + min_bytes])
            for start in range(len(data) - min_bytes + 1)
        ]
        for data in encoded_texts
    ]
    window_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded_texts, window_hashes):
        duplicate_mask = np.zeros(len(data), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if window_counts[window_hash] > 1
        ):
            duplicate_mask[start : start + min_bytes] = True
        yield list(zip(*find_run_bounds(duplicate_mask))), np.frombuffer(
            data, np.uint8
        )[~duplicate_mask].tobytes()


def flag_shared_passages(texts, n_words=50):
    """Return whether each text shares ``n_words`` consecutive words with another text."""
    tokenized_texts = [(text or "").encode().split() for text in texts]
    ngram_hashes = [
        set(map(hash, zip(*(words[shift:] for shift in range(n_words)))))
        for words in tokenized_texts
    ]
    doc_frequency = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    return [
        any(doc_frequency[ngram_hash] > 1 for ngram_hash in doc_hashes)
        for doc_hashes in ngram_hashes
    ]


def assert_suffixes_sorted(symbols, spill_folder):
    positions, lcp_lengths = map(
        np.concatenate,
        zip(*sort_suffixes_descending(np.array([*symbols, 0], np.int32), spill_folder)),
    )
    suffixes = sorted(
        (bytes(symbols)[start:] for start in range(len(symbols) + 1)), reverse=True
    )
    assert positions.tolist() == [len(symbols) - len(suffix) for suffix in suffixes]
    assert lcp_lengths.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


def assert_matches_brute_force(spark, rows, min_bytes, **limits):
    actual = collect_and_check_passthrough(
        substring_dedup.dedup_substrings(
            make_documents_df(spark, rows, "n_bytes"), min_bytes, **limits
        )
    )
    expected = deduplicate_brute_force([row[1] for row in rows], min_bytes)
    assert Counter(
        (
            row["doc_id"],
            tuple((span["start"], span["end"]) for span in row["removed_spans"]),
            row["kept_bytes"],
        )
        for row in actual
    ) == Counter(
        (row[0], tuple(spans), kept_bytes)
        for row, (spans, kept_bytes) in zip(rows, expected)
    )
    assert all(
        row["text"] == row["kept_bytes"].decode(errors="replace") for row in actual
    )
    expected_flags = zip(
        (row[0] for row in rows), flag_shared_passages([row[1] for row in rows])
    )
    assert Counter((row["doc_id"], row["shares_passage"]) for row in actual) == Counter(
        expected_flags
    )


@settings(max_examples=60, deadline=None, database=None)
@given(RUN_LENGTH_STRATEGY, st.integers(1, 5))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, n_repeats):
    assert_suffixes_sorted(
        [symbol for symbol, length in runs for _ in range(length)] * n_repeats,
        SpillFolder("unused", 1 << 20),
    )


def test_small_queues_spill_to_disk_and_clean_up(tmp_path):
    spill_folder = SpillFolder(str(tmp_path), page_tuples=100)
    assert_suffixes_sorted(
        list((generate_text(0, 400) + generate_text(0, 100)).encode()), spill_folder
    )
    assert spill_folder.n_written > 100
    assert not list(tmp_path.iterdir())


def test_removes_all_occurrences_of_long_duplicate_substrings(spark):
    passage = generate_text("passage", 100).replace("é", "e")
    original = generate_text("original", 900)
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}] and ({passage[100:499]})",
        f"{{{passage[100:499]}}}",
        original,
        perturb_text(original, 80),
        f"{generate_text('self', 90)} between {generate_text('self', 90)}",
        "ab" * 200 + "a",
        "cd" * 201,
        "z" * 30_000,
        f"é{generate_text('cut', 90)}é",
        f"ĩ{generate_text('cut', 90)}è",
        generate_text("across", 200)[:300],
        generate_text("across", 200)[300:600],
        generate_text("across", 200),
        "one " + " ".join(map(str, range(50))),
        "\n".join(map(str, range(50))) + " other",
        "almost " + " ".join(map(str, range(49))) + " there",
    ]
    assert_matches_brute_force(
        spark, [*make_document_rows(texts), *make_edge_case_rows()], 400
    )


def test_hot_anchors_are_split_with_longer_anchors_and_queues_spill(spark, monkeypatch):
    anchor_lengths = []
    original_filter = substring_dedup._without_hot_anchors
    monkeypatch.setattr(
        substring_dedup,
        "_without_hot_anchors",
        lambda *args: anchor_lengths.append(args[2][0]) or original_filter(*args),
    )
    texts = [
        f"{generate_text(i, 8)} {generate_text('hot', 6 + i % 3)} {generate_text(-i - 1000, 8)}"
        for i in range(300)
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts), 40, block_bytes=2000, page_tuples=1000
    )
    assert anchor_lengths == [13, 37, 40]


@pytest.mark.parametrize("texts", [[], ["short", None]])
def test_handles_empty_table_and_short_or_null_text(spark, texts):
    assert_matches_brute_force(spark, make_document_rows(texts), 400)


def test_substring_dedup_query_matches_brute_force(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_data, "documents")
    }
    reference_results = zip(
        texts.items(),
        deduplicate_brute_force(texts.values(), 400),
        flag_shared_passages(texts.values()),
    )
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            shares_passage,
        )
        for (doc_id, text), (spans, kept_bytes), shares_passage in reference_results
    }
    assert (
        set(map(tuple, queries.substring_dedup(spark, small_data).collect()))
        == expected
    )
