import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skylag.llm import queries
from skylag.llm.decontamination import find_leaks, build_weighted_passages
from skylag.llm.passage_index import PassageIndex
from skylag.llm.shingles import hash_words
from skylag.llm.simhash import HammingIndex, WindowFingerprints
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    perturb_text,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

TEMPLATE = generate_text("template", 14)
BENCHMARK_ITEMS = {
    **{
        item_id: generate_text(f"item {item_id}", 14 + 2 * item_id)
        for item_id in range(30)
    },
    30: f"{TEMPLATE}\n{generate_text('question', 15)}\n{generate_text('answer', 40)}",
    31: f"{TEMPLATE}\n{generate_text('other question', 15)}",
    32: generate_text("long item", 900),
    33: "word",
    34: None,
    None: generate_text("unnumbered", 20),
}


def embed_in_text(passage, seed=0):
    return f"{generate_text(f'before {seed}', 60)} {passage} {generate_text(f'after {seed}', 60)}"


CASES = {
    embed_in_text(BENCHMARK_ITEMS[0]): [0],
    BENCHMARK_ITEMS[1]: [1],
    embed_in_text(BENCHMARK_ITEMS[5].upper().replace(" ", ",\n ")): [5],
    embed_in_text(f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[3]}"): [
        2,
        3,
    ],
    embed_in_text(generate_text("question", 15)): [30],
    embed_in_text(BENCHMARK_ITEMS[32]): [32],
    embed_in_text(BENCHMARK_ITEMS[None]): [None],
    f"{generate_text('far', 40_000)} {BENCHMARK_ITEMS[7]}": [7],
    embed_in_text(" ".join(BENCHMARK_ITEMS[20].split()[:40])): [20],
    embed_in_text(" ".join(BENCHMARK_ITEMS[0].split()[:6])): [],
    embed_in_text(" ".join(sorted(BENCHMARK_ITEMS[10].split()))): [],
    embed_in_text(f"{TEMPLATE} word"): [],
    " ".join(BENCHMARK_ITEMS[8].split()[:15]): [],
    " ".join(BENCHMARK_ITEMS[8].split()[15:]): [],
}


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_window_fingerprints_match_bitwise_majority():
    hashes = np.random.default_rng(0).integers(1 << 64, size=700, dtype=np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size in (1, 11, 255):
        majorities = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(701 - size)
        ]
        expected = [
            sum(1 << int(bit) for bit in np.flatnonzero(majority))
            for majority in majorities
        ]
        assert WindowFingerprints(hashes).of_size(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 7, 10, 13, 17, 20])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64).repeat(2)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 3).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 3000) ^ noise
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        np.column_stack(HammingIndex(fingerprints, radius).search(probes)), expected
    )


@pytest.mark.parametrize("block_shingles", [200_000, 1800])
def test_detects_benchmark_items_without_false_positives(spark, block_shingles):
    rows = [
        *make_document_rows(CASES),
        *make_document_rows(CASES)[:1],
        *make_edge_case_rows(),
    ]
    items_df = benchmark(spark, [*BENCHMARK_ITEMS.items(), (0, BENCHMARK_ITEMS[0])])
    actual = collect_and_check_passthrough(
        find_leaks(
            make_documents_df(spark, rows, "leaks"),
            items_df,
            block_shingles=block_shingles,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert [leak["item_id"] for leak in row["leaks"]] == CASES.get(row["text"], [])
        if row["doc_id"] == 0:
            (leak,) = row["leaks"]
            assert (leak["similarity"], row["text"][leak["start"] : leak["end"]]) == (
                1,
                BENCHMARK_ITEMS[0],
            )


def test_detects_lightly_edited_items(spark):
    texts = [
        embed_in_text(perturb_text(BENCHMARK_ITEMS[doc_id % 30], 20, doc_id), doc_id)
        for doc_id in range(150)
    ]
    actual = collect_and_check_passthrough(
        find_leaks(
            make_documents_df(spark, make_document_rows(texts)),
            benchmark(spark, list(BENCHMARK_ITEMS.items())),
        )
    )
    assert (
        np.mean(
            [
                [leak["item_id"] for leak in row["leaks"]] == [row["doc_id"] % 30]
                for row in actual
            ]
        )
        >= 0.93
    )


def test_detects_heavily_edited_and_truncated_items_with_enough_bigram_overlap(spark):
    def bigram_containment(item, variant):
        bigrams = set(pairwise(item.split()))
        return len(bigrams & set(pairwise(variant.split()))) / len(bigrams)

    def truncate_ends(item):
        words = item.split()
        return " ".join(words[len(words) // 6 : -(len(words) // 7)])

    variants = [
        (n % 30, perturb_text(BENCHMARK_ITEMS[n % 30], 7, n)) for n in range(300)
    ] + [(n, truncate_ends(BENCHMARK_ITEMS[n])) for n in range(30)]
    expected = {
        embed_in_text(variant): [n]
        for n, variant in variants
        if bigram_containment(BENCHMARK_ITEMS[n], variant) >= 0.65
    }
    actual = collect_and_check_passthrough(
        find_leaks(
            make_documents_df(spark, make_document_rows(expected)),
            benchmark(spark, list(BENCHMARK_ITEMS.items())),
        )
    )
    assert len(actual) > 200
    assert (
        np.mean(
            [
                [leak["item_id"] for leak in row["leaks"]] == expected[row["text"]]
                for row in actual
            ]
        )
        >= 0.98
    )


def split_into_triples(words):
    return [words[start : start + 3] for start in range(0, len(words), 3)]


EDITS = {
    "inserted": lambda words: [
        word for triple in split_into_triples(words) for word in (*triple, "new")
    ],
    "deleted": lambda words: [word for i, word in enumerate(words) if i % 6 < 5],
    "replaced": lambda words: [
        word if i % 6 < 5 else "other" for i, word in enumerate(words)
    ],
    "reordered": lambda words: sum(
        sorted(
            split_into_triples(words), key=lambda triple: Random(str(triple)).random()
        ),
        [],
    ),
}
EDIT_SOURCE_ITEMS = {
    item_id: generate_text(f"edited {item_id}", 15 + item_id % 50)
    for item_id in range(100)
}
EDITED_COPIES = [
    embed_in_text(" ".join(edit(item.split())), n)
    for edit in EDITS.values()
    for n, item in EDIT_SOURCE_ITEMS.items()
]


def test_recall_per_edit_type_against_brute_force_is_independent_of_shard_size(spark):
    document_frequency = Counter(
        bigram
        for item in EDIT_SOURCE_ITEMS.values()
        for bigram in set(pairwise(item.split()))
    )

    def best_similarity(item, text):
        item_bigrams = list(pairwise(item.split()))
        text_bigrams = list(pairwise(text.split()))
        windows = (
            set(
                text_bigrams[
                    start : start + len(item_bigrams) + 2 * (len(item_bigrams) // 4)
                ]
            )
            for start in range(len(text_bigrams))
        )
        max_overlap = max(
            sum(
                1 / document_frequency[bigram]
                for bigram in window.intersection(item_bigrams)
            )
            for window in windows
        )
        return max_overlap / sum(
            1 / document_frequency[bigram] for bigram in set(item_bigrams)
        )

    docs_df = make_documents_df(spark, make_document_rows(EDITED_COPIES))
    items_df = benchmark(spark, list(EDIT_SOURCE_ITEMS.items()))
    unsharded_df, sharded_df = (
        find_leaks(docs_df, items_df, block_shingles=size) for size in (200_000, 500)
    )
    assert sharded_df._jdf.queryExecution().executedPlan().toString().count("Scan") == 1
    actual = collect_and_check_passthrough(unsharded_df)
    assert collect_and_check_passthrough(sharded_df) == actual
    expected_counts = Counter()
    detected_counts = Counter()
    for row in actual:
        edit_index, item_id = divmod(row["doc_id"], len(EDIT_SOURCE_ITEMS))
        max_similarity = best_similarity(EDIT_SOURCE_ITEMS[item_id], row["text"])
        assert all(
            leak["item_id"] == item_id
            and 0.6 <= leak["similarity"] <= max_similarity + 1e-6
            for leak in row["leaks"]
        )
        expected_counts[edit_index] += max_similarity >= 0.6
        detected_counts[edit_index] += len(row["leaks"])
    assert all(
        expected_counts[edit_index] > 80
        and detected_counts[edit_index] >= 0.95 * expected_counts[edit_index]
        for edit_index in range(len(EDITS))
    )


def test_window_pruning_matches_exhaustive_search(spark):
    passages = build_weighted_passages(
        benchmark(spark, [*EDIT_SOURCE_ITEMS.items(), *BENCHMARK_ITEMS.items()]), 13
    ).toArrow()
    words = hash_words(
        pa.array(
            [*EDITED_COPIES[::9], *(text for text in CASES if len(text) < 9000)],
            pa.binary(),
        ),
        True,
    )
    pruned, exhaustive = (
        set(PassageIndex(passages, 0.6, 20, prune).matches(words))
        for prune in (True, False)
    )
    assert pruned == exhaustive and len({match[0] for match in pruned}) > 40


def test_very_short_items_and_texts(spark):
    expected = {
        "alpha beta": [0],
        "beta alpha": [],
        "alpha": [],
        embed_in_text("One, two, three, four!"): [1],
    }
    items_df = benchmark(spark, [(0, "alpha beta"), (1, "one two three four")])
    actual = collect_and_check_passthrough(
        find_leaks(make_documents_df(spark, make_document_rows(expected)), items_df)
    )
    assert {
        row["text"]: [leak["item_id"] for leak in row["leaks"]] for row in actual
    } == expected


def test_empty_tables(spark):
    assert (
        collect_and_check_passthrough(
            find_leaks(
                make_documents_df(spark, []),
                benchmark(spark, [(0, BENCHMARK_ITEMS[0])]),
            )
        )
        == []
    )
    (row,) = collect_and_check_passthrough(
        find_leaks(
            make_documents_df(spark, make_document_rows([BENCHMARK_ITEMS[0]])),
            benchmark(spark, []),
        )
    )
    assert row["leaks"] == []


def test_query_flags_stored_documents_containing_a_benchmark_item(spark, medium_data):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalize_text(row) for row in read_stored_rows(medium_data, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(medium_data, "documents")
    }
    flags = {
        row["doc_id"]: row["contaminated"]
        for row in queries.benchmark_leaks(spark, medium_data).collect()
    }
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
