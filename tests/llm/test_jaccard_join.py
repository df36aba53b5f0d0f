from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from skylag.llm import jaccard_join, queries
from skylag.llm.arrays import rebatch_by_key
from skylag.llm.chosen_path import repetitions_for_recall
from skylag.llm.components import connected_components
from skylag.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    perturb_text,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

WORDS = [f"w{i}" for i in range(400)]
OVERLAPPING_TEXTS = [" ".join(WORDS[start : start + 94]) for start in (0, 10, 20, 31)]
SHORT_TEXTS = ["one two", "one \n two", "two one", "One two"]
TEXTS = [
    *OVERLAPPING_TEXTS,
    *SHORT_TEXTS,
    generate_text(1, 300),
    perturb_text(generate_text(1, 300), 150),
    generate_text(1, 300),
]


def cluster_brute_force(rows, threshold=0.8):
    """Cluster by all-pairs Jaccard similarity and return a Counter of (doc_id, class_id, n_links, class_size)."""
    doc_words = [(row[1] or "").encode().split() for row in rows]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            n_links.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return Counter(
        (row[0], min(member_ids[i], default=None), n_links[i], len(clusters[i]))
        for i, row in enumerate(rows)
    )


def count_cluster_rows(rows):
    return Counter(
        (row["doc_id"], row["class_id"], row["n_links"], row["class_size"])
        for row in rows
    )


def test_clustering_handles_threshold_boundary_transitive_links_and_edge_cases(spark):
    rows = [
        *make_document_rows(TEXTS),
        *make_edge_case_rows(),
        (7000, perturb_text(make_edge_case_rows()[-2][1], 200), "en", "web"),
    ]
    actual = count_cluster_rows(
        collect_and_check_passthrough(
            JaccardJoin().with_classes(make_documents_df(spark, rows, "class_id"))
        )
    )
    assert actual == cluster_brute_force(rows)
    assert {
        (0, 0, 1, 3),
        (1, 0, 2, 3),
        (2, 0, 1, 3),
        (3, 3, 0, 1),
        (9005, 7000, 1, 2),
    } <= set(actual)


def test_splitting_and_tiling_oversized_buckets_preserves_all_links(spark):
    texts = [
        *(perturb_text(generate_text("dense", 200), 70, seed) for seed in range(120)),
        *(
            f"{generate_text('shared', 90)} {generate_text(seed // 2, 90)} {seed}"
            for seed in range(160)
        ),
        *[generate_text("dense", 200)] * 40,
    ]
    join = JaccardJoin(bucket_limit=8, block_sets=30)
    rows = make_document_rows(texts)
    assert count_cluster_rows(
        collect_and_check_passthrough(join.with_classes(make_documents_df(spark, rows)))
    ) == cluster_brute_force(rows)


@pytest.mark.parametrize("threshold", [0.8, 0.7])
def test_clustering_variants_of_two_similar_templates_matches_brute_force(
    spark, threshold
):
    templates = [
        generate_text("template", 300),
        perturb_text(generate_text("template", 300), 90),
    ]
    texts = [
        perturb_text(templates[seed % 3 == 0], 25 + seed, seed) + " more" * (seed % 4)
        for seed in range(260)
    ]
    rows = make_document_rows([*texts, *texts[::7], templates[0]])
    join = JaccardJoin(threshold, bucket_limit=16, block_sets=16)
    assert count_cluster_rows(
        collect_and_check_passthrough(join.with_classes(make_documents_df(spark, rows)))
    ) == cluster_brute_force(rows, threshold)


def test_tile_row_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    tile_row_counts = Counter()
    original_with_candidates = jaccard_join.with_candidates
    template = generate_text("template", 150)

    def spy_with_candidates(tiles, threshold):
        tile_row_counts[n] += tiles.count()
        return original_with_candidates(tiles, threshold)

    monkeypatch.setattr(jaccard_join, "with_candidates", spy_with_candidates)
    for n in (1000, 4000):
        texts = [
            *(f"{template} page {i}" for i in range(n)),
            f"{template} {generate_text('stray', 40)}",
        ]
        join = JaccardJoin(bucket_limit=32, block_sets=32)
        actual = count_cluster_rows(
            collect_and_check_passthrough(
                join.with_classes(make_documents_df(spark, make_document_rows(texts)))
            )
        )
        assert actual == Counter(
            [*((doc_id, 0, n - 1, n) for doc_id in range(n)), (n, n, 0, 1)]
        )
    assert tile_row_counts[4000] <= min(5 * tile_row_counts[1000], 4 * 4000)


def test_deduplicate_keeps_one_row_per_cluster(spark):
    rows = [
        *make_document_rows(TEXTS),
        *make_edge_case_rows(),
        (9004, generate_text("repeated", 120), "de", "web"),
    ]
    deduplicated = collect_and_check_passthrough(
        JaccardJoin().deduplicate(make_documents_df(spark, rows))
    )
    expected = [0, 3, 4, 6, 7, 8, 9000, None, None, 9003, 9003, 9004, 9005, 9006]
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(expected)
    assert [row["lang"] for row in deduplicated if row["doc_id"] == 9004] == ["de"]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            JaccardJoin().with_classes(make_documents_df(spark, []))
        )
        == []
    )


def test_higher_recall_requires_more_repetitions():
    assert (
        repetitions_for_recall(0.999, 1.0, 16)
        == repetitions_for_recall(0.83, 0.8, 1)
        == 1
    )
    assert (
        repetitions_for_recall(0.9, 0.8, 8)
        < repetitions_for_recall(0.999, 0.8, 8)
        < repetitions_for_recall(0.999, 0.8, 16)
        < 100
    )
    with pytest.raises(ValueError):
        JaccardJoin(recall=1)


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 150), 200], 100),
    }


def test_rebatch_never_splits_a_key_across_batches():
    keys = sorted(Random(0).choices(range(40), k=500))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=37)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 400)
    ]
    assert [key for batch in rebatched for key in batch] == keys
    assert len(rebatched) > 5 and all(
        previous[-1] != current[0] for previous, current in pairwise(rebatched)
    )


def test_near_duplicate_query_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data, "documents")
    ]
    assert count_cluster_rows(
        queries.near_duplicate_classes(spark, small_data).collect()
    ) == cluster_brute_force(rows)
