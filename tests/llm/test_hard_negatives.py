import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.llm.hard_negatives import mine_hard_negatives
from skylag.llm.threshold_join import QueryIndex


def mine_negatives_brute_force(rows, is_anchor, n_positives=5, n_negatives=10):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for i, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if is_anchor(anchor_id):
            candidates = valid_rows[:i] + valid_rows[i + 1 :]
            ranked = sorted(
                (-sum(a * b for a, b in zip(anchor, vector)), key, label)
                for key, vector, label in candidates
            )
            for positive_score, positive_id in [
                (-s, key) for s, key, label in ranked if label == anchor_label
            ][:n_positives]:
                negatives = [
                    (-s, key) for s, key, label in ranked if label != anchor_label
                ]
                hard_negatives = [
                    (score, key)
                    for score, key in negatives
                    if 30 * positive_score <= 100 * score <= 90 * positive_score
                ]
                for rank, (score, key) in enumerate(
                    hard_negatives[:n_negatives], start=1
                ):
                    yield anchor_id, positive_id, rank, key, positive_score, score


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label string"
    )
    return df.withColumns(
        dict.fromkeys(
            ["vector", "norm", "row", "rank", "is_anchor", "a.b"], F.lit("theirs")
        )
    )


@pytest.mark.parametrize(("width", "density"), [(1, 1), (20, 1), (64, 1), (300, 0.03)])
def test_threshold_join_matches_full_matrix_product(width, density):
    rng = np.random.default_rng(width)
    vectors = (
        rng.integers(-9, 10, (500, width)) * (rng.random((500, width)) < density) * 1.0
    )
    queries = vectors[:80]
    allowed_mask = rng.random((80, 500)) < 0.8
    scores = queries @ vectors.T
    # Use actual scores as thresholds so that every bound is tested at its exact boundary.
    thresholds = np.sort(scores)[np.arange(80), -rng.choice([1, 1, 2, 10, 400], 80)]
    query_idx, row_idx, actual_scores = QueryIndex(
        queries, thresholds, np.linalg.norm(vectors, axis=1).max()
    ).join(vectors, allowed_mask)
    assert np.array_equal(
        np.column_stack([query_idx, row_idx]),
        np.argwhere((scores >= thresholds[:, None]) & allowed_mask),
    )
    assert np.array_equal(actual_scores, scores[query_idx, row_idx])


def test_higher_threshold_indexes_fewer_dimensions():
    index = QueryIndex(np.ones((4, 64)), np.array([0, 33, 60, 65]), max_norm=8)
    assert index.indexed_bands.tolist() == [8, 6, 1, 0]


@pytest.mark.parametrize("block_bytes", [32 << 20, 12_000])
def test_triples_match_brute_force_with_duplicates_ties_and_edge_cases(
    spark, block_bytes
):
    rng = np.random.default_rng(0)
    gaussian_vectors = rng.normal(0, 0.2, (500, 20)) * rng.choice([0.3, 1, 3], (500, 1))
    ternary_vectors = rng.integers(-1, 2, (150, 20)) / 256
    vectors = [
        *gaussian_vectors.tolist(),
        *ternary_vectors.tolist(),
        *[gaussian_vectors[0].tolist()] * 300,
    ]
    rows = [
        (vec_id, vector, f"class {rng.integers(3)}")
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[25],
        (25, vectors[1], "class 0"),
        (1000, [0.0] * 20, "class 0"),
        (1025, [], "class 1"),
        (1050, [0.5, -0.5], "class 1"),
        (1075, vectors[2], "alone"),
        (1100, vectors[3], "opposed"),
        (1101, [-x for x in vectors[3]], "opposed"),
        (None, vectors[0], "class 0"),
        (1125, None, "class 0"),
        (1150, vectors[0], None),
        *(
            (1175, [invalid_value, *vectors[0][1:]], "class 0")
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    actual_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        F.col("vec_id") % 25 == 0,
        block_bytes=block_bytes,
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        mine_negatives_brute_force(rows, lambda key: key % 25 == 0)
    )


def test_score_range_bounds_are_inclusive(spark):
    scores = {
        0: (1, "a"),
        1: (100, "a"),
        2: (91, "b"),
        3: (90, "b"),
        4: (30, "b"),
        5: (29, "b"),
        6: (90, "c"),
    }
    rows = [(key, [score / 256], label) for key, (score, label) in scores.items()]
    actual = (
        mine_hard_negatives(make_embeddings_df(spark, rows), F.col("vec_id") == 0)
        .orderBy("rank")
        .collect()
    )
    assert actual == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], "alone")]])
def test_returns_no_rows_when_input_has_no_pairs(spark, rows):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, rows), F.lit(True)).collect()
        == []
    )


def test_rejects_vectors_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(make_embeddings_df(spark, [(0, [1e30], "a")]), F.lit(True))
