from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from skylag.llm.quality import COUNT_COLUMNS, evaluate_quality, compute_text_statistics
from skylag.llm.robust import (
    GROUP_COLUMN,
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)

# Deliberately corrupted synthetic text.
LOW_QUALITY_TEXTS = [
    generate_text(1, 150).upper().replace(" ", "!! "),
    generate_text(2, 150).replace(" ", " | "),
    generate_text(3, 150).replace(" ", "$$$ "),
]
ROWS = [
    *make_document_rows(generate_text(seed, 40 + 5 * seed) for seed in range(90)),
    *(
        (100 + n, f"{LOW_QUALITY_TEXTS[n % 3]} {generate_text(n, 2)}", "en", "web")
        for n in range(24)
    ),
    *((200 + n, generate_text(n, 150).upper(), "en", "telegrams") for n in range(30)),
    *(
        (1000 + n, generate_text(n, 150).upper(), "en", "many telegrams")
        for n in range(60)
    ),
    *(
        (2000 + n, generate_text(f"more {n}", 100 + n), "en", "news")
        for n in range(100)
    ),
    (300, generate_text(4, 150).upper(), "en", "a source of one"),
    (301, generate_text(5, 150), "en", "another"),
    (302, LOW_QUALITY_TEXTS[1], "a language of one", "web"),
    (303, LOW_QUALITY_TEXTS[2], None, None),
    (304, generate_text(9, 150), "another language", "web"),
    *(
        (700 + n, generate_text(n, 150).upper(), "en", "fewer telegrams")
        for n in range(29)
    ),
    *((400 + n, LOW_QUALITY_TEXTS[0], "en", "web") for n in range(150)),
    (600, generate_text(6, 19), "en", "web"),
    (601, generate_text(6, 20), "en", "web"),
    (
        602,
        " ".join([generate_text(7, 15), generate_text(8, 70), generate_text(7, 15)]),
        "en",
        "web",
    ),
    (
        603,
        " ".join([generate_text(7, 15), generate_text(8, 69), generate_text(7, 15)]),
        "en",
        "web",
    ),
    (
        604,
        "a a a a a a a a a\x0bb\xa0c\n \n \nd <e>\nd <e>\nd <e> \nd <e>",
        "en",
        "web",
    ),
    *make_edge_case_rows(),
]


def compute_reference_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def judged(spark):
    rows = collect_and_check_passthrough(
        evaluate_quality(make_documents_df(spark, ROWS, "kept", "n_words"))
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    return rows


def test_text_statistics_match_reference_counts(judged):
    for row in judged:
        assert [row[name] for name in COUNT_COLUMNS] == compute_reference_counts(
            row["text"]
        )


def test_base_rules_reject_documents_outside_thresholds(judged):
    failed = [row for row in judged if row["base_failed"]]
    assert {row["doc_id"] for row in failed} == {600, 603, 604, 9000, 9001, 9002, None}
    assert all(
        row["kept"] is False and row["robust_distance"] is None for row in failed
    )


def test_rejects_low_quality_text_even_when_its_duplicates_are_the_majority(judged):
    retained_ids = {row["doc_id"] for row in judged if row["kept"]}
    assert retained_ids >= {*range(90), 301, 601, 602, 9003, 9004, 9005}
    assert not retained_ids & {*range(100, 124), *range(400, 550)}


def test_outlier_detection_is_relative_to_source(judged):
    retained_ids = {row["doc_id"] for row in judged if row["kept"]}
    assert retained_ids >= set(range(200, 230))
    assert retained_ids >= set(range(1000, 1060))
    assert 300 not in retained_ids


def test_detects_outliers_in_single_document_languages(judged):
    is_retained = {row["doc_id"]: row["kept"] for row in judged}
    assert (is_retained[302], is_retained[303], is_retained[304]) == (
        False,
        False,
        True,
    )


def test_distances_are_stable_when_source_gains_one_document(judged):
    distances = {row["doc_id"]: row["robust_distance"] for row in judged}
    assert [distances[700 + n] for n in range(29)] == pytest.approx(
        [distances[200 + n] for n in range(29)], rel=0.1
    )


def test_mcd_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(1)
    groups = [
        np.rint(np.vstack([rng.normal(0, 9, (9, 2)), rng.normal(70, 25, (5, 2))]))
        for _ in range(6)
    ]
    rows = [
        (group_id, *point)
        for group_id, points in enumerate(groups)
        for point in points.tolist()
    ]
    consistency_factor = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 2), 4)

    def compute_log_det(subset):
        return np.linalg.slogdet(
            consistency_factor * np.cov(subset, rowvar=False, bias=True) + np.eye(2)
        )[1]

    for estimate in fit_mcd(
        spark.createDataFrame(rows, f"{GROUP_COLUMN} int, a double, b double"),
        ["a", "b"],
    ).collect():
        best_subset = min(
            combinations(groups[estimate[GROUP_COLUMN]], 9), key=compute_log_det
        )
        actual = [estimate[name] for name in ("mean_0", "mean_1", "log_det")]
        assert actual == pytest.approx(
            [*np.mean(best_subset, axis=0), compute_log_det(best_subset)]
        )


def test_mcd_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 60], [60, 100]])
    inliers = rng.multivariate_normal([5, -5], covariance, 3000)
    points = np.vstack([inliers, rng.normal([40, -40], 2, (900, 2))])
    points_df = spark.createDataFrame(
        [(1, *point) for point in points.tolist()],
        f"{GROUP_COLUMN} int, a double, b double",
    )
    estimates_df = fit_mcd(points_df, ["a", "b"])
    (estimate,) = estimates_df.collect()
    centre = np.array([estimate["mean_0"], estimate["mean_1"]])
    cholesky_factor = np.array(
        [[estimate["factor_0_0"], 0], [estimate["factor_1_0"], estimate["factor_1_1"]]]
    )
    scatter = cholesky_factor @ cholesky_factor.T
    np.testing.assert_allclose(centre, [5, -5], atol=1)
    assert scatter[0, 1] / np.sqrt(scatter[0, 0] * scatter[1, 1]) == pytest.approx(
        0.6, abs=0.08
    )
    for row in with_mahalanobis_distance(
        points_df.limit(5).join(estimates_df, GROUP_COLUMN), ["a", "b"]
    ).collect():
        offset = np.array([row["a"], row["b"]]) - centre
        assert row["squared_distance"] == pytest.approx(
            offset @ np.linalg.solve(scatter, offset)
        )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_handles_empty_input_and_computes_statistics_without_python_udfs(spark):
    assert evaluate_quality(make_documents_df(spark, [])).count() == 0
    assert not uses_python_udf(
        compute_text_statistics(make_documents_df(spark, make_document_rows(["text"])))
    )
