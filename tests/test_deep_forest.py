"""Tests for forests stored as tables, using a simple recursive tree fitted on the same samples as the reference."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.models import deep_forest
from skylag.models.deep_forest import bootstrap_weights
from skylag.models.regressors import (
    DeepForestLearner,
    RandomForestLearner,
    fit,
    create_forest_learner,
)
from tests.support import assert_same_rows

FEATURES = ["a", "b", "c"]
LEARNER = DeepForestLearner(trees=4, depth=30)


@pytest.fixture(scope="module")
def rows(spark):
    """Rows with noisy labels, a third of which have identical features. Each value is frequent enough to get its own bin."""
    feature_exprs = [
        f"if(id % 3 = 0, 1, id % {n}) AS {name}"
        for name, n in zip(FEATURES, (41, 7, 2))
    ]
    label_expr = "a * b + pmod(xxhash64(id), 100000) / 256D AS label"
    return spark.range(450, numPartitions=3).selectExpr(
        "id AS ingest_seq", *feature_exprs, label_expr
    )


@pytest.fixture(scope="module")
def model(rows):
    return fit(LEARNER, rows, FEATURES)


def predict_reference_tree(feature_matrix, labels, weights, depth):
    """Fit a regression tree by exhaustive split search and return its predictions for the input rows."""
    best_split = (1e-9, None)
    mean = np.average(labels, weights=weights)
    for column in feature_matrix.T if depth else ():
        for threshold in np.unique(column[weights > 0])[:-1]:
            child_masks = (column <= threshold, column > threshold)
            gain = sum(
                (weights[mask] @ (labels[mask] - mean)) ** 2 / weights[mask].sum()
                for mask in child_masks
            )
            if gain > best_split[0] * (1 + 1e-9):
                best_split = (gain, child_masks)
    predictions = np.full(len(labels), mean)
    for mask in best_split[1] or ():
        predictions[mask] = predict_reference_tree(
            feature_matrix[mask], labels[mask], weights[mask], depth - 1
        )
    return predictions


def test_predictions_match_reference_trees_at_each_depth(rows, model):
    depths = [0, 1, 3, 30]
    scored_df = model.regressor.at_depths(model.vectorize(rows), depths).withColumn(
        "example", F.xxhash64("ingest_seq")
    )
    pdf = scored_df.drop("features").toArrow().to_pandas()
    feature_matrix = pdf[FEATURES].to_numpy()
    labels = pdf["label"].to_numpy()
    sample_weights = [
        bootstrap_weights(pdf["example"].to_numpy(), tree_index, 42)
        for tree_index in range(LEARNER.trees)
    ]
    expected = [
        np.mean(
            [
                predict_reference_tree(feature_matrix, labels, weights, depth)
                for weights in sample_weights
            ],
            axis=0,
        )
        for depth in depths
    ]
    np.testing.assert_allclose(
        np.stack(pdf["predictions"]).T, expected, atol=model.regressor.unit
    )
    assert 10 < model.regressor.depth_reached() < 30
    assert model.importances()[0][0] == "a"


def test_task_size_limit_changes_plan_but_not_predictions(rows, model):
    constrained_model = fit(
        DeepForestLearner(LEARNER.trees, LEARNER.depth, task_values=3 * 130),
        rows,
        FEATURES,
    )
    assert constrained_model.regressor.crown_depth > model.regressor.crown_depth == 1
    assert_same_rows(constrained_model.predict(rows), model.predict(rows))
    assert (
        constrained_model.regressor.depth_reached() == model.regressor.depth_reached()
    )
    assert dict(constrained_model.importances()) == pytest.approx(
        dict(model.importances())
    )


def test_rows_with_identical_features_form_leaf_without_shuffling_to_one_task(rows):
    forest = fit(
        DeepForestLearner(trees=2, task_values=10),
        rows.selectExpr("*", "int(label > 300) AS high"),
        ["high"],
    )
    assert forest.regressor.branches.isEmpty() and forest.regressor.depth_reached() == 1
    scored_rows = (
        forest.predict(rows.sparkSession.range(2).toDF("high"))
        .orderBy("high")
        .collect()
    )
    assert scored_rows[0]["prediction"] < 300 < scored_rows[1]["prediction"]


def test_large_nodes_skip_sorting_and_match_sort_based_splits():
    rng = np.random.default_rng(0)
    node_sizes = np.array([3, 900, 256, 2, 257, 40])
    bins = rng.integers(256, size=(70, node_sizes.sum()), dtype=np.uint8)
    weights = rng.choice([1.0, 2.0], node_sizes.sum())
    weighted_labels = weights * rng.integers(2**22, size=node_sizes.sum())
    with mock.patch.object(np, "sort", side_effect=np.sort) as sort_spy:
        splits = deep_forest._find_node_splits(
            node_sizes, bins, weights, weighted_labels
        )
    assert sum(call.args[0].size for call in sort_spy.call_args_list) == 70 * (
        3 + 256 + 2 + 40
    )
    np.testing.assert_array_equal(
        splits,
        deep_forest._split_by_sorting(node_sizes, bins, weights, weighted_labels),
    )


def test_bootstrap_samples_are_poisson_and_independent():
    example_ids = np.random.default_rng(0).integers(-(2**63), 2**63, 500_000)
    first_weights, second_weights = (
        bootstrap_weights(example_ids, tree_index, 42) for tree_index in (0, 1)
    )
    assert (
        first_weights.mean(),
        first_weights.var(),
        np.mean(first_weights == 0),
    ) == pytest.approx((1, 1, np.exp(-1)), abs=0.02)
    assert abs(np.corrcoef(first_weights, second_weights)[0, 1]) < 0.02


def test_depth_determines_forest_learner_type(rows):
    assert (create_forest_learner(300, 10), create_forest_learner(300, 11)) == (
        RandomForestLearner(300, 10),
        DeepForestLearner(300, 11),
    )
    with pytest.raises(ValueError, match="depth must lie"):
        fit(DeepForestLearner(depth=0), rows, FEATURES)
