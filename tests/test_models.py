"""Tests for model training, evaluation, persistence and versioning on synthetic data with a known signal."""

import json
import math
from datetime import date
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.errors import ModelNotFoundError, NoDataError
from skylag.models import groves
from skylag.models.metrics import evaluate
from skylag.models.registry import ModelRegistry
from skylag.models.regressors import (
    BoostedTreesLearner,
    DeepForestLearner,
    FittedModel,
    RandomForestLearner,
    LinearLearner,
    fit,
)
from skylag.operators.splits import in_random_sample
from skylag.sources.tables import open_table
from tests.builders import make_df
from tests.support import assert_same_rows, recorded_fits, collect_sorted_rows

FEATURES = ["gusts", "noise", "constant", "never_seen"]
LEARNERS = [
    BoostedTreesLearner(trees=3, depth=3),
    BoostedTreesLearner(trees=3, depth=3, keeps_gaps=True),
    RandomForestLearner(trees=60, depth=4),
    DeepForestLearner(trees=10, depth=4),
    LinearLearner(),
]
RUN_DATE = date(2026, 1, 11)


@pytest.fixture(scope="module")
def rows(spark):
    """Build data whose label depends on ``gusts``, which is null in 5% of rows."""
    return spark.range(2000).selectExpr(
        "id AS ingest_seq",
        "CASE WHEN id % 20 > 0 THEN double(pmod(xxhash64(id), 30)) END AS gusts",
        "pmod(xxhash64(id, 1), 1000) / 10 AS noise",
        "7 AS constant",
        "double(NULL) AS never_seen",
        "2 * pmod(xxhash64(id), 30) + pmod(xxhash64(id, 2), 100) / 20 AS label",
        "id % 7 = 0 AS is_test",
    )


@pytest.fixture(scope="module", params=LEARNERS, ids=lambda learner: learner.kind)
def fitted(request, rows):
    return request.param, fit(request.param, rows.where("NOT is_test"), FEATURES)


@pytest.fixture(scope="module")
def linear_model(rows):
    return fit(LinearLearner(), rows, ["gusts"])


def test_metrics_match_hand_computed_values(spark):
    metrics = evaluate(
        make_df(spark, "label double, prediction double", (1, 1), (2, 2), (3, 5))
    )
    assert metrics == pytest.approx(
        {"n": 3, "mae": 2 / 3, "rmse": math.sqrt(4 / 3), "variance": 2 / 3, "r2": -1}
    )


def test_r2_is_null_for_constant_labels(spark):
    assert (
        evaluate(make_df(spark, "label double, prediction double", *[(0.1, 0.2)] * 3))[
            "r2"
        ]
        is None
    )


def test_model_generalizes_to_holdout_set(rows, fitted):
    assert evaluate(fitted[1].predict(rows.where("is_test")))["r2"] > 0.85


def test_fit_does_not_depend_on_partitioning(rows, fitted):
    learner, model = fitted
    refitted_model = fit(
        learner, rows.where("NOT is_test").repartition(5, "noise"), FEATURES
    )
    assert_same_rows(refitted_model.predict(rows), model.predict(rows))


def test_save_and_load_preserves_predictions(spark, store, rows, fitted):
    saved = fitted[1].save(spark, store)
    loaded = FittedModel.load(spark, saved.path)
    assert loaded.features == FEATURES
    assert_same_rows(loaded.predict(rows), saved.predict(rows))


def test_missing_and_non_finite_features_are_imputed_with_training_mean(
    spark, linear_model
):
    values = [linear_model.means["gusts"], None, math.nan, math.inf]
    with_feature_df = linear_model.predict(
        make_df(spark, "gusts double", *[(value,) for value in values])
    )
    without_feature_df = linear_model.predict(spark.range(1))
    assert without_feature_df.columns == ["id", "prediction"]
    assert (
        len(
            {
                *collect_sorted_rows(with_feature_df, "prediction"),
                *collect_sorted_rows(without_feature_df, "prediction"),
            }
        )
        == 1
    )


def test_importances_sum_to_one_and_ignore_constant_features(rows):
    importances = fit(
        BoostedTreesLearner(trees=2, depth=2), rows, FEATURES
    ).importances()
    assert importances[0][0] == "gusts"
    assert sum(importance for _, importance in importances) == pytest.approx(1)
    assert dict(importances)["constant"] == dict(importances)["never_seen"] == 0


@pytest.mark.parametrize(
    "learner",
    [BoostedTreesLearner(trees=1), RandomForestLearner(trees=2, depth=2)],
    ids=repr,
)
def test_fit_keeps_rows_with_duplicate_features(rows, learner):
    with recorded_fits() as fits:
        fit(learner, rows, ["constant"])
    ((_, train_df),) = fits
    assert train_df.selectExpr("count(*)", "var_pop(label)").first() == pytest.approx(
        rows.selectExpr("count(*)", "var_pop(label)").first()
    )


def test_boosting_stops_early_when_validation_error_plateaus(rows):
    model = fit(
        BoostedTreesLearner(trees=400, depth=3, validation_share=0.2), rows, ["noise"]
    )
    assert model.regressor.getNumTrees < 20


def test_early_stopping_is_recorded_and_saved_with_model(spark, store, rows):
    model = fit(
        BoostedTreesLearner(trees=60, depth=3, rate=0.8, validation_share=0.2),
        rows,
        FEATURES,
    )
    early_stop = FittedModel.load(spark, model.save(spark, store).path).early_stop
    assert (
        early_stop == model.early_stop
        and early_stop.stopped_early
        and 1 < early_stop.rounds_used == model.regressor.getNumTrees
    )
    assert (
        np.diff(early_stop.validation_rmse).max() < 0
        and np.diff(early_stop.train_rmse).max() < 0
    )
    examples_df = rows.withColumn("example", F.xxhash64("ingest_seq"))
    is_first = F.col("example") == examples_df.agg(F.min("example")).first()[0]
    validation_df = examples_df.where(in_random_sample(["example"], 0.2) | is_first)
    assert early_stop.validation_rmse[-1] == pytest.approx(
        evaluate(model.predict(validation_df))["rmse"]
    )
    assert not fit(
        BoostedTreesLearner(trees=2, depth=1, validation_share=0.2), rows, FEATURES
    ).early_stop.stopped_early


@pytest.mark.parametrize(("gap_label", "alike"), [(0, 0), (10, 9), (100, None)])
def test_split_routes_missing_values_to_best_fitting_branch(spark, gap_label, alike):
    grid_df = spark.range(1100).selectExpr(
        "id AS ingest_seq",
        "nullif(id % 11, 10) AS x",
        f"if(x IS NULL, {gap_label}, if(x < 3, 0, 10)) AS label",
    )
    model = fit(BoostedTreesLearner(trees=1, depth=1, keeps_gaps=True), grid_df, ["x"])
    predictions = dict(collect_sorted_rows(model.predict(grid_df), "x", "prediction"))
    assert predictions[None] == predictions[alike] == pytest.approx(gap_label)
    assert model.importances() == [("x", pytest.approx(1))]


def test_forest_averages_all_subforest_trees_regardless_of_memory_budget(rows):
    model = fit(RandomForestLearner(trees=60, depth=3), rows, FEATURES)
    assert [subforest.getNumTrees for subforest in model.regressor.members] == [50, 10]
    row = model.predict(
        model.vectorize(rows).withColumnRenamed("features", "vector")
    ).first()
    tree_predictions = [
        tree.predict(row["vector"])
        for subforest in model.regressor.members
        for tree in subforest.trees
    ]
    assert row["prediction"] == pytest.approx(
        model.label_mean + np.mean(tree_predictions)
    )
    assert tree_predictions[:10] != tree_predictions[50:]
    with mock.patch.object(groves, "histogram_memory_mb", return_value=1):
        assert_same_rows(
            fit(RandomForestLearner(trees=60, depth=3), rows, FEATURES).predict(rows),
            model.predict(rows),
        )


@pytest.mark.parametrize(
    ("executor_mb", "settings", "expected"),
    [
        (8192, {"spark.executor.cores": "4"}, 409),
        (8192, {}, 102),
        (512, {}, 16),
        (8192, {"spark.task.cpus": "8"}, 512),
    ],
)
def test_histogram_memory_scales_with_executor_resources(
    executor_mb, settings, expected
):
    mock_spark = mock.Mock(
        **{"sparkContext.master": "yarn", "sparkContext.defaultParallelism": 160}
    )
    mock_spark.sparkContext.getConf.return_value = settings
    mock_spark.sparkContext._jsc.sc().executorMemory.return_value = executor_mb
    mock_spark.sparkContext._jsc.sc().getExecutorMemoryStatus().size.return_value = 11
    assert groves.histogram_memory_mb(mock_spark) == expected


def test_least_squares_reaches_optimum_with_collinear_features(rows):
    collinear_df = rows.dropna(subset=["gusts"]).withColumns(
        {"copy": F.col("gusts"), "mix": F.expr("1000 + gusts - noise")}
    )
    feature_names = ["gusts", "copy", "noise", "mix", "constant"]
    scored_pdf = (
        fit(LinearLearner(), collinear_df, feature_names)
        .predict(collinear_df)
        .toArrow()
        .to_pandas()
    )
    design_matrix = scored_pdf[feature_names].to_numpy(float)
    labels = scored_pdf["label"].to_numpy()
    expected = design_matrix @ np.linalg.lstsq(design_matrix, labels, rcond=None)[0]
    assert np.sum((scored_pdf["prediction"] - labels) ** 2) == pytest.approx(
        np.sum((expected - labels) ** 2), rel=1e-6
    )


@pytest.mark.parametrize(
    "learner", [*LEARNERS, BoostedTreesLearner(trees=5, validation_share=0.1)], ids=repr
)
def test_fit_supports_single_row(rows, learner):
    single_row_df = rows.where("ingest_seq = 1")
    scored_row = fit(learner, single_row_df, FEATURES).predict(single_row_df).first()
    assert scored_row["prediction"] == pytest.approx(scored_row["label"])


def test_fit_requires_labels_and_features(rows):
    assert (
        fit(LinearLearner(), rows, FEATURES, drop_empty_features=True).features
        == FEATURES[:3]
    )
    with pytest.raises(NoDataError, match="No training row"):
        fit(LinearLearner(), rows, ["gusts"], label="never_seen")
    with pytest.raises(NoDataError, match="No feature"):
        fit(LinearLearner(), rows, ["never_seen"], drop_empty_features=True)


def test_registry_increments_versions_and_loads_latest(spark, store, linear_model):
    registry = ModelRegistry(spark, store)
    with pytest.raises(ModelNotFoundError, match="No version"):
        registry.load("gusts")
    paths = [
        registry.register(
            "gusts", linear_model, RUN_DATE, {"r2": None}, {"day": day}
        ).path
        for day in (1, 2)
    ]
    assert collect_sorted_rows(registry.versions("gusts"), "version", "model_path") == [
        (1, paths[0]),
        (2, paths[1]),
    ]
    assert Path(paths[1]).name.startswith("20260111_linear_v2")
    assert registry.load("gusts").path == paths[1]
    assert registry.is_current("gusts", {"day": 2}) and not registry.is_current(
        "gusts", {"day": 1}
    )


def test_registry_treats_null_version_as_zero_and_breaks_ties_by_save_time(
    spark, store
):
    registry = ModelRegistry(spark, store)
    versions_dir = Path(store, "imported", "versions")
    versions_dir.mkdir(parents=True)

    def add_and_get_latest_path(version, path, saved_at):
        entry = {"version": version, "model_path": path, "saved_at": saved_at}
        (versions_dir / f"{len(list(versions_dir.iterdir())) + 1:08d}.json").write_text(
            json.dumps(entry)
        )
        return registry.latest("imported")["model_path"]

    assert add_and_get_latest_path(0, "zero", "2026-01-01T00:00:00") == "zero"
    assert add_and_get_latest_path(None, "", "2026-01-09T00:00:00") == ""
    with pytest.raises(ModelNotFoundError, match="names no saved model"):
        registry.load("imported")
    assert (
        add_and_get_latest_path(1, f"{store}/gone", "2026-01-03T00:00:00")
        == f"{store}/gone"
    )
    assert add_and_get_latest_path(1, "older", "2026-01-02T00:00:00") == f"{store}/gone"
    with pytest.raises(ModelNotFoundError, match="no saved model at"):
        registry.load("imported")
