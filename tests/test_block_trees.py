"""Trees that are grown on blocks of binned rows, against those that MLlib grows on the same rows."""

import gc
import pickle
from dataclasses import replace
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from skylag.jobs import studies
from skylag.models import block_trees, flat_trees
from skylag.models.bundles import build_bundles
from skylag.models.deep_forest import bootstrap_weights
from skylag.models.examples import TrainingSet
from skylag.models.flat_trees import FlatTrees
from skylag.models.regressors import (
    BoostedTreesLearner,
    FittedModel,
    RandomForestLearner,
    fit,
)
from skylag.session import materialize
from tests.support import (
    assert_same_rows,
    recorded_fits,
    measure_row_io,
    collect_sorted_rows,
)
from tests.test_deep_forest import predict_reference_tree

FEATURES = ["gusts", "rain", "noise", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    """``gusts`` has gaps, ``rain`` is mostly 0, and ``noise`` has more values than bins."""
    columns = (
        "id AS ingest_seq",
        "CASE WHEN id % 20 > 0 THEN double(pmod(xxhash64(id), 30)) END AS gusts",
        "greatest(pmod(xxhash64(id, 3), 500) - 400, 0) / 7 AS rain",
        "pmod(xxhash64(id, 1), 1000) / 10 AS noise",
        "7 AS constant",
        "2 * pmod(xxhash64(id), 30) + 3 * rain + pmod(xxhash64(id, 2), 100000) / 4000 AS label",
    )
    return materialize(spark.range(3000, numPartitions=2).selectExpr(*columns))


@pytest.fixture(scope="module")
def many_rows(spark):
    """The last row alone has a high label, so a fit that missed it would show."""
    label = "x + if(id = 299999, 150000, 0) AS label"
    return spark.range(300_000, numPartitions=2).selectExpr(
        "id AS ingest_seq", "id % 2 AS x", label
    )


@pytest.fixture
def blocks(rows):
    examples = TrainingSet.profile(
        rows, FEATURES, "label", ["ingest_seq"], drop_empty_features=False
    )
    with block_trees._build_cached_blocks(
        examples, *block_trees._compute_bin_thresholds(examples, 32), 7, F.lit(True)
    ) as cached:
        yield cached


def fit_on_blocks(learner, rows, features=FEATURES, **bounds):
    with mock.patch.multiple(block_trees, MLLIB_ROWS=0, **bounds):
        model = fit(learner, rows, features)
    assert isinstance(model.regressor, FlatTrees)
    return model


def count_fit_passes(learner, rows, features=FEATURES):
    with mock.patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as passes:
        fit_on_blocks(learner, rows, features)
    return passes.call_count


def assert_same_model(model, expected, rows):
    both = expected.predict(model.predict(rows, "actual"), "expected")
    assert both.selectExpr("max(abs(actual - expected))").first()[0] < 1e-6
    assert dict(model.importances()) == pytest.approx(
        dict(expected.importances()), abs=1e-6
    )


def test_many_rows_are_all_boosted_without_mllibs_copies(spark, many_rows):
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    with recorded_fits() as fits:
        model = fit(BoostedTreesLearner(trees=2, depth=1), many_rows, ["x"])
    assert not fits and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached
    assert dict(
        collect_sorted_rows(model.predict(many_rows.limit(2)), "x", "prediction")
    ) == pytest.approx({0: 0, 1: 2}, abs=1e-4)


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTreesLearner(3, 4, min_leaf_rows=9),
        BoostedTreesLearner(2, 3, keeps_gaps=True),
    ],
    ids=repr,
)
def test_boosting_gives_mllibs_model(rows, learner):
    assert_same_model(fit_on_blocks(learner, rows), fit(learner, rows, FEATURES), rows)


def test_one_wild_label_does_not_blur_the_others(rows):
    wild = rows.withColumn(
        "label", F.expr("if(ingest_seq = 1, 1e9, label)")
    ).withColumn("odd", F.expr("label > 1e6"))
    model = fit_on_blocks(BoostedTreesLearner(trees=1, depth=3), wild, ["odd", "gusts"])
    assert model.predict(wild).where("NOT odd").corr("label", "prediction") > 0.7


def test_equal_labels_end_as_one_leaf(rows):
    model = fit_on_blocks(
        BoostedTreesLearner(trees=2), rows.withColumn("label", F.lit(1e9 / 3))
    )
    assert (
        model.predict(rows).selectExpr("max(abs(prediction - 1e9 / 3))").first()[0]
        < 1e-6
    )
    assert not model.regressor.gains.any()


def test_many_rows_are_all_in_a_forest_without_mllibs_copies(many_rows):
    with recorded_fits() as fits:
        model = fit(
            RandomForestLearner(trees=2, depth=1, bootstrap=False), many_rows, ["x"]
        )
    assert not fits
    assert dict(
        collect_sorted_rows(model.predict(many_rows.limit(2)), "x", "prediction")
    ) == pytest.approx({0: 0, 1: 2}, abs=1e-4)


def test_a_forest_without_sampling_is_mllibs(rows):
    learner = RandomForestLearner(trees=2, depth=6, min_leaf_rows=20, bootstrap=False)
    assert_same_model(fit_on_blocks(learner, rows), fit(learner, rows, FEATURES), rows)


def test_a_forest_equals_plain_trees_on_its_bootstrap_samples(rows):
    coarse = rows.selectExpr(
        "ingest_seq",
        "label",
        "nvl(gusts, 0) AS a",
        "int(rain) AS b",
        "int(noise / 9) AS c",
    )
    scored = fit_on_blocks(
        RandomForestLearner(trees=5, depth=4), coarse, list("abc")
    ).predict(coarse)
    table = scored.withColumn("example", F.xxhash64("ingest_seq")).toArrow().to_pandas()
    samples = [
        bootstrap_weights(table["example"].to_numpy(), tree, 42) for tree in range(5)
    ]
    votes = [
        predict_reference_tree(
            table[list("abc")].to_numpy(), table["label"].to_numpy(), sample, 4
        )
        for sample in samples
    ]
    np.testing.assert_allclose(
        table["prediction"], np.mean(votes, axis=0), rtol=0, atol=1e-6
    )


def test_tasks_blocks_and_passes_change_no_tree(rows):
    learner = RandomForestLearner(trees=4, depth=3)
    bounds = {
        "MIN_VALUES_PER_TASK": 5000,
        "BLOCK_ROWS": 1024,
        "PASS_CELLS": 200,
        "UNSUMMED_CELLS": 0,
    }
    plain = fit_on_blocks(learner, rows)
    bounded = fit_on_blocks(learner, rows.repartition(7, "noise"), **bounds)
    np.testing.assert_equal(vars(bounded.regressor), vars(plain.regressor))


def test_boosting_stops_where_mllib_does_and_leaves_no_checkpoint(spark, rows):
    learner = BoostedTreesLearner(
        trees=30, depth=3, rate=1.0, bins=255, min_leaf_rows=20, validation_share=0.2
    )
    expected = fit(learner, rows, FEATURES)
    checkpoints = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(checkpoints.iterdir())
    model = fit_on_blocks(learner, rows, CHECKPOINT_TREES=2)
    assert set(checkpoints.iterdir()) <= before
    assert model.early_stop.stopped_early and model.early_stop.rounds_used > 2
    assert model.early_stop.train_rmse == pytest.approx(expected.early_stop.train_rmse)
    assert model.early_stop.validation_rmse == pytest.approx(
        expected.early_stop.validation_rmse
    )
    assert_same_model(model, expected, rows)


@pytest.mark.parametrize(
    "learner",
    [BoostedTreesLearner(2, 2, keeps_gaps=True), RandomForestLearner(3, 2)],
    ids=repr,
)
def test_a_loaded_model_has_the_very_same_trees(spark, store, rows, learner):
    saved = fit_on_blocks(learner, rows).save(spark, store)
    loaded = FittedModel.load(spark, saved.path)
    np.testing.assert_equal(vars(loaded.regressor), vars(saved.regressor))
    assert_same_rows(loaded.predict(rows), saved.predict(rows))


def test_a_forest_on_fewer_but_wide_rows_needs_no_copy_for_mllib(many_rows):
    features = {f"x{number}": F.col("x") * number for number in range(30)}
    wide = many_rows.where("ingest_seq >= 225000").withColumns(features)
    with recorded_fits() as fits:
        model = fit(
            RandomForestLearner(trees=2, depth=1, bootstrap=False), wide, list(features)
        )
    assert not fits
    assert dict(
        collect_sorted_rows(model.predict(wide.limit(2)), "x", "prediction")
    ) == pytest.approx({0: 0, 1: 5}, abs=1e-4)


def test_watching_the_validation_slice_costs_no_pass_per_round(rows):
    assert (
        count_fit_passes(
            BoostedTreesLearner(trees=4, depth=2, validation_share=0.2), rows
        )
        == 4 * 2 + 1
    )


@pytest.mark.parametrize(
    ("learner", "passes"),
    [(BoostedTreesLearner(4, 3, min_leaf_rows=9), 1), (RandomForestLearner(3, 4), 2)],
    ids=repr,
)
def test_few_features_give_the_same_model_without_a_pass_per_level(
    rows, learner, passes
):
    few = ["gusts", "rain", "constant"]
    assert count_fit_passes(learner, rows, few) == passes
    assert_same_model(
        fit_on_blocks(learner, rows, few),
        fit_on_blocks(learner, rows, few, GRID_CELLS=0),
        rows,
    )


def test_predictions_from_a_table_are_those_of_the_trees(spark, rows):
    model = fit_on_blocks(
        RandomForestLearner(trees=3, depth=4), rows, ["gusts", "rain"]
    )
    edges = F.explode(
        F.lit([None, -1e9, 1e9, *np.unique(model.regressor.thresholds).tolist()])
    )
    cases = spark.range(1).withColumn("gusts", edges).withColumn("rain", edges)
    with mock.patch.object(flat_trees, "GRID_CELLS", 0):
        descended = model.predict(cases, "expected")
    assert (
        model.predict(descended).selectExpr("every(prediction <=> expected)").first()[0]
    )


def test_the_curves_are_the_errors_of_the_model_after_every_round_up_to_the_last(rows):
    examples = TrainingSet.profile(
        rows, FEATURES, "label", ["ingest_seq"], drop_empty_features=False
    )
    validates = F.col("example") % 5 == 0
    with mock.patch.multiple(block_trees, MIN_VALUES_PER_TASK=6000, BLOCK_ROWS=1024):
        model, curves = block_trees.boost(examples, 3, 2, 0.3, 32, 1, validates)
    squares = [
        model.staged_errors(examples.rows.where(side), examples.encoding)
        for side in (~validates, validates)
    ]
    assert np.shape(curves) == (2, 3)
    np.testing.assert_allclose(curves, np.sqrt(squares), rtol=1e-9)


def test_saved_models_are_all_verified_in_one_pass(spark, store, rows):
    saved = fit_on_blocks(RandomForestLearner(2, 2), rows).save(spark, store)
    models = [saved, replace(saved, label_mean=saved.label_mean + 3), saved]
    changes = []
    read, _ = measure_row_io(
        spark, lambda: changes.extend(studies._compute_reload_diffs(rows, models))
    )
    assert changes == pytest.approx([0, 3, 0]) and read < 2 * rows.count()
    assert studies._compute_reload_diffs(rows, []) == []


def test_no_cached_record_is_larger_than_one_column_of_its_block(blocks):
    assert (
        blocks.rdd.map(lambda record: len(pickle.dumps(record))).max()
        < 9 * blocks.n_rows
    )


def test_a_counting_task_spares_the_garbage_collector_its_libraries(blocks):
    def weigh(tags):
        assert not any(walked is vars(np) for walked in gc.get_objects())
        return tags

    tree = block_trees._TreeBuilder(1, len(FEATURES), weigh)
    blocks.grow([tree], min_leaf_rows=1)
    assert tree.gains.any()


def test_a_deep_level_sends_few_empty_cells_and_loses_no_row():
    random = np.random.default_rng(0)
    widths = np.full(6, 32)
    bins = random.integers(32, size=(6, 4000), dtype=np.uint8)
    labels = random.integers(-99, 99, 4000).astype(float)
    features = random.integers(6, size=512)
    last_bins = random.integers(31, size=512, dtype=np.uint8)
    weights = random.integers(3, size=4000)
    counted = np.arange(512, 1024, 2)
    block = (
        list(build_bundles(bins, [[0, 1], [2], [3], [4], [5]], 1024)),
        labels,
        weights,
    )
    sent = pickle.dumps(
        list(
            block_trees._compute_histograms(
                [block], [(np.asarray, features, last_bins, counted)], widths, 1.0
            )
        )
    )
    assert len(sent) < 8 * len(counted) * widths.sum() / 3

    expected = np.zeros((2, 1024, 6, 32))
    reached = flat_trees.traverse_tree(bins, np.arange(4000), features, last_bins, 9)
    for own, amounts in zip(expected, (weights, weights * labels)):
        np.add.at(own, (reached, np.arange(6)[:, None], bins), amounts)
    ((_, sums),) = block_trees._merge_histograms(pickle.loads(sent) * 2)
    np.testing.assert_equal(sums, 2 * expected[:, counted].reshape(sums.shape))


@pytest.mark.parametrize(
    ("learner", "tasks"),
    [(BoostedTreesLearner(8, depth=1), 1), (RandomForestLearner(8, depth=1), 2)],
    ids=repr,
)
def test_passes_for_one_tree_take_fewer_tasks_than_shared_ones(
    spark, many_rows, learner, tasks
):
    with mock.patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as passes:
        fit(learner, many_rows.withColumn("y", -F.col("x")), ["x", "y"])
    used = {call.args[0].getNumPartitions() for call in passes.call_args_list}
    assert used == {min(tasks, spark.sparkContext.defaultParallelism)}
