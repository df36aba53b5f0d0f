"""Tests for per-group boosted models, compared with a reference implementation fitted on each group."""

from unittest import mock

import numpy as np
import pytest

from skylag.jobs.airport_models import AIRPORT_MODEL_ERRORS, compute_airport_errors
from skylag.models import group_boosting
from skylag.models.group_boosting import fit_per_group
from skylag.models.regressors import BoostedTreesLearner
from tests.builders import make_df
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    session_settings,
)
from tests.test_deep_forest import predict_reference_tree

FEATURES = ["gusts", "hour", "never_seen"]
LEARNER = BoostedTreesLearner(trees=3, depth=2, rate=0.3, bins=64)


@pytest.fixture(scope="module")
def rows(spark):
    """Build training data with a hub airport that holds a third of the rows.

    The rest covers three airports with the opposite gust effect, a single-row airport and null airports.
    """
    return spark.range(900).selectExpr(
        "id AS ingest_seq",
        "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id = 1 THEN 'single' WHEN id > 5 THEN string(id DIV 300) END AS airport",
        "CASE WHEN id % 7 > 0 THEN double(pmod(xxhash64(id), 8)) END AS gusts",
        "pmod(xxhash64(id, 1), 5) AS hour",
        "double(NULL) AS never_seen",
        "if(id % 3 = 0, 1, -1) * coalesce(gusts, 9) + hour + pmod(xxhash64(id, 2), 1000) / 500 AS label",
    )


@pytest.fixture(scope="module")
def scored(rows):
    return fit_per_group(LEARNER, rows, "airport", FEATURES).predict(rows).toArrow()


def test_per_group_predictions_match_reference_boosting(scored):
    scored_pdf = scored.to_pandas()
    for _, group_pdf in scored_pdf.groupby("airport"):
        values = np.hstack(
            [
                group_pdf[FEATURES].fillna(fill_value).to_numpy(float)
                for fill_value in (-99, 99)
            ]
        )
        labels = group_pdf["label"].to_numpy()
        expected = np.full(len(group_pdf), group_pdf["label"].mean())
        for _ in range(LEARNER.trees):
            expected += LEARNER.rate * predict_reference_tree(
                values, labels - expected, np.ones(len(group_pdf)), LEARNER.depth
            )
        np.testing.assert_allclose(group_pdf["prediction"], expected, atol=1e-4)
    assert scored_pdf["prediction"].isna().equals(scored_pdf["airport"].isna())


def test_large_group_training_reads_binned_features(rows):
    with mock.patch.object(
        group_boosting, "_extended", side_effect=lambda models, shards: models
    ) as spy:
        fit_per_group(
            BoostedTreesLearner(trees=1, depth=1),
            rows,
            "airport",
            FEATURES,
            task_rows=250,
        )
    shards_df = spy.call_args.args[1]
    assert shards_df.selectExpr("sum(length(bins))", "sum(length(labels))").first() == (
        300 * 2 * len(FEATURES),
        300 * 8,
    )


def test_sharded_fit_matches_single_task_fit(spark, rows, scored):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        models = fit_per_group(
            LEARNER, rows.repartition(2), "airport", FEATURES, task_rows=250
        )
        assert_same_rows(models.predict(rows, task_rows=100), scored)


def test_group_without_training_rows_has_null_predictions(rows):
    models = fit_per_group(
        LEARNER, rows.where("airport = 'single'"), "airport", FEATURES
    )
    assert collect_sorted_rows(
        models.predict(rows)
        .where("prediction IS NOT NULL")
        .selectExpr("prediction - label")
    ) == [(0.0,)]
    with pytest.raises(ValueError, match="no validation slice"):
        fit_per_group(
            BoostedTreesLearner(validation_share=0.1), rows, "airport", FEATURES
        )


def test_airport_errors_match_hand_computed_values(spark):
    schema = "dep_airport string, is_test boolean, label double, shared_prediction double, own_prediction double"
    flights = [
        ("a", False, 9, 0, 0),
        ("a", True, 1, 2, 1),
        ("a", True, 3, 2, 3),
        (None, True, 1, 4, None),
    ]
    errors_df = compute_airport_errors(
        make_df(spark, schema, *flights, ("b", False, 1, 1, 1))
    )
    assert errors_df.dtypes == make_df(spark, AIRPORT_MODEL_ERRORS.schema).dtypes
    assert collect_sorted_rows(errors_df) == [
        (None, 0, 1, 3, 3, *[None] * 4),
        ("a", 1, 2, 1, 1, 0, 0, 0, 1),
        ("b", 1, 0, *[None] * 6),
    ]


@pytest.mark.query("airport_models", "odd_data")
def test_each_airport_model_fits_its_training_data(result, folder):
    expected = run_reference_sql(folder, "airport_examples")
    assert_same_rows(result.select(*expected.column_names), expected)
    flights_pdf = result.toArrow().to_pandas()
    train_pdf = flights_pdf.query("not is_test")
    assert (
        flights_pdf["own_prediction"]
        .notna()
        .equals(flights_pdf["dep_airport"].isin(train_pdf["dep_airport"].dropna()))
    )
    assert np.mean(
        (train_pdf["shared_prediction"] - train_pdf["label"]) ** 2
    ) <= np.var(train_pdf["label"])
    for _, group_pdf in train_pdf.groupby("dep_airport"):
        assert (
            np.mean((group_pdf["own_prediction"] - group_pdf["label"]) ** 2)
            <= np.var(group_pdf["label"]) + 1e-9
        )
