"""Tests for the training data and hyperparameters that queries pass to MLlib."""

import pytest
from skylag.plans.flights import TIME_ORDER
from skylag.queries import experiments
from skylag.queries.catalog import discover_queries
from tests.builders import flight, reading
from tests.support import recorded_fits


def test_point_in_time_weather_is_passed_to_learners_unrounded(spark, make_inputs):
    flights = [flight(n, departs=f"0{8 + n % 2}:{n:02d}") for n in range(40)]
    weather = [reading(1, temperature=3.2), reading(2, time="09:00", temperature=3.4)]
    inputs = make_inputs(flights=flights, weather=weather)
    with recorded_fits() as fits:
        experiments.point_in_time_training(spark, inputs.folder)
    # Expect three fits: one for the boosted model and one for each of the two sub-forests.
    assert [
        {row["features"][0] for row in train_df.collect()} for _, train_df in fits
    ] == [{3.2, 3.4}] * 3


def extract_hyperparameters(fits):
    """Yield (trees, depth, learning rate, bins) per boosted fit and (total trees, depth, feature subset strategy) per sub-forest."""
    for estimator, train_df in fits:
        if estimator.hasParam("stepSize"):
            yield estimator.getMaxIter(), estimator.getMaxDepth(), 2 * estimator.getStepSize(), estimator.getMaxBins()
        else:
            total_trees = sum(
                subforest.getNumTrees()
                for subforest, subforest_df in fits
                if subforest_df is train_df
            )
            yield total_trees, estimator.getMaxDepth(), estimator.getFeatureSubsetStrategy()


DEPLOYED_HYPERPARAMETERS = (10, 6, 0.3, 32)
EXPECTED_HYPERPARAMETERS = {
    "daily_training": {DEPLOYED_HYPERPARAMETERS},
    "top_features": {DEPLOYED_HYPERPARAMETERS},
    "daily_retraining_backtest": {DEPLOYED_HYPERPARAMETERS},
    "model_registry_latest": {DEPLOYED_HYPERPARAMETERS},
    "model_tournament": {DEPLOYED_HYPERPARAMETERS, (200, 10, "all")},
    "model_tournament_chronological": {DEPLOYED_HYPERPARAMETERS, (200, 10, "all")},
    "feature_set_ablation": {DEPLOYED_HYPERPARAMETERS, (100, 10, "all")},
    "sequence_tournament": {
        DEPLOYED_HYPERPARAMETERS,
        (100, 5, 0.3, 32),
        (300, 10, "all"),
    },
    "point_in_time_training": {(100, 6, 0.1, 32), (100, 10, "all")},
    "hour_slot_training": {(100, 6, 0.3, 32)},
    "boosting_round_curve": {(100, 6, 0.3, 32)},
    "track_training_forest": {(300, 10, "all")},
    "track_training_boosted": {(400, 7, 0.05, 255)},
}


@pytest.mark.parametrize("name", EXPECTED_HYPERPARAMETERS)
def test_each_query_fits_with_expected_hyperparameters(spark, small_data, name):
    with recorded_fits() as fits:
        discover_queries()[name](spark, small_data)
    assert set(extract_hyperparameters(fits)) == EXPECTED_HYPERPARAMETERS[name]
