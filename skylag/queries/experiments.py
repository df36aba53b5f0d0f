"""Model comparison and evaluation queries for the delay models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.jobs import studies, tournaments
from skylag.jobs.airport_models import compare_airport_models
from skylag.jobs.tournaments import Subset
from skylag.plans import features
from skylag.plans.weather import deduplicate_readings
from skylag.queries.features import DEPARTURE_FEATURES, training_matrix
from skylag.queries.settings import (
    HOME_AIRPORT,
    HOME_ROUTE_ORIGINS,
    HOUR_SLOT_ORIGINS,
    LAST_HISTORY_WEEK,
    RUN_DATE,
    SEQUENCE_AIRPORT,
    TOURNAMENT_HUBS,
)
from skylag.session import new_workspace_path
from skylag.sources.inputs import InputTables

_ROW_COUNT_EXPRS = ("n_train + n_test AS n_rows", "n_test")
_METRIC_COLUMNS = ("mae", "rmse", "r2")


def model_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank random forest and gradient-boosted models of departure and arrival delay on a random split."""
    runs = tournaments.model_tournament(
        InputTables(spark, data_dir),
        new_workspace_path(spark, "store"),
        TOURNAMENT_HUBS,
    )
    return runs.selectExpr(
        "target",
        "model",
        *_ROW_COUNT_EXPRS,
        *_METRIC_COLUMNS,
        "mae_minutes",
        "mae_rank",
        "r2_rank",
        "is_winner",
    )


def model_tournament_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the :func:`model_tournament` models on the latest 5% of flights against a mean-prediction baseline."""
    inputs = InputTables(spark, data_dir)
    store_path = new_workspace_path(spark, "store")
    runs = tournaments.model_tournament(
        inputs, store_path, TOURNAMENT_HUBS, split="chronological"
    )
    return runs.select(
        "target",
        "model",
        "n_train",
        "n_test",
        "test_variance",
        "baseline_rmse",
        *_METRIC_COLUMNS,
    )


def subset_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate models on subsets of flights: three routes to the home airport, delayed flights and extreme weather."""
    routes = Subset.routes(HOME_ROUTE_ORIGINS, HOME_AIRPORT)
    random_splits = [
        (subset, "random")
        for subset in (routes, Subset.delayed(), Subset.extreme_weather())
    ]
    inputs = InputTables(spark, data_dir)
    store_path = new_workspace_path(spark, "store")
    runs = tournaments.subset_tournament(
        inputs, store_path, TOURNAMENT_HUBS, [*random_splits, (routes, "chronological")]
    )
    metric_exprs = (
        "n_train + n_test AS n_rows",
        "label_mean",
        "n_test",
        "test_variance",
        *_METRIC_COLUMNS,
    )
    return runs.selectExpr("subset", "split_strategy", "target", "model", *metric_exprs)


def sequence_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the previous ten delays at one hub predict the next, with and without weather features."""
    runs = tournaments.sequence_tournament(
        InputTables(spark, data_dir),
        new_workspace_path(spark, "store"),
        SEQUENCE_AIRPORT,
    )
    return runs.select(
        "feature_set", "model", "n_train", "n_test", "test_variance", *_METRIC_COLUMNS
    )


def feature_set_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the opposite endpoint's weather, hub indicators and time-of-day bins each improve the models."""
    runs = tournaments.feature_set_ablation(
        InputTables(spark, data_dir),
        new_workspace_path(spark, "store"),
        TOURNAMENT_HUBS,
    )
    return runs.selectExpr(
        "target",
        "feature_set",
        "model",
        "size(features) AS n_features",
        *_ROW_COUNT_EXPRS,
        *_METRIC_COLUMNS,
    )


def point_in_time_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's raw delay from the weather as of departure, using boosted and random forest models."""
    inputs = InputTables(spark, data_dir)
    return studies.train_on_known_weather(inputs.flights, inputs.weather)


def hour_slot_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lightweight delay model for three origins directly from the daily weather payloads."""
    inputs = InputTables(spark, data_dir)
    return studies.train_on_hour_slots(
        inputs.flights, inputs.read("weather_responses"), HOUR_SLOT_ORIGINS
    )


def gap_aware_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the departure model on data with missing values, and compare predictions before and after mean imputation."""
    matrix = training_matrix(spark, data_dir)
    model_dir = new_workspace_path(spark, "models")
    scored = studies.train_with_missing_values(
        matrix, DEPARTURE_FEATURES, model_dir, RUN_DATE
    )
    return scored.select(
        "ingest_seq", "label", "n_missing", "is_test", "prediction", "filled_prediction"
    )


def airport_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's log delay with both the shared model and its airport-specific model."""
    inputs = InputTables(spark, data_dir)
    matrix = features.training_matrix(
        inputs.flights, deduplicate_readings(inputs.weather), DEPARTURE_FEATURES
    )
    scored = compare_airport_models(
        matrix, DEPARTURE_FEATURES, new_workspace_path(spark, "store")
    )
    return scored.select(
        "ingest_seq",
        "dep_airport",
        "label",
        "is_test",
        "shared_prediction",
        "own_prediction",
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's top ten features by importance."""
    return studies.top_features(training_matrix(spark, data_dir), DEPARTURE_FEATURES)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error by boosting round, for tuning the deployed model's number of trees."""
    return studies.compute_boosting_curve(
        training_matrix(spark, data_dir), DEPARTURE_FEATURES
    )


def daily_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining of the deployed model, reporting the error for each day in the last week of history."""
    return studies.backtest_retraining(
        training_matrix(spark, data_dir), DEPARTURE_FEATURES, LAST_HISTORY_WEEK
    )


def model_registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model for each of the last three days of history, and verify each one's save/load round trip."""
    matrix = training_matrix(spark, data_dir)
    model_dir = new_workspace_path(spark, "models")
    versions = studies.register_model_history(
        matrix, DEPARTURE_FEATURES, LAST_HISTORY_WEEK[-3:], model_dir
    )
    return versions.selectExpr(
        "version",
        "run_date AS cutoff_date",
        "n_train",
        "features",
        "model_path",
        "is_latest",
        "max_abs_diff",
    )
