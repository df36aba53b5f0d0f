"""Queries for observed flight tracks, flight-time models and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.jobs import track_models, track_studies
from skylag.operators.statistics import count_non_null_values
from skylag.plans import tracks
from skylag.plans.dashboard import build_destination_report
from skylag.queries.feeds import airport_selection, scenario_load, track_weather_hours
from skylag.queries.settings import RUN_DATE, RUN_TIME
from skylag.session import materialize, new_workspace_path
from skylag.sources.exports import export_csv
from skylag.sources.inputs import InputTables
from skylag.sources.landing import read_track_dataset_csv


def valid_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, valid tracks that start or end at a selected airport."""
    return tracks.valid_tracks(
        InputTables(spark, data_dir).tracks, airport_selection(spark, data_dir)
    )


def route_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median flight time per route and across all routes."""
    return tracks.route_medians(valid_tracks(spark, data_dir))


def approx_route_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median flight time per route and across all routes, with at most 0.1% rank error."""
    return tracks.estimate_route_medians(valid_tracks(spark, data_dir))


def expected_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid track with its route's rolling median duration and its deviation from that median."""
    valid_df = valid_tracks(spark, data_dir).select(
        "ingest_seq", *tracks.ROUTE_KEYS, "first_seen", tracks.DURATION_COLUMN
    )
    return tracks.with_expected_duration(valid_df)


def track_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid track with its baseline duration, both airports' details and 60 weather snapshot features."""
    return track_models.build_track_dataset(InputTables(spark, data_dir))


def track_dataset_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the track dataset as CSV, and read back its label and features with the reader for user training files."""
    return read_track_dataset_csv(
        spark,
        export_csv(track_dataset(spark, data_dir), new_workspace_path(spark, "export")),
    )


def usable_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each weather feature across labelled tracks."""
    labelled_df = track_dataset(spark, data_dir).filter(
        F.isnotnull("flight_time_diff_sec")
    )
    return count_non_null_values(
        labelled_df, tracks.get_snapshot_feature_names()
    ).withColumn("usable", F.col("n_values") > 0)


def track_training_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest model of flight-time deviation, and return predictions for all tracks."""
    return _train(spark, data_dir, "forest")


def track_training_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a least-squares model of flight-time deviation, and return predictions for all tracks."""
    return _train(spark, data_dir, "linear")


def track_training_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient-boosted model of flight-time deviation, and return predictions for all tracks."""
    return _train(spark, data_dir, "boosted")


def track_forest_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest at max depths 5, 10 and 30 on the latest 20% of tracks, and flag the best depth."""
    results = track_studies.forest_depth_study(
        track_dataset(spark, data_dir), new_workspace_path(spark, "store")
    )
    split_stat_columns = ("n_train", "n_test", "train_variance", "test_variance")
    test_metric_exprs = [f"{name} AS test_{name}" for name in ("rmse", "mae", "r2")]
    return results.selectExpr(
        "max_depth",
        *split_stat_columns,
        "depth_reached",
        "train_rmse",
        *test_metric_exprs,
        "is_best",
    )


def track_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the gradient-boosted track model, and return per-iteration errors and early stopping status."""
    model_dir = new_workspace_path(spark, "models")
    track_models.train_track_model(
        track_dataset(spark, data_dir), model_dir, RUN_DATE, "boosted"
    )
    return track_studies.early_stop_report(spark, model_dir)


def track_variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origin and destination weather variables by the linear model's holdout error increase when each is ablated."""
    dataset = materialize(track_dataset(spark, data_dir))
    model_dir = new_workspace_path(spark, "models")
    track_models.train_track_model(dataset, model_dir, RUN_DATE, "linear")
    return track_studies.variable_importance(dataset, model_dir)


def scenario_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid scenario with the 60 weather snapshot features used for scoring."""
    return tracks.build_scenario_snapshots(
        scenario_load(spark, data_dir), track_weather_hours(spark, data_dir)
    )


def scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the flight-time deviation and delay bucket for each valid scenario."""
    scored_df = _score(spark, data_dir, require_any=False)
    return scored_df.select(
        "ingest_seq",
        "flight_id",
        "origin_icao",
        "dest_icao",
        "predicted_delay_sec",
        "bucket",
    )


def destination_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each destination's current weather and the mean predicted delay of its inbound scenario flights."""
    return build_destination_report(
        _score(spark, data_dir, require_any=True),
        track_weather_hours(spark, data_dir),
        RUN_TIME,
    )


def _train(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return track_models.train_track_model(
        track_dataset(spark, data_dir),
        new_workspace_path(spark, "models"),
        RUN_DATE,
        kind,
    )


def _score(spark: SparkSession, data_dir: str, require_any: bool) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    model_dir = new_workspace_path(spark, "models")
    track_models.ensure_track_model(inputs, model_dir, RUN_DATE)
    return track_models.score_scenarios(
        inputs.read("scenarios"), inputs.read("track_weather"), model_dir, require_any
    )
