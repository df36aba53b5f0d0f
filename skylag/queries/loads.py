"""Batch jobs that write tables, each run against a new store."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.jobs import backfill, daily
from skylag.jobs.cold_start import SETUP_METRICS, cold_start
from skylag.queries.settings import (
    HISTORY_END,
    HISTORY_START,
    HOME_AIRPORT,
    HUBS,
    RUN_DATE,
    RUN_TIME,
)
from skylag.session import new_workspace_path
from skylag.sources import exports
from skylag.sources.inputs import FeedOnlyInputTables, InputTables
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.schemas import (
    DEPARTURE_KEY,
    FLIGHT_COLUMNS,
    READING_KEY,
    WEATHER_VARIABLES,
)
from skylag.sources.tables import PREDICTIONS, flight_history


def backfill_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a year of departure responses into the flight table, and return the table."""
    return backfill.backfill_flights(
        InputTables(spark, data_dir),
        new_workspace_path(spark, "store"),
        HISTORY_START,
        HISTORY_END,
    )


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a year of archive responses into the weather table, and return the table."""
    return backfill.backfill_weather(
        InputTables(spark, data_dir),
        new_workspace_path(spark, "store"),
        HISTORY_START,
        HISTORY_END,
    )


def backfill_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill complete arrival records, including actual times."""
    return backfill.backfill_arrivals(
        InputTables(spark, data_dir), new_workspace_path(spark, "store")
    )


def backfill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill departure airports that have no weather history, and return the inserted readings."""
    return backfill.backfill_weather_gaps(
        InputTables(spark, data_dir), new_workspace_path(spark, "store")
    )


def resolve_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each departure airport's coordinates from the cache, falling back to the lookup feed."""
    return backfill.resolve_coordinates(
        InputTables(spark, data_dir), new_workspace_path(spark, "store")
    )


def home_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete readings to a versioned table, and derive the home airport's table from it."""
    return backfill.build_home_weather(
        InputTables(spark, data_dir), new_workspace_path(spark, "store"), HOME_AIRPORT
    )


def last_week_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight history partitioned by day, and read the last seven days using partition pruning."""
    end = datetime.combine(HISTORY_END + timedelta(1), time())
    table = flight_history(
        InputTables(spark, data_dir), new_workspace_path(spark, "store")
    )
    return table.read_between(end - timedelta(7), end).select(
        "ingest_seq", *FLIGHT_COLUMNS
    )


def predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load predictions published through ``HISTORY_END``, upsert the later ones, and return the table."""
    prediction_log = InputTables(spark, data_dir).prediction_log
    table = KeyedTable(spark, new_workspace_path(spark, "store"), PREDICTIONS)
    run_date = F.to_date("inference_timestamp")
    table.merge(prediction_log.filter(run_date <= HISTORY_END))
    table.merge(prediction_log.filter(run_date > HISTORY_END))
    return table.read().select(*prediction_log.columns)


def flights_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw flight history as CSV, and read it back with the original schema."""
    flights = InputTables(spark, data_dir).read("flights")
    export_dir = new_workspace_path(spark, "export")
    exports.export_csv(flights, export_dir)
    return exports.read_csv_export(spark, export_dir, flights.schema)


def weather_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw weather history as Parquet partitioned by month, and read it back."""
    weather = InputTables(spark, data_dir).read("weather")
    export_dir = new_workspace_path(spark, "export")
    weather_with_month = weather.withColumn(
        "month", F.date_format("weather_timestamp", "yyyy-MM")
    )
    exports.export_parquet(weather_with_month, export_dir, partition_by=["month"])
    return exports.read_parquet_export(spark, export_dir, weather_with_month.schema)


def daily_flight_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new departures for the day due for ingestion to the flight history, and return them."""
    inserted_df = daily.append_due_flights(
        InputTables(spark, data_dir), new_workspace_path(spark, "store"), RUN_DATE
    )
    return inserted_df.select(*FLIGHT_COLUMNS)


def daily_weather_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings for the day due for ingestion to the weather history, and return them."""
    inserted_df = daily.append_due_weather(
        InputTables(spark, data_dir), new_workspace_path(spark, "store"), RUN_DATE
    )
    return inserted_df.select(*READING_KEY, *WEATHER_VARIABLES)


def daily_increment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily increment of departures with their weather as CSV, and return the exported rows."""
    return daily.export_due_day(
        InputTables(spark, data_dir), new_workspace_path(spark, "export"), RUN_DATE
    )


def daily_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily increment, retrain and register the departure model, and return predictions for all flights."""
    return create_daily_cycle(spark, data_dir).train(RUN_DATE)


def daily_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and publish the delay of every departure in the next 72 hours, and return the published rows."""
    return (
        create_daily_cycle(spark, data_dir)
        .score(RUN_TIME)
        .drop("ingest_seq", "commit_no", "replaced")
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the predictions table from the prediction log, run training and scoring, and return the table."""
    cycle = create_daily_cycle(spark, data_dir)
    cycle.predictions.merge(cycle.inputs.prediction_log)
    predictions = cycle.run(RUN_TIME)
    return predictions.select(
        *DEPARTURE_KEY,
        "rescored",
        "inference_timestamp",
        "predicted_dep_delay",
        "model_path",
    )


def weather_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each upcoming departure's extra delay in minutes under forecast vs. typical airport-hour weather."""
    metric_columns = (
        "n_readings",
        "predicted_dep_delay",
        "usual_dep_delay",
        "weather_minutes",
    )
    impact_df = create_daily_cycle(spark, data_dir).weather_impact(RUN_TIME)
    return impact_df.select(
        *DEPARTURE_KEY,
        "arr_time_sched",
        "has_weather",
        "wind_gusts_10m_dep",
        *metric_columns,
    )


def cold_start_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the service from the raw feeds only, and return the initial departure board."""
    inputs = FeedOnlyInputTables(spark, data_dir)
    store_dir = new_workspace_path(spark, "store")
    board = cold_start(
        inputs, store_dir, HISTORY_START, HISTORY_END, RUN_TIME, HUBS, HOME_AIRPORT
    )
    display_columns = (
        "airline",
        "arr_airport",
        "has_weather",
        "wind_gusts_10m_dep",
        "predicted_dep_delay",
        "severity",
    )
    return board.select(*DEPARTURE_KEY, "board_rank", *display_columns, *SETUP_METRICS)


def create_daily_cycle(spark: SparkSession, data_dir: str) -> daily.DailyCycle:
    """Create a ``DailyCycle`` for the configured airport network, backed by a new store."""
    return daily.DailyCycle(
        InputTables(spark, data_dir),
        new_workspace_path(spark, "store"),
        HUBS,
        HOME_AIRPORT,
    )
