"""Streaming jobs, each run against a new store until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.queries.loads import create_daily_cycle
from skylag.queries.settings import RUN_DATE
from skylag.session import new_workspace_path
from skylag.sources import tables
from skylag.sources.inputs import InputTables
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.schemas import (
    DEPARTURE_KEY,
    FLIGHT_COLUMNS,
    READING_KEY,
    WEATHER_VARIABLES,
)
from skylag.streaming import delays, ingest
from skylag.streaming.scoring import SnapshotScorer


def stream_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream schedule responses into the flight history, and return the inserted departures."""
    inputs = InputTables(spark, data_dir)
    flight_table = tables.flight_history(inputs, new_workspace_path(spark, "store"))
    previous_commit = flight_table.last_commit()
    ingest.ingest_flights(inputs.stream("history_responses"), flight_table)
    return flight_table.read_since(previous_commit).selectExpr(
        "ingest_seq AS response_id", *FLIGHT_COLUMNS
    )


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archive responses into the weather history, and return the inserted readings."""
    inputs = InputTables(spark, data_dir)
    weather_table = tables.weather_history(inputs, new_workspace_path(spark, "store"))
    previous_commit = weather_table.last_commit()
    ingest.ingest_weather(inputs.stream("weather_responses"), weather_table)
    return weather_table.read_since(previous_commit).selectExpr(
        "ingest_seq AS response_id", *READING_KEY, *WEATHER_VARIABLES
    )


def stream_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed forecast responses, and return the latest forecast per airport and hour."""
    forecast_table = KeyedTable(
        spark, new_workspace_path(spark, "store"), tables.FORECASTS
    )
    ingest.upsert_forecasts(
        InputTables(spark, data_dir).stream("weather_responses"), forecast_table
    )
    return forecast_table.read().select(
        *READING_KEY, *WEATHER_VARIABLES, "response_id", "fetched_at"
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed timetable snapshots, and return the latest prediction for each departure."""
    cycle = create_daily_cycle(spark, data_dir)
    SnapshotScorer(cycle, RUN_DATE).follow(cycle.inputs.stream("timetable"))
    prediction_columns = ("has_weather", "inference_timestamp", "predicted_dep_delay")
    return cycle.predictions.read().select(
        *DEPARTURE_KEY,
        "ingest_seq",
        "arr_airport",
        "arr_time_sched",
        *prediction_columns,
    )


def stream_hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the flight stream, and return delay aggregated by airport and hour of day."""
    profile = delays.HourlyDelayProfile(spark, new_workspace_path(spark, "store"))
    profile.follow(InputTables(spark, data_dir).stream("flights"))
    return profile.read()


def stream_delay_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the flight stream, and return each airport's mean delay over its latest ten departures."""
    momentum = delays.DelayMomentum(spark, new_workspace_path(spark, "store"))
    momentum.follow(InputTables(spark, data_dir).stream("flights"))
    return momentum.read()
