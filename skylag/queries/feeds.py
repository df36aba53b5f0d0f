"""Queries that parse raw API responses and user files into flat, typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.operators.columns import conform_to_schema
from skylag.plans import audits, flights, weather
from skylag.queries.settings import HOME_AIRLINE, RUN_TIME
from skylag.sources import airports, schedule_feed, weather_feed
from skylag.sources.inputs import InputTables
from skylag.sources.scenarios import load_scenarios
from skylag.sources.schemas import FLIGHT_COLUMNS, INPUT_SCHEMAS, RECORD_COLUMNS


def history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the schedule responses into flat, typed flight records."""
    records = schedule_feed.parse_flight_records(
        InputTables(spark, data_dir).read("history_responses")
    )
    return records.select(*schedule_feed.RECORD_ORDER, "direction", *RECORD_COLUMNS)


def airline_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home airline's arrivals and their status per airport and day, as reported by the feed."""
    return audits.airline_arrivals(
        InputTables(spark, data_dir).read("history_responses"), HOME_AIRLINE
    )


def upcoming_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures in the next 72 hours from each airport's current timetable."""
    departures = flights.get_upcoming_departures(
        InputTables(spark, data_dir).read("timetable"), RUN_TIME
    )
    return departures.select("ingest_seq", "fetched_at", *FLIGHT_COLUMNS)


def conform_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the timetable's string columns to the flight table schema, dropping rows with a missing timestamp."""
    return conform_to_schema(
        schedule_feed.flatten_timetable(InputTables(spark, data_dir).read("timetable")),
        INPUT_SCHEMAS["flights"],
    )


def archive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly readings from all valid weather archive responses."""
    return weather_feed.load_hourly_readings(
        InputTables(spark, data_dir).read("weather_responses"), "archive"
    ).drop("fetched_at")


def latest_forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each airport and hour as of the run time."""
    return weather.get_forecast_as_of(
        InputTables(spark, data_dir).read("weather_responses"), RUN_TIME
    )


def track_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cached daily weather payloads into one hourly time series per airport."""
    return weather_feed.parse_track_weather(
        InputTables(spark, data_dir).read("track_weather")
    )


def airport_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large and medium airports with scheduled service."""
    return airports.select_airports(
        airports.build_airport_catalog(InputTables(spark, data_dir).read("airports"))
    )


def coordinate_cache_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinate cache files into one row per airport."""
    return airports.parse_cached_coordinates(
        InputTables(spark, data_dir).read("coordinate_files")
    )


def scenario_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the valid what-if scenarios."""
    return load_scenarios(InputTables(spark, data_dir).read("scenarios"))
