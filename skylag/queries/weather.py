"""Queries that join flights with weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.plans import monitoring, weather
from skylag.plans.coverage import find_airports_without_stations
from skylag.plans.flights import physical_flights
from skylag.plans.weather import get_endpoint_column_names, deduplicate_readings
from skylag.queries.settings import HOME_AIRPORT
from skylag.reporting import log_row_summary
from skylag.sources.inputs import InputTables
from skylag.sources.schemas import DEPARTURE_KEY, PHYSICAL_FLIGHT_KEY, WEATHER_VARIABLES

_DEPARTURE_COLUMNS = ("ingest_seq", "dep_airport", "dep_time_sched")
_READING_COLUMNS = ("weather_timestamp", *WEATHER_VARIABLES)


def join_departure_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight with weather readings on departure airport and hour."""
    inputs = InputTables(spark, data_dir)
    joined_df = weather.with_departure_weather(
        inputs.flights, deduplicate_readings(inputs.weather)
    )
    return joined_df.select(
        *_DEPARTURE_COLUMNS,
        "dep_delay",
        "has_weather",
        *get_endpoint_column_names("dep"),
    )


def join_route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight with the hourly weather at its departure and arrival airports."""
    inputs = InputTables(spark, data_dir)
    joined_df = weather.with_route_weather(
        inputs.flights, deduplicate_readings(inputs.weather)
    )
    return joined_df.select(
        "ingest_seq",
        *PHYSICAL_FLIGHT_KEY,
        *get_endpoint_column_names("dep"),
        *get_endpoint_column_names("arr"),
    )


def asof_arrival_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival at the home airport with the latest weather as of its scheduled arrival time."""
    inputs = InputTables(spark, data_dir)
    arrivals = inputs.flights.filter(F.col("arr_airport") == HOME_AIRPORT)
    readings = deduplicate_readings(
        inputs.weather.filter(F.col("airport_iata") == HOME_AIRPORT)
    )
    joined_df = weather.with_weather_as_of_arrival(arrivals, readings)
    return joined_df.select(
        "ingest_seq", "arr_time_sched", *[f"arr_{name}" for name in _READING_COLUMNS]
    )


def point_in_time_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight and its delays with the latest weather as of departure, preventing future data leakage."""
    inputs = InputTables(spark, data_dir)
    joined_df = weather.build_point_in_time_view(
        inputs.flights, deduplicate_readings(inputs.weather)
    )
    return joined_df.select(
        "ingest_seq",
        *DEPARTURE_KEY,
        "dep_delay",
        "arr_delay",
        *[f"dep_{name}" for name in _READING_COLUMNS],
    )


def hour_slot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up weather for flights with a single-day payload by indexing its arrays with the departure hour."""
    inputs = InputTables(spark, data_dir)
    return weather.with_weather_by_hour_index(
        inputs.flights, inputs.read("weather_responses")
    ).select(
        "ingest_seq",
        "dep_airport",
        "dep_hour",
        "day_of_week",
        *weather.BASIC_VARIABLES,
        "dep_delay",
        "arr_delay",
    )


def interpolate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the weather at each flight's exact departure time from the surrounding readings."""
    inputs = InputTables(spark, data_dir)
    interpolated_df = weather.with_interpolated_weather(
        inputs.flights, deduplicate_readings(inputs.weather)
    )
    return interpolated_df.select(*_DEPARTURE_COLUMNS, "method", *WEATHER_VARIABLES)


def extreme_weather_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical flights that depart in strong wind, gusts or heavy precipitation."""
    inputs = InputTables(spark, data_dir)
    affected_flights = weather.filter_extreme_weather_flights(
        physical_flights(inputs.flights), deduplicate_readings(inputs.weather)
    )
    return affected_flights.select(
        *_DEPARTURE_COLUMNS,
        "dep_delay",
        "arr_delay",
        *get_endpoint_column_names("dep", list(weather.EXTREME_THRESHOLDS)),
    )


def fill_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing temperature and wind speed values in each ground station's time series."""
    filled_df = weather.fill_station_series(
        InputTables(spark, data_dir).station_readings
    )
    return filled_df.select(
        "station_id",
        "reading_time",
        "airport_iata",
        "temp",
        "wspd",
        "temp_filled",
        "wspd_filled",
    )


def station_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight with station temperature and wind at its origin and destination as of scheduled arrival."""
    inputs = InputTables(spark, data_dir)
    flights = inputs.flights
    readings = inputs.station_readings
    log_row_summary(
        find_airports_without_stations(flights, readings),
        "Airports without station readings",
    )
    station_columns = ("dest_temp", "dest_wind", "origin_temp", "origin_wind")
    joined_df = weather.with_station_weather(flights, readings)
    return joined_df.select(
        "ingest_seq", "dep_airport", "arr_airport", "arr_time_sched", *station_columns
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error against observed weather, per airport, lead time in days and variable."""
    inputs = InputTables(spark, data_dir)
    return monitoring.forecast_accuracy(
        inputs.read("weather_responses"), inputs.weather
    )
