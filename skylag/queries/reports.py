"""Dashboard tables and delay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.plans import dashboard, delay_reports
from skylag.plans.weather import get_forecast_as_of, deduplicate_readings
from skylag.queries.feeds import track_weather_hours
from skylag.queries.settings import RUN_DATE, RUN_TIME
from skylag.sources.airports import get_iata_coordinates
from skylag.sources.inputs import InputTables
from skylag.sources.schemas import DEPARTURE_KEY, READING_KEY


def departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport's current predictions in time order, with a severity colour."""
    return dashboard.departure_board(InputTables(spark, data_dir).prediction_log)


def board_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's predicted departures in the next 24 hours, or its latest 200 if there are none."""
    window_df = dashboard.select_board_window(
        InputTables(spark, data_dir).prediction_log, RUN_TIME
    )
    return window_df.select(
        *DEPARTURE_KEY, "arr_airport", "predicted_dep_delay", "is_fallback"
    )


def marker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic map coordinates and hover text for each predicted departure."""
    inputs = InputTables(spark, data_dir)
    markers = dashboard.build_flight_markers(
        inputs.prediction_log, get_iata_coordinates(inputs.read("airports"))
    )
    return markers.select(*DEPARTURE_KEY, "map_lat", "map_lon", "hover_text")


def marker_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marker with its weather icon and full hover text (times, both delays and hourly weather)."""
    inputs = InputTables(spark, data_dir)
    markers = dashboard.build_flight_markers(
        inputs.prediction_log, get_iata_coordinates(inputs.read("airports"))
    )
    return dashboard.with_marker_details(
        markers, inputs.flights, deduplicate_readings(inputs.weather)
    )


def marker_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's marker count and bounding box, used to set the map viewport."""
    return dashboard.marker_bounds(marker_positions(spark, data_dir))


def forecast_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's next 24 hourly forecasts with human-readable conditions and wind direction."""
    display_columns = (
        "card_rank",
        "stamp",
        "description",
        "temperature_2m",
        "wind_speed_10m",
        "wind_compass",
        "precipitation",
    )
    forecast = get_forecast_as_of(
        InputTables(spark, data_dir).read("weather_responses"),
        RUN_TIME,
        first_day=RUN_DATE,
    )
    return dashboard.forecast_cards(forecast, RUN_TIME).select(
        *READING_KEY, *display_columns
    )


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather description and compass wind direction for each stored airport-hour."""
    labelled_df = dashboard.with_condition_labels(
        deduplicate_readings(InputTables(spark, data_dir).weather)
    )
    return labelled_df.select(
        *READING_KEY, "weather_code", "description", "wind_compass"
    )


def weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's weather for the next three hours, as values and formatted report lines."""
    return dashboard.build_weather_outlook(
        track_weather_hours(spark, data_dir), RUN_TIME
    )


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delay by airport and hour of day."""
    return delay_reports.compute_hourly_delay_profile(
        InputTables(spark, data_dir).flights
    )


def hourly_delay_wind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay and wind conditions by airport and hour of day."""
    inputs = InputTables(spark, data_dir)
    return delay_reports.compute_hourly_delay_wind_profile(
        inputs.flights, deduplicate_readings(inputs.weather)
    )


def approx_hourly_delay_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median delay per airport and hour over the raw history, with at most 0.1% rank error."""
    return delay_reports.estimate_hourly_delay_medians(
        InputTables(spark, data_dir).flights
    )


def delayed_flight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of delayed departures and arrivals per route."""
    return delay_reports.delayed_flight_shares(InputTables(spark, data_dir).flights)


def delay_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess departure delay per airport and weather condition."""
    inputs = InputTables(spark, data_dir)
    return delay_reports.delay_by_weather_condition(
        inputs.flights, deduplicate_readings(inputs.weather)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank the published models against actual delays."""
    inputs = InputTables(spark, data_dir)
    return delay_reports.model_leaderboard(inputs.prediction_log, inputs.flights)


def severity_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-airport confusion matrix of predicted vs. actual delay severity (green, amber, red)."""
    inputs = InputTables(spark, data_dir)
    return delay_reports.severity_outcome_matrix(inputs.prediction_log, inputs.flights)
