"""Build the dashboard tables for all airports at once. Flight airport codes are displayed in upper case."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.delays import LONG_DELAY, NO_DELAY, SHORT_DELAY, delay_severity
from skylag.functions.geo import marker_position
from skylag.functions.times import as_utc, epoch_day, timestamp_literal
from skylag.functions.weather import (
    format_utc_time,
    condition_description,
    condition_icon,
    format_forecast_line,
    wind_compass,
)
from skylag.operators.columns import filter_not_null
from skylag.operators.dedup import last_per_key, top_n_per_key
from skylag.operators.joins import lookup_join, anti_join
from skylag.operators.ordering import with_rank
from skylag.operators.timeseries import interpolate_from_day
from skylag.plans.flights import deduplicate_marketed_departures
from skylag.plans.tracks import build_event_day_weather
from skylag.plans.weather import with_hourly_weather
from skylag.session import materialize
from skylag.sources.schemas import DEPARTURE_KEY

OUTLOOK_MINUTES = (0, 30, 60, 120, 180)
OUTLOOK_VARIABLES = (
    "temperature_2m",
    "wind_speed_10m",
    "precipitation",
    "weather_code",
)


def get_latest_predictions(
    predictions: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest prediction for each combination of departure and ``per`` columns."""
    valid_predictions = filter_not_null(predictions, DEPARTURE_KEY)
    return last_per_key(
        valid_predictions, [*per, *DEPARTURE_KEY], ["inference_timestamp", "ingest_seq"]
    )


def build_board_rows(predictions: DataFrame) -> DataFrame:
    """The current predictions with upper-case airports and their ``severity`` colour."""
    return get_latest_predictions(predictions).withColumns(
        {
            "dep_airport": F.upper("dep_airport"),
            "arr_airport": F.upper("arr_airport"),
            "severity": delay_severity("predicted_dep_delay"),
        }
    )


def with_board_rank(df: DataFrame) -> DataFrame:
    """Add each departure's ``board_rank`` within its airport, ordered by scheduled time and then flight number."""
    return with_rank(
        df, ["dep_airport"], ["dep_time_sched", "flight_iata"], "board_rank"
    )


def departure_board(predictions: DataFrame) -> DataFrame:
    """Select the display columns from :func:`build_board_rows` and add each airport's ``board_rank``."""
    display_cols = (
        "flight_iata",
        "airline",
        "arr_airport",
        "dep_time_sched",
        "predicted_dep_delay",
        "severity",
    )
    board = build_board_rows(predictions).select("dep_airport", *display_cols)
    return with_board_rank(board).select("dep_airport", "board_rank", *display_cols)


def select_board_window(
    predictions: DataFrame, now: datetime, hours: int = 24, fallback_rows: int = 200
) -> DataFrame:
    """Filter :func:`build_board_rows` to the next ``hours``; airports with none fall back to their latest rows."""
    board = materialize(build_board_rows(predictions))
    upcoming = board.filter(
        F.col("dep_time_sched").between(
            timestamp_literal(now), timestamp_literal(now + timedelta(hours=hours))
        )
    )
    fallback_candidates = anti_join(board, upcoming, ["dep_airport"])
    latest = top_n_per_key(
        fallback_candidates,
        ["dep_airport"],
        [F.desc("dep_time_sched"), "flight_iata"],
        fallback_rows,
    ).drop("rank")
    return upcoming.withColumn("is_fallback", F.lit(False)).unionByName(
        latest.withColumn("is_fallback", F.lit(True))
    )


def build_flight_markers(predictions: DataFrame, positions: DataFrame) -> DataFrame:
    """Add hover text and a deterministic map position near the airport to the rows of :func:`build_board_rows`.

    Flights whose departure airport is not in ``positions`` are dropped.
    """
    joined = lookup_join(
        build_board_rows(predictions), positions, {"iata_code": "dep_airport"}, "inner"
    )
    map_lat, map_lon = marker_position("flight_iata", "lat", "lon")
    hover_values = [
        F.coalesce(name, F.lit("n/a"))
        for name in ("flight_iata", "airline", "dep_airport", "arr_airport")
    ]
    hover_text = F.format_string(
        "Flight: %s<br>Airline: %s<br>Route: %s → %s", *hover_values
    )
    return joined.withColumns(
        {"map_lat": map_lat, "map_lon": map_lon, "hover_text": hover_text}
    )


def with_marker_details(
    markers: DataFrame, flights: DataFrame, readings: DataFrame
) -> DataFrame:
    """Append the scheduled time, actual and predicted delay, and hourly weather to each marker's ``hover_text``."""
    normalized_markers = markers.withColumn("dep_airport", F.lower("dep_airport"))
    actual_delays = deduplicate_marketed_departures(flights).select(
        *DEPARTURE_KEY, "dep_delay"
    )
    base_markers = normalized_markers.select(
        *DEPARTURE_KEY, "predicted_dep_delay", "map_lat", "map_lon", "hover_text"
    )
    enriched = with_hourly_weather(
        lookup_join(base_markers, actual_delays, DEPARTURE_KEY), readings
    )
    hover_fields = {
        "Scheduled: %s": F.date_format("dep_time_sched", "yyyy-MM-dd HH:mm 'UTC'"),
        "Actual delay: %s min": F.col("dep_delay"),
        "Predicted delay: %s min": _round_to_tenths("predicted_dep_delay"),
        "Temp: %s °C": _round_to_tenths("temperature_2m_dep"),
        "Wind: %s km/h": _round_to_tenths("wind_speed_10m_dep"),
        "Precip: %s mm": _round_to_tenths("precipitation_dep"),
        "Weather code: %s": F.col("weather_code_dep"),
    }
    hover_lines = [
        F.format_string(template, F.coalesce(value.cast("string"), F.lit("n/a")))
        for template, value in hover_fields.items()
    ]
    display_cols = {
        "dep_airport": F.upper("dep_airport"),
        "hover_text": F.concat_ws("<br>", "hover_text", *hover_lines),
    }
    return enriched.withColumns(display_cols).select(
        *base_markers.columns, condition_icon("weather_code_dep").alias("icon")
    )


def _round_to_tenths(name: str) -> Column:
    return F.floor(F.col(name) * 10 + 0.5) / 10


def marker_bounds(markers: DataFrame) -> DataFrame:
    """Compute the marker count and bounding box for each airport."""
    bounds = [
        F.expr(f"{agg_func}(map_{axis}) AS {agg_func}_{axis}")
        for axis in ("lat", "lon")
        for agg_func in ("min", "max")
    ]
    return markers.groupBy("dep_airport").agg(F.count("*").alias("n_markers"), *bounds)


def with_condition_labels(readings: DataFrame) -> DataFrame:
    """Add the weather condition's ``description`` and ``icon``, and the ``wind_compass`` direction."""
    return readings.withColumns(
        {
            "description": condition_description("weather_code"),
            "icon": condition_icon("weather_code"),
            "wind_compass": wind_compass("wind_direction_10m"),
        }
    )


def forecast_cards(
    forecast: DataFrame, now: datetime, max_cards: int = 24
) -> DataFrame:
    """Return each airport's first ``max_cards`` forecast hours from ``now``, with labels and a ``card_rank``."""
    upcoming = forecast.filter(F.col("weather_timestamp") >= timestamp_literal(now))
    cards = top_n_per_key(
        upcoming, ["airport_iata"], ["weather_timestamp"], max_cards, rank="card_rank"
    )
    return with_condition_labels(cards).withColumn(
        "stamp", format_utc_time("weather_timestamp")
    )


def build_weather_outlook(
    hourly_weather: DataFrame, now: datetime, minutes: Sequence[int] = OUTLOOK_MINUTES
) -> DataFrame:
    """Interpolate the weather at each offset in ``minutes`` from ``now`` and format it as a ``report_line``.

    Only airports with cached hourly weather for today or yesterday are included.
    """
    today = as_utc(now).date()
    recent_weather = hourly_weather.filter(
        epoch_day("epoch_sec").between(today - timedelta(1), today)
    )
    outlook_times = (
        recent_weather.select("icao")
        .distinct()
        .withColumn("offset_min", F.explode(F.lit(list(minutes))))
        .withColumn(
            "outlook_time",
            F.timestamp_add("MINUTE", "offset_min", timestamp_literal(now)),
        )
    )
    daily_readings = build_event_day_weather(
        recent_weather.select("icao", "epoch_sec", *OUTLOOK_VARIABLES)
    )
    join_keys = {"icao": "icao", "day": F.lit(today)}
    outlook = interpolate_from_day(
        outlook_times,
        daily_readings,
        join_keys,
        {"": F.col("outlook_time")},
        categorical=["weather_code"],
    )
    report_line = format_forecast_line(
        "outlook_time",
        "description",
        "temperature_2m",
        "wind_speed_10m",
        "precipitation",
    )
    return outlook.withColumn(
        "description", condition_description("weather_code")
    ).withColumn("report_line", report_line)


def build_destination_report(
    scored_scenarios: DataFrame, hourly_weather: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate the predicted delays of inbound scenarios per destination and join its weather at ``now``."""
    buckets = {
        "n_no_delay": NO_DELAY,
        "n_5_to_15": SHORT_DELAY,
        "n_over_15": LONG_DELAY,
    }
    inbound_stats = scored_scenarios.groupBy("dest_icao").agg(
        F.count("*").alias("n_scenarios"),
        F.count_distinct("origin_icao").alias("n_origins"),
        (F.avg("predicted_delay_sec") / 60).alias("mean_delay_min"),
        *[
            F.count_if(F.col("bucket") == bucket).alias(name)
            for name, bucket in buckets.items()
        ],
    )
    current_weather = build_weather_outlook(
        hourly_weather, now, minutes=[0]
    ).selectExpr("icao", "description AS weather_now")
    return lookup_join(inbound_stats, current_weather, {"icao": "dest_icao"})
