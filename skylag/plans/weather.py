"""Join flights with weather: hourly lookups, as-of joins, interpolation, array indexing and station readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import lower_code
from skylag.functions.times import truncate_to_hour, timestamp_literal
from skylag.operators.columns import add_column_affixes, nan_to_null
from skylag.operators.dedup import first_per_key, last_per_key
from skylag.operators.joins import lookup_join
from skylag.operators.timeseries import (
    AFTER,
    BEFORE,
    asof_join,
    fill_gaps,
    interpolate,
    build_reading_intervals,
    with_bracketing_readings,
)
from skylag.plans.flights import deduplicate_reloads
from skylag.session import materialize
from skylag.sources.schemas import READING_KEY, WEATHER_VARIABLES
from skylag.sources.weather_feed import parse_hourly_readings

BASIC_VARIABLES = ("temperature_2m", "precipitation", "wind_speed_10m")

# Weather is extreme if any threshold is exceeded. Gusts and wind speed are in km/h, precipitation in mm.
EXTREME_THRESHOLDS = {"wind_gusts_10m": 15, "precipitation": 2.5, "wind_speed_10m": 10}


def get_endpoint_column_names(
    endpoint: str, variables: Sequence[str] = WEATHER_VARIABLES
) -> list[str]:
    """Return the column names of the hourly variables for a flight endpoint (``dep`` or ``arr``)."""
    return [f"{name}_{endpoint}" for name in variables]


def deduplicate_readings(
    weather: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Keep the first ingested reading per airport and timestamp, dropping rows with a null key."""
    valid_readings = weather.filter(
        "airport_iata IS NOT NULL AND weather_timestamp IS NOT NULL"
    )
    return first_per_key(valid_readings, READING_KEY, ["ingest_seq"]).select(
        *READING_KEY, *variables
    )


def get_latest_forecasts(
    hourly_forecasts: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the most recently fetched forecast row per ``key``, without merging values across forecasts."""
    return last_per_key(
        hourly_forecasts, key, ["fetched_at", "response_id", -F.col("position")]
    )


def get_forecast_as_of(
    responses: DataFrame, now: datetime, first_day: date | None = None
) -> DataFrame:
    """Return the latest forecast as of ``now`` for each airport and hour, starting from ``first_day``."""
    hourly_forecasts = parse_hourly_readings(
        responses.filter(F.col("fetched_at") <= timestamp_literal(now)),
        "forecast",
        first_day,
    )
    return get_latest_forecasts(hourly_forecasts).select(
        *READING_KEY, *WEATHER_VARIABLES, "fetched_at"
    )


def with_hourly_weather(
    flights: DataFrame, readings: DataFrame, endpoint: str = "dep"
) -> DataFrame:
    """Join readings on the endpoint's airport and scheduled time truncated to the hour (08:59 matches 08:00).

    ``readings`` must have one row per key. Its variables and ``weather_timestamp`` are suffixed with the endpoint, and
    are null where no reading matches.
    """
    variables = [name for name in readings.columns if name in WEATHER_VARIABLES]
    hourly = readings.select(
        *READING_KEY,
        *variables,
        F.col("weather_timestamp").alias(f"weather_timestamp_{endpoint}"),
    )
    join_keys = {
        "airport_iata": f"{endpoint}_airport",
        "weather_timestamp": truncate_to_hour(f"{endpoint}_time_sched"),
    }
    return lookup_join(
        flights, add_column_affixes(hourly, variables, suffix=f"_{endpoint}"), join_keys
    )


def with_departure_weather(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the weather for the departure hour and a ``has_weather`` flag."""
    return with_hourly_weather(flights, readings).withColumn(
        "has_weather", F.isnotnull("weather_timestamp_dep")
    )


def with_route_weather(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the origin's weather for the departure hour and the destination's weather for the arrival hour."""
    return with_hourly_weather(
        with_hourly_weather(flights, readings, "dep"), readings, "arr"
    )


def is_extreme(suffix: str = "") -> Column:
    """Return whether a reading exceeds any of ``EXTREME_THRESHOLDS``. ``suffix`` is appended to the column names."""
    return F.expr(
        " OR ".join(
            f"{name}{suffix} > {threshold}"
            for name, threshold in EXTREME_THRESHOLDS.items()
        )
    )


def filter_extreme_weather_flights(
    flights: DataFrame, readings: DataFrame
) -> DataFrame:
    """Keep flights with extreme weather in their departure hour, and add that weather."""
    return with_departure_weather(flights, readings.filter(is_extreme())).filter(
        "has_weather"
    )


def with_weather_as_of_arrival(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the destination's latest reading at or before the scheduled arrival, prefixed ``arr_``."""
    return asof_join(
        flights,
        readings,
        {"airport_iata": "arr_airport"},
        "arr_time_sched",
        "weather_timestamp",
        "arr_",
    )


def build_point_in_time_view(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicate reloaded flights and add the origin's latest reading at or before departure, prefixed ``dep_``."""
    join_keys = {"airport_iata": "dep_airport"}
    return asof_join(
        deduplicate_reloads(flights),
        readings,
        join_keys,
        "dep_time_sched",
        "weather_timestamp",
        "dep_",
        flights,
    )


def with_interpolated_weather(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the weather interpolated to the scheduled departure time, and the ``method`` used to derive it."""
    join_keys = {"airport_iata": "dep_airport"}
    return interpolate(
        flights,
        readings,
        join_keys,
        "dep_time_sched",
        "weather_timestamp",
        categorical=["weather_code"],
    )


def with_weather_by_hour_index(flights: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join flights with single-day archive payloads and index the hourly arrays by departure hour.

    The payload's own time array is ignored. Null delays are filled with 0.
    """
    single_day_responses = responses.filter(
        "feed = 'archive' AND start_date = end_date AND hourly.temperature_2m IS NOT NULL"
    )
    hourly_arrays = single_day_responses.select(
        "response_id",
        lower_code("airport_iata").alias("airport"),
        "start_date",
        *[F.slice(f"hourly.{name}", 1, 24).alias(name) for name in BASIC_VARIABLES],
    )
    payloads = first_per_key(
        hourly_arrays, ["airport", "start_date"], ["response_id"]
    ).drop("response_id")
    joined = lookup_join(
        flights,
        payloads,
        {"airport": "dep_airport", "start_date": F.to_date("dep_time_sched")},
        "inner",
    )
    hour = F.hour("dep_time_sched")
    columns = {"dep_hour": hour, "day_of_week": F.weekday("dep_time_sched")}
    columns.update({name: F.get(name, hour) for name in BASIC_VARIABLES})
    return nan_to_null(joined.withColumns(columns)).fillna(
        0, ["dep_delay", "arr_delay"]
    )


def fill_station_series(station_readings: DataFrame) -> DataFrame:
    """Drop duplicate readings and fill gaps in each station's temperature and wind speed."""
    return fill_gaps(
        station_readings.distinct(), ["station_id"], "reading_time", ["temp", "wspd"]
    )


def with_station_weather(flights: DataFrame, station_readings: DataFrame) -> DataFrame:
    """Add station temperature and wind speed at the destination and the origin, both as of scheduled arrival.

    If several stations report for the same airport and time, the lowest ``station_id`` is used.
    """
    key = ["airport_iata", "reading_time"]
    airport_readings = first_per_key(
        fill_station_series(station_readings), key, ["station_id"]
    )
    series = materialize(airport_readings.select(*key, "temp", "wspd"))
    lookup_times = flights.select(
        F.explode(F.array("arr_airport", "dep_airport")), "arr_time_sched"
    ).toDF(*key)
    matched_times = lookup_join(
        lookup_times,
        series.select("airport_iata").distinct(),
        ["airport_iata"],
        "left_semi",
    )
    intervals = materialize(
        build_reading_intervals(series, ["airport_iata"], "reading_time", matched_times)
    )
    for endpoint, airport_col in (("dest", "arr_airport"), ("origin", "dep_airport")):
        weather_cols = {
            f"{endpoint}_temp": F.col(f"{BEFORE}.temp"),
            f"{endpoint}_wind": F.col(f"{BEFORE}.wspd"),
        }
        joined = with_bracketing_readings(
            flights, intervals, {"airport_iata": airport_col}, "arr_time_sched"
        )
        flights = joined.withColumns(weather_cols).drop(BEFORE, AFTER)
    return flights
