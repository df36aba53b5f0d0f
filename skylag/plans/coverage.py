"""Determine what to fetch by comparing the requests a period requires with the data already ingested."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import normalize_code
from skylag.functions.times import (
    DAY_SECONDS,
    day_start_epoch,
    epoch_day,
    truncate_to_hour,
)
from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join, anti_join
from skylag.operators.ordering import with_rank
from skylag.plans.tracks import ROUTE_KEYS


def departure_airports(flights: DataFrame) -> DataFrame:
    """Return the distinct departure airports as ``airport_iata``."""
    return flights.selectExpr("dep_airport AS airport_iata").dropna().distinct()


def get_departure_date_range(flights: DataFrame) -> DataFrame:
    """Return a single row with the ``start_date`` and ``end_date`` of all departures."""
    return flights.selectExpr(
        "to_date(min(dep_time_sched)) AS start_date",
        "to_date(max(dep_time_sched)) AS end_date",
    )


def find_airports_without_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the departure airports that have no weather rows."""
    return anti_join(departure_airports(flights), weather, ["airport_iata"])


def find_airports_without_stations(
    flights: DataFrame, station_readings: DataFrame
) -> DataFrame:
    """Return the departure and arrival airports that have no ground station readings."""
    airports = flights.select(
        F.explode(F.array("dep_airport", "arr_airport")).alias("airport_iata")
    )
    return anti_join(airports.dropna().distinct(), station_readings, ["airport_iata"])


def compute_request_range_coverage(
    flights: DataFrame, start: date, end: date, range_days: int = 16
) -> DataFrame:
    """Split a period into inclusive request ranges per airport, and count each range's flights and missing days."""
    day = F.to_date("dep_time_sched")
    day_in_period = F.when(day.between(start, end), day)
    daily_counts = (
        flights.filter(F.isnotnull("dep_airport"))
        .groupBy("dep_airport", day_in_period.alias("day"))
        .count()
    )
    range_start = F.date_sub(
        "day", F.pmod(F.datediff("day", F.lit(start)), F.lit(range_days))
    )
    range_counts = daily_counts.groupBy(
        "dep_airport", range_start.alias("range_start")
    ).agg(F.sum("count").alias("n_flights"), F.count("day").alias("n_days"))
    range_starts = F.sequence(
        F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(range_days)} DAYS")
    )
    ranges = (
        daily_counts.select("dep_airport")
        .distinct()
        .withColumn("range_start", F.explode(range_starts))
    )
    range_end = F.least(F.date_add("range_start", range_days - 1), F.lit(end))
    return ranges.join(range_counts, ["dep_airport", "range_start"], "left").select(
        "dep_airport",
        "range_start",
        range_end.alias("range_end"),
        F.zeroifnull("n_flights").alias("n_flights"),
        (F.datediff(range_end, "range_start") + 1 - F.zeroifnull("n_days"))
        .cast("int")
        .alias("n_missing_days"),
    )


def airport_day_coverage(
    selected_airports: DataFrame, tracks: DataFrame, run_date: date, days: int = 3
) -> DataFrame:
    """Build track requests for the ``days`` before ``run_date``, with counts of ingested departures and arrivals."""
    first_day = run_date - timedelta(days)
    last_day = run_date - timedelta(1)
    requests = selected_airports.select(
        "icao",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day_utc"),
    )
    track_counts = (
        tracks.filter(F.col("day_utc").between(first_day, last_day))
        .groupBy(F.col("query_airport_icao").alias("icao"), "day_utc")
        .agg(
            *[
                F.count_if(F.col("direction") == direction).alias(f"n_{direction}s")
                for direction in ("departure", "arrival")
            ]
        )
    )
    begin_ts = day_start_epoch("day_utc")
    request_ranges = requests.withColumns(
        {"begin_ts": begin_ts, "end_ts": begin_ts + (DAY_SECONDS - 1)}
    )
    return request_ranges.join(track_counts, ["icao", "day_utc"], "left").fillna(
        0, ["n_departures", "n_arrivals"]
    )


def weather_demand(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the date range to request and the counts of required and missing weather hours per departure airport."""
    required_hours = flights.select(
        "dep_airport",
        truncate_to_hour("dep_time_sched").alias("hour"),
        F.lit(True).alias("needed"),
    )
    available_hours = weather.selectExpr(
        "airport_iata AS dep_airport", "weather_timestamp AS hour", "false AS needed"
    )
    hourly_coverage = (
        union_all(required_hours, available_hours)
        .filter(F.isnotnull("dep_airport"))
        .groupBy("dep_airport", "hour")
        .agg(F.expr("bool_or(needed) AS needed"), F.expr("bool_or(NOT needed) AS held"))
    )
    airport_coverage = hourly_coverage.groupBy("dep_airport").agg(
        F.expr("bool_or(needed) AS has_flights"),
        F.expr("bool_or(held) AS has_weather"),
        F.expr("count(hour) FILTER (WHERE needed) AS n_hours_needed"),
        F.expr("count(hour) FILTER (WHERE needed AND NOT held) AS n_hours_missing"),
    )
    requirements = airport_coverage.withColumn(
        "dates", get_departure_date_range(flights).select(F.struct("*")).scalar()
    )
    return requirements.filter("has_flights").select(
        "dep_airport", "dates.*", "has_weather", "n_hours_needed", "n_hours_missing"
    )


def missing_weather_days(
    valid_tracks: DataFrame, catalog: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the airport-days required by tracks but missing from the weather cache, with coordinates to request.

    Each track endpoint (departure or arrival) requires its event day and the previous day; ``n_ends`` counts the
    endpoints that require each airport-day. Airports without coordinates are excluded.
    """
    endpoints = [
        F.struct(
            F.col(airport_col).alias("icao"), epoch_day(time_col).alias("event_day")
        )
        for airport_col, time_col in zip(ROUTE_KEYS, ("first_seen", "last_seen"))
    ]
    event_counts = (
        valid_tracks.select(F.inline(F.array(*endpoints)))
        .dropna()
        .groupBy("icao", "event_day")
        .count()
    )
    required_days = (
        event_counts.withColumn(
            "day_utc", F.explode(F.array("event_day", F.date_sub("event_day", 1)))
        )
        .groupBy("icao", "day_utc")
        .agg(F.sum("count").alias("n_ends"))
    )
    missing_days = anti_join(
        required_days,
        payloads.withColumn("icao", normalize_code("icao")),
        ["icao", "day_utc"],
    )
    coordinates = catalog.selectExpr(
        "icao", "latitude_deg AS lat", "longitude_deg AS lon"
    ).dropna()
    return lookup_join(missing_days, coordinates, ["icao"], "inner").select(
        "icao", "day_utc", "lat", "lon", "n_ends"
    )


def unknown_airports(
    tracks: DataFrame, scenarios: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the ICAO codes in tracks or raw scenarios that are missing from the catalog, ranked by code."""
    track_codes = F.array(
        "query_airport_icao", "est_departure_airport", "est_arrival_airport"
    )
    scenario_codes = F.array(
        normalize_code("origin.icao"), normalize_code("destination.icao")
    )
    mentions = union_all(
        tracks.select(
            F.explode(track_codes).alias("icao"), F.lit(True).alias("by_track")
        ),
        scenarios.select(
            F.explode(scenario_codes).alias("icao"), F.lit(False).alias("by_track")
        ),
    )
    mention_counts = (
        mentions.dropna()
        .groupBy("icao")
        .agg(
            F.expr("count_if(by_track) AS n_track_mentions"),
            F.expr("count_if(NOT by_track) AS n_scenario_mentions"),
        )
    )
    ranked = with_rank(
        anti_join(mention_counts, catalog, ["icao"]), [], ["icao"], "sort_rank"
    )
    return ranked.select("icao", "sort_rank", "n_track_mentions", "n_scenario_mentions")
