"""Transformations for scheduled flights: deduplication, chronological ordering and upcoming departures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import lower_code
from skylag.functions.times import timestamp_literal
from skylag.operators.dedup import first_per_key
from skylag.operators.joins import lookup_join
from skylag.operators.ordering import with_global_row_number, with_trailing_aggregates
from skylag.operators.splits import hold_out_last
from skylag.sources.schedule_feed import parse_timetable_flights
from skylag.sources.schemas import (
    DEPARTURE_KEY,
    FLIGHT_NUMBER_TIME_KEY,
    PHYSICAL_FLIGHT_KEY,
)

HORIZON_HOURS = 72
MOMENTUM_WINDOW_SIZE = 10
TIME_ORDER = ("dep_time_sched", "ingest_seq")


def deduplicate_reloads(flights: DataFrame, **aggregations: Column) -> DataFrame:
    """Keep the first ingested row per flight number and scheduled departure."""
    return first_per_key(
        flights, FLIGHT_NUMBER_TIME_KEY, ["ingest_seq"], **aggregations
    )


def deduplicate_marketed_departures(flights: DataFrame) -> DataFrame:
    """Keep the first ingested row per flight number, airport and scheduled departure. Codeshares are preserved."""
    return first_per_key(flights, DEPARTURE_KEY, ["ingest_seq"])


def physical_flights(
    flights: DataFrame, order: Sequence[str] = ("ingest_seq",), **aggregations: Column
) -> DataFrame:
    """Keep the first ingested row per physical flight, so a flight sold under several numbers counts once."""
    return first_per_key(flights, PHYSICAL_FLIGHT_KEY, order, **aggregations)


def filter_known_departures(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-null departure airport and scheduled departure time."""
    return flights.filter("dep_airport IS NOT NULL AND dep_time_sched IS NOT NULL")


def with_chronological_position(flights: DataFrame) -> DataFrame:
    """Add a global row number ordered by departure time, then ingestion order. Drops flights with no departure time."""
    return with_global_row_number(
        flights.filter(F.isnotnull("dep_time_sched")), TIME_ORDER
    )


def hold_out_latest(flights: DataFrame, train_percent: int) -> DataFrame:
    """Split flights chronologically, setting ``is_test`` on rows after the first ``train_percent`` percent.

    Rows are filtered and ordered as in :func:`with_chronological_position`. The result is materialized.
    """
    return hold_out_last(
        flights.filter(F.isnotnull("dep_time_sched")), TIME_ORDER, train_percent
    )


def compute_delay_momentum(flights: DataFrame) -> DataFrame:
    """Return physical flights with ``prev_10_avg_delay``, the mean delay of the airport's previous ten departures.

    A flight is dropped unless all ten exist and have a non-null delay. The window does not reset overnight or at gaps.
    """
    departures = physical_flights(filter_known_departures(flights))
    columns = ("ingest_seq", "dep_airport", "dep_time_sched", "dep_delay")
    numbered = with_global_row_number(
        departures.select(*columns), ["dep_airport", *TIME_ORDER]
    )
    windowed = with_trailing_aggregates(
        numbered,
        ["dep_airport"],
        MOMENTUM_WINDOW_SIZE,
        prev_10_avg_delay=F.avg("dep_delay"),
        n_known=F.count("dep_delay"),
    )
    return windowed.filter(F.col("n_known") == MOMENTUM_WINDOW_SIZE).select(
        *columns, "prev_10_avg_delay"
    )


def get_latest_snapshots(timetable: DataFrame, now: datetime) -> DataFrame:
    """Return the rows of each airport's latest timetable snapshot as of ``now``."""
    available_snapshots = timetable.filter(
        F.col("fetched_at") <= timestamp_literal(now)
    )
    airport = lower_code("airport_iata")
    latest_fetches = available_snapshots.groupBy(airport.alias("airport")).agg(
        F.max("fetched_at").alias("newest")
    )
    return lookup_join(
        available_snapshots,
        latest_fetches,
        {"airport": airport, "newest": "fetched_at"},
        "left_semi",
    )


def filter_departing_within(flights: DataFrame, start: Column, hours: int) -> DataFrame:
    """Keep flights with both scheduled times that depart between ``start`` and ``hours`` later, inclusive."""
    end = F.timestamp_add("HOUR", F.lit(hours), start)
    return flights.filter(
        F.col("dep_time_sched").between(start, end) & F.isnotnull("arr_time_sched")
    )


def get_upcoming_departures(
    timetable: DataFrame, now: datetime, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Return the departures within ``horizon_hours`` of ``now`` from each airport's latest timetable snapshot."""
    return filter_departing_within(
        parse_timetable_flights(get_latest_snapshots(timetable, now)),
        timestamp_literal(now),
        horizon_hours,
    )
