"""Streaming ingestion of landed responses into the flight, weather and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skylag.sources.keyed_table import KeyedTable
from skylag.sources.schedule_feed import load_flight_records
from skylag.sources.tables import to_ingest_batch
from skylag.sources.weather_feed import load_hourly_readings
from skylag.streaming.runner import run_stream


def ingest_flights(
    responses: DataFrame, flights: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Append new departures to ``flights``, keeping the first record per key. Existing rows are never updated."""

    def append_batch(batch: DataFrame) -> None:
        flights.insert_new(to_ingest_batch(load_flight_records(batch)))

    return run_stream(
        responses.filter("direction = 'departure'"), append_batch, flights, interval
    )


def ingest_weather(
    responses: DataFrame, weather: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Append new archive readings to ``weather``. Existing rows are never updated."""

    def append_batch(batch: DataFrame) -> None:
        weather.insert_new(to_ingest_batch(load_hourly_readings(batch, "archive")))

    return run_stream(
        responses.filter("feed = 'archive'"), append_batch, weather, interval
    )


def ingest_forecast_editions(
    responses: DataFrame, editions: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Append the hourly readings of every fetched forecast version, so each response is exploded only once."""

    def append_batch(batch: DataFrame) -> None:
        editions.insert_new(load_hourly_readings(batch, "forecast"))

    return run_stream(
        responses.filter("feed = 'forecast'"), append_batch, editions, interval
    )


def upsert_forecasts(
    responses: DataFrame, forecasts: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest forecast per airport and hour. A late-arriving older forecast never overwrites a newer one."""

    def upsert_batch(batch: DataFrame) -> None:
        forecasts.merge(load_hourly_readings(batch, "forecast"))

    return run_stream(
        responses.filter("feed = 'forecast'"), upsert_batch, forecasts, interval
    )
