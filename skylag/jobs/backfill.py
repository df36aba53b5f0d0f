"""Backfill the keyed tables with historical data from landed responses."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators.dedup import first_per_key, last_per_key
from skylag.operators.joins import lookup_join, anti_join
from skylag.plans.coverage import departure_airports, get_departure_date_range
from skylag.plans.flights import physical_flights
from skylag.plans.weather import BASIC_VARIABLES
from skylag.reporting import log_row_summary
from skylag.session import materialize
from skylag.sources import tables
from skylag.sources.airports import resolve_airport_coordinates
from skylag.sources.exports import export_csv, export_parquet, read_parquet_export
from skylag.sources.inputs import InputTables
from skylag.sources.keyed_table import KeyedTable, get_write_outcome
from skylag.sources.schedule_feed import RECORD_ORDER, load_flight_records
from skylag.sources.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_NUMBER_TIME_KEY,
    READING_KEY,
    RECORD_COLUMNS,
    WEATHER_VARIABLES,
)
from skylag.sources.weather_feed import load_hourly_readings

log = logging.getLogger(__name__)


def backfill_flights(
    inputs: InputTables,
    store: str,
    start: date,
    end: date,
    direction: str = "departure",
) -> DataFrame:
    """Upsert one row per physical flight from the responses that overlap the date range.

    Returns the updated flight table, with an ``outcome`` column recording how the upsert affected each row.
    """
    responses_df = inputs.read("history_responses").filter(
        (F.col("direction") == direction)
        & (F.col("date_from") <= end)
        & (F.col("date_to") >= start)
    )
    scheduled_df = load_flight_records(responses_df).dropna(
        subset=["dep_time_sched", "arr_time_sched"]
    )
    batch_df = physical_flights(
        scheduled_df.select(*RECORD_ORDER, *FLIGHT_COLUMNS), RECORD_ORDER
    )
    table = KeyedTable(inputs.spark, store, tables.FLIGHTS)
    commit = table.upsert(tables.to_ingest_batch(batch_df), adopting=inputs.flights)
    return table.read().select(
        *FLIGHT_COLUMNS, get_write_outcome(commit).alias("outcome")
    )


def backfill_weather(
    inputs: InputTables, store: str, start: date, end: date
) -> DataFrame:
    """Upsert hourly archive readings for the date range, keeping the latest per key, and export the batch as Parquet.

    Returns the updated weather table, with an ``outcome`` column recording how the upsert affected each row.
    """
    readings_df = load_hourly_readings(
        inputs.read("weather_responses"), "archive", start, end
    )
    batch_df = last_per_key(readings_df.drop("fetched_at"), READING_KEY, RECORD_ORDER)
    export_path = f"{store}/exports/weather_backfill"
    export_parquet(batch_df, export_path)
    table = KeyedTable(inputs.spark, store, tables.WEATHER)
    exported_df = read_parquet_export(inputs.spark, export_path, batch_df.schema)
    commit = table.upsert(tables.to_ingest_batch(exported_df), adopting=inputs.weather)
    return table.read().select(
        *READING_KEY, *WEATHER_VARIABLES, get_write_outcome(commit).alias("outcome")
    )


def backfill_arrivals(inputs: InputTables, store: str) -> DataFrame:
    """Write complete arrival records, including actual times, to CSV and a keyed table, and return the table.

    Deduplication keeps each flight's first record, so later records do not fill in its nulls. Missing actual times
    default to the scheduled times.
    """
    records_df = load_flight_records(
        inputs.read("history_responses").filter("direction = 'arrival'")
    )
    deduped_df = materialize(
        first_per_key(
            records_df.select(*RECORD_ORDER, *RECORD_COLUMNS),
            FLIGHT_NUMBER_TIME_KEY,
            RECORD_ORDER,
            n=F.count("*"),
        )
    )
    log.info(
        "Removed %d repeated arrival records.",
        deduped_df.selectExpr("zeroifnull(sum(n - 1))").first()[0],
    )
    actual_times = {
        f"{prefix}_time_actual": F.coalesce(
            f"{prefix}_time_actual", f"{prefix}_time_sched"
        )
        for prefix in ("dep", "arr")
    }
    complete_df = deduped_df.withColumns(actual_times).select(*RECORD_COLUMNS).dropna()
    export_csv(complete_df, f"{store}/exports/arrivals")
    table = KeyedTable(inputs.spark, store, tables.ARRIVALS)
    table.upsert(complete_df)
    return table.read().select(*RECORD_COLUMNS)


def resolve_coordinates(inputs: InputTables, store: str) -> DataFrame:
    """Resolve departure airport coordinates from the cache files, falling back to the lookups, and update the cache.

    Airports missing from both sources are logged and dropped.
    """
    coordinates_df = materialize(
        resolve_airport_coordinates(inputs.read("coordinate_files"))
    )
    departure_airports_df = departure_airports(
        tables.flight_history(inputs, store).read()
    )
    airports_df = materialize(
        lookup_join(departure_airports_df, coordinates_df, ["airport_iata"])
    )
    log_row_summary(
        airports_df.filter(F.isnull("found_in")).select("airport_iata"),
        "Departure airports without coordinates",
    )
    updated_cache_df = coordinates_df.filter("found_in = 'cache'").unionByName(
        airports_df.filter("found_in = 'lookup'")
    )
    KeyedTable(inputs.spark, store, tables.COORDINATE_CACHE).upsert(updated_cache_df)
    return airports_df.filter(F.isnotnull("found_in"))


def backfill_weather_gaps(inputs: InputTables, store: str) -> DataFrame:
    """Backfill the basic weather variables for departure airports that have coordinates but no readings.

    Covers the date range of all flights and never updates existing readings. Returns the inserted readings with
    their airport's coordinates.
    """
    airports_df = resolve_coordinates(inputs, store).drop("found_in")
    KeyedTable(inputs.spark, store, tables.DEPARTURE_AIRPORTS).upsert(airports_df)
    weather_table = tables.weather_history(inputs, store)
    missing_airports_df = anti_join(airports_df, weather_table.read(), ["airport_iata"])
    start, end = get_departure_date_range(
        tables.flight_history(inputs, store).read()
    ).first()
    readings_df = load_hourly_readings(
        inputs.read("weather_responses"), "archive", start, end
    )
    batch_df = lookup_join(
        readings_df.filter(F.lit(start is not None)),
        missing_airports_df,
        ["airport_iata"],
        "left_semi",
    )
    inserted_df = weather_table.insert_new(
        tables.to_ingest_batch(
            batch_df.select(*RECORD_ORDER, *READING_KEY, *BASIC_VARIABLES)
        )
    )
    return lookup_join(
        inserted_df.select(*READING_KEY, *BASIC_VARIABLES),
        airports_df,
        ["airport_iata"],
    )


def build_home_weather(inputs: InputTables, store: str, home: str) -> DataFrame:
    """Upsert all complete readings, then derive the ``home`` airport's table from the stored data and return it.

    Rows with nulls are dropped before deduplication, so a complete later reading replaces an incomplete earlier one.
    """
    spark = inputs.spark
    source_spec = tables.COMPLETE_WEATHER
    target_spec = tables.HOME_WEATHER
    KeyedTable(spark, store, source_spec).upsert(inputs.weather.dropna())
    stored_df = tables.open_table(
        spark, store, source_spec.name, source_spec.version
    ).read()
    KeyedTable(spark, store, target_spec).upsert(
        stored_df.filter(F.col("airport_iata") == home.strip().lower())
    )
    return (
        tables.open_table(spark, store, target_spec.name, target_spec.version)
        .read()
        .select(*READING_KEY, *WEATHER_VARIABLES)
    )
