"""Definitions of the keyed tables maintained by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.errors import NoDataError
from skylag.sources.inputs import InputTables
from skylag.sources.journal import CommitLog
from skylag.sources.keyed_table import KeyedTable, TableSpec
from skylag.sources.schemas import (
    DEPARTURE_KEY,
    FLIGHT_FIELDS,
    FLIGHT_NUMBER_TIME_KEY,
    READING_FIELDS,
    READING_KEY,
    WEATHER_VARIABLES,
    build_variable_ddl,
)

# A row's order within its load. For feed records, ``ingest_seq`` is the response ID.
_INGEST_ORDER_FIELDS = "ingest_seq bigint, position int"
_KEEP_FIRST_PRECEDENCE = ("~ingest_seq", "~position")
LOAD_ORDER = ("commit_no", "ingest_seq", "position")

FLIGHTS = TableSpec(
    name="flights",
    version=1,
    schema=f"{FLIGHT_FIELDS}, {_INGEST_ORDER_FIELDS}",
    key=DEPARTURE_KEY,
    precedence=_KEEP_FIRST_PRECEDENCE,
    event_time="dep_time_sched",
)
ARRIVALS = TableSpec(
    name="arrivals",
    version=1,
    schema=f"{FLIGHT_FIELDS}, dep_time_actual timestamp, arr_time_actual timestamp",
    key=FLIGHT_NUMBER_TIME_KEY,
    event_time="dep_time_sched",
)
WEATHER = TableSpec(
    name="weather",
    version=1,
    schema=f"{READING_FIELDS}, {_INGEST_ORDER_FIELDS}",
    key=READING_KEY,
    precedence=_KEEP_FIRST_PRECEDENCE,
    event_time="weather_timestamp",
)
COMPLETE_WEATHER = TableSpec(
    name="complete_weather",
    version=1,
    schema=f"{READING_FIELDS}, ingest_seq bigint",
    key=READING_KEY,
    precedence=("~ingest_seq",),
    event_time="weather_timestamp",
)
HOME_WEATHER = TableSpec(
    name="home_weather",
    version=2,
    schema=READING_FIELDS,
    key=READING_KEY,
    event_time="weather_timestamp",
)
FORECASTS = TableSpec(
    name="forecasts",
    version=1,
    schema=f"{READING_FIELDS}, response_id bigint, position int, fetched_at timestamp",
    key=READING_KEY,
    precedence=("fetched_at", "response_id", "~position"),
    event_time="weather_timestamp",
)
FORECAST_EDITIONS = TableSpec(
    name="forecast_editions",
    version=1,
    schema=FORECASTS.schema,
    key=("response_id", "position", "weather_timestamp"),
    event_time="weather_timestamp",
)
PREDICTIONS = TableSpec(
    name="predictions",
    version=1,
    schema=(
        f"ingest_seq bigint, {FLIGHT_FIELDS}, {build_variable_ddl(WEATHER_VARIABLES, '_dep')}, has_weather boolean, "
        "predicted_dep_delay double, model_path string, inference_timestamp timestamp"
    ),
    key=DEPARTURE_KEY,
    precedence=("inference_timestamp", "ingest_seq"),
    event_time="dep_time_sched",
)

_COORDINATE_SCHEMA = "airport_iata string, lat double, lon double"
COORDINATE_CACHE = TableSpec(
    name="coordinate_cache", version=1, schema=_COORDINATE_SCHEMA, key=("airport_iata",)
)
DEPARTURE_AIRPORTS = TableSpec(
    name="departure_airports",
    version=1,
    schema=_COORDINATE_SCHEMA,
    key=("airport_iata",),
)


def flight_history(inputs: InputTables, store: str) -> KeyedTable:
    """Open the flight table in ``store``. A new store is seeded from the ``flights`` input."""
    return KeyedTable(inputs.spark, store, FLIGHTS).adopt(inputs.flights)


def weather_history(inputs: InputTables, store: str) -> KeyedTable:
    """Open the weather table in ``store``. A new store is seeded from the ``weather`` input."""
    return KeyedTable(inputs.spark, store, WEATHER).adopt(inputs.weather)


def to_ingest_batch(records: DataFrame) -> DataFrame:
    """Convert feed records to a batch for the flight or weather table, with response order determining precedence."""
    return records.withColumnRenamed("response_id", "ingest_seq")


def open_table(spark: SparkSession, store: str, name: str, version: int) -> KeyedTable:
    """Open an existing table by name and version, using the spec recorded in its latest commit."""
    commit, entry = CommitLog(spark, f"{store}/{name}/v{version}/_journal").latest()
    if not commit:
        raise NoDataError(f"{store} has no version {version} of a table named {name}.")
    return KeyedTable(spark, store, TableSpec(name, version, **entry["declaration"]))
