"""Readers that parse raw files, landed by a fetcher or a user, into the input table schemas.

Each feed response is one file, stored under partition directories that identify its request, such as
``airport_iata=qxa/direction=departure/date_from=2026-01-07/date_to=2026-01-07/answer.json``. A fetcher may add
``fetched_at=`` and ``response_id=`` directories; these default to the file's landing time and load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.json import parse_json_object_array
from skylag.operators.columns import conform_to_schema
from skylag.operators.ordering import with_rank
from skylag.reporting import log_row_summary
from skylag.sources.exports import read_foreign_csv
from skylag.sources.landed_files import LandedFiles, extract_partition_value
from skylag.sources.schemas import (
    INPUT_SCHEMAS,
    SCENARIO_FIELDS,
    TRACK_WEATHER_VARIABLES,
    WEATHER_VARIABLES,
    build_hourly_schema,
)


def response_id() -> Column:
    """Return a listed file's response ID: its ``response_id=`` partition value, falling back to ``file_id``."""
    return F.coalesce(
        extract_partition_value("response_id").try_cast("bigint"), "file_id"
    )


def schedule_responses(files: LandedFiles) -> DataFrame:
    """Read ``history_responses`` from ``airport_iata=/direction=/date_from=/date_to=`` partitions."""
    return files.bodies("airport_iata", "direction", "date_from", "date_to").withColumn(
        "response_id", response_id()
    )


def timetable_snapshots(files: LandedFiles) -> DataFrame:
    """Read ``timetable`` from ``airport_iata=`` partitions."""
    endpoint_schema = "struct<iataCode string, scheduledTime string, delay string, terminal string, gate string>"
    flight_fields = (
        "status string, flight struct<iataNumber string>, airline struct<name string>"
    )
    return _explode_json_arrays(
        files.bodies("airport_iata"),
        f"{flight_fields}, departure {endpoint_schema}, arrival {endpoint_schema}",
    )


def weather_responses(files: LandedFiles) -> DataFrame:
    """Read ``weather_responses`` from ``airport_iata=/feed=/start_date=/end_date=`` partitions."""
    bodies = files.bodies("airport_iata", "feed", "start_date", "end_date")
    return _parse_hourly_payload(
        bodies, build_hourly_schema("string", WEATHER_VARIABLES)
    ).withColumn("response_id", response_id())


def track_sightings(files: LandedFiles) -> DataFrame:
    """Read ``tracks`` from ``query_airport_icao=/direction=/day_utc=`` partitions."""
    renames = {
        "firstSeen": "first_seen",
        "lastSeen": "last_seen",
        "estDepartureAirport": "est_departure_airport",
        "estArrivalAirport": "est_arrival_airport",
    }
    fields = ", ".join(f"{name} string" for name in ("icao24", "callsign", *renames))
    return _explode_json_arrays(
        files.bodies("query_airport_icao", "direction", "day_utc"), fields
    ).withColumnsRenamed(renames)


def track_weather(files: LandedFiles) -> DataFrame:
    """Read ``track_weather`` from ``icao=/day_utc=`` partitions."""
    payloads = _parse_hourly_payload(
        files.bodies("icao", "day_utc"),
        build_hourly_schema("bigint", TRACK_WEATHER_VARIABLES),
    )
    return payloads.withColumn("payload_id", F.col("file_id"))


def coordinate_files(files: LandedFiles) -> DataFrame:
    """Read ``coordinate_files`` from ``kind=cache/*.json`` and ``kind=lookup/<airport>.json``."""
    lookup_airport = F.when(
        F.col("kind") == "lookup", F.regexp_extract("file", r"/([^/.]+)[^/]*$", 1)
    )
    return files.bodies("kind").withColumn("airport_iata", lookup_airport)


def scenario_lists(files: LandedFiles) -> DataFrame:
    """Read ``scenarios`` from JSON files that each contain an array of scenarios."""
    return _explode_json_arrays(files.bodies(), SCENARIO_FIELDS)


def airport_catalogs(files: LandedFiles) -> DataFrame:
    """Read ``airports`` from CSV files with the same header, assigning ``airport_id`` in file and row order."""
    reader = files.listing.sparkSession.read.format("csv").options(
        header=True, escape='"', multiLine=True
    )
    numbered_df = with_rank(files.rows(reader), ["file_id"], ["serial"], "line")
    return numbered_df.withColumn("airport_id", F.expr("shiftleft(file_id, 31) + line"))


def station_readings(files: LandedFiles) -> DataFrame:
    """Read ``station_readings`` from ``airport_iata=/station_id=`` partitions of CSV with header ``time,temp,wspd``."""
    reader = files.listing.sparkSession.read.format("csv").schema(
        "time string, temp string, wspd string"
    )
    raw_df = files.rows(
        reader.options(header=True, enforceSchema=False)
    ).withColumnRenamed("time", "reading_time")
    readings = raw_df.withColumns(
        {name: extract_partition_value(name) for name in ("airport_iata", "station_id")}
    )
    return conform_to_schema(
        readings, f"{INPUT_SCHEMAS['station_readings']}, file_id bigint"
    )


def read_scenario_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``scenarios`` from one or more JSON files that each contain an array of scenarios."""
    return conform_to_input_schema(
        scenario_lists(LandedFiles.find(spark, path)), "scenarios"
    )


def read_airport_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``airports`` from CSV, matching columns by name. If absent, ``airport_id`` is generated in row order."""
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    if "airport_id" not in raw_df.columns:
        # A multi-line CSV file is not splittable, so one task reads it and the generated IDs follow its row order.
        raw_df = raw_df.withColumn("airport_id", F.monotonically_increasing_id())
    return conform_to_input_schema(raw_df, "airports")


def read_track_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the label and every ``wx_`` feature column present in a track dataset CSV.

    If there is no ``ingest_seq`` column, rows are identified by a hash of their raw values.
    """
    raw_df = read_foreign_csv(spark, path)
    if "ingest_seq" not in raw_df.columns:
        raw_df = raw_df.withColumn("ingest_seq", F.xxhash64("*"))
    feature_fields = [
        f"`{name}` double" for name in raw_df.columns if name.startswith("wx_")
    ]
    return conform_to_schema(
        raw_df,
        ", ".join(
            ["ingest_seq bigint", "flight_time_diff_sec double", *feature_fields]
        ),
    )


def conform_to_input_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` with exactly the columns and types of the given input table."""
    return conform_to_schema(df, INPUT_SCHEMAS[table], required=())


def _explode_json_arrays(files: DataFrame, fields: str) -> DataFrame:
    """Explode each file's JSON array into one row per object, with an ``ingest_seq``. Log files with no valid array."""
    parsed = files.withColumn(
        "elements", parse_json_object_array("body", f"struct<{fields}>")
    )
    log_row_summary(
        parsed.filter(F.isnull("elements")).select("file"),
        "Files that hold no complete JSON list",
    )
    exploded = parsed.select(*files.columns, F.posexplode_outer("elements")).filter(
        F.isnotnull("col")
    )
    return exploded.selectExpr(
        *files.columns, "shiftleft(file_id, 31) + pos AS ingest_seq", "col.*"
    )


def _parse_hourly_payload(files: DataFrame, hourly_schema: str) -> DataFrame:
    return files.withColumn(
        "hourly", F.from_json("body", f"hourly {hourly_schema}")["hourly"]
    )


# The reader for each input table that can be built from raw files. Every output row carries its source ``file_id``.
LANDING_READERS = {
    "history_responses": schedule_responses,
    "timetable": timetable_snapshots,
    "weather_responses": weather_responses,
    "tracks": track_sightings,
    "track_weather": track_weather,
    "coordinate_files": coordinate_files,
    "scenarios": scenario_lists,
    "airports": airport_catalogs,
    "station_readings": station_readings,
}
