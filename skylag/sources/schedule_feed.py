"""Parse landed schedule feed responses: historical flights as JSON bodies, and timetable snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.json import parse_json_strict, parse_json_object_array
from skylag.functions.text import (
    iso_timestamp,
    lower_code,
    reported_delay,
    normalize_code,
)
from skylag.operators.columns import with_columns_no_pushdown
from skylag.reporting import log_row_summary
from skylag.session import repartition_small_scan, materialize

_ENDPOINT_SCHEMA = (
    "struct<iataCode string, scheduledTime string, actualTime string, delay string>"
)
# Only the fields used downstream. Delays are read as strings because the feed sends them both quoted and unquoted.
RECORD_SCHEMA = (
    f"struct<status string, departure {_ENDPOINT_SCHEMA}, arrival {_ENDPOINT_SCHEMA}, "
    "airline struct<name string, iataCode string>, flight struct<iataNumber string>>"
)
ENDPOINT_FIELDS = {"dep": "departure", "arr": "arrival"}
REQUEST_KEY = ("airport_iata", "direction", "date_from", "date_to")
RECORD_ORDER = ("response_id", "position")


def parse_raw_records(responses: DataFrame) -> DataFrame:
    """Explode each valid JSON array body into one row per object: the request columns, ``position`` and ``record``."""
    return _explode_records(_parse_responses(responses, RECORD_SCHEMA)).filter(
        F.isnotnull("record")
    )


def parse_flight_records(responses: DataFrame) -> DataFrame:
    """Flatten the output of :func:`parse_raw_records` into typed flight rows with normalized codes."""
    return (
        parse_raw_records(responses).withColumns(_build_flight_columns()).drop("record")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``n_records`` and ``outcome`` (``records``, ``empty``, ``error`` or ``unreadable``) to each response."""
    return _add_outcome_columns(
        _parse_responses(responses, "struct<status string>")
    ).drop("body", "records")


def load_flight_records(responses: DataFrame) -> DataFrame:
    """Like :func:`parse_flight_records`, but for jobs: parse each body only once and log skipped responses."""
    exploded = _explode_records(
        _add_outcome_columns(_parse_responses(responses, RECORD_SCHEMA))
    )
    records = materialize(
        exploded.withColumns(
            {**_build_flight_columns(), "record": F.isnotnull("record")}
        )
    )
    skipped = records.filter("outcome != 'records' AND coalesce(position, 0) = 0")
    log_row_summary(
        skipped.select("response_id", "airport_iata", "outcome"),
        "Skipped schedule responses",
    )
    return records.filter("record").drop("record", "outcome", "n_records")


def _parse_responses(responses: DataFrame, record_schema: str) -> DataFrame:
    return repartition_small_scan(responses).withColumns(
        {
            "airport_iata": lower_code("airport_iata"),
            "records": parse_json_object_array("body", record_schema),
        }
    )


def _explode_records(parsed: DataFrame) -> DataFrame:
    # Use posexplode_outer: with posexplode, Spark infers a filter on the array and reparses every body to evaluate it.
    return parsed.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    ).drop("body", "records")


def _add_outcome_columns(parsed: DataFrame) -> DataFrame:
    is_blank = F.isnull("body") | F.col("body").rlike(r"\A\s*\z")
    outcome = (
        F.when(F.col("n_records") > 0, "records")
        .when(F.isnotnull("records") | is_blank, "empty")
        .when(
            F.map_contains_key(
                parse_json_strict("body", "map<string,string>"), "error"
            ),
            "error",
        )
        .otherwise("unreadable")
    )
    n_records = F.coalesce(F.array_size(F.array_compact("records")), F.lit(0)).cast(
        "bigint"
    )
    return parsed.withColumn("n_records", n_records).withColumn("outcome", outcome)


def _build_flight_columns() -> dict[str, Column]:
    columns = {
        "flight_iata": normalize_code("record.flight.iataNumber"),
        "airline": F.col("record.airline.name"),
    }
    for prefix, struct_name in ENDPOINT_FIELDS.items():
        columns[f"{prefix}_airport"] = lower_code(f"record.{struct_name}.iataCode")
        columns[f"{prefix}_time_sched"] = iso_timestamp(
            f"record.{struct_name}.scheduledTime"
        )
        columns[f"{prefix}_time_actual"] = iso_timestamp(
            f"record.{struct_name}.actualTime"
        )
        columns[f"{prefix}_delay"] = reported_delay(f"record.{struct_name}.delay")
    return columns


def flatten_timetable(timetable: DataFrame) -> DataFrame:
    """Flatten timetable rows to the flight table's column names, leaving the feed's values as raw strings."""
    fields = {"airport": "iata_code", "time_sched": "scheduled_time", "delay": "delay"}
    endpoint_exprs = [
        f"{struct_name}.{field} AS {prefix}_{name}"
        for prefix, struct_name in ENDPOINT_FIELDS.items()
        for name, field in fields.items()
    ]
    return timetable.selectExpr(
        "ingest_seq",
        "airport_iata",
        "fetched_at",
        "flight.iata_number AS flight_iata",
        "airline.name AS airline",
        *endpoint_exprs,
    )


def parse_timetable_flights(timetable: DataFrame) -> DataFrame:
    """Parse timetable rows into typed flight rows with normalized codes."""
    typed_columns = {
        "airport_iata": lower_code("airport_iata"),
        "flight_iata": normalize_code("flight_iata"),
    }
    for prefix in ENDPOINT_FIELDS:
        for name, parse in (
            ("airport", lower_code),
            ("time_sched", iso_timestamp),
            ("delay", reported_delay),
        ):
            typed_columns[f"{prefix}_{name}"] = parse(f"{prefix}_{name}")
    return with_columns_no_pushdown(flatten_timetable(timetable), **typed_columns)
