"""Data quality audits for the source feeds and the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import iso_timestamp, lower_code
from skylag.operators.joins import lookup_join
from skylag.operators.statistics import approx_distinct
from skylag.plans.flights import filter_known_departures
from skylag.session import materialize
from skylag.sources.schedule_feed import (
    RECORD_ORDER,
    REQUEST_KEY,
    parse_raw_records,
    classify_responses,
)
from skylag.sources.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_NUMBER_TIME_KEY,
    PHYSICAL_FLIGHT_KEY,
    WEATHER_VARIABLES,
)
from skylag.sources.weather_feed import classify_payload

_INCOMPLETE_PREDICATE = " OR ".join(f"{name} IS NULL" for name in FLIGHT_COLUMNS)


def audit_schedule_responses(responses: DataFrame) -> DataFrame:
    """Classify each schedule response and set ``needs_refetch`` if no response to its request contained records."""
    outcomes = classify_responses(responses).select(
        "response_id", *REQUEST_KEY, "outcome", "n_records"
    )
    return _with_refetch_flag(outcomes, REQUEST_KEY, "records")


def weather_response_audit(responses: DataFrame) -> DataFrame:
    """Classify each weather response and count its usable hours.

    ``needs_refetch`` is set if no response to the same request is valid.
    """
    request_key = ("airport_iata", "feed", "start_date", "end_date")
    n_parseable_hours = F.array_size(
        F.filter("hourly.time", lambda text: iso_timestamp(text).isNotNull())
    )
    outcomes = responses.withColumns(
        {
            "airport_iata": lower_code("airport_iata"),
            "outcome": classify_payload(WEATHER_VARIABLES),
        }
    ).withColumn(
        "n_hours",
        F.when(F.col("outcome") == "ok", n_parseable_hours).otherwise(0).cast("bigint"),
    )
    return _with_refetch_flag(
        outcomes.select("response_id", *request_key, "outcome", "n_hours"),
        request_key,
        "ok",
    )


def _with_refetch_flag(
    outcomes: DataFrame, request_key: tuple[str, ...], success_outcome: str
) -> DataFrame:
    outcomes = materialize(outcomes)
    refetch_flags = outcomes.groupBy(*request_key).agg(
        F.bool_and(F.col("outcome") != success_outcome).alias("needs_refetch")
    )
    return lookup_join(outcomes, refetch_flags, request_key)


def audit_records(records: DataFrame) -> DataFrame:
    """Count physical flights and duplicate, delayed and incomplete records per requested airport and direction."""
    return records.groupBy("airport_iata", "direction").agg(
        F.count("*").alias("n_records"),
        (F.count("*") - F.count_distinct(F.struct(*FLIGHT_NUMBER_TIME_KEY))).alias(
            "n_repeats"
        ),
        F.count_distinct(F.struct(*PHYSICAL_FLIGHT_KEY)).alias("n_physical"),
        F.expr("count_if(arr_delay > 0) AS n_delayed"),
        F.expr(
            "count_if(dep_time_sched IS NULL OR arr_time_sched IS NULL) AS n_bad_time"
        ),
        F.expr(f"count_if({_INCOMPLETE_PREDICATE}) AS n_incomplete"),
    )


def incomplete_records(records: DataFrame) -> DataFrame:
    """Return the records with a null in any flight table column, listing those columns in ``lacking``."""
    null_columns = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in FLIGHT_COLUMNS]
    )
    return records.filter(_INCOMPLETE_PREDICATE).select(
        *RECORD_ORDER, "flight_iata", null_columns.alias("lacking")
    )


def airline_arrivals(responses: DataFrame, airline_code: str) -> DataFrame:
    """Return one airline's arrivals with their raw feed values, using ``N/A`` for missing values."""
    arrivals = parse_raw_records(responses.filter("direction = 'arrival'"))
    return arrivals.filter(
        lower_code("record.airline.iataCode") == airline_code.strip().lower()
    ).selectExpr(
        *RECORD_ORDER,
        "upper(airport_iata) AS airport_iata",
        "date_from",
        "coalesce(record.flight.iataNumber, 'N/A') AS flight_number",
        "coalesce(record.status, 'N/A') AS status",
        "coalesce(record.arrival.scheduledTime, 'N/A') AS scheduled_arrival",
    )


def audit_duplicates_approx(flights: DataFrame) -> DataFrame:
    """Count stored rows and estimate the distinct marketed and physical flights per airport and month."""
    month = F.trunc(F.to_date("dep_time_sched"), "month").alias("dep_month")
    return (
        filter_known_departures(flights)
        .groupBy("dep_airport", month)
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct(*FLIGHT_NUMBER_TIME_KEY).alias("n_marketed"),
            approx_distinct(*PHYSICAL_FLIGHT_KEY).alias("n_physical"),
        )
    )
