"""Data quality queries for duplicates, failed responses and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.plans import audits, coverage, flights
from skylag.queries.feeds import airport_selection
from skylag.queries.settings import HISTORY_END, HISTORY_START, RUN_DATE
from skylag.queries.tracks import valid_tracks
from skylag.reporting import log_row_summary
from skylag.sources.airports import build_airport_catalog
from skylag.sources.inputs import InputTables
from skylag.sources.schedule_feed import parse_flight_records, load_flight_records


def dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on flight number and scheduled departure, keeping the first row and a row count."""
    return flights.deduplicate_reloads(
        InputTables(spark, data_dir).flights, n_copies=F.count("*")
    )


def dedup_codeshares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate codeshares to the first row per physical flight, with counts of rows and distinct flight numbers."""
    aggregations = {
        "n_copies": F.count("*"),
        "n_numbers": F.count_distinct("flight_iata"),
    }
    return flights.physical_flights(
        InputTables(spark, data_dir).flights, **aggregations
    )


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schedule requests returned records and which need a retry."""
    return audits.audit_schedule_responses(
        InputTables(spark, data_dir).read("history_responses")
    )


def weather_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weather requests returned usable hourly readings and which need a retry."""
    return audits.weather_response_audit(
        InputTables(spark, data_dir).read("weather_responses")
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, codeshared, delayed and incomplete feed records, and log the first few incomplete ones."""
    records = load_flight_records(
        InputTables(spark, data_dir).read("history_responses")
    )
    log_row_summary(audits.incomplete_records(records), "Incomplete schedule records")
    return audits.audit_records(records)


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete feed records and the fields each one is missing."""
    return audits.incomplete_records(
        parse_flight_records(InputTables(spark, data_dir).read("history_responses"))
    )


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of marketed and physical flights in the history, per airport and month."""
    return audits.audit_duplicates_approx(InputTables(spark, data_dir).flights)


def backfill_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flights and empty days in each backfill request range, per airport."""
    return coverage.compute_request_range_coverage(
        InputTables(spark, data_dir).flights, HISTORY_START, HISTORY_END
    )


def airport_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data received for each selected airport's track requests over the last three days."""
    return coverage.airport_day_coverage(
        airport_selection(spark, data_dir),
        InputTables(spark, data_dir).tracks,
        RUN_DATE,
    )


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airports, dates and hours for which flights require weather data, and how much is missing."""
    inputs = InputTables(spark, data_dir)
    return coverage.weather_demand(inputs.flights, inputs.weather)


def airports_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure airports with no stored weather readings."""
    inputs = InputTables(spark, data_dir)
    return coverage.find_airports_without_weather(inputs.flights, inputs.weather)


def missing_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport-days of weather that must be fetched to cover all valid tracks."""
    inputs = InputTables(spark, data_dir)
    catalog = build_airport_catalog(inputs.read("airports"))
    return coverage.missing_weather_days(
        valid_tracks(spark, data_dir), catalog, inputs.read("track_weather")
    )


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport codes in tracks and scenarios that are missing from the airport catalog."""
    inputs = InputTables(spark, data_dir)
    return coverage.unknown_airports(
        inputs.tracks,
        inputs.read("scenarios"),
        build_airport_catalog(inputs.read("airports")),
    )
