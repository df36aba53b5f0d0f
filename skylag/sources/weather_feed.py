"""Parse landed weather feed responses, whose ``hourly`` payload contains parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.functions.text import iso_timestamp, lower_code, normalize_code
from skylag.operators.columns import nan_to_null, with_columns_no_pushdown
from skylag.operators.dedup import first_per_key
from skylag.reporting import log_row_summary
from skylag.sources.schemas import READING_KEY, WEATHER_VARIABLES


def classify_payload(variables: Sequence[str]) -> Column:
    """Return ``failed`` if ``time`` is null or empty, ``ragged`` if any array differs from it in length, else ``ok``.

    A ragged payload is entirely unusable, because there is no way to tell which hours are missing.
    """
    is_ragged = " OR ".join(
        f"array_size(hourly.{name}) != array_size(hourly.time)" for name in variables
    )
    return F.expr(
        f"CASE WHEN coalesce(array_size(hourly.time), 0) = 0 THEN 'failed' WHEN {is_ragged} THEN 'ragged' ELSE 'ok' END"
    )


def explode_hourly(payloads: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Explode each valid payload into one row per array element, with its ``position``, ``time`` and variables."""
    arrays = [
        F.expr(f"coalesce(hourly.{name}, array()) AS {name}")
        for name in ("time", *variables)
    ]
    request_columns = [name for name in payloads.columns if name != "hourly"]
    return nan_to_null(
        payloads.filter(classify_payload(variables) == "ok")
        .select(
            *request_columns,
            F.posexplode(F.arrays_zip(*arrays)).alias("position", "element"),
        )
        .select(*request_columns, "position", "element.*")
    )


def parse_hourly_readings(
    responses: DataFrame, feed: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the ``archive`` or ``forecast`` readings with a valid timestamp from ``start`` to ``end``, inclusive.

    Duplicates are kept. Payloads outside the date range are pruned before exploding, based on their own timestamps
    rather than the requested dates. This is safe because ISO strings sort by date and a UTC offset shifts a timestamp
    by less than a day.
    """
    payloads = responses.filter(F.col("feed") == feed)
    predicate = F.isnotnull("weather_timestamp")
    if start is not None:
        payloads = payloads.filter(
            F.array_max("hourly.time") >= _format_shifted_date(start, -1)
        )
        predicate &= F.to_date("weather_timestamp") >= start
    if end is not None:
        payloads = payloads.filter(
            F.substring(F.array_min("hourly.time"), 1, 10)
            <= _format_shifted_date(end, 1)
        )
        predicate &= F.to_date("weather_timestamp") <= end
    exploded = explode_hourly(
        payloads.withColumn("airport_iata", lower_code("airport_iata")),
        WEATHER_VARIABLES,
    )
    readings = with_columns_no_pushdown(
        exploded, weather_timestamp=iso_timestamp("time")
    ).filter(predicate)
    return readings.select(
        "response_id", "position", "fetched_at", *READING_KEY, *WEATHER_VARIABLES
    )


def _format_shifted_date(day: date, offset_days: int) -> str:
    return date.fromordinal(
        min(max(day.toordinal() + offset_days, 1), date.max.toordinal())
    ).isoformat()


def load_hourly_readings(
    responses: DataFrame, feed: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Like :func:`parse_hourly_readings`, but for jobs: log failed and ragged responses requested for the period."""
    requested = responses.filter(F.col("feed") == feed)
    if start is not None and end is not None:
        requested = requested.filter(
            (F.col("start_date") <= end) & (F.col("end_date") >= start)
        )
    classified = requested.withColumn("state", classify_payload(WEATHER_VARIABLES))
    skipped = classified.filter("state != 'ok'").select(
        "response_id", "airport_iata", "state"
    )
    log_row_summary(skipped, f"Skipped weather {feed} responses")
    return parse_hourly_readings(responses, feed, start, end)


def parse_track_weather(
    payloads: DataFrame, variables: Sequence[str] | None = None
) -> DataFrame:
    """Build one time series per ``icao`` from cached daily payloads. ``variables`` defaults to all available ones.

    Readings are deduplicated on ``icao`` and ``epoch_sec``, keeping the first one cached. A payload is skipped as
    ragged if any of its arrays has the wrong length, even one that was not requested.
    """
    available = [
        name
        for name in payloads.schema["hourly"].dataType.fieldNames()
        if name != "time"
    ]
    variables = available if variables is None else variables
    if missing := [name for name in variables if name not in available]:
        raise NoDataError(f"The weather payloads have no list of {', '.join(missing)}.")
    exploded = explode_hourly(
        payloads.withColumn("icao", normalize_code("icao")), available
    )
    readings = (
        exploded.withColumnRenamed("time", "epoch_sec")
        .filter(F.isnotnull("epoch_sec"))
        .drop("day_utc")
    )
    key = ["icao", "epoch_sec"]
    return first_per_key(readings, key, ["payload_id", "position"]).select(
        *key, *variables
    )
