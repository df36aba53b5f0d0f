"""Lenient parsing of feed and user input. Malformed text becomes null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column

_TO_MINUTES = r"\d{4}-\d\d-\d\d[Tt ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_NUMBER_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})? *\z"


def lower_code(code: ColumnLike) -> Column:
    """Trim and lowercase a code. This is the storage format for IATA airport codes."""
    return F.lower(F.trim(code))


def normalize_code(code: ColumnLike) -> Column:
    """Trim and uppercase a code. Flight numbers and ICAO codes are stored this way; all codes are displayed this way."""
    return F.upper(F.trim(code))


def iso_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO timestamp with a ``T``, ``t`` or space separator. Applies the offset if present, else assumes UTC."""
    text = as_column(text)
    # Spark's cast rejects a lowercase "t" and accepts an offset only after the seconds.
    castable = F.when(text.rlike(rf"\A{_TO_MINUTES}(?:{_SECONDS}{_OFFSET}?)?\z"), text)
    normalized = castable.when(
        text.rlike(rf"\A{_TO_MINUTES}{_OFFSET}\z"), F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.upper(normalized).try_cast("timestamp")


def parse_number(text: ColumnLike, data_type: str = "double") -> Column:
    """Parse a decimal number. Special values such as ``NaN`` become null."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))


def whole_number(text: ColumnLike) -> Column:
    """Parse an integral value such as ``12``, ``-3`` or ``12.0`` as a bigint. Values such as ``12.5`` become null."""
    text = as_column(text)
    decimal_value = parse_number(text, "decimal(38,19)")
    int_value = decimal_value.try_cast("bigint")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        decimal_value == int_value, int_value
    )


def reported_delay(text: ColumnLike) -> Column:
    """Parse a delay in minutes. Feeds omit it for on-time flights, so null or empty text becomes 0."""
    return F.when(F.octet_length(text) > 0, whole_number(text)).otherwise(0)
