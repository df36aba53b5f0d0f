"""Date and time column expressions, in UTC."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Airport time-of-day bins as (name, first hour, last hour). All other hours fall in the night bin.
DAYTIME_BINS = (("morning", 6, 9), ("midday", 10, 15), ("evening", 16, 20))
BIN_NAMES = (*(name for name, _, _ in DAYTIME_BINS), "night")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC regardless of the system time zone."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def from_epoch(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_micros(
        F.try_multiply(as_column(seconds).cast("bigint"), F.lit(1_000_000))
    )


def epoch_day(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a date."""
    return F.to_date(from_epoch(seconds))


def day_start_epoch(day: ColumnLike) -> Column:
    """Return the start of a date (00:00:00) in epoch seconds."""
    return F.unix_date(day).cast("bigint") * DAY_SECONDS


def truncate_to_hour(time: ColumnLike) -> Column:
    """Truncate a timestamp to the hour. Plain arithmetic works in UTC and avoids ``date_trunc``'s calendar lookups."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, HOUR_SECONDS * 1_000_000))


def encode_hour_cyclical(time: ColumnLike) -> tuple[Column, Column]:
    """Encode the hour of day as sine and cosine, so that 23:00 is adjacent to 00:00."""
    angle = F.hour(time) * (2 * math.pi / 24)
    return F.sin(angle), F.cos(angle)


def operational_bin(time: ColumnLike) -> Column:
    """Map a timestamp to one of ``BIN_NAMES``. Nulls stay null."""
    bin_by_hour = [
        next(
            (name for name, first, last in DAYTIME_BINS if first <= hour <= last),
            "night",
        )
        for hour in range(24)
    ]
    return F.get(F.lit(bin_by_hour), F.hour(time))
