"""Model labels and display categories for delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column

# Longer delays mostly have technical causes and would mask the effect of weather.
MAX_DELAY_MINUTES = 180

# Bucket labels for flight-time deviations of up to 300 s, up to 900 s, and over 900 s.
NO_DELAY = "no delay expected"
SHORT_DELAY = "5-15 minutes"
LONG_DELAY = "over 15 minutes"


def clip_delay(minutes: ColumnLike) -> Column:
    """Clip the delay to between 0 and ``MAX_DELAY_MINUTES``, treating null as 0."""
    return F.least(F.greatest(minutes, F.lit(0)), F.lit(MAX_DELAY_MINUTES))


def log_delay(minutes: ColumnLike) -> Column:
    """Return ``ln(1 + delay)``, or null if the delay is null or negative."""
    minutes = as_column(minutes)
    return F.when(minutes >= 0, F.log1p(minutes))


def delay_severity(minutes: ColumnLike) -> Column:
    """Return the departure board colour: green below 5 minutes, amber below 15, otherwise red. Nulls stay null."""
    minutes = as_column(minutes)
    return (
        F.when(minutes < 5, "green")
        .when(minutes < 15, "amber")
        .when(minutes >= 15, "red")
    )


def deviation_bucket(seconds: ColumnLike) -> Column:
    """Return the bucket label for a flight-time deviation. Unlike in ``delay_severity``, upper bounds are inclusive."""
    seconds = as_column(seconds)
    return (
        F.when(seconds <= 300, NO_DELAY)
        .when(seconds <= 900, SHORT_DELAY)
        .when(seconds > 900, LONG_DELAY)
    )
