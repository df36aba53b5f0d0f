"""Display labels and feature encodings for weather values."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column

# Maps each WMO weather interpretation code to its (description, icon).
WMO_CONDITIONS = {
    0: ("Clear sky", "☀️"),
    1: ("Mainly clear", "🌤️"),
    2: ("Partly cloudy", "⛅"),
    3: ("Overcast", "☁️"),
    45: ("Fog", "🌫️"),
    48: ("Rime fog", "🌫️"),
    51: ("Light drizzle", "🌦️"),
    53: ("Moderate drizzle", "🌧️"),
    55: ("Dense drizzle", "🌧️"),
    56: ("Freezing drizzle", "🌧️"),
    57: ("Freezing drizzle", "🌧️"),
    61: ("Slight rain", "🌧️"),
    63: ("Moderate rain", "🌧️"),
    65: ("Heavy rain", "🌧️"),
    66: ("Freezing rain", "🌨️"),
    67: ("Freezing rain", "🌨️"),
    71: ("Slight snow", "❄️"),
    73: ("Moderate snow", "❄️"),
    75: ("Heavy snow", "❄️"),
    80: ("Slight rain showers", "🌧️"),
    81: ("Moderate rain showers", "🌧️"),
    82: ("Violent rain showers", "🌧️"),
    95: ("Thunderstorm", "⛈️"),
    96: ("Thunderstorm w/ hail", "⛈️"),
    99: ("Severe thunderstorm", "⛈️"),
}

# The eight compass sectors, clockwise from north.
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _lookup_by_code(code: ColumnLike, mapping: Mapping[int, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))),
        as_column(code),
    )


def condition_description(code: ColumnLike) -> Column:
    """Return the description for a WMO code, or ``Unknown`` if the code is null or unrecognized."""
    descriptions = {
        wmo_code: description for wmo_code, (description, _) in WMO_CONDITIONS.items()
    }
    return F.coalesce(_lookup_by_code(code, descriptions), F.lit("Unknown"))


def condition_icon(code: ColumnLike) -> Column:
    """Return the icon for a WMO code, or a globe icon if the code is null or unrecognized."""
    icons = {wmo_code: icon for wmo_code, (_, icon) in WMO_CONDITIONS.items()}
    return F.coalesce(_lookup_by_code(code, icons), F.lit("🌍"))


def wind_compass(degrees: ColumnLike) -> Column:
    """Map a direction to its 45-degree compass sector, where N covers [-22.5, 22.5). Returns ``?`` if missing."""
    degrees = as_column(degrees)
    sector = F.floor(F.pmod(degrees + 22.5, F.lit(360.0)) / 45).cast("int")
    return F.when(
        F.abs(degrees) < math.inf, F.get(F.lit(COMPASS_POINTS), sector)
    ).otherwise("?")


def encode_wind_direction(degrees: ColumnLike) -> tuple[Column, Column]:
    """Encode a direction as sine and cosine, so that 359 degrees is close to 1 degree."""
    angle = F.radians(degrees)
    return F.sin(angle), F.cos(angle)


def format_utc_time(time: ColumnLike) -> Column:
    """Format a timestamp as a time of day, such as ``06:30 UTC``."""
    return F.date_format(time, "HH:mm 'UTC'")


def format_forecast_line(
    time: ColumnLike,
    description: ColumnLike,
    temperature: ColumnLike,
    wind: ColumnLike,
    precipitation: ColumnLike,
) -> Column:
    """Format one line of a weather report. All three measurements are omitted if any of them is null."""
    is_complete = (
        F.isnotnull(temperature) & F.isnotnull(wind) & F.isnotnull(precipitation)
    )
    measurements = F.format_string(
        ", Temp %.1f°C, Wind %.1f km/h, Precip %.1f mm",
        temperature,
        wind,
        precipitation,
    )
    return F.concat(
        format_utc_time(time),
        F.lit(": "),
        description,
        F.when(is_complete, measurements).otherwise(""),
    )
