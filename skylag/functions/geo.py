"""Column expressions for map coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column

METRES_PER_DEGREE = 111_320
# Markers are placed in a ring around their airport, with an inner radius of 250 m and a width of 750 m.
RING_INNER_METRES, RING_WIDTH_METRES = 250, 750
# Lower bound on cos(latitude), which prevents very large longitude offsets near the poles.
MIN_LONGITUDE_SCALE = 0.3


def marker_position(
    code: ColumnLike, lat: ColumnLike, lon: ColumnLike
) -> tuple[Column, Column]:
    """Return the latitude and longitude with deterministic jitter from a hash of ``code``, so markers are stable."""
    code_hash = F.conv(F.substring(F.md5(code), 1, 8), 16, 10).cast("bigint")
    bearing = F.radians(F.pmod(code_hash, F.lit(360)))
    offset_metres = F.pmod(code_hash, F.lit(RING_WIDTH_METRES)) + RING_INNER_METRES
    longitude_scale = F.greatest(F.cos(F.radians(lat)), F.lit(MIN_LONGITUDE_SCALE))
    return (
        as_column(lat) + offset_metres * F.sin(bearing) / METRES_PER_DEGREE,
        as_column(lon)
        + offset_metres * F.cos(bearing) / (longitude_scale * METRES_PER_DEGREE),
    )
