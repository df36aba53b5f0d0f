"""Load and validate user-defined what-if flight scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import iso_timestamp, normalize_code
from skylag.operators.columns import nan_to_null
from skylag.reporting import log_row_summary

_REQUIRED_COLUMNS = (
    "origin_icao",
    "origin_lat",
    "origin_lon",
    "dest_icao",
    "dest_lat",
    "dest_lon",
    "takeoff_ts",
    "landing_ts",
)


def load_scenarios(scenarios: DataFrame) -> DataFrame:
    """Flatten scenarios, logging and dropping those without both airports, their coordinates and valid timestamps.

    Timestamps are converted to epoch seconds. A missing ``flight_id`` is built from the raw airport codes and the
    takeoff time.
    """
    takeoff_ts = F.unix_seconds(iso_timestamp("takeoff_iso"))
    default_id = F.concat_ws(
        "-", "origin.icao", "destination.icao", takeoff_ts.cast("string")
    )
    columns = {
        "flight_id": F.coalesce("flight_id", default_id),
        "takeoff_ts": takeoff_ts,
    }
    columns["landing_ts"] = F.unix_seconds(iso_timestamp("landing_iso"))
    for prefix, struct_name in (("origin", "origin"), ("dest", "destination")):
        columns[f"{prefix}_icao"] = normalize_code(f"{struct_name}.icao")
        columns[f"{prefix}_lat"] = F.col(f"{struct_name}.lat")
        columns[f"{prefix}_lon"] = F.col(f"{struct_name}.lon")
    flat_df = nan_to_null(
        scenarios.withColumns(columns).select(
            "ingest_seq", "flight_id", *_REQUIRED_COLUMNS
        )
    )
    missing = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in _REQUIRED_COLUMNS]
    )
    log_row_summary(
        flat_df.select("ingest_seq", missing.alias("lacking")).filter("lacking != ''"),
        "Invalid scenarios",
    )
    return flat_df.dropna(subset=list(_REQUIRED_COLUMNS))
