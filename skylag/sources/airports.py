"""Build the airport catalog and parse airport coordinates from JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.json import parse_json_entries, parse_json_object_array
from skylag.functions.text import lower_code, normalize_code
from skylag.operators.columns import nan_to_null, union_all
from skylag.operators.dedup import first_per_key
from skylag.operators.joins import anti_join
from skylag.reporting import log_row_summary
from skylag.session import create_summary_df

CATALOG_COLUMNS = (
    "icao",
    "iso_country",
    "iata_code",
    "name",
    "municipality",
    "type",
    "scheduled_service",
    "latitude_deg",
    "longitude_deg",
    "elevation_ft",
)


def build_airport_catalog(airports: DataFrame) -> DataFrame:
    """Deduplicate airports by upper-case ``icao``, keeping the lowest ``airport_id``."""
    normalized = (
        nan_to_null(airports)
        .filter(F.isnotnull("ident"))
        .withColumn("icao", normalize_code("ident"))
    )
    return first_per_key(normalized, ["icao"], ["airport_id"]).select(*CATALOG_COLUMNS)


def select_airports(
    catalog: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Filter the catalog to the given ICAO ``codes``, or by default to large and medium airports with scheduled service.

    Codes missing from the catalog are logged.
    """
    if codes is None:
        return catalog.filter(
            "scheduled_service = 'yes' AND type IN ('large_airport', 'medium_airport')"
        )
    icao_codes = sorted({code.strip().upper() for code in codes})
    requested = create_summary_df(
        catalog.sparkSession, [{"icao": code} for code in icao_codes], "icao string"
    )
    log_row_summary(
        anti_join(requested, catalog, ["icao"]),
        "Requested airports that are not in the catalog",
    )
    return catalog.filter(F.col("icao").isin(icao_codes))


def get_iata_coordinates(airports: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lon`` per upper-case ``iata_code``, dropping codes whose first entry lacks either."""
    normalized = nan_to_null(airports).withColumn(
        "iata_code", normalize_code("iata_code")
    )
    deduped = first_per_key(normalized, ["iata_code"], ["airport_id"])
    return deduped.selectExpr(
        "iata_code", "latitude_deg AS lat", "longitude_deg AS lon"
    ).dropna()


def parse_cached_coordinates(files: DataFrame) -> DataFrame:
    """Parse cache files that map airport codes to coordinates, keeping each airport's entry from the oldest file.

    Malformed files are logged and skipped.
    """
    members = parse_json_entries("body", "lat double, lon double").alias("members")
    caches = files.filter("kind = 'cache'").select("file_id", members)
    log_row_summary(
        caches.filter(F.isnull("members")).select("file_id"),
        "Malformed coordinate caches",
    )
    entries = caches.select("file_id", F.inline_outer("members"))
    coords = entries.select(
        lower_code("key").alias("airport_iata"), "value.*", "file_id"
    ).dropna()
    return first_per_key(coords, ["airport_iata"], ["file_id", "lat", "lon"])


def parse_lookup_coordinates(files: DataFrame) -> DataFrame:
    """Parse lookup feed responses into one row of coordinates per airport, using only each response's first result."""
    first_result = F.get(
        parse_json_object_array(
            "body", "struct<latitudeAirport double, longitudeAirport double>"
        ),
        0,
    )
    responses = files.filter("kind = 'lookup'").select(
        lower_code("airport_iata").alias("airport_iata"),
        first_result.alias("hit"),
        "file_id",
    )
    coords = responses.selectExpr(
        "airport_iata",
        "hit.latitudeAirport AS lat",
        "hit.longitudeAirport AS lon",
        "file_id",
    )
    return first_per_key(coords.dropna(), ["airport_iata"], ["file_id"])


def resolve_airport_coordinates(files: DataFrame) -> DataFrame:
    """Return each airport's coordinates and their source (``found_in``), preferring ``cache`` over ``lookup``."""
    candidates = union_all(
        parse_cached_coordinates(files).withColumns(
            {"found_in": F.lit("cache"), "choice": F.lit(1)}
        ),
        parse_lookup_coordinates(files).withColumns(
            {"found_in": F.lit("lookup"), "choice": F.lit(2)}
        ),
    )
    return first_per_key(candidates, ["airport_iata"], ["choice"]).select(
        "airport_iata", "lat", "lon", "found_in"
    )
