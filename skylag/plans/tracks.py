"""Transformations for observed flight tracks: cleaning, route duration baselines, and take-off and landing weather."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column
from skylag.functions.times import from_epoch, truncate_to_hour
from skylag.operators.columns import union_all
from skylag.operators.dedup import first_per_key
from skylag.operators.joins import lookup_join
from skylag.operators.ordering import (
    POSITION,
    ROW_COUNT,
    with_global_row_number,
    with_trailing_aggregates,
)
from skylag.operators.statistics import compute_medians
from skylag.operators.timeseries import (
    interpolate_from_day,
    group_readings_by_day,
    group_readings_by_hour,
)
from skylag.session import repartition_small_scan, materialize
from skylag.sources.schemas import TRACK_WEATHER_VARIABLES

ROUTE_KEYS = ("origin_airport_icao", "destination_airport_icao")
DURATION_COLUMN = "real_flight_time_sec"
# Exclusive bounds on a valid flight duration: ten minutes and ten hours.
MIN_DURATION_SEC, MAX_DURATION_SEC = 600, 36_000
BASELINE_WINDOW_SIZE = 30
# Maps each weather snapshot name to its offset in minutes before the event.
SNAPSHOT_MINUTES = {"t0": 0, "tminus15": 15, "tminus30": 30}
# Maps a flight endpoint to its airport and event time in epoch seconds.
Events = Mapping[str, tuple[ColumnLike, ColumnLike]]

DATASET_COLUMNS = (
    "ingest_seq",
    "icao24",
    "callsign",
    *ROUTE_KEYS,
    "expected_takeoff_time_utc",
    "actual_takeoff_time_utc",
    "expected_flight_time_sec",
    DURATION_COLUMN,
    "flight_time_diff_sec",
    "landing_time_utc",
    "day_utc",
    *[
        f"{endpoint}_{field}"
        for endpoint in ("origin", "dest")
        for field in ("airport_name", "lat", "lon")
    ],
    "query_airport_icao",
    "direction",
    "baseline_source",
)


def get_snapshot_feature_names(
    variables: Sequence[str] = TRACK_WEATHER_VARIABLES,
) -> list[str]:
    """Return the weather snapshot feature names, such as ``wx_dest_tminus15_visibility``."""
    return [
        f"wx_{endpoint}_{lag}_{name}"
        for endpoint in ("origin", "dest")
        for lag in SNAPSHOT_MINUTES
        for name in variables
    ]


def get_snapshot_variables(features: Sequence[str]) -> list[str]:
    """Extract the distinct weather variables from names produced by :func:`get_snapshot_feature_names`."""
    return list(dict.fromkeys(name.split("_", 3)[-1] for name in features))


def valid_tracks(tracks: DataFrame, selected_airports: DataFrame) -> DataFrame:
    """Return deduplicated tracks with a known destination and a valid duration for ``selected_airports``.

    The queried airport and at least one of origin and destination must be selected. The origin may be null. A flight
    reported as both a departure and an arrival keeps both rows.
    """
    renamed = tracks.withColumnsRenamed(
        dict(zip(["est_departure_airport", "est_arrival_airport"], ROUTE_KEYS))
    )
    candidates = renamed.withColumn(
        DURATION_COLUMN, F.try_subtract("last_seen", "first_seen")
    ).filter(
        f"destination_airport_icao IS NOT NULL AND {DURATION_COLUMN} > {MIN_DURATION_SEC} AND {DURATION_COLUMN} < {MAX_DURATION_SEC}"
    )
    for role, airport_col in zip(
        ("request", "origin", "dest"), ("query_airport_icao", *ROUTE_KEYS)
    ):
        candidates = lookup_join(
            candidates,
            selected_airports.selectExpr("icao", f"icao AS {role}_match"),
            {"icao": airport_col},
        )
    matched = candidates.filter(
        "request_match IS NOT NULL AND coalesce(origin_match, dest_match) IS NOT NULL"
    )
    dedup_key = (
        "query_airport_icao",
        "direction",
        "day_utc",
        "icao24",
        "callsign",
        *ROUTE_KEYS,
        "first_seen",
        "last_seen",
    )
    grouped = matched.groupBy(*dedup_key, DURATION_COLUMN)
    return grouped.agg(F.min("ingest_seq").alias("ingest_seq")).select(
        "ingest_seq", *dedup_key, DURATION_COLUMN
    )


def deduplicate_sightings(valid_tracks: DataFrame) -> DataFrame:
    """Keep the first ingested track per aircraft and time range, so a flight seen at both endpoints counts once."""
    return first_per_key(
        valid_tracks, ["icao24", "first_seen", "last_seen"], ["ingest_seq"]
    )


def route_medians(valid_tracks: DataFrame) -> DataFrame:
    """Compute the exact median duration per route, along with the overall median."""
    histogram = materialize(valid_tracks.groupBy(*ROUTE_KEYS, DURATION_COLUMN).count())
    overall_median = (
        compute_medians(histogram, [], DURATION_COLUMN, "count")
        .select("median")
        .scalar()
    )
    route_medians = compute_medians(
        histogram, ROUTE_KEYS, DURATION_COLUMN, "count"
    ).filter(F.isnotnull("origin_airport_icao"))
    return route_medians.toDF(*ROUTE_KEYS, "n_tracks", "route_median_sec").withColumn(
        "overall_median_sec", overall_median
    )


def estimate_route_medians(
    valid_tracks: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`route_medians` with quantile sketches, within a relative error of ``rank_error``."""
    median = F.percentile_approx(DURATION_COLUMN, 0.5, int(1 / rank_error)).cast(
        "double"
    )
    grouped = valid_tracks.groupingSets([ROUTE_KEYS, []], *ROUTE_KEYS)
    estimates = materialize(
        grouped.agg(F.count("*").alias("n_tracks"), median.alias("route_median_sec"))
    )
    # Every valid track has a destination, so the row with a null destination is the grand total.
    overall_median = (
        estimates.filter(F.isnull("destination_airport_icao"))
        .select("route_median_sec")
        .scalar()
    )
    return estimates.filter(F.isnotnull("origin_airport_icao")).withColumn(
        "overall_median_sec", overall_median
    )


def with_expected_duration(
    valid_tracks: DataFrame, window: int = BASELINE_WINDOW_SIZE
) -> DataFrame:
    """Add the median duration of the route's previous ``window`` tracks, and the track's deviation from it.

    ``baseline_source`` is ``rolling``, or ``none`` if the origin is null. A route's first track has no history and
    falls back to the full-route median (``route``), which leaks future data; filter on the column where that matters.
    """
    return _with_baseline(_with_route_position(valid_tracks), window)


def _with_route_position(valid_tracks: DataFrame) -> DataFrame:
    return with_global_row_number(
        valid_tracks, [*ROUTE_KEYS, "first_seen", "ingest_seq"]
    )


def _with_baseline(numbered: DataFrame, window: int) -> DataFrame:
    windowed = with_trailing_aggregates(
        numbered, ROUTE_KEYS, window, previous=F.collect_list(DURATION_COLUMN)
    )
    rolling_medians = windowed.withColumn(
        "previous", F.sort_array("previous")
    ).withColumn(
        "rolling",
        F.expr(
            "(get(previous, (size(previous) - 1) >> 1) + get(previous, size(previous) >> 1)) / 2"
        ),
    )
    # Both sides have one row per route, so this join has no key skew and needs no extra shuffle.
    first_tracks = first_per_key(numbered, ROUTE_KEYS, [POSITION]).join(
        compute_medians(numbered, ROUTE_KEYS, DURATION_COLUMN), list(ROUTE_KEYS), "left"
    )
    with_fallback = union_all(
        rolling_medians.filter("size(previous) > 0").drop("previous"), first_tracks
    )
    has_origin = F.isnotnull("origin_airport_icao")
    expected_duration = F.when(has_origin, F.coalesce("rolling", "median"))
    return with_fallback.select(
        *numbered.drop(POSITION, ROW_COUNT).columns,
        expected_duration.alias("expected_flight_time_sec"),
        (F.col(DURATION_COLUMN) - expected_duration).alias("flight_time_diff_sec"),
        F.when(~has_origin, "none")
        .when(F.isnull("rolling"), "route")
        .otherwise("rolling")
        .alias("baseline_source"),
    )


def with_airport_details(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the name and coordinates of the origin and destination, or nulls for airports missing from the catalog."""
    details = catalog.select("icao", "name", "latitude_deg", "longitude_deg")
    for endpoint, airport_col in zip(("origin", "dest"), ROUTE_KEYS):
        endpoint_details = details.toDF(
            "icao", f"{endpoint}_airport_name", f"{endpoint}_lat", f"{endpoint}_lon"
        )
        tracks = lookup_join(tracks, endpoint_details, {"icao": airport_col})
    return tracks


def build_event_day_weather(hours: DataFrame) -> DataFrame:
    """Group cached readings by airport and day, including the previous day's readings in each group.

    These are the two days fetched for an event, so its weather does not change when later days are cached.
    """
    series = hours.withColumn("reading_time", from_epoch("epoch_sec")).drop("epoch_sec")
    return group_readings_by_day(series, ["icao"], "reading_time", days_back=1)


def get_event_timestamps(flights: DataFrame, events: Events) -> DataFrame:
    """Return one row per flight and event, with the airport in ``icao`` and the timestamp in ``at``."""
    event_structs = [
        F.struct(
            as_column(airport).alias("icao"), from_epoch(epoch_seconds).alias("at")
        )
        for airport, epoch_seconds in events.values()
    ]
    return flights.select(F.inline(F.array(*event_structs)))


def with_weather_snapshots(
    flights: DataFrame, hours: DataFrame, events: Events, event_timestamps: DataFrame
) -> DataFrame:
    """Add ``wx_<endpoint>_<lag>_<variable>`` columns for the flights' ``events``.

    ``event_timestamps`` is their :func:`get_event_timestamps` output or a superset of it, ideally derived from a plain
    scan. Weather is expanded only for the hours it contains.
    """
    weather = group_readings_by_hour(
        build_event_day_weather(hours), event_timestamps, max(SNAPSHOT_MINUTES.values())
    )
    for endpoint, (airport, epoch_seconds) in events.items():
        event_time = as_column(epoch_seconds)
        snapshot_times = {
            f"wx_{endpoint}_{lag}_": from_epoch(event_time - 60 * minutes)
            for lag, minutes in SNAPSHOT_MINUTES.items()
        }
        join_keys = {"icao": airport, "hour": truncate_to_hour(from_epoch(event_time))}
        flights = interpolate_from_day(
            flights, weather, join_keys, snapshot_times, categorical=["weather_code"]
        )
    return flights


def track_dataset(
    valid_tracks: DataFrame,
    catalog: DataFrame,
    hours: DataFrame,
    window: int = BASELINE_WINDOW_SIZE,
) -> DataFrame:
    """Build the track models' training table: ``DATASET_COLUMNS`` followed by weather snapshots for both endpoints.

    Tracks have no schedule data, so the expected take-off time equals the actual one. Weather is null for an endpoint
    whose airport has no coordinates.
    """
    time_cols = {
        "expected_takeoff_time_utc": F.col("first_seen"),
        "actual_takeoff_time_utc": F.col("first_seen"),
        "landing_time_utc": F.col("last_seen"),
    }
    numbered = _with_route_position(valid_tracks)
    event_timestamps = get_event_timestamps(
        numbered,
        {"origin": (ROUTE_KEYS[0], "first_seen"), "dest": (ROUTE_KEYS[1], "last_seen")},
    )
    enriched = with_airport_details(
        _with_baseline(numbered, window), catalog
    ).withColumns(time_cols)
    events = {
        endpoint: (
            F.when(
                F.isnotnull(f"{endpoint}_lat") & F.isnotnull(f"{endpoint}_lon"),
                F.col(airport_col),
            ),
            time_col,
        )
        for endpoint, airport_col, time_col in zip(
            ("origin", "dest"),
            ROUTE_KEYS,
            ("actual_takeoff_time_utc", "landing_time_utc"),
        )
    }
    return with_weather_snapshots(
        enriched.select(*DATASET_COLUMNS), hours, events, event_timestamps
    )


def build_scenario_snapshots(scenarios: DataFrame, hours: DataFrame) -> DataFrame:
    """Add the weather features used by the track models to loaded what-if scenarios."""
    events = {
        "origin": ("origin_icao", "takeoff_ts"),
        "dest": ("dest_icao", "landing_ts"),
    }
    return with_weather_snapshots(
        repartition_small_scan(scenarios),
        hours,
        events,
        get_event_timestamps(scenarios, events),
    )
