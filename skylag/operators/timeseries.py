"""Lookups on a keyed time series at arbitrary timestamps: as-of joins, interpolation and gap filling.

The left side of a lookup is never sorted or windowed. The series is split into *intervals*, ranges within an hour
that share the same previous and next reading, and each row is matched to its interval by an equi-join on key and
hour. The work on the series is therefore bounded by its time range, and a hot key on the left side is ordinary
join skew.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column
from skylag.functions.times import truncate_to_hour
from skylag.operators.columns import (
    union_all,
    with_columns_no_pushdown,
    filter_not_null,
)
from skylag.operators.joins import JoinKeys, normalize_join_keys, lookup_join
from skylag.operators.ordering import (
    POSITION,
    with_nearest_non_null,
    with_global_row_number,
)

BEFORE = "_reading_before"
AFTER = "_reading_after"


def build_reading_intervals(
    series: DataFrame, keys: Sequence[str], time: str, lookup_times: DataFrame
) -> DataFrame:
    """Split ``series``, which has one row per key and time, into intervals that cover ``lookup_times``.

    ``lookup_times`` has the same key and time columns. Intervals are built only for the requested hours, so even
    a multi-year gap in the series adds no cost.
    """
    index_cols = [*keys, time]
    value_cols = [name for name in series.columns if name not in index_cols]
    readings = filter_not_null(series, index_cols).select(
        *keys, F.col(time).alias("_from"), F.struct(time, *value_cols).alias("_reading")
    )
    requested_hours = (
        filter_not_null(lookup_times, index_cols)
        .select(*keys, truncate_to_hour(time).alias("_from"))
        .distinct()
    )
    boundaries = union_all(
        readings, requested_hours.withColumn("_asked", F.col("_from"))
    )
    order_by = ["_from", F.asc_nulls_last("_asked")]
    bracketed = with_nearest_non_null(
        boundaries,
        keys,
        order_by,
        F.to_date("_from"),
        ["_reading"],
        ["_asked", "_from"],
    )
    intervals = bracketed.selectExpr(
        *keys, "_asked_before AS _hour", "_from", "_from_after AS _until", BEFORE, AFTER
    )
    return intervals.filter(
        (F.col("_hour") == truncate_to_hour("_from")) & ~F.equal_null("_from", "_until")
    )


def with_bracketing_readings(
    df: DataFrame, intervals: DataFrame, on: JoinKeys, at: ColumnLike
) -> DataFrame:
    """Add the readings ``BEFORE`` (inclusive) and ``AFTER`` the timestamp ``at`` as structs, or null if missing."""
    at = as_column(at)
    in_interval = (at >= F.col("_from")) & (F.isnull("_until") | (at < F.col("_until")))
    return lookup_join(
        df,
        intervals,
        {**normalize_join_keys(on), "_hour": truncate_to_hour(at)},
        condition=in_interval,
    ).drop("_from", "_until")


def build_intervals_for_rows(
    df: DataFrame, series: DataFrame, on: JoinKeys, at: ColumnLike, time: str
) -> DataFrame:
    """Run :func:`build_reading_intervals` for the keys and timestamps in ``df``.

    ``time`` is the name of the time column in ``series``.
    """
    column_mapping = {**normalize_join_keys(on), time: at}
    lookup_times = df.select(
        *[as_column(value).alias(name) for name, value in column_mapping.items()]
    )
    return build_reading_intervals(series, list(on), time, lookup_times)


def asof_join(
    df: DataFrame,
    series: DataFrame,
    on: JoinKeys,
    at: ColumnLike,
    time: str,
    prefix: str = "",
    superset: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest reading for its key at or before ``at``, regardless of age; nulls if none exists.

    All values come from the same reading, so its nulls are not forward-filled. Finding the requested hours takes an
    extra pass over ``df``; if ``df`` is expensive to compute, pass a ``superset`` of its rows that is a plain scan.
    """
    reading_exprs = [
        f"{BEFORE}.`{name}` AS `{prefix}{name}`"
        for name in series.columns
        if name not in on
    ]
    intervals = build_intervals_for_rows(
        df if superset is None else superset, series, on, at, time
    )
    return (
        with_bracketing_readings(df, intervals, on, at)
        .selectExpr("*", *reading_exprs)
        .drop(BEFORE, AFTER)
    )


def interpolate(
    df: DataFrame,
    series: DataFrame,
    on: JoinKeys,
    at: str,
    time: str,
    categorical: Collection[str] = (),
) -> DataFrame:
    """Interpolate the series' values at the timestamp ``at`` and record the ``method`` used.

    - ``exact``: a reading exists at that timestamp and is used unchanged.
    - ``edge``: the timestamp is outside the series, so the first or last reading is used unchanged.
    - ``blend``: the adjacent readings are interpolated linearly. ``categorical`` values come from the nearer
      reading (the later one on a tie), and a value that is null in one reading comes from the other.
    - ``none``: the key has no readings.
    """
    method_expr = f"""CASE WHEN {BEFORE} IS NULL AND {AFTER} IS NULL THEN 'none' WHEN _share = 0 THEN 'exact'
                      WHEN _share IS NULL THEN 'edge' ELSE 'blend' END AS method"""
    value_exprs = [
        f"{_interpolation_sql(name, BEFORE, AFTER, '_share', categorical)} AS `{name}`"
        for name in series.columns
        if name not in (*on, time)
    ]
    bracketed = with_bracketing_readings(
        df, build_intervals_for_rows(df, series, on, at, time), on, at
    )
    weighted = bracketed.withColumn(
        "_share", F.expr(_elapsed_fraction_sql(at, BEFORE, AFTER, time))
    )
    return weighted.selectExpr("*", method_expr, *value_exprs).drop(
        BEFORE, AFTER, "_share"
    )


def group_readings_by_day(
    series: DataFrame, keys: Sequence[str], time: str, days_back: int
) -> DataFrame:
    """Collect a time-ordered ``readings`` array per key and ``day``, including the previous ``days_back`` days.

    ``series`` has one row per key and time, so its frequency bounds the array size: 24 per day for an hourly series.
    """
    reading = F.struct(
        time, *[name for name in series.columns if name not in (*keys, time)]
    )
    days = F.array(
        *[F.date_add(F.to_date(time), offset) for offset in range(days_back + 1)]
    )
    exploded = filter_not_null(series, [*keys, time]).select(
        *keys, reading.alias("reading"), F.explode(days).alias("day")
    )
    grouped = exploded.groupBy("day", *keys).agg(
        F.sort_array(F.collect_list("reading")).alias("readings")
    )
    return grouped.withColumn("reading_times", F.col("readings")[time])


def group_readings_by_hour(
    daily_readings: DataFrame, lookup_times: DataFrame, minutes_back: int
) -> DataFrame:
    """Slice the arrays from :func:`group_readings_by_day` into one short array per requested ``hour``.

    ``lookup_times`` has the same keys and a timestamp column ``at``. Each array holds the readings needed to
    interpolate from ``minutes_back`` before its hour to the end of that hour. The requested hours for each key and
    day are shuffled as a single bitmask.
    """
    keys = daily_readings.drop("day", "readings", "reading_times").columns
    hour_masks = lookup_times.groupBy(F.to_date("at").alias("day"), *keys).agg(
        F.expr("bit_or(1 << hour(at)) AS _asked")
    )
    hour_start = F.expr("unix_date(day) * 86400L + _hour * 3600")
    offsets = {"hour": 0, "_from": -60 * minutes_back, "_to": 3600}
    # Both sides were just grouped by the join keys, so the join has no hot keys and needs no extra shuffle.
    requested_hours = daily_readings.join(hour_masks, ["day", *keys]).selectExpr(
        "*",
        "explode(filter(sequence(0, 23), hour -> getbit(_asked, hour) = 1)) AS _hour",
    )
    time_ranges = with_columns_no_pushdown(
        requested_hours,
        **{
            name: F.timestamp_seconds(hour_start + offset)
            for name, offset in offsets.items()
        },
    )
    first, last = (
        f"array_size(filter(reading_times, known -> known <= {bound}))"
        for bound in ("_from", "_to")
    )
    slice_bounds = time_ranges.selectExpr(
        "*", f"greatest({first}, 1) AS _first", f"{last} + 1 AS _last"
    )
    sliced = slice_bounds.selectExpr(
        "hour", *keys, "slice(readings, _first, _last - _first + 1) AS readings"
    )
    time = daily_readings.schema["readings"].dataType.elementType.fieldNames()[0]
    return sliced.withColumn("reading_times", F.col("readings")[time])


def interpolate_from_day(
    df: DataFrame,
    grouped_readings: DataFrame,
    on: JoinKeys,
    timestamps: Mapping[str, Column],
    categorical: Collection[str] = (),
) -> DataFrame:
    """Interpolate at several ``timestamps`` per row from one :func:`group_readings_by_day` array.

    Values follow the rules of :func:`interpolate`. ``on`` must include ``day``, or ``hour`` for arrays from
    :func:`group_readings_by_hour`. ``timestamps`` maps each output column prefix to a timestamp. Regardless of the
    number of timestamps, ``df`` is joined once and its rows are never duplicated.
    """
    time, *value_cols = grouped_readings.schema[
        "readings"
    ].dataType.elementType.fieldNames()
    times = {}
    counts = {}
    neighbours = {}
    fractions = {}
    value_exprs = []
    for prefix, timestamp in timestamps.items():
        at, count_col, before, after, fraction = (
            f"_{prefix}{suffix}"
            for suffix in ("at", "passed", "before", "after", "share")
        )
        times[at] = timestamp
        counts[count_col] = F.expr(
            f"array_size(filter(reading_times, known -> known <= {at}))"
        )
        neighbours[before] = F.expr(f"get(readings, {count_col} - 1)")
        neighbours[after] = F.expr(f"get(readings, {count_col})")
        fractions[fraction] = F.expr(_elapsed_fraction_sql(at, before, after, time))
        value_exprs += [
            f"{_interpolation_sql(name, before, after, fraction, categorical)} AS `{prefix}{name}`"
            for name in value_cols
        ]
    joined = (
        lookup_join(df, grouped_readings, on).withColumns(times).withColumns(counts)
    )
    return (
        joined.withColumns(neighbours)
        .withColumns(fractions)
        .selectExpr(*df.columns, *value_exprs)
    )


def _elapsed_fraction_sql(at: str, before: str, after: str, time: str) -> str:
    """Build SQL for the fraction of time elapsed between two readings: 0 at a reading, null outside the series."""
    start = f"unix_micros({before}.`{time}`)"
    end = f"unix_micros({after}.`{time}`)"
    return f"if(unix_micros(`{at}`) = {start}, 0D, (unix_micros(`{at}`) - {start}) / ({end} - {start}))"


def _interpolation_sql(
    name: str, before: str, after: str, fraction: str, categorical: Collection[str]
) -> str:
    earlier = f"{before}.`{name}`"
    later = f"{after}.`{name}`"
    nearest = f"if({fraction} < 0.5D, {earlier}, {later})"
    linear = f"(1 - {fraction}) * {earlier} + {fraction} * {later}"
    return f"if({fraction} = 0, {earlier}, coalesce({nearest if name in categorical else linear}, {earlier}, {later}))"


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    rows_per_block: int = 50_000,
) -> DataFrame:
    """Fill nulls in each key's series and flag the filled values in ``<column>_filled``.

    Interior gaps are interpolated linearly by row number, not by time. Leading and trailing gaps take the nearest
    non-null value, and an all-null series stays null.
    """
    known_points = {
        f"_{name}": F.when(
            F.isnotnull(name),
            F.struct(F.col(POSITION).alias("place"), F.col(name).alias("value")),
        )
        for name in columns
    }
    numbered = with_global_row_number(df, [*keys, time]).withColumns(known_points)
    bracketed = with_nearest_non_null(
        numbered,
        keys,
        [POSITION],
        F.floor(F.col(POSITION) / rows_per_block),
        list(known_points),
    )
    filled_values, fill_flags = {}, {}
    for name in columns:
        earlier = F.col(f"_{name}_before")
        later = F.col(f"_{name}_after")
        fraction = (F.col(POSITION) - earlier["place"]) / (
            later["place"] - earlier["place"]
        )
        interpolated = earlier["value"] + (later["value"] - earlier["value"]) * fraction
        filled_values[name] = F.coalesce(
            name, interpolated, earlier["value"], later["value"]
        )
        fill_flags[f"{name}_filled"] = F.isnull(name) & (
            earlier.isNotNull() | later.isNotNull()
        )
    return bracketed.withColumns({**filled_values, **fill_flags}).select(
        *df.columns, *fill_flags
    )
