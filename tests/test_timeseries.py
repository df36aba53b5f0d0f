"""As-of joins, interpolation and gap filling."""

import random
from datetime import timedelta

import numpy as np
import pytest

from skylag.operators.timeseries import (
    asof_join,
    fill_gaps,
    interpolate,
    build_reading_intervals,
)
from tests.builders import make_df
from tests.support import at, collect_column, collect_sorted_rows

SERIES_SCHEMA = "key string, time timestamp, level double, code int"


def collect_estimates(spark, readings, *times, key="a"):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        *[("a", at(time), level, code) for time, level, code in readings]
    )
    requests_df = make_df(
        spark,
        "n int, key string, asked timestamp",
        *[(n, key, time and at(time)) for n, time in enumerate(times)]
    )
    result_df = interpolate(
        requests_df, series_df, ["key"], "asked", "time", categorical=["code"]
    )
    return [
        row[1:]
        for row in collect_sorted_rows(result_df, "n", "method", "level", "code")
    ]


def test_interpolates_within_range_and_uses_edge_values_outside(spark):
    actual = collect_estimates(
        spark,
        [("08:00", 10, 3), ("09:00", 14, 61)],
        "07:00",
        "08:00",
        "08:15",
        "08:30",
        "10:00",
        None,
    )
    assert actual == [
        ("edge", 10, 3),
        ("exact", 10, 3),
        ("blend", 11, 3),
        ("blend", 12, 61),
        ("edge", 14, 61),
        ("none", None, None),
    ]


def test_null_is_filled_from_neighbor_only_between_readings(spark):
    actual = collect_estimates(
        spark, [("08:00", None, None), ("09:00", 14, 61)], "07:00", "08:00", "08:15"
    )
    assert actual == [("edge", None, None), ("exact", None, None), ("blend", 14, 61)]


def test_key_without_readings_yields_nulls(spark):
    assert collect_estimates(spark, [("08:00", 1, 1)], "08:00", key="b") == [
        ("none", None, None)
    ]


def test_large_gap_creates_no_extra_intervals(spark):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        ("a", at("1970-01-01 00:00"), 0, 0),
        ("a", at("2200-01-01 00:00"), 1, 1),
    )
    assert (
        build_reading_intervals(
            series_df,
            ["key"],
            "time",
            make_df(spark, "key string, time timestamp", ("a", at("08:30"))),
        ).count()
        == 1
    )


def test_sparse_random_series_match_brute_force_search(spark, many_partitions):
    rng = random.Random(3)

    def random_timestamp():
        return at("00:00") + timedelta(
            days=rng.choice([0, 0, 1, 2, 9, 40, 41]), minutes=10 * rng.randrange(144)
        )

    readings = {
        (key, random_timestamp()): rng.uniform(-5, 5)
        for key, size in (("dense", 300), ("sparse", 4))
        for _ in range(size)
    }
    requests = [
        (
            n,
            rng.choice(["dense", "sparse"]),
            random_timestamp() + timedelta(days=rng.choice([-3, 0, 0, 5])),
        )
        for n in range(1500)
    ]
    series_df = make_df(
        spark,
        "key string, time timestamp, level double",
        *[(*key, level) for key, level in readings.items()]
    )
    requests_df = make_df(spark, "n int, key string, asked timestamp", *requests)

    expected_times, expected_levels = [], []
    for _, key, requested_time in requests:
        times = sorted(time for reading_key, time in readings if reading_key == key)
        expected_times.append(
            max((time for time in times if time <= requested_time), default=None)
        )
        expected_levels.append(
            np.interp(
                requested_time.timestamp(),
                [t.timestamp() for t in times],
                [readings[key, t] for t in times],
            )
        )

    assert (
        collect_column(
            asof_join(requests_df, series_df, ["key"], "asked", "time"), "time", "n"
        )
        == expected_times
    )
    assert collect_column(
        interpolate(requests_df, series_df, ["key"], "asked", "time"), "level", "n"
    ) == pytest.approx(expected_levels, abs=1e-9)


def test_asof_join_takes_all_columns_from_same_reading(spark):
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        ("a", at("07:00"), 5, 1),
        ("a", at("08:30"), None, 2),
        ("a", at("08:46"), 9, 3),
    )
    joined_df = asof_join(
        make_df(spark, "key string, asked timestamp", ("a", at("08:45"))),
        series_df,
        ["key"],
        "asked",
        "time",
        "w_",
    )
    assert collect_sorted_rows(joined_df, "w_time", "w_level", "w_code") == [
        (at("08:30"), None, 2)
    ]


@pytest.mark.parametrize("block_rows", [1, 2, 1000])
def test_gaps_are_filled_by_row_number_across_blocks(spark, block_rows):
    levels = {
        "00:00": None,
        "01:00": 2,
        "02:00": None,
        "09:00": None,
        "10:00": 8,
        "11:00": None,
    }
    series_df = make_df(
        spark,
        SERIES_SCHEMA,
        *[("a", at(time), level, 0) for time, level in levels.items()],
        ("b", at("12:00"), None, 0)
    )
    filled_df = fill_gaps(series_df, ["key"], "time", ["level"], block_rows)
    assert collect_column(filled_df, "level", "time") == [2, 2, 4, 6, 8, 8, None]
    assert collect_column(filled_df, "level_filled", "time") == [
        True,
        False,
        True,
        True,
        False,
        True,
        False,
    ]
