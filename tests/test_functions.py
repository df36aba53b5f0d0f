"""Edge-case tests for column expressions."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from skylag.functions import delays, geo, json, text, times, weather
from tests.builders import make_df
from tests.support import at, collect_column


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        input_df = make_df(spark, f"n int, x {data_type}", *enumerate(cases))
        results = collect_column(input_df.withColumn("y", expression("x")), "y", "n")
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_iso_timestamp_accepts_separator_variants_and_applies_offsets(check):
    cases = {
        "2026-01-07T08:30": at("08:30"),
        "2026-01-07t08:30:15.250": at("08:30:15.250"),
        "2026-01-07 08:30:15": at("08:30:15"),
        "2026-01-07T08:30Z": at("08:30"),
        "2026-01-07T08:30+01:00": at("07:30"),
        "2026-01-07T23:30:00.123456789-05:30": at("2026-01-08 05:00:00.123456"),
    }
    check(text.iso_timestamp, "string", cases)


def test_iso_timestamp_returns_null_for_invalid_input(check):
    invalid_inputs = [
        None,
        "",
        "tbd",
        "2026-01-07",
        "08:30",
        "2026-02-30T08:30",
        "2026-01-07T24:00",
        "2026-01-07T08:30 CET",
        "2026",
    ]
    check(text.iso_timestamp, "string", dict.fromkeys(invalid_inputs))


def test_whole_number_parses_only_integral_values(check):
    valid_cases = {
        "12": 12,
        "-3": -3,
        "12.0": 12,
        "1e2": 100,
        "9007199254740993": 9007199254740993,
    }
    check(
        text.whole_number,
        "string",
        {
            **valid_cases,
            **dict.fromkeys(["12.5", "", "n/a", "NaN", "12d", "1e30", None]),
        },
    )


def test_reported_delay_is_zero_when_missing_and_null_when_invalid(check):
    check(
        text.reported_delay,
        "string",
        {None: 0, "": 0, "7": 7, "n/a": None, "7.5": None},
    )


def test_parse_json_strict_requires_single_complete_value(check):
    invalid_inputs = [
        "[1, 2",
        "[1] trailing",
        "[1]]",
        "[1,]",
        '{"a": 1}',
        "['1']",
        "",
        None,
    ]
    invalid_inputs += [
        '[1],"error":"quota"',
        '[1],"more":[2]',
        "[1]}}",
        '[1]},"members":{"other":[2]',
    ]
    check(
        lambda x: json.parse_json_strict(x, "array<int>"),
        "string",
        {" [1, 2]\n": [1, 2], **dict.fromkeys(invalid_inputs)},
    )


def test_parse_json_object_array_replaces_non_objects_with_null(check):
    def extract_nested_values(body):
        objects = json.parse_json_object_array(body, "struct<a struct<b string>>")
        return F.transform(
            objects,
            lambda element: F.when(
                element.isNotNull(), F.coalesce(element["a"]["b"], F.lit("-"))
            ),
        )

    cases = {
        '[{"a": {"b": 1}}, null]': ["1", None],
        '[3, "{}", [{"a": {"b": 1}}], {"a": "text"}, {"a": {"b": "x"}}]': [
            None,
            None,
            None,
            "-",
            "x",
        ],
        '[1, {"a": {"b": "x"}, "a": {"b": "y"}}, {"a": {"b": "\\""}}]': [
            None,
            "y",
            '"',
        ],
        '[{"a": {"b": 1}}],"error":"quota"': None,
    }
    check(extract_nested_values, "string", cases)


def test_operational_bin_boundaries(check):
    bin_by_hour = {
        5: "night",
        6: "morning",
        9: "morning",
        10: "midday",
        16: "evening",
        20: "evening",
        21: "night",
    }
    check(
        times.operational_bin,
        "timestamp",
        {
            **{at(f"{hour:02d}:59"): name for hour, name in bin_by_hour.items()},
            None: None,
        },
    )


def test_epoch_day_returns_null_for_out_of_range_seconds(check):
    check(times.epoch_day, "bigint", {-1: at("1969-12-31 00:00").date(), 2**62: None})


def test_label_clips_delay_and_treats_null_as_zero(check):
    max_label = pytest.approx(math.log(181))
    check(
        lambda x: delays.log_delay(delays.clip_delay(x)),
        "bigint",
        {-5: 0, None: 0, 180: max_label, 500: max_label},
    )


def test_unclipped_label_is_null_for_early_flights(check):
    check(delays.log_delay, "bigint", {-2: None, -1: None, 0: 0, None: None})


def test_severity_includes_lower_bound_and_deviation_bucket_includes_upper_bound(check):
    check(
        delays.delay_severity,
        "double",
        {4.9: "green", 5.0: "amber", 15.0: "red", None: None},
    )
    buckets = {
        300.0: "no delay expected",
        301.0: "5-15 minutes",
        900.0: "5-15 minutes",
        901.0: "over 15 minutes",
    }
    check(delays.deviation_bucket, "double", buckets)


def test_compass_sectors(check):
    sectors = {22.4: "N", 22.5: "NE", 337.5: "N", -30.0: "NW", 720.0: "N", 180.0: "S"}
    check(
        weather.wind_compass,
        "double",
        {**sectors, None: "?", math.nan: "?", math.inf: "?"},
    )


def test_unknown_weather_codes_use_default_description_and_icon(check):
    check(
        weather.condition_description,
        "int",
        {48: "Rime fog", 77: "Unknown", None: "Unknown"},
    )
    check(weather.condition_icon, "int", {2: "⛅", 77: "🌍", None: "🌍"})


def test_forecast_line_omits_measurements_when_any_is_null(check):
    def format_line(temperature):
        return weather.format_forecast_line(
            times.timestamp_literal(at("06:30")),
            F.lit("Overcast"),
            temperature,
            F.lit(12.0),
            F.lit(0.0),
        )

    full_line = "06:30 UTC: Overcast, Temp 3.5°C, Wind 12.0 km/h, Precip 0.0 mm"
    check(format_line, "double", {3.54: full_line, None: "06:30 UTC: Overcast"})


def test_marker_longitude_offset_is_capped_near_pole(check):
    flight_hash = int(hashlib.md5(b"AB1").hexdigest()[:8], 16)
    lon_offset = (
        (250 + flight_hash % 750) * math.cos(math.radians(flight_hash % 360)) / 111_320
    )
    expected = {
        0.0: pytest.approx(lon_offset),
        60.0: pytest.approx(lon_offset / 0.5),
        89.0: pytest.approx(lon_offset / 0.3),
    }
    check(
        lambda lat: geo.marker_position(F.lit("AB1"), lat, F.lit(0.0))[1],
        "double",
        expected,
    )
