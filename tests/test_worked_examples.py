"""Test queries on small datasets against hand-calculated expected results."""

import math
from datetime import date
from hashlib import md5

import pytest
from pytest import approx

from skylag.queries.catalog import discover_queries
from tests.builders import (
    DAY,
    make_airport,
    make_day_payload,
    to_epoch_seconds,
    flight,
    reading,
    record,
    make_response,
    scenario,
    timetable_row,
    track,
    weather_response,
)
from tests.support import at, collect_sorted_rows


@pytest.fixture
def given(spark, make_inputs):
    """Return a factory that takes input tables and builds a runner from query name and columns to sorted rows."""

    def make_query_runner(**tables):
        input_dir = make_inputs(**tables).folder
        return lambda name, *columns: collect_sorted_rows(
            discover_queries()[name](spark, input_dir), *columns
        )

    return make_query_runner


def prediction(
    seq,
    flight_number,
    delay_minutes,
    departs="08:00",
    run="00:00",
    model="m1",
    origin="qxa",
):
    fields = {
        "predicted_dep_delay": delay_minutes,
        "model_path": model,
        "inference_timestamp": at(run),
    }
    return flight(seq, flight_number, origin, departs, **fields)


def test_training_matrix_tournament_matrix_and_route_weather_join(given):
    query = given(
        flights=[
            flight(1, origin=" QXA", departs="06:59", delay=400, arrives="12:00"),
            flight(2, "codeshare", departs="06:59", delay=1, arrives="12:00"),
            flight(3, departs="06:59", delay=-4, destination="qxb", arrives="12:00"),
            flight(4, origin="qxd", departs="12:00", delay=-4, arrives=None),
            flight(5, origin=None, departs=None, delay=None, arrives="12:30"),
            flight(6, origin="qxg", delay=9),
        ],
        weather=[
            reading(2, "qxa", "06:00", 9.0),
            reading(1, "QXA", "06:00", 3.0, wind_direction_10m=90.0),
            reading(3, "qxa", "06:30", 8.0),
            reading(4, "qxd", "12:00", math.nan, precipitation=0.5),
        ],
    )
    features = (
        "dep_airport_qxa",
        "temperature_2m_dep",
        "wind_dir_sin_dep",
        "dep_hour_sin",
        "arr_hour_cos",
    )
    assert query("training_matrix", "ingest_seq", *features, "label")[:4] == [
        (1, 1, 3.0, 1.0, 1.0, -1.0, approx(math.log(181))),
        (3, 1, 3.0, 1.0, 1.0, -1.0, 0.0),
        (4, 0, None, None, approx(0), None, 0.0),
        (5, 0, None, None, None, -1.0, 0.0),
    ]
    assert query(
        "tournament_matrix",
        "ingest_seq",
        "dep_airport_qxd",
        "precipitation_arr",
        "dep_label",
    ) == [
        (1, 0, 0.5, approx(math.log(401))),
        (4, 1, None, None),
    ]
    assert query(
        "join_route_weather", "ingest_seq", "temperature_2m_dep", "precipitation_arr"
    ) == [
        (1, 3.0, 0.5),
        (2, 3.0, 0.5),
        (3, 3.0, None),
        (4, None, None),
        (5, None, 0.5),
        (6, None, None),
    ]


def test_departure_board_and_severity_confusion_matrix(given):
    query = given(
        prediction_log=[
            prediction(1, "ab10", 15.0, run="02:00"),
            prediction(2, "AB10 ", 0.0, run="01:00"),
            prediction(3, "ab2", 99.0),
            prediction(4, "ab2", 5.0),
            prediction(5, "ab3", 4.99, departs="07:00"),
            prediction(6, "ab4", math.nan, departs="09:00"),
            prediction(7, None, 1.0),
            prediction(8, "ab5", 14.9, departs="09:00"),
        ],
        flights=[
            flight(2, "ab2", delay=0),
            flight(1, "ab2", delay=15),
            flight(3, "ab5", departs="09:00", delay=5),
            flight(4, "ab10", delay=None),
            flight(5, "ab4", departs="09:00"),
        ],
    )
    assert query(
        "departure_board",
        "board_rank",
        "dep_airport",
        "flight_iata",
        "predicted_dep_delay",
        "severity",
    ) == [
        (1, "QXA", "AB3", 4.99, "green"),
        (2, "QXA", "AB10", 15.0, "red"),
        (3, "QXA", "AB2", 5.0, "amber"),
        (4, "QXA", "AB4", None, None),
        (5, "QXA", "AB5", 14.9, "amber"),
    ]
    assert query("severity_outcome_matrix") == [
        ("QXA", "amber", "amber", 1, 0.5),
        ("QXA", "amber", "red", 1, 0.5),
    ]


def test_leaderboard_breaks_ties_by_model_path_and_ranks_null_r2_last(given):
    delays_by_model = {
        "b": (1.0, 9.0),
        "a": (-1.0, 11.0),
        "c": (0.0, math.nan),
        "d": (None, None),
    }
    predictions = [
        prediction(10 * model_index + n, f"ab{n}", delay_minutes, model=model)
        for model_index, (model, delays) in enumerate(delays_by_model.items())
        for n, delay_minutes in enumerate(delays)
    ]
    flights = [flight(1, "AB0"), flight(2, "ab1", delay=10), flight(3, "ab1", delay=50)]
    query = given(prediction_log=predictions, flights=flights)
    assert query("model_leaderboard") == [
        ("a", 2, 1.0, 1.0, approx(0.96), 2, 1, True),
        ("b", 2, 1.0, 1.0, approx(0.96), 3, 2, False),
        ("c", 1, 0.0, 0.0, None, 1, 3, False),
    ]


def test_marker_bounds_and_hover_text(given):
    query = given(
        prediction_log=[
            prediction(1, "ab1", 2.25),
            prediction(2, "ab1", None, "09:00"),
            prediction(3, "x", 1.0, origin="qxb"),
        ],
        airports=[
            make_airport(1, "XQXA", 60.0, 10.0, iata="qxa"),
            make_airport(2, "XQXB", None, iata="QXB"),
        ],
        flights=[flight(1, delay=7)],
        weather=[reading(1, temperature=-3.04, weather_code=45)],
    )
    seed = int(md5(b"AB1").hexdigest()[:8], 16)
    angle = math.radians(seed % 360)
    degrees = (250 + seed % 750) / 111320
    lat = approx(60 + degrees * math.sin(angle), abs=1e-9)
    lon = approx(10 + 2 * degrees * math.cos(angle), abs=1e-9)
    assert query("marker_bounds") == [("QXA", 2, lat, lat, lon, lon)]
    matched_lines, unmatched_lines = (
        text.split("<br>")[3:] for (text,) in query("marker_details", "hover_text")
    )
    assert matched_lines == [
        "Scheduled: 2026-01-07 08:00 UTC",
        "Actual delay: 7 min",
        "Predicted delay: 2.3 min",
        "Temp: -3.0 °C",
        "Wind: n/a km/h",
        "Precip: n/a mm",
        "Weather code: 45",
    ]
    assert all("n/a" in line for line in unmatched_lines[1:])


def test_schedule_feed_audits(given):
    incomplete_record = {"airline": {"iataCode": " Q3"}, "status": ""}
    delayed_record = {**record("ab2"), "airline": {"name": "Other", "iataCode": "zz"}}
    delayed_record["arrival"]["delay"] = "1"
    query = given(
        history_responses=[
            make_response(
                1,
                [record(), 7, incomplete_record, record(), delayed_record],
                direction="arrival",
            ),
            make_response(2, {"error": "quota"}, airport=" qxa", direction="arrival"),
            make_response(3, "[{", direction="departure"),
            make_response(4, [], airport="QXB", direction="arrival"),
        ]
    )
    expected_fields = ("ab1", "landed", f"{DAY}t10:00:00.000")
    assert query("airline_arrivals") == [
        (1, 0, "QXA", DAY, *expected_fields),
        (1, 2, "QXA", DAY, "N/A", "", "N/A"),
        (1, 3, "QXA", DAY, *expected_fields),
    ]
    assert query("ingest_audit") == [("qxa", "arrival", 4, 1, 2, 1, 1, 1)]
    missing_fields = (
        "flight_iata, airline, dep_airport, dep_time_sched, arr_airport, arr_time_sched"
    )
    assert query("incomplete_records") == [(1, 2, None, missing_fields)]
    assert query(
        "response_audit", "response_id", "outcome", "n_records", "needs_refetch"
    ) == [
        (1, "records", 4, False),
        (2, "error", 0, False),
        (3, "unreadable", 0, True),
        (4, "empty", 0, True),
    ]


def test_daily_increment_export_and_weather_response_audit(given):
    hours = ["2026-01-07T08:00"]
    query = given(
        history_responses=[
            make_response(2, [record(delay=9), record("ab2", departs="09:00")]),
            make_response(1, [record(delay=3)]),
            make_response(3, [record("ab3")], first=date(2026, 1, 6)),
        ],
        weather_responses=[
            weather_response(1, hours, [7.0, 7.0]),
            weather_response(2, hours, [2.0]),
            weather_response(3, hours, [9.0]),
            weather_response(4, [], [], airport="QXB"),
        ],
    )
    assert query(
        "daily_increment_export",
        "flight_iata",
        "dep_delay",
        "weather_timestamp",
        "temperature_2m_dep",
    ) == [("AB1", 3, at("08:00"), 2.0), ("AB2", 0, None, None)]
    assert query("weather_response_audit", "response_id", "needs_refetch") == [
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_route_and_weather_delay_reports_use_exclusive_thresholds(given):
    delays = {"08:00": 5, "08:10": 500, "08:20": None, "09:00": -3, "10:00": 0}
    flights = [
        flight(n, departs=time, delay=delay)
        for n, (time, delay) in enumerate(delays.items())
    ]
    query = given(
        flights=[
            *flights,
            flight(8, "codeshare", delay=60),
            flight(9, origin=None, delay=6),
        ],
        weather=[reading(1, weather_code=45), reading(2, time="10:00", weather_code=4)],
    )
    assert query("delayed_flight_shares") == [
        (None, "qxd", 1, 1, 1, 1, 1.0),
        ("qxa", "qxd", 5, 2, 1, 1, 0.4),
    ]
    assert query("delay_by_weather_condition") == [
        ("qxa", "Fog", 3, approx(185 / 3), approx(1 / 3), approx(185 / 3 - 37)),
        ("qxa", "No reading", 1, 0.0, 0.0, approx(-37)),
        ("qxa", "Unknown", 1, 0.0, 0.0, approx(-37)),
    ]


def test_missing_weather_and_label_encoding(given):
    query = given(
        flights=[
            flight(1, departs="08:10"),
            flight(2, origin="QXA ", departs="08:50", airline=""),
            flight(3, departs="09:00", airline=None),
            flight(4, origin="qxb", departs=None),
            flight(5, origin=None, departs="2026-01-02 23:59"),
        ],
        weather=[reading(1), reading(2), reading(3, time="09:30")],
    )
    date_range = (date(2026, 1, 2), DAY)
    assert query("weather_demand") == [
        ("qxa", *date_range, True, 2, 1),
        ("qxb", *date_range, False, 0, 0),
    ]
    assert query("airports_missing_weather") == [("qxb",)]
    assert query("label_encode", "ingest_seq", "dep_airport_code", "airline_code") == [
        (1, 0, 1),
        (2, 0, 0),
        (3, 0, None),
        (4, 1, 1),
        (5, None, 1),
    ]


def test_forecast_cards_start_at_current_hour_and_are_limited_to_24(given):
    hours = [
        f"2026-01-{11 + hour // 24}T{hour % 24:02d}:00"
        for hour in range(5, 40)
        if hour != 7
    ]
    updated_values = {"weather_code": [61], "wind_direction_10m": [337.5]}
    query = given(
        weather_responses=[
            weather_response(1, hours, [1.0] * len(hours), feed="forecast"),
            weather_response(
                2,
                hours[1:2],
                [2.0],
                feed="forecast",
                fetched="2026-01-11 06:00",
                **updated_values,
            ),
            weather_response(
                3, hours[2:3], [3.0], feed="forecast", fetched="2026-01-11 06:01"
            ),
        ]
    )
    cards = query(
        "forecast_cards",
        "card_rank",
        "stamp",
        "temperature_2m",
        "description",
        "wind_compass",
    )
    assert cards[:2] == [
        (1, "06:00 UTC", 2.0, "Slight rain", "N"),
        (2, "08:00 UTC", 1.0, "Unknown", "?"),
    ]
    assert cards[-1][:2] == (24, "06:00 UTC")


def test_forecast_accuracy_wraps_wind_direction_errors_and_skips_non_finite_values(
    given,
):
    hours = [
        "2026-01-07T07:00",
        "2026-01-07T08:00",
        "2026-01-08T07:00",
        "2026-01-08T08:00",
    ]
    predicted = {
        "wind_direction_10m": [0.0, 10.0, 180.0, 0.0],
        "weather_code": [0, 3, 61, 0],
    }
    actual = {"wind_direction_10m": 350.0, "weather_code": 3}
    forecast = weather_response(
        1,
        hours,
        [0.0, 4.0, math.inf, 0.0],
        feed="forecast",
        fetched="08:00",
        **predicted,
    )
    query = given(
        weather_responses=[forecast],
        weather=[
            reading(1, **actual),
            reading(
                2, time="2026-01-08 07:00", **{**actual, "wind_direction_10m": 0.0}
            ),
        ],
    )
    rows = query(
        "forecast_accuracy",
        "lead_days",
        "variable",
        "n_forecasts",
        "n_pairs",
        "bias",
        "mae",
    )
    metrics = {row[:2]: row[2:] for row in rows}
    assert len(metrics) == 18
    assert metrics[0, "temperature_2m"] == (2, 1, 3.0, 3.0)
    assert metrics[0, "wind_direction_10m"] == (2, 2, -80.0, 100.0)
    assert metrics[0, "weather_code"] == (2, 2, 0.5, 0.5)
    assert metrics[1, "temperature_2m"] == (1, 0, None, None)


def test_feature_drift_for_test_split_and_upcoming_flights(given):
    query = given(
        flights=[
            flight(n, departs=f"{8 + n // 10 + n // 19:02d}:{n:02d}") for n in range(20)
        ],
        weather=[
            reading(1, time="08:00", temperature=1.0),
            reading(2, time="10:00", temperature=2.0),
        ],
        timetable=[
            timetable_row(1, "ab1", "2026-01-11T08:30"),
            timetable_row(2, "ab2", "2026-01-11T09:30"),
        ],
    )
    metrics = {row[:2]: row[2:] for row in query("feature_drift")}
    assert len(metrics) == 46
    assert metrics["test", "temperature_2m_dep"] == (19, 1, 9, 0, 1.0, 2.0, 1.0, 1.0)
    assert metrics["upcoming", "temperature_2m_dep"] == (
        19,
        2,
        9,
        2,
        1.0,
        None,
        None,
        None,
    )
    assert metrics["upcoming", "dep_hour_sin"][-2:] == (approx(10 / 19 - 1 / 2), 0.0)


def test_hour_slot_lookup_indexes_first_single_day_payload_by_position(given):
    multi_day = {**weather_response(1, [], [9.0] * 24), "end_date": date(2026, 1, 8)}
    query = given(
        flights=[
            flight(1, departs="01:59", delay=None),
            flight(2, departs="02:00", delay=4),
            flight(3, origin="qxb"),
        ],
        weather_responses=[
            multi_day,
            weather_response(3, [], [8.0] * 24),
            weather_response(2, ["junk"], [0.5, 1.5]),
        ],
    )
    assert query(
        "hour_slot_lookup",
        "ingest_seq",
        "dep_hour",
        "day_of_week",
        "temperature_2m",
        "dep_delay",
    ) == [(1, 1, 2, 1.5, 0), (2, 2, 2, None, 4)]


def test_rolling_average_delay_includes_flights_with_missing_temperature(given):
    flights = [flight(n, departs=f"{n:02d}:00", delay=n) for n in range(12)]
    query = given(
        flights=[*flights, flight(12, departs="12:00", delay=-1)],
        weather=[
            reading(1, time="10:00", temperature=None),
            reading(2, time="11:00"),
            reading(3, time="12:00"),
        ],
    )
    assert query("sequence_matrix", "ingest_seq", "prev_10_avg_delay", "label") == [
        (11, 5.5, approx(math.log(12))),
        (12, 6.5, None),
    ]


def test_origin_and_destination_station_weather_is_joined_as_of_arrival(given):
    query = given(
        flights=[
            flight(1, arrives="10:00"),
            flight(2, arrives="08:59"),
            flight(3, arrives=None),
        ],
        station_readings=[
            ("01", "QXA", at("08:00"), 1.0, 5.0),
            ("01", "QXA", at("10:00"), None, 6.0),
            ("01", "QXA", at("15:00"), 3.0, 7.0),
            ("03", "qxd", at("09:00"), 30.0, 9.0),
            ("02", "qxd", at("09:00"), 20.0, None),
        ],
    )
    assert query(
        "station_weather_features",
        "ingest_seq",
        "dest_temp",
        "dest_wind",
        "origin_temp",
        "origin_wind",
    ) == [
        (1, 20.0, None, 2.0, 6.0),
        (2, None, None, 1.0, 5.0),
        (3, None, None, None, None),
    ]


def test_track_coverage_reports_and_usable_feature_columns(given):
    later_track_fields = {
        "day_utc": date(2026, 1, 10),
        "seconds": 600,
        "destination": "zzzz ",
    }
    query = given(
        airports=[
            make_airport(1, "xqxa"),
            make_airport(2, "XQXD", lon=math.nan, kind="heliport"),
        ],
        tracks=[
            track(1),
            track(2, "09:00"),
            track(3, **later_track_fields),
            track(4, **later_track_fields),
        ],
        track_weather=[make_day_payload(1, "xqxa", {"08:00": 0.0})],
        scenarios=[scenario(1, "ZZZZ", "AAAA")],
    )
    days = query("airport_day_coverage")
    assert [row[1].day for row in days] == [8, 9, 10] and days[0][-2:] == (0, 0)
    assert days[2] == (
        "XQXA",
        date(2026, 1, 10),
        to_epoch_seconds("2026-01-10 00:00"),
        to_epoch_seconds("2026-01-10 23:59:59"),
        2,
        0,
    )
    assert query("missing_weather_days") == [("XQXA", date(2026, 1, 6), 50.0, 10.0, 2)]
    assert query("unknown_airports") == [("AAAA", 1, 0, 1), ("ZZZZ", 2, 2, 1)]
    features = query("usable_feature_columns")
    assert len(features) == 60
    expected_usable = [
        (f"wx_origin_{lag}_temperature_2m", 2, 2, True)
        for lag in ("t0", "tminus15", "tminus30")
    ]
    assert [row for row in features if row[2] or row[3]] == expected_usable
