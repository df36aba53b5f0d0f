"""Tests for flight and weather logic on hand-computed cases, and for queries checked within a tolerance."""

import re
from datetime import date

import pytest
from skylag.plans import coverage, dashboard, features, flights
from skylag.queries import features as feature_queries
from skylag.queries import quality, reports, tracks
from tests.builders import make_airport, flight, make_df, timetable_row, track
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    run_reference_sql,
    collect_sorted_rows,
)

AIRPORT_CATALOG = [make_airport(1, "XQXA"), make_airport(2, "XQXD")]


def test_delay_momentum_requires_ten_preceding_flights(make_inputs):
    inputs = make_inputs(
        flights=[flight(-n, departs=f"{n:02d}:00", delay=n) for n in range(1, 13)]
    )
    assert collect_sorted_rows(
        flights.compute_delay_momentum(inputs.flights), "dep_delay", "prev_10_avg_delay"
    ) == [(11, 5.5), (12, 6.5)]


def test_upcoming_departures_use_inclusive_bounds_and_current_snapshot(make_inputs):
    rows = [
        timetable_row(1, "now", "2026-01-11T06:00"),
        timetable_row(2, "last", "2026-01-14T06:00"),
        timetable_row(3, "beyond", "2026-01-14T06:00:01"),
        timetable_row(4, "stale", "2026-01-12T06:00", fetched="2026-01-11 03:00"),
        timetable_row(5, "future", "2026-01-12T06:00", fetched="2026-01-11 09:00"),
    ]
    upcoming_df = flights.get_upcoming_departures(
        make_inputs(timetable=rows).read("timetable"), at("2026-01-11 06:00")
    )
    assert collect_sorted_rows(upcoming_df, "flight_iata") == [("LAST",), ("NOW",)]


def test_request_range_can_start_on_last_day(make_inputs):
    ranges_df = coverage.compute_request_range_coverage(
        make_inputs(flights=[flight(1)]).flights, date(2026, 1, 1), date(2026, 1, 17)
    )
    assert collect_sorted_rows(ranges_df.drop("dep_airport")) == [
        (date(2026, 1, 1), date(2026, 1, 16), 1, 15),
        (date(2026, 1, 17), date(2026, 1, 17), 0, 1),
    ]


def test_first_track_on_route_falls_back_to_route_median(spark, make_inputs):
    track_rows = [
        track(n, f"{n:02d}:00", seconds)
        for n, seconds in enumerate([3600, 4000, 3800, 5000])
    ]
    folder = make_inputs(
        tracks=[*track_rows, track(9, origin=None)], airports=AIRPORT_CATALOG
    ).folder
    result_df = tracks.expected_duration(spark, folder)
    assert collect_column(result_df, "expected_flight_time_sec", "ingest_seq") == [
        3900,
        3600,
        3800,
        3800,
        None,
    ]
    assert collect_column(result_df, "baseline_source", "ingest_seq") == [
        "route",
        "rolling",
        "rolling",
        "rolling",
        "none",
    ]


def test_board_falls_back_to_latest_departures_for_idle_airport(make_inputs):
    def make_prediction(seq, flight_number, origin, departure_time):
        return flight(
            seq,
            flight_number,
            origin,
            departure_time,
            model_path="m",
            inference_timestamp=at("00:00"),
        )

    idle_rows = [
        make_prediction(1, "b", "qxa", "01:00"),
        make_prediction(2, "a", "qxa", "01:00"),
        make_prediction(3, "c", "qxa", "02:00"),
    ]
    active_rows = [
        make_prediction(4, "d", "qxb", "01:00"),
        make_prediction(5, "e", "qxb", "09:00"),
    ]
    board_df = dashboard.select_board_window(
        make_inputs(prediction_log=idle_rows + active_rows).prediction_log,
        at("06:00"),
        fallback_rows=2,
    )
    assert collect_sorted_rows(board_df, "flight_iata", "is_fallback") == [
        ("A", True),
        ("C", True),
        ("E", False),
    ]


def test_scoring_features_match_saved_feature_list(spark):
    schema = "dep_airport string, dep_time_sched timestamp, arr_time_sched timestamp, wind_direction_10m_dep double"
    saved_features = ["wind_dir_cos_dep", "dep_airport_new", "retired_feature"]
    df = make_df(spark, schema, ("new", at("08:00"), at("10:00"), None))
    assert tuple(features.with_scoring_features(df, saved_features).first())[-3:] == (
        None,
        1,
        0.0,
    )
    assert tuple(
        features.with_scoring_features(df, saved_features, default_wind=0.0).first()
    )[-3:] == (1.0, 1, 0.0)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
class TestBoundedResults:
    @pytest.fixture
    def folder(self, request, data):
        return request.getfixturevalue(data)

    def test_outlook_report_line_matches_row_values(self, spark, folder):
        outlook = reports.weather_outlook(spark, folder).toArrow()
        assert_same_rows(
            outlook.drop_columns("report_line"),
            run_reference_sql(folder, "outlook_values"),
        )
        for row in outlook.to_pylist():
            expected_values = [
                row["temperature_2m"],
                row["wind_speed_10m"],
                row["precipitation"],
            ]
            suffix = row["report_line"].removeprefix(
                f"{row['outlook_time']:%H:%M} UTC: {row['description']}"
            )
            if None in expected_values:
                assert suffix == ""
            else:
                formatted_values = re.fullmatch(
                    r", Temp (-?\d+\.\d)°C, Wind (-?\d+\.\d) km/h, Precip (-?\d+\.\d) mm",
                    suffix,
                ).groups()
                assert [float(text) for text in formatted_values] == pytest.approx(
                    expected_values, abs=0.050001
                )

    def test_estimated_route_medians_are_within_rank_error(self, spark, folder):
        valid_pdf = run_reference_sql(folder, "valid_tracks").to_pandas()
        durations_by_route = valid_pdf.groupby(
            ["origin_airport_icao", "destination_airport_icao"]
        )["real_flight_time_sec"]
        estimates = tracks.approx_route_medians(spark, folder).collect()
        assert {
            row[:2]: row.n_tracks for row in estimates
        } == durations_by_route.size().to_dict()
        for row in estimates:
            assert_near_median(
                row.route_median_sec, durations_by_route.get_group(row[:2])
            )
            assert_near_median(
                row.overall_median_sec, valid_pdf["real_flight_time_sec"]
            )

    def test_estimated_hourly_medians_are_within_rank_error(self, spark, folder):
        flights_pdf = (
            run_reference_sql(folder, "clean_flights")
            .to_pandas()
            .dropna(subset=["dep_airport", "dep_time_sched", "dep_delay"])
        )
        delays_by_hour = flights_pdf.groupby(
            ["dep_airport", flights_pdf["dep_time_sched"].dt.hour]
        )["dep_delay"]
        estimates = reports.approx_hourly_delay_medians(spark, folder).collect()
        assert {
            row[:2]: row.n_rows for row in estimates
        } == delays_by_hour.size().to_dict()
        for row in estimates:
            assert_near_median(row.median_delay, delays_by_hour.get_group(row[:2]))

    def test_small_distinct_counts_are_exact(self, spark, folder):
        flights_pdf = (
            run_reference_sql(folder, "clean_flights")
            .to_pandas()
            .dropna(subset=["dep_airport", "dep_time_sched"])
        )
        dedup_keys = (
            ["flight_iata", "dep_time_sched"],
            ["dep_time_sched", "arr_airport", "arr_time_sched"],
        )
        expected = [
            (
                origin,
                month.start_time.date(),
                len(group),
                *[len(group.drop_duplicates(key)) for key in dedup_keys],
            )
            for (origin, month), group in flights_pdf.groupby(
                ["dep_airport", flights_pdf["dep_time_sched"].dt.to_period("M")]
            )
        ]
        assert (
            collect_sorted_rows(quality.approx_duplicate_audit(spark, folder))
            == expected
        )

    def test_random_split_matches_holdout_fractions_per_airport(self, spark, folder):
        split_pdf = feature_queries.random_split(spark, folder).toArrow().to_pandas()
        assert sorted(split_pdf["ingest_seq"]) == sorted(
            run_reference_sql(folder, "physical_flights")["ingest_seq"].to_pylist()
        )
        for group in (
            split_pdf,
            *[airport_pdf for _, airport_pdf in split_pdf.groupby("dep_airport")],
        ):
            for column, fraction in (("is_test_10", 0.1), ("is_test_20", 0.2)):
                assert (
                    abs(group[column].sum() - len(group) * fraction)
                    <= 6 * (len(group) * fraction * (1 - fraction)) ** 0.5
                )


def assert_near_median(estimate, values):
    assert (values < estimate).mean() <= 0.502
    assert (values > estimate).mean() <= 0.502
