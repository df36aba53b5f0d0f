"""Tests for the data that backfill jobs persist, including after reruns and interruptions."""

import logging

from skylag.jobs import backfill
from skylag.sources import tables
from skylag.sources.exports import get_latest_export_path
from skylag.sources.inputs import InputTables
from skylag.sources.journal import CommitLog
from tests.builders import DAY, flight, reading, record, make_response, weather_response
from tests.support import at, collect_sorted_rows, stopping


def test_flight_backfill_resumes_after_failure_and_is_idempotent(make_inputs, store):
    body = [
        record("ab1", delay=9),
        record("share1", delay=9),
        record("ab2", departs="09:00"),
    ]
    inputs = make_inputs(
        flights=[flight(1, "ab1"), flight(2, "ab3")],
        history_responses=[make_response(1, body)],
    )
    table = tables.flight_history(inputs, store)
    with stopping(CommitLog, "publish"):
        backfill.backfill_flights(inputs, store, DAY, DAY)
    assert collect_sorted_rows(table.read(), "flight_iata", "dep_delay") == [
        ("AB1", 0),
        ("AB3", 0),
    ]

    result_df = backfill.backfill_flights(inputs, store, DAY, DAY)
    expected = [("AB1", 9, "replaced"), ("AB2", 0, "inserted"), ("AB3", 0, "kept")]
    assert (
        collect_sorted_rows(result_df, "flight_iata", "dep_delay", "outcome")
        == expected
    )
    assert collect_sorted_rows(
        backfill.backfill_flights(inputs, store, DAY, DAY).drop("outcome")
    ) == collect_sorted_rows(result_df.drop("outcome"))


def test_latest_archive_response_overwrites_entire_reading(spark, make_inputs, store):
    responses = [
        weather_response(response_id, ["2026-01-07T08:00"], [temperature])
        for response_id, temperature in ((1, 5.0), (2, None))
    ]
    inputs = make_inputs(
        weather=[reading(1), reading(2, time="09:00")], weather_responses=responses
    )
    for _ in range(2):
        result_df = backfill.backfill_weather(inputs, store, DAY, DAY)
        assert collect_sorted_rows(result_df, "temperature_2m", "outcome") == [
            (None, "replaced"),
            (1.0, "kept"),
        ]
    assert (
        spark.read.parquet(
            get_latest_export_path(spark, f"{store}/exports/weather_backfill")
        ).count()
        == 1
    )


def test_arrivals_are_deduplicated_before_incomplete_records_are_dropped(
    spark, make_inputs, store, caplog
):
    caplog.set_level(logging.INFO, "skylag")
    body = [record("ab1", delay="n/a"), record("ab1"), record("ab2")]
    inputs = make_inputs(
        history_responses=[make_response(1, body, direction="arrival")]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            backfill.backfill_arrivals(inputs, store), "flight_iata", "arr_time_actual"
        ) == [("AB2", at("10:00"))]
    assert "Removed 1 repeated arrival records" in caplog.text
    assert (
        spark.read.csv(
            get_latest_export_path(spark, f"{store}/exports/arrivals"), header=True
        ).first()["flight_iata"]
        == "AB2"
    )


def test_weather_gaps_are_filled_once_for_airports_with_coordinates(
    spark, make_inputs, store, caplog
):
    times = ["2026-01-07T08:00", "2026-01-08T00:00"]
    inputs = make_inputs(
        flights=[
            flight(1, origin="qxa"),
            flight(2, origin="qxb"),
            flight(3, origin="qxc"),
        ],
        weather=[reading(1, "qxa", "01:00")],
        weather_responses=[
            weather_response(
                response_id, times, [5.0, 6.0], iata_code, cloudcover=[50.0, 50.0]
            )
            for response_id, iata_code in enumerate(["qxa", "qxb", "qxc"])
        ],
        coordinate_files=[
            (
                1,
                "cache",
                None,
                '{"qxa": {"lat": 1, "lon": 2}, "unused": {"lat": 0, "lon": 0}}',
            ),
            (2, "lookup", "QXB", '[{"latitudeAirport": 3, "longitudeAirport": 4}]'),
        ],
    )
    assert collect_sorted_rows(backfill.backfill_weather_gaps(inputs, store)) == [
        ("qxb", at("08:00"), 5.0, None, None, 3.0, 4.0)
    ]
    assert backfill.backfill_weather_gaps(inputs, store).count() == 0
    assert "without coordinates: 1, starting with [('qxc',)]" in caplog.text

    def read_table_rows(table_name, *columns):
        return collect_sorted_rows(
            tables.open_table(spark, store, table_name, 1).read(),
            "airport_iata",
            *columns,
        )

    assert read_table_rows("weather", "temperature_2m", "cloudcover") == [
        ("qxa", 1.0, None),
        ("qxb", 5.0, None),
    ]
    assert read_table_rows("departure_airports") == [("qxa",), ("qxb",)]
    assert read_table_rows("coordinate_cache") == [("qxa",), ("qxb",), ("unused",)]


def test_build_home_weather_is_idempotent(spark, small_data, store):
    inputs = InputTables(spark, small_data)
    first_run, second_run = (
        collect_sorted_rows(backfill.build_home_weather(inputs, store, "QXD"))
        for _ in range(2)
    )
    assert first_run and first_run == second_run
