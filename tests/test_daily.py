"""Tests for the daily cycle: results on the test datasets, and handling of empty days and interrupted runs."""

import math

import pytest

from skylag.errors import NoDataError
from skylag.jobs import daily
from skylag.models.registry import ModelRegistry
from skylag.queries import loads
from skylag.queries.features import DEPARTURE_FEATURES
from skylag.queries.settings import HOME_AIRPORT, HUBS, RUN_DATE, RUN_TIME
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.schemas import DEPARTURE_KEY
from tests.builders import (
    flight,
    reading,
    record,
    make_response,
    timetable_row,
    weather_response,
)
from tests.support import (
    assert_fits_training_rows,
    assert_same_rows,
    at,
    run_reference_sql,
    collect_sorted_rows,
    stopping,
)

SINGLE_DAY_TABLES = {
    "flights": [flight(1, "ab1", delay=20)],
    "weather": [reading(1)],
    "history_responses": [
        make_response(
            1, [record("ab1", delay=99), record("ab2", departs="09:00", delay=20)]
        )
    ],
    "weather_responses": [
        weather_response(1, ["2026-01-07T08:00", "2026-01-07T09:00"], [7.0, 8.0]),
        weather_response(2, ["2026-01-11T08:00"], [2.0], feed="forecast"),
    ],
    "timetable": [
        timetable_row(1, "ab1", "2026-01-11T08:30"),
        timetable_row(2, "ab1", "2026-01-13T08:30"),
    ],
}


@pytest.fixture
def make_cycle(make_inputs, store):
    return lambda **overrides: daily.DailyCycle(
        make_inputs(**{**SINGLE_DAY_TABLES, **overrides}), store, HUBS, HOME_AIRPORT
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_training_and_scoring_rows_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    cycle = loads.create_daily_cycle(spark, data_dir)
    training_result_df = cycle.train(RUN_DATE)
    assert_same_rows(
        training_result_df.drop("is_test", "prediction"),
        run_reference_sql(data_dir, "daily_training_labels"),
    )
    assert_fits_training_rows(training_result_df, test_share=0.1)
    registry_entry = cycle.registry.latest(daily.DEPARTURE_MODEL)
    assert (registry_entry["version"], tuple(registry_entry["features"])) == (
        1,
        DEPARTURE_FEATURES,
    )
    if data == "medium_data":
        assert 0.1 < registry_entry["metrics"]["r2"] < 0.7

    expected = run_reference_sql(data_dir, "departures_to_score")
    published_df = cycle.score(RUN_TIME)
    assert_same_rows(published_df.select(*expected.column_names), expected)
    for predicted_delay, model_path, run_time in collect_sorted_rows(
        published_df, "predicted_dep_delay", "model_path", "inference_timestamp"
    ):
        assert -1 < predicted_delay < math.inf
        assert (model_path, run_time) == (
            registry_entry["model_path"],
            at("2026-01-11 06:00"),
        )


def test_inference_trains_model_when_none_is_registered(spark, small_data):
    expected = run_reference_sql(small_data, "departures_to_score")
    assert_same_rows(
        loads.daily_inference(spark, small_data).select(*expected.column_names),
        expected,
    )


def test_run_rescores_upcoming_flights_and_preserves_other_predictions(spark, odd_data):
    predictions_df = loads.daily_run(spark, odd_data)
    upcoming_keys = run_reference_sql(odd_data, "departures_to_score").select(
        DEPARTURE_KEY
    )
    assert_same_rows(
        predictions_df.filter("rescored").select(*DEPARTURE_KEY), upcoming_keys
    )
    unchanged_df = predictions_df.filter("NOT rescored").drop("rescored")
    previous_predictions = run_reference_sql(odd_data, "predictions_upsert").select(
        unchanged_df.columns
    )
    assert_same_rows(
        unchanged_df,
        previous_predictions.join(
            upcoming_keys, list(DEPARTURE_KEY), join_type="left anti"
        ),
    )


@pytest.mark.parametrize(
    "stop",
    [
        (daily, "append_due_weather"),
        (ModelRegistry, "register"),
        (KeyedTable, "upsert"),
    ],
)
def test_interrupted_run_resumes_without_duplicates(make_cycle, stop):
    cycle = make_cycle()
    with stopping(*stop):
        cycle.run(RUN_TIME)
    assert cycle.predictions.read().count() == 0

    assert collect_sorted_rows(cycle.run(RUN_TIME), "has_weather", "rescored") == [
        (False, True),
        (True, True),
    ]
    assert collect_sorted_rows(cycle.flights.read(), "flight_iata", "dep_delay") == [
        ("AB1", 20),
        ("AB2", 20),
    ]
    assert collect_sorted_rows(cycle.weather.read(), "temperature_2m") == [
        (1.0,),
        (8.0,),
    ]
    assert cycle.registry.versions(daily.DEPARTURE_MODEL).count() == 1


def test_scoring_is_idempotent_and_predicts_in_minutes(make_cycle):
    cycle = make_cycle()
    for _ in range(2):
        cycle.score(RUN_TIME)
    assert (
        collect_sorted_rows(cycle.predictions.read(), "predicted_dep_delay")
        == [(pytest.approx(20),)] * 2
    )


def test_empty_history_fails_run_before_scoring(make_cycle):
    cycle = make_cycle(flights=[])
    with pytest.raises(NoDataError, match="history is empty"):
        cycle.run(RUN_TIME)
    assert cycle.predictions.last_commit() == 0


def test_empty_due_day_logs_warning_without_failing(make_cycle, caplog):
    assert make_cycle(history_responses=[]).train(RUN_DATE).count() == 1
    assert "No departures have landed for the due day 2026-01-07" in caplog.text


@pytest.mark.parametrize("lacking", ["timetable", "weather_responses"])
def test_nothing_is_published_without_departures_or_forecasts(make_cycle, lacking):
    cycle = make_cycle(**{lacking: []})
    assert cycle.score(RUN_TIME).count() == 0
    assert cycle.predictions.last_commit() == 0


def test_null_aware_model_treats_missing_forecast_as_missing_weather(
    make_inputs, store
):
    departure_times = [f"2025-12-{day:02d} 08:00" for day in range(1, 31)]
    flights = [
        flight(n, departs=time, delay=60 if n % 3 == 0 else 0)
        for n, time in enumerate(departure_times)
    ]
    weather = [
        reading(n, time=time, temperature=2.0)
        for n, time in enumerate(departure_times)
        if n % 3
    ]
    inputs = make_inputs(
        **{**SINGLE_DAY_TABLES, "flights": flights, "weather": weather}
    )
    published_df = daily.DailyCycle(
        inputs, store, HUBS, HOME_AIRPORT, keeps_gaps=True
    ).score(RUN_TIME)
    expected = [(False, pytest.approx(60)), (True, pytest.approx(0, abs=1e-9))]
    assert (
        collect_sorted_rows(published_df, "has_weather", "predicted_dep_delay")
        == expected
    )
