"""Tests for initializing the service from the feeds alone, and for the impact of weather on its predictions."""

from datetime import date

import numpy as np
import pytest

from skylag.errors import NoDataError
from skylag.jobs.cold_start import cold_start
from skylag.jobs.daily import DEPARTURE_MODEL, DailyCycle
from skylag.models.regressors import LinearLearner, fit
from skylag.queries.settings import HOME_AIRPORT, HUBS, RUN_DATE, RUN_TIME
from skylag.sources.inputs import FeedOnlyInputTables
from tests.builders import (
    DAY,
    append_input_file,
    reading,
    record,
    make_response,
    timetable_row,
    weather_response,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    measure_row_io,
    collect_sorted_rows,
    stopping,
)

PREVIOUS_DAY = date(2026, 1, 6)
LANDED_FEEDS = {
    "history_responses": [
        make_response(
            1,
            [record("ab1", delay=20, day=PREVIOUS_DAY)],
            first=PREVIOUS_DAY,
            last=PREVIOUS_DAY,
        ),
        make_response(2, [record("ab2", delay=20)]),
    ],
    "weather_responses": [
        weather_response(
            1,
            ["2026-01-06T08:00", "2026-01-06T09:00", "2026-01-07T08:00"],
            [1.0, 2.0, 3.0],
        ),
        weather_response(
            2, ["2026-01-11T08:00", "2026-01-11T09:00"], [3.0, 3.0], feed="forecast"
        ),
    ],
    "timetable": [
        timetable_row(1, "ab1", "2026-01-11T08:30"),
        timetable_row(2, "ab2", "2026-01-14T06:00"),
    ],
}


@pytest.fixture
def feeds(spark, tmp_path):
    """Inputs backed by a directory that contains only the three feed tables."""
    for table_name, rows in LANDED_FEEDS.items():
        append_input_file(tmp_path, table_name, rows)
    return FeedOnlyInputTables(spark, str(tmp_path))


@pytest.mark.query("cold_start_run", "odd_data")
def test_initial_board_and_load_counts_match_reference(result, folder):
    expected = run_reference_sql(folder, "first_board")
    assert_same_rows(result.select(*expected.column_names), expected)
    for minutes, severity in collect_sorted_rows(
        result, "predicted_dep_delay", "severity"
    ):
        assert minutes > -1 and severity == (
            "green" if minutes < 5 else "amber" if minutes < 15 else "red"
        )


def test_interrupted_cold_start_resumes_and_daily_job_continues_from_it(feeds, store):
    args = (feeds, store, PREVIOUS_DAY, PREVIOUS_DAY, RUN_TIME, HUBS, HOME_AIRPORT)
    with stopping(DailyCycle, "board"):
        cold_start(*args)
    columns = (
        "board_rank",
        "predicted_dep_delay",
        "n_flights",
        "n_readings",
        "n_with_weather",
        "model_version",
    )
    assert collect_sorted_rows(cold_start(*args), *columns) == [
        (rank, pytest.approx(20), 1, 2, 1, 1) for rank in (1, 2)
    ]
    cycle = DailyCycle(feeds, store, HUBS, HOME_AIRPORT)
    assert (
        cycle.predictions.read().count(),
        cycle.train(RUN_DATE).count(),
        cycle.weather.read().count(),
    ) == (2, 2, 3)


def test_cold_start_without_flights_fails_and_publishes_nothing(feeds, store):
    with pytest.raises(NoDataError, match="no departures"):
        cold_start(
            feeds,
            store,
            date(2020, 1, 1),
            date(2020, 1, 2),
            RUN_TIME,
            HUBS,
            HOME_AIRPORT,
        )
    cycle = DailyCycle(feeds, store, HUBS, HOME_AIRPORT)
    assert (
        cycle.predictions.last_commit(),
        cycle.registry.latest(DEPARTURE_MODEL),
    ) == (0, None)


def test_baseline_delay_averages_predicted_minutes_over_historical_readings(
    spark, make_inputs, store
):
    weather = [
        reading(1, time=f"{PREVIOUS_DAY} 08:00", temperature=1.0),
        reading(2, time=f"{DAY} 08:00", temperature=None),
        reading(3, time=f"{DAY} 08:00", temperature=9.0),
        reading(4, time=f"{DAY} 08:30", temperature=9.0),
        reading(5, "qxb", temperature=9.0),
    ]
    departure_times = ("2026-01-11T08:30", "2026-01-12T08:10", "2026-01-11T09:00")
    timetable = [
        timetable_row(i, f"ab{i}", time) for i, time in enumerate(departure_times)
    ]
    inputs = make_inputs(
        weather=weather,
        timetable=timetable,
        weather_responses=LANDED_FEEDS["weather_responses"],
    )
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT, model_name="thermometer")
    train_df = spark.range(5).selectExpr(
        "id AS ingest_seq", "id AS temperature_2m_dep", "id AS label"
    )
    cycle.registry.register(
        "thermometer", fit(LinearLearner(), train_df, ["temperature_2m_dep"]), RUN_DATE
    )
    baseline_delay = np.expm1([1, 2]).mean()
    impact_df = cycle.weather_impact(RUN_TIME)
    assert collect_sorted_rows(
        impact_df, "flight_iata", "n_readings", "usual_dep_delay", "weather_minutes"
    ) == [
        (
            "AB0",
            2,
            pytest.approx(baseline_delay),
            pytest.approx(np.expm1(3) - baseline_delay),
        ),
        ("AB1", 2, pytest.approx(baseline_delay), None),
        ("AB2", 0, None, None),
    ]
    assert (
        collect_sorted_rows(
            cycle.weather_impact(RUN_TIME, horizon_hours=1), "weather_minutes"
        )
        == []
    )
    assert cycle.predictions.last_commit() == 0


def test_readings_without_matching_departure_are_not_shuffled(
    spark, make_inputs, store
):
    weather = [
        reading(0, time=f"{DAY} 08:00"),
        *(reading(i, f"x{i}") for i in range(1, 200)),
    ]
    timetable = [timetable_row(1, "ab1", "2026-01-11T08:30")]
    inputs = make_inputs(
        weather=weather,
        timetable=timetable,
        weather_responses=LANDED_FEEDS["weather_responses"],
    )
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT)
    train_df = spark.range(5).selectExpr(
        "id AS ingest_seq", "id AS temperature_2m_dep", "id AS label"
    )
    cycle.registry.register(
        DEPARTURE_MODEL,
        fit(LinearLearner(), train_df, ["temperature_2m_dep"]),
        RUN_DATE,
    )
    impact_df = cycle.weather_impact(RUN_TIME)
    reading_counts = []
    _, rows_shuffled = measure_row_io(
        spark,
        lambda: reading_counts.extend(collect_sorted_rows(impact_df, "n_readings")),
    )
    assert reading_counts == [(1,)] and rows_shuffled < 20
