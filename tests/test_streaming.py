"""Streaming results match batch results regardless of micro-batch boundaries, failures, restarts and replays."""

import random
import shutil
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from skylag.jobs.daily import DEPARTURE_MODEL, DailyCycle
from skylag.models.regressors import FittedModel, LinearLearner, fit
from skylag.operators.joins import with_keys
from skylag.queries import loads, streams
from skylag.queries.settings import HOME_AIRPORT, HUBS, RUN_DATE
from skylag.sources import tables
from skylag.sources.inputs import InputTables
from skylag.sources.journal import CommitLog
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.schemas import DEPARTURE_KEY
from skylag.streaming import ingest
from skylag.streaming.delays import DelayMomentum, HourlyDelayProfile
from skylag.streaming.scoring import SnapshotScorer
from tests.builders import flight, append_input_file, timetable_row, weather_response
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    collect_sorted_rows,
    session_settings,
    stopping,
)


@pytest.fixture
def piecemeal(spark, odd_data, tmp_path):
    """Return a function that copies ``odd_data`` without one table and splits that table into three chunks.

    The rows are in load order unless shuffled.
    """

    def split_table(table_name, shuffled=False):
        data_dir = shutil.copytree(
            odd_data,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        rows = pq.read_table(Path(odd_data, f"{table_name}.parquet"))
        rows = rows.sort_by(rows.column_names[0])
        if shuffled:
            rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
        chunk_size = len(rows) // 3 + 1
        return InputTables(spark, str(data_dir)), [
            rows.slice(start, chunk_size) for start in range(0, len(rows), chunk_size)
        ]

    return split_table


def feed(inputs, table_name, chunks, process_stream, stop_at=(CommitLog, "publish")):
    """Append and process the chunks in order, failing the second chunk's micro-batch once to force a replay."""
    append_input_file(inputs.folder, table_name, chunks[0])
    process_stream(inputs.stream(table_name))
    append_input_file(inputs.folder, table_name, chunks[1])
    with stopping(*stop_at):
        process_stream(inputs.stream(table_name))
    append_input_file(inputs.folder, table_name, chunks[2])
    process_stream(inputs.stream(table_name, files_per_batch=1))
    process_stream(inputs.stream(table_name))


def assert_matches_reference_sql(df, data_dir, query_name):
    expected = run_reference_sql(data_dir, query_name)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_upsert_keeps_latest_forecast_regardless_of_arrival_order(
    spark, piecemeal, odd_data, store
):
    inputs, chunks = piecemeal("weather_responses", shuffled=True)
    table = KeyedTable(spark, store, tables.FORECASTS)
    feed(
        inputs,
        "weather_responses",
        chunks,
        lambda stream_df: ingest.upsert_forecasts(stream_df, table),
    )
    assert_matches_reference_sql(table.read(), odd_data, "stream_forecast_upsert")


def test_delay_profile_recovers_from_failure_between_writes(
    spark, piecemeal, odd_data, store
):
    inputs, chunks = piecemeal("flights")
    profile = HourlyDelayProfile(spark, store)
    feed(
        inputs, "flights", chunks, profile.follow, stop_at=(profile.profile, "replace")
    )
    assert_matches_reference_sql(
        profile.read(), odd_data, "stream_hourly_delay_profile"
    )


def test_momentum_is_independent_of_arrival_order(spark, piecemeal, odd_data, store):
    inputs, chunks = piecemeal("flights", shuffled=True)
    momentum = DelayMomentum(spark, store)
    feed(
        inputs,
        "flights",
        chunks,
        momentum.follow,
        stop_at=(momentum.momentum, "replace"),
    )
    assert_matches_reference_sql(momentum.read(), odd_data, "stream_delay_momentum")


def test_late_duplicate_can_restore_tied_flight_to_latest_ten(
    spark, make_inputs, store
):
    inputs = make_inputs(
        flights=[
            flight(10 + n, destination=f"d{n}", delay=100 if n == 0 else 0)
            for n in range(11)
        ]
    )
    momentum = DelayMomentum(spark, store)
    query = momentum.follow(inputs.stream("flights"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(momentum.read()) == [("qxa", 10, at("08:00"), 0.0)]
        append_input_file(inputs.folder, "flights", [flight(1, destination="d5")])
        query.processAllAvailable()
        assert collect_sorted_rows(momentum.read()) == [("qxa", 10, at("08:00"), 10.0)]
    finally:
        query.stop()


def register_constant_model(cycle, log_delay):
    train_df = cycle.inputs.spark.range(3).selectExpr(
        "id AS ingest_seq", "id AS dep_hour_sin", f"{log_delay} AS label"
    )
    return cycle.registry.register(
        DEPARTURE_MODEL, fit(LinearLearner(), train_df, ["dep_hour_sin"]), RUN_DATE
    ).path


def test_snapshot_scoring_is_independent_of_batch_boundaries_and_arrival_order(
    piecemeal, odd_data, store
):
    inputs, chunks = piecemeal("timetable", shuffled=True)
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT)
    register_constant_model(cycle, 1)
    feed(
        inputs,
        "timetable",
        chunks,
        SnapshotScorer(cycle, RUN_DATE).follow,
        stop_at=(cycle.predictions, "merge"),
    )
    assert_matches_reference_sql(
        cycle.predictions.read(), odd_data, "snapshot_rows_to_score"
    )


def test_subsequent_batches_use_latest_model_and_forecast(make_inputs, store):
    inputs = make_inputs(
        timetable=[
            timetable_row(1, "ab1", "2026-01-11T08:30", fetched="2026-01-11 03:00")
        ]
    )
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT)
    scorer = SnapshotScorer(cycle, RUN_DATE)
    first_model_path = register_constant_model(cycle, 1)
    scorer.follow(inputs.stream("timetable"))
    second_model_path = register_constant_model(cycle, 2)
    append_input_file(
        inputs.folder,
        "weather_responses",
        [weather_response(1, ["2026-01-11T08:00"], [2.0], feed="forecast")],
    )
    append_input_file(
        inputs.folder, "timetable", [timetable_row(2, "ab2", "2026-01-11T08:45")]
    )
    scorer.follow(inputs.stream("timetable"))
    predictions = collect_sorted_rows(
        cycle.predictions.read(), "flight_iata", "model_path", "temperature_2m_dep"
    )
    assert predictions == [
        ("AB1", first_model_path, None),
        ("AB2", second_model_path, 2.0),
    ]


def test_codeshare_lookup_searches_only_rows_from_earlier_batches(make_inputs, store):
    inputs = make_inputs(
        timetable=[timetable_row(n, f"ab{n}", "2026-01-11T08:30") for n in (1, 2, 3)]
    )
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT)
    scorer = SnapshotScorer(cycle, RUN_DATE)
    register_constant_model(cycle, 1)
    with mock.patch(
        "skylag.streaming.scoring.with_keys", side_effect=with_keys
    ) as with_keys_spy:
        for batch_filter in ("ingest_seq = 2", "ingest_seq != 2"):
            scorer.update(inputs.read("timetable").filter(batch_filter))
    searched_dfs = [
        call.args[0]
        for call in with_keys_spy.call_args_list
        if "predicted_dep_delay" in call.args[0].columns
    ]
    assert [collect_sorted_rows(df, "ingest_seq") for df in searched_dfs] == [
        [],
        [(2,)],
    ]
    assert collect_sorted_rows(cycle.predictions.read(), "flight_iata") == [("AB1",)]


def test_batch_does_not_reload_model_or_earlier_forecast_responses(make_inputs, store):
    forecast = weather_response(1, ["2026-01-11T08:00"], [2.0], feed="forecast")
    inputs = make_inputs(
        timetable=[timetable_row(1, "ab1", "2026-01-11T08:30")],
        weather_responses=[forecast],
    )
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT)
    scorer = SnapshotScorer(cycle, RUN_DATE)
    register_constant_model(cycle, 1)
    scorer.follow(inputs.stream("timetable"))
    # Deliberately corrupted, so that any further read of the file fails.
    Path(inputs.path("weather_responses"), "part-000.parquet").write_text(
        "no longer Parquet"
    )
    append_input_file(
        inputs.folder, "timetable", [timetable_row(2, "ab2", "2026-01-11T08:45")]
    )
    with mock.patch.object(FittedModel, "load", side_effect=AssertionError):
        scorer.follow(inputs.stream("timetable"))
    assert collect_sorted_rows(
        cycle.predictions.read(), "flight_iata", "temperature_2m_dep"
    ) == [("AB1", 2.0), ("AB2", 2.0)]


def test_concurrent_scoring_waits_for_earlier_forecasts_without_starting_new_queries(
    spark, make_inputs, store
):
    inputs = make_inputs()
    cycle = DailyCycle(inputs, store, HUBS, HOME_AIRPORT)
    register_constant_model(cycle, 1)
    with session_settings(
        spark, {"spark.sql.streaming.noDataProgressEventInterval": "100ms"}
    ):
        query_group = SnapshotScorer(cycle, RUN_DATE).follow(
            inputs.stream("timetable"), "100 milliseconds", "2 seconds"
        )
    forecast_query, snapshot_query = query_group.queries
    try:
        with mock.patch.object(DataStreamWriter, "start", side_effect=AssertionError):
            forecast = weather_response(1, ["2026-01-11T08:00"], [2.0], feed="forecast")
            append_input_file(inputs.folder, "weather_responses", [forecast])
            for n in (1, 2):
                append_input_file(
                    inputs.folder,
                    "timetable",
                    [timetable_row(n, f"ab{n}", f"2026-01-11T08:3{n}")],
                )
                snapshot_query.processAllAvailable()
        assert collect_sorted_rows(
            cycle.predictions.read(), "flight_iata", "temperature_2m_dep"
        ) == [("AB1", 2.0), ("AB2", 2.0)]
        assert len(spark.streams.active) == 2
        forecast_query.stop()
        query_group.awaitTermination()
        assert not spark.streams.active
    finally:
        query_group.stop()


def test_streaming_predictions_match_daily_batch_predictions(spark, small_data):
    streamed_df = streams.stream_scoring(spark, small_data)
    assert_matches_reference_sql(streamed_df, small_data, "snapshot_rows_to_score")
    batch_df = loads.daily_inference(spark, small_data).withColumnRenamed(
        "predicted_dep_delay", "in_batch"
    )
    pairs = collect_sorted_rows(
        streamed_df.join(batch_df, [*DEPARTURE_KEY, "inference_timestamp"]),
        "predicted_dep_delay",
        "in_batch",
    )
    assert pairs and all(
        stream_delay == pytest.approx(batch_delay, abs=1e-9)
        for stream_delay, batch_delay in pairs
    )
