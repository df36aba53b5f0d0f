"""Tests for the command-line interface."""

from itertools import count

import pytest

from skylag.cli import main
from skylag.sources.tables import open_table
from tests.support import collect_column, run_reference_sql


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "departure_board: Every airport's current predictions"
        in capsys.readouterr().out
    )


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--data", "unused"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_exports_result_to_csv(spark, small_data, store, capsys):
    main(
        [
            "query",
            "marker_bounds",
            "--data",
            small_data,
            "--output",
            store,
            "--format",
            "csv",
        ]
    )
    exported_df = spark.read.csv(capsys.readouterr().out.strip(), header=True)
    assert (
        exported_df.count() == run_reference_sql(small_data, "marker_bounds").num_rows
    )


def test_stream_and_daily_job_run_after_backfill_without_duplicates(
    spark, small_data, store
):
    path_args = ["--data", small_data, "--store", store]
    main(["backfill", *path_args, "--start", "2025-01-11", "--end", "2026-01-06"])
    main(["stream", "weather", *path_args])
    main(["daily", *path_args, "--run-time", "2026-01-11T06:00"])
    main(["export-day", *path_args, "--run-time", "2026-01-11T06:00"])
    main(["compact", *path_args])
    assert (
        open_table(spark, store, "predictions", 1).read().count()
        == run_reference_sql(small_data, "departures_to_score").num_rows
    )
    for table_name in ("flights", "weather"):
        table = open_table(spark, store, table_name, 1)
        assert (
            table.read().groupBy(*table.spec.key).count().filter("count > 1").isEmpty()
        )


def test_score_scenarios_uses_previously_trained_model(
    spark, small_data, store, capsys
):
    path_args = ["--data", small_data, "--store", store]
    main(["train-tracks", *path_args, "--kind", "linear"])
    main(["score-scenarios", *path_args])
    assert "predicted_delay_sec" in capsys.readouterr().out


def test_training_from_csv_export_matches_direct_training(
    spark, small_data, store, capsys
):
    export_ids = count()

    def run_cli(*args):
        main(
            [
                *args,
                "--data",
                small_data,
                "--output",
                f"{store}/exports/{next(export_ids)}",
            ]
        )
        return capsys.readouterr().out.strip()

    csv_path = run_cli("track-dataset", "--format", "csv")
    train_args = ["train-tracks", "--store", store, "--kind", "linear"]
    direct_df, from_csv_df = (
        spark.read.parquet(run_cli(*train_args, *source_args))
        for source_args in ([], ["--dataset", csv_path])
    )
    expected = pytest.approx(
        collect_column(direct_df, "prediction", "ingest_seq"), rel=1e-3, abs=0.1
    )
    assert collect_column(from_csv_df, "prediction", "ingest_seq") == expected


def test_cold_start_builds_queryable_store_from_feeds(spark, small_data, store, capsys):
    def run_cli(*args):
        main(
            [
                *args,
                "--data",
                small_data,
                "--store",
                store,
                "--run-time",
                "2026-01-11T06:00",
            ]
        )
        return capsys.readouterr().out

    assert "board_rank" in run_cli(
        "cold-start", "--start", "2025-01-11", "--end", "2026-01-07"
    )
    assert "weather_minutes" in run_cli("weather-impact", "--horizon-hours", "24")
    single_day_output = run_cli(
        "read", "weather", "--since", "2026-01-07", "--before", "2026-01-08"
    )
    assert "2026-01-07" in single_day_output and "2026-01-06" not in single_day_output
