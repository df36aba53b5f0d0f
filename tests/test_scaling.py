"""Query plan properties needed to scale to large and skewed inputs."""

import re
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skylag import session
from skylag.operators.dedup import first_per_key, top_n_per_key
from skylag.operators.joins import lookup_join, anti_join
from skylag.operators.ordering import with_global_row_number, with_trailing_aggregates
from skylag.operators.timeseries import (
    asof_join,
    group_readings_by_day,
    group_readings_by_hour,
)
from skylag.queries import feeds, reports, weather
from skylag.queries.catalog import discover_queries
from skylag.sources.exports import export_csv, read_csv_export
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.landing import read_track_dataset_csv
from skylag.sources.tables import FLIGHTS
from skylag.streaming.runner import run_stream
from tests.support import measure_row_io, collect_sorted_rows, session_settings

# Thresholds that make Spark plan a few megabytes of data as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.toArrow()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy("partition").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot(spark):
    """A skewed DataFrame of 120,000 rows, a third of which share the same key and timestamp."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(120_000, numPartitions=8).selectExpr(
            "id",
            "if(id % 3 = 0, 0, id % 1000) AS key",
            "timestamp_seconds(if(id % 3 = 0, 0, id)) AS time",
        )


@pytest.fixture
def per_key(spark):
    """A lookup DataFrame that has just been aggregated by its join key."""
    df = spark.range(1500).selectExpr(
        "id AS seq", "id % 900 AS key", "timestamp_seconds(0) AS since"
    )
    return first_per_key(df, ["key"], ["seq"])


def test_lookup_join_splits_skewed_key(hot, per_key):
    assert "skew=true" in get_final_plan(lookup_join(hot, per_key, ["key"]))


def test_plain_join_does_not_split_skewed_key(hot, per_key):
    assert "skew=true" not in get_final_plan(hot.join(per_key, "key", "left"))


def test_anti_join_splits_skewed_key(hot, per_key):
    assert "skew=true" in get_final_plan(anti_join(hot, per_key, ["key"]))


def test_asof_join_splits_skewed_timestamp(hot, per_key):
    assert "skew=true" in get_final_plan(
        asof_join(hot, per_key, ["key"], "time", "since")
    )


def test_lookup_join_splits_skewed_key_in_micro_batch(
    spark, hot, per_key, tmp_path, store
):
    hot.write.parquet(str(tmp_path / "landed"))
    stream_df = spark.readStream.schema(hot.schema).parquet(str(tmp_path / "landed"))
    plans = []

    def capture_join_plan(batch_df):
        plans.append(get_final_plan(lookup_join(batch_df, per_key, ["key"])))

    run_stream(stream_df, capture_join_plan, KeyedTable(spark, store, FLIGHTS))
    assert "skew=true" in plans[0]


def test_trailing_window_spreads_skewed_key_across_partitions(hot, many_partitions):
    numbered_df = with_global_row_number(hot, ["key", "time", "id"])
    assert (
        get_max_partition_share(
            numbered_df.withColumn("partition", F.input_file_name())
        )
        < 0.1
    )
    windowed_df = with_trailing_aggregates(
        numbered_df, ["key"], 10, previous=F.max("id")
    )
    assert (
        get_max_partition_share(
            windowed_df.where("previous >= 0").withColumn(
                "partition", F.spark_partition_id()
            )
        )
        < 0.15
    )


def test_dedup_and_top_n_reduce_rows_before_shuffle(hot):
    counted_df = first_per_key(hot, ["key"], ["id"], n=F.count("*"))
    assert re.search(
        r"Exchange.*partial_min_by", get_physical_plan(counted_df), re.DOTALL
    )
    for top_df in (
        first_per_key(hot, ["key"], ["id"]),
        top_n_per_key(hot, ["key"], ["id"], 200),
    ):
        assert re.search(
            r"Exchange.*WindowGroupLimit.*Partial", get_physical_plan(top_df), re.DOTALL
        )


def test_scans_prune_columns_and_push_down_filters(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        profile_plan = get_physical_plan(
            reports.hourly_delay_wind_profile(spark, small_data)
        )
        forecast_plan = get_physical_plan(
            feeds.latest_forecast_hours(spark, small_data)
        )
    assert not re.search("airline|flight_iata|arr_delay|temperature_2m", profile_plan)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(fetched_at.*EqualTo\(feed,forecast\)",
        forecast_plan,
    )


def test_io_of_small_append_with_late_row_is_independent_of_history_size(spark, store):
    def make_flights(ids_df):
        dep_time_expr = "timestamp_seconds(-1 - id * 864) AS dep_time_sched"
        return ids_df.selectExpr(
            "string(id) AS flight_iata", "'qxa' AS dep_airport", dep_time_expr
        )

    def measure_append_io(days):
        table = KeyedTable(spark, f"{store}/{days}", FLIGHTS).adopt(
            make_flights(spark.range(100 * days))
        )
        batch_df = make_flights(
            spark.range(-2, 2)
            .union(spark.range(100 * days - 1, 100 * days))
            .coalesce(1)
        )
        row_io = measure_row_io(spark, lambda: table.insert_new(batch_df))
        assert table.read_since(1).count() == 2
        return row_io

    rows_scanned, rows_shuffled = measure_append_io(days=12)
    assert measure_append_io(days=120) == (rows_scanned, rows_shuffled)
    assert 200 <= rows_scanned < 250 and rows_shuffled < 30


def test_single_day_read_prunes_other_partitions(spark, store):
    year_df = spark.range(36_500).selectExpr(
        "string(id) AS flight_iata", "timestamp_seconds(id * 864) AS dep_time_sched"
    )
    table = KeyedTable(spark, store, FLIGHTS).adopt(year_df)
    day_bounds = (datetime(1970, 6, 1), datetime(1970, 6, 2))
    assert measure_row_io(spark, lambda: table.read_between(*day_bounds).collect()) == (
        100,
        0,
    )
    filtered_df = table.read().where(
        "dep_time_sched >= '1970-06-01' AND dep_time_sched < '1970-06-02'"
    )
    assert measure_row_io(spark, filtered_df.collect) == (100, 0)


def test_partition_listing_uses_bounded_task_count(spark, store):
    daily_df = spark.range(50).selectExpr(
        "string(id) AS flight_iata", "timestamp_seconds(id * 86400) AS dep_time_sched"
    )
    table = KeyedTable(spark, store, FLIGHTS).adopt(daily_df)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", store)
    try:
        assert len(table.read().inputFiles()) == 50
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(store)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) <= 32


def test_single_hour_read_skips_other_parquet_pages(spark, store):
    day_df = spark.range(172_800).selectExpr(
        "string(id) AS flight_iata", "timestamp_millis(id * 500) AS dep_time_sched"
    )
    hour_df = (
        KeyedTable(spark, store, FLIGHTS)
        .adopt(day_df)
        .read()
        .where("dep_time_sched < '1970-01-01 01:00'")
    )
    rows_scanned, _ = measure_row_io(spark, hour_df.collect)
    assert hour_df.count() == 7200 and rows_scanned < 172_800 / 4


def test_initial_upsert_scans_and_writes_history_once_without_aggregation(
    spark, tmp_path, store
):
    key_exprs = (
        "string(id % 900) AS flight_iata",
        "'qxa' AS dep_airport",
        "timestamp_seconds(0) AS dep_time_sched",
    )
    spark.range(1000).selectExpr("id AS ingest_seq", *key_exprs).write.parquet(
        f"{tmp_path}/history"
    )
    history_df = spark.read.parquet(f"{tmp_path}/history")
    table = KeyedTable(spark, store, FLIGHTS)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        rows_scanned, _ = measure_row_io(
            spark,
            lambda: table.upsert(
                spark.range(5).selectExpr(*key_exprs), adopting=history_df
            ),
        )
    plan = get_physical_plan(write_spy.call_args.args[0]._df)
    assert (rows_scanned, write_spy.call_count, table.read().count()) == (1005, 1, 900)
    assert "Aggregate" not in plan and re.search(
        r"Exchange.*WindowGroupLimit.*2, Partial", plan, re.DOTALL
    )


def test_only_requested_hours_are_expanded(spark):
    readings_df = spark.range(8760).selectExpr(
        "'XQXA' AS icao", "timestamp_seconds(id * 3600) AS time", "id AS value"
    )
    requests_df = spark.range(1000).selectExpr(
        "'XQXA' AS icao", "timestamp_seconds((47 + id % 2) * 3600 + id) AS at"
    )
    hourly_df = group_readings_by_hour(
        group_readings_by_day(readings_df, ["icao"], "time", days_back=1),
        requests_df,
        minutes_back=30,
    )
    assert collect_sorted_rows(hourly_df, "readings.value") == [
        ([46, 47],),
        ([47, 48, 49, 50],),
    ]


@pytest.mark.parametrize(
    ("name", "is_split"), [('North, "Old" Field', True), ("North\nField", False)]
)
def test_large_csv_is_split_across_tasks_unless_multiline(spark, store, name, is_split):
    numeric_df = spark.range(5000, numPartitions=1).selectExpr(
        "id AS ingest_seq", "id / 2 AS flight_time_diff_sec"
    )
    dataset_df = numeric_df.withColumn(
        "name", F.when(F.col("ingest_seq") == 4000, name)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10KB"}):
        external_df = read_track_dataset_csv(spark, export_csv(dataset_df, store))
        for actual_df, expected_df in (
            (external_df, numeric_df),
            (read_csv_export(spark, store, dataset_df.schema), dataset_df),
        ):
            assert (
                len(actual_df.inputFiles()),
                actual_df.rdd.getNumPartitions() > 3,
            ) == (1, is_split)
            assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_origin_and_destination_weather_joins_reuse_exchange(spark, small_data):
    assert "ReusedExchange" in get_final_plan(
        weather.join_route_weather(spark, small_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "history_records",
        "interpolate_weather",
        "track_dataset",
        "route_medians",
        "chronological_split",
        "departure_board",
    ],
)
def test_no_forced_broadcast_cross_join_python_udf_or_global_window(
    spark, small_data, name
):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(discover_queries()[name](spark, small_data))
    assert not re.search("Broadcast|CartesianProduct|Python|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


def test_materialize_writes_to_shared_dir(spark):
    assert (
        session.get_shared_dir(spark).removeprefix("file:")
        in session.materialize(spark.range(3)).inputFiles()[0]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = session.materialize(spark.range(3))
    with session.scratch_scope(spark):
        scoped_dfs = session.map_concurrently(
            spark, session.materialize, [outer_df, spark.range(2)]
        )
        assert all(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(outer_df) and not any(map(exists_on_disk, scoped_dfs))


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)
