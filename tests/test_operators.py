"""Tests for DataFrame operators, compared with hand-computed results and naive implementations that do not scale."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skylag.operators import (
    columns,
    dedup,
    encoding,
    joins,
    ordering,
    splits,
    statistics,
)
from tests.builders import make_df
from tests.support import assert_same_rows, at, collect_sorted_rows


@pytest.fixture
def lopsided(spark, many_partitions):
    """Build 3,000 skewed rows with tied times, null values, null keys and a hot key that holds half of the rows."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hub' WHEN id % 31 > 0 THEN string(id % 211) END AS key",
        "pmod(xxhash64(id), 40) AS time",
        "nullif(pmod(xxhash64(id, 1), 60) - 10, 7) AS value",
    )


def test_dedup_keeps_entire_row_and_treats_null_keys_as_equal(spark):
    df = make_df(
        spark,
        "seq int, key string, a int, b string",
        (2, None, 5, "x"),
        (1, None, None, "y"),
        (3, "k", 1, None),
    )
    expected = [(1, None, None, "y", 2), (3, "k", 1, None, 1)]
    assert (
        collect_sorted_rows(dedup.first_per_key(df, ["key"], ["seq"], n=F.count("*")))
        == expected
    )
    assert collect_sorted_rows(dedup.first_per_key(df, ["key"], ["seq"])) == [
        row[:-1] for row in expected
    ]
    assert collect_sorted_rows(dedup.last_per_key(df, ["key"], ["seq"]), "seq") == [
        (2,),
        (3,),
    ]


def test_top_rows_are_ranked_per_key(spark):
    df = make_df(spark, "key string, score int", ("a", 9), ("a", 5), ("a", 1), ("b", 0))
    top_df = dedup.top_n_per_key(df, ["key"], [F.desc("score")], 2)
    assert collect_sorted_rows(top_df) == [("a", 5, 2), ("a", 9, 1), ("b", 0, 1)]


def test_null_safe_joins_are_opt_in(spark):
    df = make_df(spark, "key string", ("a",), ("",), (None,))
    lookup_df = make_df(spark, "key string, value int", ("a", 1), (None, 2))
    assert collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, ["key"], match_nulls=True)
    ) == [(None, 2), ("", None), ("a", 1)]
    assert collect_sorted_rows(joins.anti_join(df, lookup_df, ["key"])) == [
        (None,),
        ("",),
    ]
    assert collect_sorted_rows(
        joins.anti_join(df, lookup_df, ["key"], match_nulls=True)
    ) == [("",)]
    assert collect_sorted_rows(
        joins.with_keys(df, lookup_df.union(lookup_df), ["key"])
    ) == [("a",)]


def test_global_row_number_matches_unpartitioned_window(lopsided):
    numbered_df = ordering.with_global_row_number(lopsided, ["time", "id"])
    expected_position = F.row_number().over(Window.orderBy("time", "id")).cast("bigint")
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df,
        lopsided.withColumns(
            {ordering.POSITION: expected_position, ordering.ROW_COUNT: F.expr("3000L")}
        ),
    )


def test_global_row_number_handles_empty_input(lopsided):
    assert (
        ordering.with_global_row_number(lopsided.filter("id < 0"), ["id"]).count() == 0
    )


def test_rank_matches_row_number_per_key(lopsided):
    expected_rank = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy("time", "id"))
        .cast("bigint")
    )
    assert_same_rows(
        ordering.with_rank(lopsided, ["key"], ["time", "id"], "rank"),
        lopsided.withColumn("rank", expected_rank),
    )


@pytest.mark.parametrize("block_rows", [3, 10, 128])
def test_trailing_aggregates_match_window_for_any_block_size(lopsided, block_rows):
    numbered_df = ordering.with_global_row_number(lopsided, ["key", "time", "id"])
    actual_df = ordering.with_trailing_aggregates(
        numbered_df, ["key"], 10, block_rows, total=F.sum("value")
    )
    expected_total = F.sum("value").over(
        Window.partitionBy("key").orderBy("time", "id").rowsBetween(-10, -1)
    )
    assert_same_rows(
        actual_df.select("id", "total"),
        lopsided.select("id", expected_total.alias("total")),
    )


def test_histogram_statistics_match_builtin_aggregates(spark, lopsided):
    df = lopsided.unionByName(
        make_df(spark, "key string, value bigint", ("none", None), ("one", 4)), True
    )
    expected_df = df.groupBy("key").agg(
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
        F.sum("time").alias("times"),
    )
    assert_same_rows(
        statistics.describe(df, ["key"], "value", times=F.col("time")), expected_df
    )
    assert_same_rows(
        statistics.compute_medians(df, ["key"], "value"),
        expected_df.select("key", "n_rows", "median"),
    )


def test_merged_moments_match_direct_computation(lopsided):
    partial_df = statistics.compute_moments(lopsided, ["key", "time"], "value").drop(
        "time"
    )
    variance = F.expr("squared_deviation / n_values")
    merged_df = statistics.merge_moments(partial_df, ["key"])
    expected_df = statistics.compute_moments(lopsided, ["key"], "value")
    assert_same_rows(
        merged_df.withColumn("squared_deviation", variance),
        expected_df.withColumn("squared_deviation", variance),
    )


def test_approx_distinct_ignores_duplicates_and_partitioning(spark):
    unique_df = spark.range(200_000, numPartitions=1)
    duplicated_df = unique_df.union(spark.range(50_000)).repartition(7)
    estimates = {
        df.agg(statistics.approx_distinct("id")).first()[0]
        for df in (unique_df, duplicated_df)
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(200_000, rel=0.03)


def test_approx_distinct_distinguishes_null_positions(spark):
    df = make_df(
        spark, "a int, b int", (1, None), (None, 1), (None, None), (None, None)
    )
    assert df.agg(statistics.approx_distinct("a", "b")).first()[0] == 3


def test_random_sample_depends_only_on_key_and_seed(spark):
    df = spark.range(20_000)
    sampled_rows = collect_sorted_rows(df.filter(splits.in_random_sample(["id"], 0.2)))
    assert abs(len(sampled_rows) - 4000) < 5 * math.sqrt(20_000 * 0.2 * 0.8)
    assert (
        collect_sorted_rows(
            df.repartition(13).filter(splits.in_random_sample(["id"], 0.2))
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(df.filter(splits.in_random_sample(["id"], 0.2, seed=1)))
        != sampled_rows
    )
    with pytest.raises(ValueError):
        splits.in_random_sample(["id"], 20)


def test_leading_percent_rounds_row_count_down(spark):
    assert (
        ordering.with_global_row_number(spark.range(11), ["id"])
        .filter(splits.in_leading_percent(80))
        .count()
        == 8
    )


def test_one_hot_encodes_unknown_categories_as_zeros(spark):
    df = make_df(spark, "hub string", ("a",), ("other",), (None,))
    assert collect_sorted_rows(
        df.withColumns(encoding.one_hot("hub", ["a", "b"], "is"))
    ) == [(None, 0, 0), ("a", 1, 0), ("other", 0, 0)]


def test_imputation_skips_columns_without_training_values(spark):
    df = make_df(
        spark,
        "train boolean, a double, b double",
        (True, 1, None),
        (True, 3, None),
        (False, None, 9),
        (False, 50, None),
    )
    imputed_df = encoding.impute(
        df, encoding.compute_column_means(df.filter("train"), ["a", "b"])
    )
    assert collect_sorted_rows(
        imputed_df.filter("NOT train"), "a", "b", "n_imputed"
    ) == [(2, 9, 1), (50, None, 0)]


def test_features_are_aligned_to_saved_order(spark):
    aligned_df = encoding.align_features(
        make_df(spark, "b int, id int, a int", (2, 0, 1)), ["a", "new", "b"], absent=0.0
    )
    assert list(aligned_df.first().asDict().items()) == [
        ("id", 0),
        ("a", 1),
        ("new", 0.0),
        ("b", 2),
    ]


def test_conform_to_schema_casts_leniently_and_drops_rows_with_invalid_timestamps(
    spark,
):
    df = make_df(
        spark,
        "extra string, time string, n string, x string, flag string, name string",
        ("-", "2026-01-07t08:00", "12.0", "1.5", "true", None),
        ("-", "2026-01-07T09:00", "12.5", "NaN", "maybe", " a "),
        ("-", "soon", "1", "1", "true", "b"),
    )
    schema = "time timestamp, n int, x double, flag boolean, name string, absent bigint"
    expected = [
        (at("08:00"), 12, 1.5, True, None, None),
        (at("09:00"), None, None, None, " a ", None),
    ]
    assert collect_sorted_rows(columns.conform_to_schema(df, schema)) == expected
    assert columns.conform_to_schema(df, schema, required=["n"]).count() == 2


def test_untyped_column_is_inferred_as_numeric_only_if_all_values_parse(spark):
    df = make_df(
        spark,
        "a string, b string, c string, d string",
        ("1", "1.5", "1", "7"),
        (None, "2", "x", "8"),
    )
    conformed_df = columns.conform_to_schema(df, "a void, b void, c void, d string")
    assert conformed_df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    assert collect_sorted_rows(conformed_df) == [
        (None, 2.0, "x", "8"),
        (1, 1.5, "1", "7"),
    ]


def test_union_all_matches_columns_by_name(spark):
    union_df = columns.union_all(
        make_df(spark, "a int, b int", (1, 2)), make_df(spark, "c int, a int", (4, 3))
    )
    assert collect_sorted_rows(union_df) == [(1, 2, None), (3, None, 4)]
