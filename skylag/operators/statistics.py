"""Exact summary statistics for integer measures such as minutes and seconds.

Rows are first aggregated to a count per distinct value. Later steps operate on this histogram, whose size
depends on the value range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str | None = None
) -> DataFrame:
    """Compute ``n_rows`` and the exact ``median`` per key, or globally if ``keys`` is empty.

    The values must have a bounded range. If ``frequency_col`` is given, each row is weighted by it.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        (F.sum(frequency_col) if frequency_col else F.count("*")).alias("_n")
    )
    return histogram.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.percentile(value_col, 0.5, F.col("_n")).alias("median"),
    )


def describe(
    df: DataFrame, keys: Sequence[str], value_col: str, **sums: Column
) -> DataFrame:
    """Compute ``n_rows`` and the ``mean``, exact ``median`` and sample ``std`` of the non-null values per key.

    ``sums`` are additional expressions to sum per key in the same pass. The histogram is processed with window
    functions, which can spill to disk, so the value range need not be bounded.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("n_rows"),
        F.count(value_col).alias("_n"),
        *[F.sum(s).alias(name) for name, s in sums.items()],
    )
    value = F.col(value_col).cast("double")
    weight = F.col("_n")
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum(weight).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_total": F.sum(weight).over(full_window),
            "_mean": F.try_divide(
                F.sum(value * weight).over(full_window), F.sum(weight).over(full_window)
            ),
        }
    )
    lower_median = F.min(F.when(F.expr("2 * _up_to >= _total"), value))
    upper_median = F.min(F.when(F.expr("2 * _up_to > _total"), value))
    squared_deviation = F.sum(weight * F.pow(value - F.col("_mean"), 2))
    return cumulative.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("_mean").alias("mean"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.sqrt(F.try_divide(squared_deviation, F.sum(weight) - 1)).alias("std"),
        *[F.sum(name).alias(name) for name in sums],
    )


def compute_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean`` and the total ``squared_deviation`` from the mean per key."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count(value_col).alias("n_values"),
        F.avg(value_col).alias("mean"),
        (F.var_pop(value_col) * F.count(value_col)).alias("squared_deviation"),
    )


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a small number of :func:`compute_moments` rows per key using the law of total variance."""
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.try_divide(
        F.sum(F.expr("n_values * mean")).over(key_window),
        F.sum("n_values").over(key_window),
    )
    return (
        partial_moments.withColumn("_pooled", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            F.max("_pooled").alias("mean"),
            F.sum(
                F.expr("squared_deviation + n_values * pow(mean - _pooled, 2)")
            ).alias("squared_deviation"),
        )
    )


def count_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` and non-null ``n_values`` in one pass, returning one row per ``feature`` in ``columns``."""
    counts = df.agg(
        F.count("*").alias("n_rows"), *[F.count(name).alias(name) for name in columns]
    )
    return counts.unpivot(["n_rows"], list(columns), "feature", "n_values").select(
        "feature", "n_rows", "n_values"
    )


def approx_distinct(*columns: str) -> Column:
    """Estimate the number of distinct combinations of ``columns``, treating null as a value.

    The count is exact up to 16,384 and has a standard error of 0.8% above that. A theta sketch keeps the smallest
    hashes, so unlike a HyperLogLog sketch's running estimate, the result is independent of row order and duplicates.
    """
    row_hash = F.xxhash64(*columns, *[F.isnull(name) for name in columns])
    return F.theta_sketch_estimate(F.theta_sketch_agg(row_hash, 14))
