"""Skew-resistant row numbering and ordered windows that never shuffle a whole key or table into one task.

``Window.partitionBy(airport)`` would sort a hub's entire history in a single task. These operators range-partition
the table instead, which spreads a hub over a number of tasks proportional to its size, and then evaluate windows over
blocks of consecutive rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import ColumnLike
from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join
from skylag.session import materialize

POSITION = "row_position"
ROW_COUNT = "row_count"


def with_global_row_number(rows: DataFrame, order: Sequence[ColumnLike]) -> DataFrame:
    """Add ``POSITION``, the 1-based global row number by ``order``, and the table's total ``ROW_COUNT``.

    ``order`` must be unique across all rows. The sorted rows are materialized because range boundaries are sampled
    and must be identical for counting and numbering. One count per partition is collected to the driver.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += n_rows
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    numbered_df = sorted_df.withColumns(
        {
            POSITION: F.col("_serial") + offset,
            ROW_COUNT: F.lit(total_rows).cast("bigint"),
        }
    )
    return numbered_df.drop("_range", "_serial")


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the 1-based row number by ``order`` within each key. Empty ``keys`` rank the whole table."""
    numbered_df = with_global_row_number(rows, [*keys, *order]).drop(ROW_COUNT)
    if not keys:
        return numbered_df.withColumnRenamed(POSITION, rank_col)
    key_starts_df = numbered_df.groupBy(*keys).agg(F.min(POSITION).alias("_start"))
    joined_df = lookup_join(numbered_df, key_starts_df, keys, match_nulls=True)
    return joined_df.withColumn(rank_col, F.col(POSITION) - F.col("_start") + 1).drop(
        POSITION, "_start"
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: str, **measures: Column
) -> DataFrame:
    """Add the cumulative sum of each of ``measures`` per key by ``order``, including the current row.

    ``order`` must be unique within each key. Each range partition is summed separately and then offset by the total
    of the preceding partitions.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.zeroifnull(F.sum(F.sum(measure)).over(preceding_window)).alias(f"_{name}")
        for name, measure in measures.items()
    ]
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = lookup_join(
        partitioned_df,
        partitioned_df.groupBy(*keys, "_range").agg(*offsets),
        [*keys, "_range"],
        match_nulls=True,
    )
    totals = [
        (F.col(f"_{name}") + F.sum(measure).over(running_window)).alias(name)
        for name, measure in measures.items()
    ]
    return joined_df.select(*rows.columns, *totals)


def with_trailing_aggregates(
    numbered_df: DataFrame,
    keys: Sequence[str],
    window_size: int,
    block_rows: int = 4_000,
    **aggregates: Column,
) -> DataFrame:
    """Evaluate ``aggregates`` over up to ``window_size`` preceding rows of the same key, excluding the current row.

    ``numbered_df`` must come from :func:`with_global_row_number`, ordered by ``keys`` first. The last ``window_size``
    rows of each block are replicated into the next block, so every window frame is complete within a single block.
    """
    # Size partitions by row count. Sizing by bytes would pack these narrow but expensive rows into too few tasks.
    (n_rows,) = numbered_df.select(ROW_COUNT).first() or (0,)
    max_partitions = int(
        numbered_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(2, min(n_rows // block_rows + 1, max_partitions))
    position = F.col(POSITION)
    source_block = F.floor(position / block_rows)
    target_blocks = F.sequence(
        source_block, F.floor((position + window_size) / block_rows)
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(POSITION)
        .rowsBetween(-window_size, -1)
    )
    return (
        numbered_df.withColumn("_block", F.explode(target_blocks))
        .repartition(n_partitions, *keys, "_block")
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def with_nearest_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    block: Column,
    fill_cols: Sequence[str],
    local_fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the nearest non-null values of ``fill_cols`` within each key (forward and backward fill).

    ``<column>_before`` is the nearest value at or before the row, and ``<column>_after`` the nearest one after it.
    Each of ``fill_cols`` must be a struct whose first field increases with ``order``; ``block`` must increase with it
    too. ``local_fill_cols`` may be of any type and are filled only within the row's block.

    Windows are evaluated per block. Only each block's first and last value go through a window over the whole key.
    They become sentinel rows at either end of the other blocks, skipping any number of all-null blocks in between.
    """
    blocked_df = rows.withColumns({"_block": block, "_side": F.lit(0)})
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_values = [
        F.last(f"{name}_last", True).over(preceding_window).alias(name)
        for name in fill_cols
    ]
    next_values = [
        _next_non_null(f"{name}_first").over(key_window).alias(name)
        for name in fill_cols
    ]
    sentinels_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            *[F.min(c).alias(f"{c}_first") for c in fill_cols],
            *[F.max(c).alias(f"{c}_last") for c in fill_cols],
        )
        .withColumn("_opening", F.struct(F.lit(-1).alias("_side"), *previous_values))
        .withColumn("_closing", F.struct(F.lit(1).alias("_side"), *next_values))
        .select(*keys, "_block", F.inline(F.array("_opening", "_closing")))
    )
    block_window = Window.partitionBy("_block", *keys).orderBy("_side", *order)
    nearest_cols = {}
    for name in (*fill_cols, *local_fill_cols):
        nearest_cols[f"{name}_before"] = F.last(name, True).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        nearest_cols[f"{name}_after"] = _next_non_null(name).over(block_window)
    return (
        union_all(blocked_df, sentinels_df)
        .withColumns(nearest_cols)
        .filter("_side = 0")
        .drop("_block", "_side")
    )


def _next_non_null(name: str) -> Column:
    """Return the next non-null value. Using ``first`` over an unbounded following frame would take quadratic time."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS")
