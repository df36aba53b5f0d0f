"""Deduplication and top-N selection per key. DataFrames are unordered, so rows are always chosen by explicit columns.

Every task reduces its rows before the shuffle, so the duplicates of a hot key never all land in one partition. For
rank filters Spark does this with a partial ``WindowGroupLimit``, for limits up to
``spark.sql.optimizer.windowGroupLimitThreshold``; with aggregates it uses partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import ColumnLike
from skylag.operators.columns import order_timestamps_first


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the full row with the lowest ``order``. Null keys are equal; nulls sort first.

    ``order`` must be unique within each key. ``aggregates`` are extra columns computed over all rows of the key.
    """
    if aggregates:
        return _deduplicate_with_aggregates(rows, keys, order, F.min_by, aggregates)
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the row with the highest ``order``."""
    if aggregates:
        return _deduplicate_with_aggregates(rows, keys, order, F.max_by, aggregates)
    return first_per_key(rows, keys, [F.desc(sort_col) for sort_col in order])


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per key by ``order``, adding a 1-based ``rank`` column."""
    window = Window.partitionBy(*order_timestamps_first(rows, keys)).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= n)


def first_per_key_with_duplicate_flag(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], flag_col: str
) -> DataFrame:
    """Keep the first row per key by ``order`` and flag duplicated keys. Each task shuffles at most two rows per key."""
    window = Window.partitionBy(*order_timestamps_first(rows, keys)).orderBy(*order)
    top_two_df = top_n_per_key(rows, keys, order, 2, "_rank")
    return (
        top_two_df.withColumn(flag_col, F.lead("_rank").over(window).isNotNull())
        .filter("_rank = 1")
        .drop("_rank")
    )


def _deduplicate_with_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    select_fn: Callable,
    aggregates: dict[str, Column],
) -> DataFrame:
    selected_row = select_fn(
        F.struct(*[name for name in rows.columns if name not in keys]), F.struct(*order)
    ).alias("_row")
    deduped_df = rows.groupBy(*order_timestamps_first(rows, keys)).agg(
        selected_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return deduped_df.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns],
        *aggregates,
    )
