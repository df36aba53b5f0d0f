"""Deterministic train/test splits that are reproducible across runs and independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import ColumnLike
from skylag.operators.ordering import POSITION, ROW_COUNT, with_global_row_number
from skylag.session import freeing_shuffle_files, materialize, materialize_result

DEFAULT_SEED = 42


def hash_uniform(keys: Sequence[ColumnLike], seed: int) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), so a retried task produces the same value for each row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def in_random_sample(
    keys: Sequence[ColumnLike], fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether a row is in a hash-based sample of the given ``fraction``.

    Adding or removing other rows does not change a row's membership.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return hash_uniform(keys, seed) < fraction


def in_leading_percent(percent: int) -> Column:
    """Return whether a row numbered by ``with_global_row_number`` is in the first ``floor(n * percent / 100)``."""
    return F.col(POSITION) * 100 <= F.col(ROW_COUNT) * percent


def hold_out_last(
    df: DataFrame, order_by: Sequence[str], train_percent: int
) -> DataFrame:
    """Materialize ``df`` and flag all but the first ``floor(n * train_percent / 100)`` rows as ``is_test``.

    Only the ``order_by`` columns are sorted, to find the first test row, which then serves as the cutoff. Full rows
    are sorted only if the rows on either side of the split boundary tie on ``order_by``.
    """

    def get_boundary_rows() -> DataFrame:
        boundary_offset = F.col(POSITION) - F.expr(
            f"{ROW_COUNT} * {train_percent} DIV 100"
        )
        boundary_keys = with_global_row_number(
            materialized.select(*order_by), order_by
        ).filter(boundary_offset.isin(0, 1))
        return boundary_keys.select(*order_by, is_test.alias("is_test"))

    is_test = ~in_leading_percent(train_percent)
    with freeing_shuffle_files(df.sparkSession):
        materialized = materialize(df)
        boundary_rows = materialize_result(df.sparkSession, get_boundary_rows)
        if not boundary_rows.groupBy(*order_by).count().filter("count > 1").isEmpty():
            return (
                with_global_row_number(materialized, order_by)
                .withColumn("is_test", is_test)
                .drop(POSITION, ROW_COUNT)
            )
    first_test_key = (
        boundary_rows.filter("is_test").select(F.struct(*order_by)).scalar()
    )
    return materialized.withColumn(
        "is_test", F.coalesce(F.struct(*order_by) >= first_test_key, F.lit(False))
    )
