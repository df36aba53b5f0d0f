"""Equi-joins from a large, possibly skewed table to a lookup table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import ColumnLike, as_column
from skylag.operators.columns import order_timestamps_first, filter_not_null

JoinKeys = Mapping[str, ColumnLike] | Sequence[str]


def normalize_join_keys(on: JoinKeys) -> dict[str, ColumnLike]:
    """Convert join keys to a mapping. A list of names means that both sides use those column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of the lookup ``table``, which has one or a few rows per key.

    ``on`` maps each key column of ``table`` to an expression over ``rows``. Null keys do not match unless
    ``match_nulls`` is set.

    No broadcast hint is set: Spark broadcasts ``table`` if it is below the session's threshold, and otherwise
    shuffles both sides and splits skewed partitions. Skew join optimization requires both sides to come directly
    from a shuffle, which is not the case for a table just aggregated by the same key. Null-safe equality partitions
    by different expressions than the aggregation did, so it always produces the required plan.
    """
    keys = normalize_join_keys(on)
    # Project the join keys as columns so they are evaluated once per row rather than once per comparison.
    left_keys = {f"_sought_{name}": as_column(value) for name, value in keys.items()}
    right_key_aliases = {name: f"_held_{name}" for name in keys}
    lookup_df = (
        table if match_nulls else filter_not_null(table, keys)
    ).withColumnsRenamed(right_key_aliases)
    keys_match = F.expr(
        " AND ".join(
            f"`_sought_{name}` <=> `_held_{name}`"
            for name in order_timestamps_first(table, keys)
        )
    )
    joined_df = rows.withColumns(left_keys).join(
        lookup_df, keys_match if condition is None else keys_match & condition, how
    )
    return joined_df.drop(*left_keys, *right_key_aliases.values())


def anti_join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, match_nulls: bool = False
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``table``. The keys of ``table`` are deduplicated first."""
    return lookup_join(
        rows, table.select(*on).distinct(), on, "left_anti", match_nulls=match_nulls
    )


def with_keys(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the ``rows`` whose key is in ``table`` (a left semi join)."""
    return lookup_join(rows, table.select(*on).distinct(), on, "left_semi")
