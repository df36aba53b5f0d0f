"""Two-pass random shuffle of a corpus into shards.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus, which is split
into shards. Rows cross the network once, and no global sort is needed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.llm.documents import (
    restore_column_names,
    rename_columns_by_position,
    text_or_empty,
)
from skylag.operators.joins import lookup_join
from skylag.operators.ordering import with_rank
from skylag.session import materialize, scratch_scope

# Estimated memory per row, excluding its text.
ROW_OVERHEAD_BYTES = 200
_BUCKETS_PER_SECTION = 4096


def shuffle_into_shards(
    docs: DataFrame, n_shards: int = 16, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard. Shard sizes differ by at most one row.

    The order is determined by the ids, texts and arguments, regardless of input order or partitioning. Buckets hold
    ``bucket_bytes`` on average.

    Every row appears once and unchanged, even if its id or text is null, empty or very long. Duplicate rows get
    distinct slots, and are salted across buckets if they would cause skew. Empty input yields empty output. Other
    columns pass through, and existing ``shard`` or ``slot`` columns are replaced.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError("n_shards must be positive and seed must not be negative.")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    sizes = docs.select(
        shuffle_key.alias("draw"),
        (F.octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES).alias("size"),
    )
    key_stats = materialize(
        sizes.groupBy("draw").agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("size")
        )
    )
    is_hot_key = (F.col("n_rows") > 1) & (F.col("size") > bucket_bytes / 8)
    n_rows, n_bytes, has_hot_keys = key_stats.agg(
        F.sum("n_rows"), F.sum("size"), F.bool_or(is_hot_key)
    ).first()
    bucket = F.pmod("draw", F.lit(math.ceil((n_bytes or 1) / bucket_bytes))).alias(
        "bucket"
    )

    keyed_docs = rename_columns_by_position(docs, draw=shuffle_key)
    counts = key_stats.filter(~is_hot_key).select("draw", "n_rows")
    if has_hot_keys:
        hot_keys = key_stats.filter(is_hot_key).select("draw")
        salted_docs = _rehash_collisions(
            lookup_join(keyed_docs, hot_keys, ["draw"], "left_semi")
        )
        keyed_docs = lookup_join(
            keyed_docs, hot_keys, ["draw"], "left_anti"
        ).unionByName(salted_docs)
        counts = counts.unionByName(
            salted_docs.select("draw", F.lit(1).alias("n_rows"))
        )
    bucket_offsets = _with_bucket_offsets(
        counts.groupBy(bucket).agg(F.sum("n_rows").alias("n_rows"))
    )

    def shuffle_bucket(rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, bucket_offset["bucket"][0].as_py()])
        order = np.argsort(rows["draw"].to_numpy())[fisher_yates(rows.num_rows, rng)]
        position = bucket_offset["first_position"][0].as_py() + np.arange(rows.num_rows)
        shard = position * n_shards // n_rows
        slot = position - (shard * n_rows + n_shards - 1) // n_shards
        sharded_rows = rows.take(order).append_column(
            "shard", pa.array(shard, pa.int32())
        )
        return sharded_rows.append_column("slot", pa.array(slot))

    bucketed = keyed_docs.select("*", bucket)
    schema = (
        StructType(list(bucketed.schema)).add("shard", "integer").add("slot", "long")
    )
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return shuffled.select(
        *restore_column_names(docs, without=("shard", "slot")), "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to ``path/shard=N`` and return a DataFrame that reads it back.

    ``path`` must not exist yet. Each file is sorted by slot.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return spark.read.schema(shuffled.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)`` using the Fisher-Yates shuffle."""
    order = list(range(size))
    swap_indices = rng.integers(np.arange(1, size + 1)).tolist()
    for i in reversed(range(size)):
        j = swap_indices[i]
        order[i], order[j] = order[j], order[i]
    return order


def _rehash_collisions(df: DataFrame) -> DataFrame:
    """Salt the shuffle key ``draw`` by rehashing it with each row's rank among the rows that share it."""
    with_row_id = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    ranked = with_rank(with_row_id, ["draw"], ["serial"], "copy")
    return ranked.withColumn("draw", F.xxhash64("draw", "copy")).drop("serial", "copy")


def _with_bucket_offsets(bucket_counts: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset, using a two-level prefix sum so that no task sees every bucket."""

    def count_preceding_rows(window: Window) -> Column:
        return F.sum("n_rows").over(window) - F.col("n_rows")

    sectioned = bucket_counts.withColumn(
        "section", F.floor(F.col("bucket") / _BUCKETS_PER_SECTION)
    )
    totals = sectioned.groupBy("section").agg(F.sum("n_rows").alias("n_rows"))
    section_offsets = totals.select(
        "section",
        count_preceding_rows(Window.orderBy("section")).alias("section_start"),
    )
    local_offsets = sectioned.withColumn(
        "offset", count_preceding_rows(Window.partitionBy("section").orderBy("bucket"))
    )
    first_position = (F.col("section_start") + F.col("offset")).alias("first_position")
    return lookup_join(local_offsets, section_offsets, ["section"]).select(
        "bucket", first_position
    )
