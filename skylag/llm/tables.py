"""Helpers for reading corpus tables from a data directory and materializing bucketed tables for joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skylag.files import resolve_hadoop_path
from skylag.session import prepare_session, new_scratch_path

_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if it is too small for one split per core."""
    df = read_table(spark, data_dir, name)
    filesystem, path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if filesystem.getContentSummary(path).getLength() < cores * _BYTES_PER_CORE
        else df
    )


def materialize_by_key(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucket the result by ``key`` so that joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    try:
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark, "buckets")
        )
        return spark.table(table_name)
    finally:
        # Spark stores bucketing metadata only in the catalog. The table is external, so dropping it keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
