"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import json
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.files import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance settings that do not affect results. Applied to any session that has not set them explicitly.
TUNING_DEFAULTS = {
    # HotSpot does not JIT-compile longer methods, and the feature tables are wide enough to generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use a shuffled hash join, which avoids the sort, when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Row sizes vary too much for a row limit alone to bound the Arrow batches sent to Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16MB",
    # Tables are partitioned by day, and Spark would otherwise launch one listing task per partition on every read.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
SESSION_DEFAULTS = {
    **TUNING_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams and table writes run in cloned sessions. With isolation, each clone would recompile its classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("skylag").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all dates and times assume, and apply any unset ``TUNING_DEFAULTS``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="skylag-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/skylag/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace path, registered for cleanup with the enclosing :func:`scratch_scope`, if any."""
    path = new_workspace_path(spark, prefix)
    if (scope_paths := _scratch_paths.get()) is not None:
        scope_paths.append(path)
    return path


def zoneless(rows: DataFrame) -> DataFrame:
    """Cast timestamps to ``timestamp_ntz`` so they are written to Parquet as UTC microseconds, like the inputs.

    Spark's default, INT96, is slower. Neither type supports row group skipping; see :func:`with_skippable_times`.
    """
    timestamp_cols = [
        name for name, data_type in rows.dtypes if data_type == "timestamp"
    ]
    return rows.withColumns(
        {name: F.expr(f"CAST(`{name}` AS timestamp_ntz)") for name in timestamp_cols}
    )


def with_skippable_times(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` for writing to Parquet with timestamps that support predicate pushdown.

    Spark can skip row groups and pages only for timestamps stored as UTC instants. The output type is a session
    setting, so the result is bound to a cloned session to avoid affecting the caller's other writes.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        write_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        write_session.conf.set(
            "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        )
        write_session.conf.set(
            "spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED"
        )
        return write_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and return a DataFrame that reads it back.

    The result survives executor loss, supports column pruning, and gives the planner size statistics for
    choosing between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    zoneless(rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_step(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files it produced to free disk space for later steps."""
    with freeing_shuffle_files(rows.sparkSession):
        return materialize(rows)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn`` and delete its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_fn())


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files as soon as it finishes instead of waiting for garbage collection.

    Peak disk usage for a chain of materialized steps is then that of the largest step rather than the sum. Applies to
    all writes, and to other actions on DataFrames created while the context is active. Results are unaffected. An
    explicit ``SHUFFLE_CLEANUP`` setting on the session takes precedence.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created in this scope, such as materialized DataFrames.

    Write or collect results inside the scope, since they may depend on those directories.
    """
    scope_paths: list[str] = []
    token = _scratch_paths.set(scope_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in scope_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, ahead of expensive per-row work.

    Input splits are based on compressed size, so a single split can take minutes. Larger scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def get_heap_bytes_per_task(spark: SparkSession) -> int:
    """Return the executor heap size in bytes divided by the number of concurrent tasks per executor."""
    sc = spark.sparkContext
    conf = spark.sparkContext.getConf()
    if re.fullmatch(r"local(\[.*])?", sc.master):
        heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
        cores = sc.defaultParallelism
    else:
        # If spark.executor.cores is unset, an executor uses all the cores on its machine.
        num_executors = max(sc._jsc.sc().getExecutorMemoryStatus().size() - 1, 1)
        cores = int(
            conf.get("spark.executor.cores")
            or math.ceil(sc.defaultParallelism / num_executors)
        )
        heap_bytes = sc._jsc.sc().executorMemory() << 20
    return heap_bytes // max(cores // int(conf.get("spark.task.cpus", "1")), 1)


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, such as one per model. Missing fields are null."""
    literal = F.from_json(
        F.lit(json.dumps(list(rows), default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return (
        spark.range(1, numPartitions=1)
        .filter(F.lit(bool(rows)))
        .select(F.inline(literal))
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Tree model training runs many short stages, so fitting sequentially would leave most executors idle.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
