"""Remove lines that occur in many documents, using an LSM-style index of line hashes.

A sorted run is a table of (line hash, document count), bucketed and sorted by hash. Each batch counts its own lines,
drops those already known to be frequent with a sort-merge anti join against each run, and writes the rest as a level-0
run. When a level is full, its runs are compacted into one run at the next level, so write amplification is logarithmic.
All runs use the same bucketing, so joining them needs no shuffle. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.files import resolve_hadoop_path
from skylag.llm.documents import (
    ROW_KEY,
    attach_results,
    select_with_row_key,
    let,
    text_or_empty,
)
from skylag.operators.joins import lookup_join
from skylag.session import materialize, materialize_result, new_scratch_path
from skylag.sources.journal import CommitLog, generate_attempt_name

RUN_SCHEMA = "line_hash binary, n_documents bigint"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


class LineIndex:
    """Persistent index of the lines that occur in at least ``min_documents`` of the documents added so far.

    A level is compacted when it reaches ``fanout`` runs. ``buckets`` defaults to the session's shuffle partition count
    and is fixed by the first batch. Commits are atomic, so an interrupted :meth:`add` can be retried. Concurrent
    writers are not supported. Runs replaced by compaction are deleted only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fanout < 2:
            raise ValueError("min_documents must be at least 1 and fanout at least 2.")
        self.spark = spark
        self.path = str(path)
        self.min_documents = min_documents
        self.fanout = fanout
        self._journal = CommitLog(spark, f"{path}/_journal")
        self._version, state = self._journal.latest()
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"The index at {path} counts up to {state['min_documents']} documents."
            )
        self.buckets = (
            state.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.levels: list[list[str]] = state.get("levels", [[]])
        self.last_batch: int = state.get("last_batch", -1)
        self._written: set[str] = set()

    def add(self, docs: DataFrame, batch: int) -> None:
        """Add the line counts of ``docs`` to the index.

        Batch numbers must increase. A batch at or below the last committed number is skipped as a replay.
        """
        self.add_lines(hash_lines(docs), batch)

    def add_lines(self, lines: DataFrame, batch: int) -> None:
        """Like :meth:`add`, but takes the output of :func:`hash_lines`."""
        if batch <= self.last_batch:
            return
        hashes = lines.select(
            F.explode(F.array_distinct(F.array_compact("line_hashes"))).alias(
                "line_hash"
            )
        )
        new_counts = hashes.groupBy(F.unhex("line_hash").alias("line_hash")).agg(
            F.count("*").alias("n_documents")
        )
        for run in self._runs():
            frequent = self._read(run).filter(
                F.col("n_documents") >= self.min_documents
            )
            new_counts = new_counts.join(
                frequent.hint("merge"), "line_hash", "left_anti"
            )

        levels = []
        run = self._write(new_counts.repartition(self.buckets, "line_hash"))
        for level_runs in self.levels:
            if run and len(level_runs) + 1 >= self.fanout:
                levels.append([])
                run = self._write(self._merged([*level_runs, run]))
            else:
                levels.append([*level_runs, run] if run else level_runs)
                run = None
        self._publish([*levels, [run]] if run else levels, batch)

    def frequent_lines(self) -> DataFrame:
        """Return the line hashes whose total count across all runs is at least ``min_documents``."""
        if not self._runs():
            return self.spark.range(0).select(F.lit(b"").alias("line_hash"))
        return (
            self._merged(self._runs())
            .filter(F.col("n_documents") >= self.min_documents)
            .select("line_hash")
        )

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove the currently frequent lines from ``docs``. The output schema matches :func:`dedup_lines`."""
        return _remove_lines(
            docs,
            materialize(_find_lines_to_drop(hash_lines(docs), self.frequent_lines())),
        )

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: Sequence[str]) -> DataFrame:
        """Sum the counts in ``runs`` using sort-merge joins, smallest run first.

        A union would give wrong results: Spark 4.1 assumes that a union of bucketed scans preserves the bucketing, and
        aggregates each run separately.
        """

        def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.join(
                right.toDF("line_hash", "more").hint("merge"), "line_hash", "full"
            )
            return joined.selectExpr(
                "line_hash", "zeroifnull(n_documents) + zeroifnull(more) AS n_documents"
            )

        return reduce(merge_counts, map(self._read, runs))

    def _write(self, counts: DataFrame) -> str:
        run = generate_attempt_name(self._version + 1)
        writer = counts.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=f"{self.path}/{run}")
        self._written.add(run)
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self.path}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only tracks bucketing through its catalog. The table is external, so dropping it keeps the data files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _publish(self, levels: list[list[str]], batch: int) -> None:
        state = {
            "min_documents": self.min_documents,
            "buckets": self.buckets,
            "levels": levels,
            "last_batch": batch,
        }
        self._journal.publish(self._version + 1, state)
        self._version, self.levels, self.last_batch = self._version + 1, levels, batch
        for run in self._written.difference(self._runs()):
            fs, run_path = resolve_hadoop_path(self.spark, f"{self.path}/{run}")
            fs.delete(run_path, True)
            self._written.remove(run)


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z
    lowercased; lines with an empty key are always kept. The corpus is added to a new :class:`LineIndex` in ``batches``
    batches, which limits the size of each shuffle and does not affect the result.

    ``text`` is replaced by the remaining lines. ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based
    line numbers) are added or replaced; other columns pass through. A null or empty text counts as one empty line and
    is returned as an empty string. Long texts are not truncated. Every row counts as a document, including duplicate
    rows and rows with a null id. Empty input produces empty output.
    """
    spark = docs.sparkSession

    def compute_lines_to_drop() -> DataFrame:
        path = new_scratch_path(spark, "lines")
        batched_lines = hash_lines(docs).withColumn(
            "batch", F.pmod(F.hash(*ROW_KEY), F.lit(batches))
        )
        batched_lines.write.partitionBy("batch").parquet(f"{path}/batches")
        lines = spark.read.schema(batched_lines.schema).parquet(f"{path}/batches")
        index = LineIndex(spark, f"{path}/index", min_documents, fanout)
        for batch in range(batches):
            index.add_lines(lines.filter(F.col("batch") == batch), batch)
        return _find_lines_to_drop(lines, index.frequent_lines())

    return _remove_lines(docs, materialize_result(spark, compute_lines_to_drop))


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and ``line_hashes``, which holds the MD5 of each line's key, or null for a blank line."""
    keys = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE))
    )
    hashes = F.transform(keys, lambda key: F.when(key != "", F.md5(_ascii_lower(key))))
    return select_with_row_key(docs).select(*ROW_KEY, hashes.alias("line_hashes"))


def _ascii_lower(key: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but also folds non-ASCII letters, so use it only on ASCII keys."""
    translated = F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(
        translated
    )


def _find_lines_to_drop(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the line numbers of the frequent lines in each document.

    Unlike the aggregated counts, exploded lines have hot keys, so this uses a join that Spark can broadcast or split to
    handle skew.
    """
    exploded = lines.select(
        *ROW_KEY, F.posexplode("line_hashes").alias("number", "hash")
    ).dropna(subset="hash")
    matches = lookup_join(
        exploded, frequent, {"line_hash": F.unhex("hash")}, "left_semi"
    )
    return matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("number")).alias("dropped_lines")
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    text = text_or_empty()
    dropped = F.col("dropped_lines")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    output_cols = {
        "text": F.when(dropped.isNull(), text).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        "n_lines": (
            F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
        ).cast("bigint"),
        "dropped_lines": F.coalesce(dropped, F.array()),
    }
    return attach_results(docs, lines_to_drop).withColumns(output_cols)
