"""Row keys for documents, and helpers for joining results back on those keys.

A ``doc_id`` may be null or duplicated, so results are keyed by the ID plus a hash of the columns they depend on.
Operators work on narrow DataFrames with that key; the caller's other columns are only joined back in
:func:`attach_results`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import lookup_join

ROW_KEY = ("doc_id", "row_hash")
HASHED_PARTITION_BYTES = 128 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_with_row_key(
    docs: DataFrame, *columns: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Select ``ROW_KEY``, ``text`` and ``columns``. ``by`` lists the columns a result depends on besides the text."""
    return docs.select(
        "doc_id",
        _row_hash(by).alias("row_hash"),
        text_or_empty().alias("text"),
        *columns,
    )


def join_on_row_key(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``ROW_KEY``. ``results`` must have at most a few rows per key.

    Results grow with the corpus, so they are never broadcast. If the size of the corpus files indicates small
    partitions, a shuffle hash join avoids sorting the text. Otherwise a sort-merge join is used, because the hash table
    cannot spill to disk.
    """
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    use_hash_join = estimated_bytes <= HASHED_PARTITION_BYTES * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return lookup_join(
        rows,
        results.hint("shuffle_hash" if use_hash_join else "merge"),
        ROW_KEY,
        how,
        match_nulls=True,
    )


def attach_results(
    docs: DataFrame, results: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the columns of ``results`` onto ``docs``, with nulls for unmatched rows.

    ``results`` must have at most one row per ``ROW_KEY``. Its columns overwrite existing columns of the same name.
    """
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    keyed_docs = rename_columns_by_position(
        docs, doc_id=F.col("doc_id"), row_hash=_row_hash(by)
    )
    return join_on_row_key(keyed_docs, results).select(
        *restore_column_names(docs, without=result_columns), *result_columns
    )


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per row of ``keys``, which holds each ``ROW_KEY`` and its row count, ``n_rows``.

    Among duplicates, the row whose JSON representation sorts first is kept. Only duplicated keys go through the extra
    shuffle this requires.
    """
    keyed_docs = rename_columns_by_position(
        docs, doc_id=F.col("doc_id"), row_hash=_row_hash(())
    )
    deduplicated = join_on_row_key(keyed_docs, keys.filter("n_rows = 1"), "left_semi")
    if not keys.filter("n_rows > 1").isEmpty():
        duplicates = join_on_row_key(keyed_docs, keys.filter("n_rows > 1"), "left_semi")
        row_struct = F.struct(*keyed_docs.columns)
        deduplicated = deduplicated.union(
            duplicates.groupBy(*ROW_KEY)
            .agg(F.min_by(row_struct, F.to_json(row_struct)).alias("row"))
            .select("row.*")
        )
    return deduplicated.select(*restore_column_names(docs))


def rename_columns_by_position(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Append ``extra_columns`` to ``docs``, renaming the original columns by position to avoid name collisions."""
    positional_names = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.select("*", *extra_columns.values()).toDF(
        *positional_names, *extra_columns
    )


def restore_column_names(
    docs: DataFrame, without: Collection[str] = ()
) -> list[Column]:
    """Return expressions that alias the columns from :func:`rename_columns_by_position` to their original names."""
    return [
        F.col(f"column_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in without
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_aware_hash(*names: str) -> Column:
    """Return a 64-bit hash of the named columns that also reflects which of them are null."""
    return F.xxhash64(*names, *(F.col(name).isNull() for name in names))


def _row_hash(by: Sequence[str]) -> Column:
    return (
        F.xxhash64(text_or_empty(), null_aware_hash(*by))
        if by
        else F.xxhash64(text_or_empty())
    )
