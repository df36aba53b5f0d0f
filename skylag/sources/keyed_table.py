"""Named, versioned Parquet tables with a primary key.

Rows are partitioned by event-time period. A write reads only the partitions its batch affects, writes its output to a
new directory, and then commits the list of directories that make up the table. Writes are therefore atomic and safe to
retry after a failure. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.files import Folder, resolve_hadoop_path
from skylag.functions.times import as_utc, timestamp_literal
from skylag.operators.columns import conform_to_schema, union_all
from skylag.operators.dedup import last_per_key, first_per_key_with_duplicate_flag
from skylag.operators.joins import lookup_join, anti_join
from skylag.session import (
    materialize,
    prepare_session,
    create_summary_df,
    with_skippable_times,
)
from skylag.sources.journal import CommitLog, generate_attempt_name

DAILY, MONTHLY = "yyyy-MM-dd", "yyyy-MM"
# Snapshot retention: a commit's data stays readable until this many further commits have been made.
READABLE_COMMITS = 20
# The period for rows with a null event time, and Spark's directory name for that partition.
_UNDATED = "undated"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and partitioning of a table.

    ``precedence`` lists SQL expressions used for deduplication; the row with the highest values is kept for each key.
    ``event_time`` is the key column the table is partitioned by, and ``period`` is the partition granularity,
    ``DAILY`` or ``MONTHLY``.
    """

    name: str
    version: int
    schema: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    event_time: str | None = None
    period: str = DAILY

    def __post_init__(self):
        if self.event_time is not None and self.event_time not in self.key:
            raise ValueError(f"The event time of {self.name} must be part of its key.")
        if self.period not in (DAILY, MONTHLY):
            raise ValueError(f"The period of {self.name} must be {DAILY} or {MONTHLY}.")

    def declaration(self) -> dict:
        return {
            "schema": self.schema,
            "key": list(self.key),
            "precedence": list(self.precedence),
            "event_time": self.event_time,
            "period": self.period,
        }


@dataclass(frozen=True)
class _TableState:
    commit: int
    folders: dict[str, list[str]]
    is_settled: bool = True

    def names(self, periods: Collection[str] | None = None) -> list[str]:
        selected = [
            names
            for period, names in self.folders.items()
            if periods is None or period in periods
        ]
        return [name for names in selected for name in names]


class KeyedTable:
    """One version of a table under ``root``, created on first write.

    Each row has two metadata columns in addition to the declared schema: ``commit_no``, the commit that wrote it (0 for
    seed rows, see :meth:`adopt`), and ``replaced``, whether it overwrote an existing row.

    Directories written by this instance are deleted ``READABLE_COMMITS`` commits after being superseded, so a running
    stream does not accumulate stale data. Others are never deleted, only listed by :meth:`superseded_folders`.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = prepare_session(spark)
        self.spec = spec
        self.path = f"{root}/{spec.name}/v{spec.version}"
        self._journal = CommitLog(spark, f"{self.path}/_journal")
        self._stored_schema = f"{spec.schema}, commit_no int, replaced boolean"
        self._last_named_in: dict[str, int] = {}

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if the table does not exist yet."""
        return self._state().commit

    def is_empty(self) -> bool:
        """Return whether the table has no rows, without opening any data files."""
        return not self._state().folders

    def read(self) -> DataFrame:
        """Read a snapshot of the whole table. Later writes do not affect the returned DataFrame.

        Event-time filters are pushed down: Parquet footer statistics skip other periods, and pages are skipped within
        a file because it is sorted by time. :meth:`read_between` also avoids listing the other periods' files.
        """
        return self._read_folders(self._state().names())

    def read_between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows with an event time in ``[start, end)``. Both bounds are optional.

        Partitions outside the range are pruned before listing, so the cost does not grow with the table's history.
        """
        if self.spec.event_time is None:
            raise ValueError(f"{self.spec.name} has no event time to read by.")
        state = self._state()
        event_time = F.col(self.spec.event_time)
        # Period names sort chronologically, except for years outside 0000-9999, which have a sign and are never pruned.
        signed_periods, periods = (
            {name for name in state.folders if name[0] in chars}
            for chars in ("+-", "0123456789")
        )
        in_range = event_time.isNotNull()
        if start is not None:
            periods, in_range = {
                name for name in periods if name >= self._period_at(start)
            }, event_time >= timestamp_literal(start)
        if end is not None:
            last_period = self._period_at(end - timedelta(microseconds=1))
            periods, in_range = {
                name for name in periods if name <= last_period
            }, in_range & (event_time < timestamp_literal(end))
        return self._read_folders(state.names(periods | signed_periods)).filter(
            in_range
        )

    def read_around(self, batch: DataFrame) -> DataFrame:
        """Read only the partitions that contain the event times in ``batch``."""
        return self._read_folders(self._state().names(self._periods_of(batch)))

    def read_since(self, commit: int) -> DataFrame:
        """Read the rows inserted or updated after ``commit``."""
        folders = [
            name
            for name in self._state().names()
            if _parse_commit_number(name) > commit
        ]
        return self._read_folders(folders).filter(F.col("commit_no") > commit)

    def adopt(self, rows: DataFrame) -> KeyedTable:
        """Seed the table with a copy of ``rows`` if it does not exist yet.

        Seed rows may have duplicate or null keys. The first upsert deduplicates them and drops those with null keys.
        """
        state = self._state()
        if not state.commit:
            self._publish(
                _TableState(
                    1, self._write(self._adopted(rows), state), is_settled=False
                )
            )
        return self

    def append(self, rows: DataFrame) -> DataFrame:
        """Append and return ``rows`` without reading existing data. The caller must ensure keys are unique and new."""
        state = self._state()
        return self._append(self._incoming(rows, state), state)

    def insert_new(self, batch: DataFrame) -> DataFrame:
        """Insert one row for each key not yet in the table and return those rows. Key matching is null-safe.

        Existing keys in the affected partitions are semi-joined with the batch, which Spark broadcasts if it is small
        enough, so only matching keys are shuffled.
        """
        state = self._state()
        key_cols = list(self.spec.key)
        new_rows = self._settle(
            self._incoming(batch, state), [*self.spec.precedence, "commit_no"]
        )
        if state.folders:
            new_rows = materialize(new_rows)
            existing_keys = self._read_folders(
                state.names(self._periods_of(new_rows))
            ).select(key_cols)
            matched_keys = lookup_join(
                existing_keys,
                new_rows.select(key_cols),
                key_cols,
                "left_semi",
                match_nulls=True,
            )
            new_rows = anti_join(new_rows, matched_keys, key_cols, match_nulls=True)
        return self._append(new_rows, state)

    def upsert(self, batch: DataFrame, adopting: DataFrame | None = None) -> int:
        """Upsert ``batch`` by key and return the commit number.

        Batch rows with a null key column are dropped. If the table does not exist yet, it is seeded from ``adopting``
        as with :meth:`adopt`, but in the same write.
        """
        return self._merge(
            batch, ["commit_no", *self.spec.precedence], adopting=adopting
        )

    def merge(self, batch: DataFrame, withdrawn: DataFrame | None = None) -> int:
        """Like :meth:`upsert`, but keep existing rows with higher precedence, so batches can arrive out of order.

        Existing rows that match a row of ``withdrawn`` on all of its columns, which must include the key, are deleted
        first.
        """
        return self._merge(batch, [*self.spec.precedence, "commit_no"], withdrawn)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which must have unique keys."""
        state = self._state()
        return self._publish(
            _TableState(
                state.commit + 1, self._write(self._incoming(rows, state), state)
            )
        )

    def compact(self, max_folders: int = 1) -> int:
        """Compact partitions that span more than ``max_folders`` directories and return the number compacted."""
        state = self._state()
        fragmented_periods = {
            period
            for period, names in state.folders.items()
            if len(names) > max_folders
        }
        if fragmented_periods:
            compacted = self._write(
                self._read_folders(state.names(fragmented_periods)), state, gather=True
            )
            self._publish(
                _TableState(
                    state.commit + 1, {**state.folders, **compacted}, state.is_settled
                )
            )
        return len(fragmented_periods)

    def superseded_folders(self) -> list[str]:
        """List the data directories from earlier or failed writes that the table no longer references."""
        state = self._state()
        attempts = [
            name
            for name in Folder(self.spark, self.path).names()
            if 0 < _parse_commit_number(name) <= state.commit
        ]
        folders = {
            attempt: Folder(self.spark, f"{self.path}/{attempt}")
            for attempt in attempts
        }
        partition_dirs = {
            f"{attempt}/{name}"
            for attempt, folder in folders.items()
            for name in _list_partitions(folder)
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(partition_dirs.difference(state.names()))
        ]

    def _append(self, new_rows: DataFrame, state: _TableState) -> DataFrame:
        written = self._write(new_rows, state)
        if written or not state.commit:
            updated = {
                period: state.folders.get(period, []) + names
                for period, names in written.items()
            }
            self._publish(
                _TableState(
                    state.commit + 1, {**state.folders, **updated}, state.is_settled
                )
            )
        return self._read_folders(
            [folder for names in written.values() for folder in names]
        )

    def _merge(
        self,
        batch: DataFrame,
        order: Sequence[str],
        withdrawn: DataFrame | None = None,
        adopting: DataFrame | None = None,
    ) -> int:
        state = self._state()
        key_cols = list(self.spec.key)
        incoming, affected_periods = self._settle(
            self._incoming(batch, state).dropna(subset=key_cols), order
        ), set(state.folders)
        should_seed = adopting is not None and not state.commit
        if not state.folders and not should_seed:
            return self._publish(
                _TableState(state.commit + 1, self._write(incoming, state))
            )
        if is_deduplicated := state.is_settled and not should_seed:
            incoming = materialize(incoming)
            affected_periods = self._periods_of(
                incoming if withdrawn is None else union_all(incoming, withdrawn)
            )
        existing = (
            self._adopted(adopting)
            if should_seed
            else self._read_folders(state.names(affected_periods))
        )
        if withdrawn is not None:
            existing = anti_join(existing, withdrawn, withdrawn.columns)

        def resolve_conflicts(existing_rows: DataFrame) -> DataFrame:
            sort_cols = [F.expr(expr).desc() for expr in order]
            deduped = first_per_key_with_duplicate_flag(
                existing_rows.unionByName(incoming), key_cols, sort_cols, "_had_rival"
            )
            replaced = F.when(
                F.col("commit_no") > state.commit, F.col("_had_rival")
            ).otherwise(F.col("replaced"))
            return deduped.withColumn("replaced", replaced).drop("_had_rival")

        if is_deduplicated:
            matched, unmatched = (
                lookup_join(existing, incoming.select(key_cols), key_cols, how)
                for how in ("left_semi", "left_anti")
            )
            merged = unmatched.unionByName(resolve_conflicts(matched))
        else:
            key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
            merged = resolve_conflicts(
                existing.filter(f"commit_no > 0 OR {key_not_null}")
            )
        unchanged = {
            period: names
            for period, names in state.folders.items()
            if period not in affected_periods
        }
        return self._publish(
            _TableState(state.commit + 1, {**unchanged, **self._write(merged, state)})
        )

    def _incoming(self, batch: DataFrame, state: _TableState) -> DataFrame:
        return self._adopted(batch).withColumn("commit_no", F.lit(state.commit + 1))

    def _adopted(self, rows: DataFrame) -> DataFrame:
        metadata_cols = {"commit_no": F.lit(0), "replaced": F.lit(False)}
        return conform_to_schema(rows, self.spec.schema, required=()).withColumns(
            metadata_cols
        )

    def _settle(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        return last_per_key(rows, self.spec.key, [F.expr(expr) for expr in order])

    def _period_at(self, timestamp: datetime) -> str:
        return as_utc(timestamp).date().isoformat()[: len(self.spec.period)]

    def _period(self) -> Column:
        """Return the partition column. Daily periods stay dates, which are much cheaper to compute and sort."""
        if (event_time := self.spec.event_time) is None:
            return F.lit("all")
        return (
            F.to_date(event_time)
            if self.spec.period == DAILY
            else F.date_format(event_time, self.spec.period)
        )

    def _periods_of(self, batch: DataFrame) -> set[str]:
        periods = batch.select(self._period().alias("period")).distinct()
        return {
            name or _UNDATED
            for (name,) in periods.selectExpr("string(period)").collect()
        }

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_summary_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _write(
        self, rows: DataFrame, state: _TableState, gather: bool = False
    ) -> dict[str, list[str]]:
        attempt = generate_attempt_name(state.commit + 1)
        rows = with_skippable_times(rows).withColumn("period", self._period())
        if gather or self.spec.event_time is not None:
            # Rebalance to avoid a small file per task and period: small partitions get one file, large ones are split.
            rows = rows.hint("rebalance", "period")
        if self.spec.event_time is not None:
            rows = rows.sortWithinPartitions("period", self.spec.event_time)
        target = Folder(self.spark, f"{self.path}/{attempt}")
        rows.write.partitionBy("period").parquet(target.path)
        written = {
            _parse_partition_period(name): [f"{attempt}/{name}"]
            for name in _list_partitions(target)
        }
        self._last_named_in.update(
            {name: state.commit + 1 for (name,) in written.values()}
        )
        return written

    def _state(self) -> _TableState:
        commit, entry = self._journal.latest()
        if commit and entry["declaration"] != self.spec.declaration():
            raise ValueError(
                f"{self.path} was declared differently; give the new declaration its own version."
            )
        return _TableState(
            commit, entry.get("folders", {}), entry.get("is_settled", True)
        )

    def _publish(self, state: _TableState) -> int:
        entry = {
            "declaration": self.spec.declaration(),
            "folders": state.folders,
            "is_settled": state.is_settled,
        }
        self._journal.publish(state.commit, entry)
        self._last_named_in.update(
            dict.fromkeys(self._last_named_in.keys() & state.names(), state.commit)
        )
        for name in [
            name
            for name, last_commit in self._last_named_in.items()
            if last_commit + READABLE_COMMITS <= state.commit
        ]:
            fs, hadoop_path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
            fs.delete(hadoop_path, True)
            del self._last_named_in[name]
        return state.commit


def _list_partitions(attempt_dir: Folder) -> list[str]:
    return [name for name in attempt_dir.names() if name.startswith("period=")]


def _parse_partition_period(partition: str) -> str:
    return partition.removeprefix("period=").replace(_NULL_PARTITION, _UNDATED)


def _parse_commit_number(dir_name: str) -> int:
    """Parse the commit number from a data directory name, returning 0 for any other name."""
    prefix = dir_name.partition("-")[0]
    return int(prefix) if prefix.isdecimal() else 0


def get_write_outcome(commit: int) -> Column:
    """Return a column that labels each row as ``inserted``, ``replaced`` or ``kept`` by ``commit``."""
    return (
        F.when(F.col("commit_no") != commit, "kept")
        .when(F.col("replaced"), "replaced")
        .otherwise("inserted")
    )
