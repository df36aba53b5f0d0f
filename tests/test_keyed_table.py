"""Tests for keyed tables and exports: write semantics, isolation and recovery from interrupted writes."""

from dataclasses import replace
from itertools import permutations, product
from pathlib import Path

import pytest

from skylag.errors import ConcurrentWriteError, NoDataError
from skylag.files import Folder
from skylag.session import zoneless
from skylag.sources import exports, keyed_table
from skylag.sources.journal import CommitLog
from skylag.sources.keyed_table import (
    DAILY,
    MONTHLY,
    KeyedTable,
    TableSpec,
    get_write_outcome,
)
from skylag.sources.tables import open_table
from tests.builders import make_df
from tests.support import assert_same_rows, at, collect_sorted_rows, stopping

SPEC = TableSpec(
    "notes",
    1,
    "id string, time timestamp, run int",
    ("id", "time"),
    ("run",),
    "time",
    DAILY,
)
MONDAY = at("2026-01-05 08:00")
TUESDAY = at("2026-01-06 08:00")


@pytest.fixture
def table(spark, store):
    return KeyedTable(spark, store, SPEC)


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, SPEC.schema, *rows)


def collect_table_rows(table):
    return collect_sorted_rows(table.read(), "id", "time", "run")


def test_missing_table_reads_as_empty(table):
    assert (table.last_commit(), collect_table_rows(table)) == (0, [])


def test_upsert_replaces_by_key_and_reports_outcomes(table, batch):
    table.upsert(batch(("a", MONDAY, 5), ("b", TUESDAY, 5), ("c", TUESDAY, 5)))
    commit = table.upsert(
        batch(
            ("b", TUESDAY, None),
            ("d", TUESDAY, 1),
            ("d", TUESDAY, 2),
            (None, TUESDAY, 1),
        )
    )
    outcomes = collect_sorted_rows(table.read(), "id", "run", get_write_outcome(commit))
    assert outcomes == [
        ("a", 5, "kept"),
        ("b", None, "replaced"),
        ("c", 5, "kept"),
        ("d", 2, "inserted"),
    ]


def test_upsert_rewrites_only_affected_partitions(table, batch):
    table.upsert(batch(("a", MONDAY, 1), ("b", TUESDAY, 1)))
    snapshot_df = table.read()
    table.upsert(batch(("b", TUESDAY, 2)))
    unchanged_files = set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert [Path(path).parent.name for path in unchanged_files] == ["period=2026-01-05"]
    assert collect_sorted_rows(snapshot_df, "run") == [(1,), (1,)]


def test_merge_is_order_independent_and_idempotent(spark, store, batch):
    batches = [
        [("a", MONDAY, 1), ("b", TUESDAY, 3)],
        [("a", MONDAY, 2)],
        [("b", TUESDAY, 1)],
    ]
    for index, order in enumerate(list(permutations(batches))[::2]):
        table = KeyedTable(spark, f"{store}/{index}", SPEC)
        for rows in (*order, order[0]):
            table.merge(batch(*rows))
        assert collect_table_rows(table) == [("a", MONDAY, 2), ("b", TUESDAY, 3)]


def test_merge_deletes_withdrawn_rows_from_partitions_outside_batch(table, batch):
    table.merge(batch(("a", MONDAY, 1), ("b", MONDAY, 2)))
    table.merge(
        batch(("c", TUESDAY, 1)), withdrawn=batch(("a", MONDAY, 1), ("b", MONDAY, 1))
    )
    assert collect_table_rows(table) == [("b", MONDAY, 2), ("c", TUESDAY, 1)]


def test_insert_new_keeps_existing_rows_and_treats_null_keys_as_equal(table, batch):
    table.insert_new(batch(("a", MONDAY, 1), (None, None, 1)))
    overlapping_df = batch(("a", MONDAY, 2), (None, None, 2), ("a", None, 2))
    assert collect_sorted_rows(table.insert_new(overlapping_df), "id", "time") == [
        ("a", None)
    ]
    assert table.insert_new(overlapping_df).count() == 0
    assert table.last_commit() == 2
    assert collect_table_rows(table) == [
        (None, None, 1),
        ("a", None, 2),
        ("a", MONDAY, 1),
    ]
    assert collect_sorted_rows(table.read_since(1), "id", "time") == [("a", None)]


def test_adopt_snapshots_source_and_keeps_duplicates_until_upsert(
    spark, table, batch, tmp_path
):
    source_dir = tmp_path / "source"
    batch(("a", MONDAY, 1), ("a", MONDAY, 2), (None, MONDAY, 3)).write.parquet(
        str(source_dir)
    )
    assert table.adopt(spark.read.parquet(str(source_dir))).read().count() == 3
    batch(("z", MONDAY, 1)).write.mode("append").parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    assert table.adopt(spark.read.parquet(str(source_dir))).read().count() == 3
    assert table.insert_new(batch(("a", MONDAY, 9), ("b", MONDAY, 9))).count() == 1
    table.upsert(batch(("c", TUESDAY, 1)))
    assert collect_table_rows(table) == [
        ("a", MONDAY, 2),
        ("b", MONDAY, 9),
        ("c", TUESDAY, 1),
    ]
    assert sorted(source_dir.iterdir()) == source_files


def test_single_commit_bootstrap_matches_adopt_then_upsert(spark, store, table, batch):
    history_df = batch(
        ("a", MONDAY, 1),
        ("a", MONDAY, 2),
        ("b", MONDAY, 8),
        ("b", MONDAY, 9),
        (None, MONDAY, 3),
    )
    updates_df = batch(("b", MONDAY, 1), ("c", TUESDAY, 1), ("c", TUESDAY, 2))
    two_step_table = KeyedTable(spark, f"{store}/other", SPEC).adopt(history_df)
    for target, commit in (
        (table, table.upsert(updates_df, adopting=history_df)),
        (two_step_table, two_step_table.upsert(updates_df)),
    ):
        outcomes = collect_sorted_rows(
            target.read(), "id", "run", get_write_outcome(commit)
        )
        assert outcomes == [
            ("a", 2, "kept"),
            ("b", 1, "replaced"),
            ("c", 2, "inserted"),
        ]
    assert (table.last_commit(), table.superseded_folders()) == (1, [])
    table.upsert(updates_df, adopting=batch(("z", MONDAY, 1)))
    assert collect_table_rows(table) == collect_table_rows(two_step_table)


@pytest.mark.parametrize("period", [DAILY, MONTHLY])
def test_range_read_matches_filtered_full_scan(spark, store, batch, period):
    times = [at("2025-12-31 23:59:59.999999"), at("2026-01-01 00:00"), MONDAY, TUESDAY]
    table = KeyedTable(spark, store, replace(SPEC, period=period)).adopt(
        batch(*[("a", t, 1) for t in (*times, None)])
    )
    for start, end in product([None, *times[:3]], [None, *times[1:]]):
        expected = [
            (time,)
            for time in times
            if (not start or time >= start) and (not end or time < end)
        ]
        assert collect_sorted_rows(table.read_between(start, end), "time") == expected
    assert len(table.read_between(end=at("2026-01-01 01:00+01:00")).inputFiles()) == 1
    with pytest.raises(ValueError, match="no event time"):
        KeyedTable(spark, store, replace(SPEC, event_time=None)).read_between(MONDAY)


def test_time_filters_handle_timezone_naive_files_and_extreme_years(
    spark, table, batch, monkeypatch
):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "with_skippable_times", zoneless)
        table.append(batch(("zoneless", MONDAY, 1)))
    notes_sql = "VALUES ('far', TIMESTAMP '1000-01-01', 1), ('near', TIMESTAMP '2026-01-05', 1) t(id, time, run)"
    table.append(spark.sql(notes_sql))
    assert collect_sorted_rows(table.read().filter("time >= '2026-01-05'"), "id") == [
        ("near",),
        ("zoneless",),
    ]
    assert collect_sorted_rows(table.read().filter("time = '1000-01-01'"), "id") == [
        ("far",)
    ]
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


@pytest.mark.parametrize("period", [DAILY, MONTHLY])
def test_partition_names_are_consistent_for_extreme_years_and_null_timestamps(
    spark, store, period
):
    time_expr = "explode(array(NULL, TIMESTAMP '-0001-01-01', TIMESTAMP '1000-01-01', TIMESTAMP '+10000-01-01')) AS time"
    notes_df = spark.range(1).selectExpr("'a' AS id", time_expr, "1 AS run")
    table = KeyedTable(spark, store, replace(SPEC, period=period)).adopt(notes_df)
    partition_names = {
        f"{year}-01{'-01' if period == DAILY else ''}"
        for year in ("-0001", "1000", "+10000")
    }
    assert set(CommitLog(spark, f"{table.path}/_journal").latest()[1]["folders"]) == {
        *partition_names,
        "undated",
    }
    assert len(table.read_around(notes_df).inputFiles()) == 4


def test_writer_removes_only_its_own_superseded_folders(
    spark, store, table, batch, monkeypatch
):
    monkeypatch.setattr(keyed_table, "READABLE_COMMITS", 2)
    KeyedTable(spark, store, SPEC).upsert(batch(("a", MONDAY, 0)))
    table.upsert(batch(("a", MONDAY, 1), ("b", TUESDAY, 1)))
    for run in (2, 3):
        table.upsert(batch(("a", MONDAY, run)))
    assert [
        int(Path(folder).parent.name[:8]) for folder in table.superseded_folders()
    ] == [1, 3]
    assert collect_table_rows(table) == [("a", MONDAY, 3), ("b", TUESDAY, 1)]


@pytest.mark.parametrize(
    "write", [KeyedTable.insert_new, KeyedTable.upsert, KeyedTable.merge]
)
def test_interrupted_write_is_not_visible_and_can_be_retried(table, batch, write):
    table.upsert(batch(("a", MONDAY, 1)))
    with stopping(CommitLog, "publish"):
        write(table, batch(("b", MONDAY, 1)))
    assert collect_table_rows(table) == [("a", MONDAY, 1)]
    write(table, batch(("b", MONDAY, 1)))
    assert collect_table_rows(table) == [("a", MONDAY, 1), ("b", MONDAY, 1)]


def test_compaction_rewrites_files_and_preserves_rows(table, batch):
    for row_id in "abc":
        table.insert_new(batch((row_id, MONDAY, 1), ("z", TUESDAY, 1)))
    rows_before = collect_sorted_rows(table.read())
    assert (table.compact(), table.compact()) == (1, 0)
    assert (collect_sorted_rows(table.read()), len(table.read().inputFiles())) == (
        rows_before,
        2,
    )
    assert collect_sorted_rows(table.read_since(2), "id") == [("c",)]


def test_commit_log_finds_latest_entry_at_every_length(spark, store):
    commit_log = CommitLog(spark, store)
    assert commit_log.latest() == (0, {})
    for commit in range(1, 19):
        commit_log.publish(commit, {"n": commit})
        assert commit_log.latest() == (commit, {"n": commit})


def test_conflicting_commit_is_rejected(spark, store):
    CommitLog(spark, store).publish(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        CommitLog(spark, store).publish(1, {"writer": "second"})
    assert CommitLog(spark, store).latest() == (1, {"writer": "first"})


def test_table_versions_are_isolated_and_opened_by_name(spark, store, table, batch):
    table.upsert(batch(("a", MONDAY, 1)))
    KeyedTable(spark, store, replace(SPEC, version=2)).replace(batch(("b", MONDAY, 2)))
    assert collect_table_rows(open_table(spark, store, "notes", 1)) == [
        ("a", MONDAY, 1)
    ]
    assert list(open_table(spark, store, "notes", 2).spec.key) == ["id", "time"]
    with pytest.raises(NoDataError):
        open_table(spark, store, "notes", 3)
    with pytest.raises(ValueError, match="declared differently"):
        KeyedTable(spark, store, replace(SPEC, key=("time",))).read()


def test_event_time_must_be_part_of_key():
    with pytest.raises(ValueError):
        replace(SPEC, key=("id",))


def test_only_completed_export_replaces_previous_export(spark, store, batch):
    with pytest.raises(NoDataError):
        exports.get_latest_export_path(spark, store)
    exports.export_csv(batch(("old", MONDAY, 1)), store)
    export_dir = exports.export_csv(batch(("", MONDAY, None)), store)
    with stopping(CommitLog, "publish"):
        exports.export_csv(batch(("unfinished", MONDAY, 3)), store)
    assert collect_sorted_rows(exports.read_csv_export(spark, store, SPEC.schema)) == [
        ("", MONDAY, None)
    ]
    lines = {
        line
        for path in Path(export_dir).glob("*.csv")
        for line in path.read_text().splitlines()
    }
    assert lines == {"id,time,run", '"",2026-01-05T08:00:00.000000Z,'}


def test_recursive_csv_read_finds_single_copy_of_export(spark, store, batch):
    def read_ids_recursively():
        return collect_sorted_rows(
            spark.read.csv(
                store, header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
            ),
            "id",
        )

    exports.export_csv(batch(("first", MONDAY, 1)), store)
    Path(store, "notes.txt").write_text("not the export's")
    exports.export_csv(batch(("second", MONDAY, 1)), store)
    with stopping(CommitLog, "publish"):
        exports.export_csv(batch(("unfinished", MONDAY, 1)), store)
    with stopping(Folder, "move"):
        exports.export_csv(batch(("published", MONDAY, 1)), store)
    assert read_ids_recursively() == [("second",)]
    assert collect_sorted_rows(
        exports.read_csv_export(spark, store, SPEC.schema), "id"
    ) == [("published",)]
    exports.export_csv(batch(("last", MONDAY, 1)), store)
    assert read_ids_recursively() == [("last",)]
    assert Path(store, "notes.txt").exists()


@pytest.mark.parametrize("line_breaks", ["\n\r", ""])
def test_csv_round_trip_preserves_special_characters(spark, store, line_breaks):
    # Generate every string of up to three characters from those that CSV dialects treat specially.
    special_chars = ['"', ",", *line_breaks, " ", "\\", "#", "\0", "\ufeff", "é"]
    texts = [
        None,
        *[
            "".join(chars)
            for length in range(4)
            for chars in product(special_chars, repeat=length)
        ],
    ]
    df = make_df(
        spark,
        "first string, n int, last string",
        *[(text, n, text) for n, text in enumerate(texts)],
    )
    exports.export_csv(df, store)
    assert_same_rows(exports.read_csv_export(spark, store, df.schema), df)
