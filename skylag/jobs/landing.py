"""Incremental, exactly-once ingestion of raw landed files into a data folder.

For each table, rows from new files are first written to a staging directory. A single write to the table's import log
then commits them, and only after that are they moved into the table. An interrupted import has therefore either
committed nothing, or left staged files that the next import moves first. The tables remain plain Parquet directories,
so both batch and streaming jobs can read them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.files import Folder
from skylag.operators.columns import union_all
from skylag.operators.joins import anti_join
from skylag.reporting import log_row_summary
from skylag.session import (
    map_concurrently,
    materialize,
    scratch_scope,
    create_summary_df,
    zoneless,
)
from skylag.sources.inputs import InputTables
from skylag.sources.journal import CommitLog
from skylag.sources.keyed_table import KeyedTable, TableSpec
from skylag.sources.landed_files import LandedFiles
from skylag.sources.landing import LANDING_READERS, conform_to_input_schema
from skylag.sources.schedule_feed import classify_responses
from skylag.sources.schemas import (
    INPUT_SCHEMAS,
    TRACK_WEATHER_VARIABLES,
    WEATHER_VARIABLES,
)
from skylag.sources.weather_feed import classify_payload

log = logging.getLogger(__name__)

IMPORTED_FILE_FIELDS = (
    "file string, file_id bigint, fetched_at timestamp, import_run int"
)


def import_landed_files(landing_dir: str, inputs: InputTables) -> DataFrame:
    """Append new files in each ``<landing_dir>/<table>`` to that table; return their :func:`list_imported_files` rows.

    A table with no landed files is created empty, so the backfill can run on a folder that has no history yet. Empty
    and malformed files are imported and logged. Files are identified by path and must be complete when they appear.
    """
    spark = inputs.spark
    run_log = CommitLog(spark, f"{inputs.folder}/_imports/runs")
    landed_tables = Folder(spark, landing_dir).names()
    run_id = run_log.latest()[0] + 1

    def import_table(table: str) -> None:
        if table in LANDING_READERS:
            _move_staged_rows(inputs, table)
            if table in landed_tables:
                _stage_and_publish(inputs, table, f"{landing_dir}/{table}", run_id)
                _move_staged_rows(inputs, table)
        if not _list_data_files(Folder(spark, inputs.path(table))):
            zoneless(create_summary_df(spark, [], INPUT_SCHEMAS[table])).write.mode(
                "append"
            ).parquet(inputs.path(table))

    with scratch_scope(spark):
        map_concurrently(spark, import_table, INPUT_SCHEMAS)
    run_log.publish(run_id, {"landing": landing_dir})
    return list_imported_files(inputs).filter(F.col("import_run") == run_id)


def list_imported_files(inputs: InputTables) -> DataFrame:
    """Return every file imported so far, with its ``table``, ``file_id`` (load order) and ``import_run``."""
    import_log_dfs = (
        _get_import_log(inputs, table).read().select(F.lit(table).alias("table"), "*")
        for table in LANDING_READERS
    )
    return union_all(*import_log_dfs).drop("staged_in", "commit_no", "replaced")


def _get_import_log(inputs: InputTables, table: str) -> KeyedTable:
    spec = TableSpec(
        table,
        version=1,
        schema=f"{IMPORTED_FILE_FIELDS}, staged_in string",
        key=("file",),
    )
    return KeyedTable(inputs.spark, f"{inputs.folder}/_imports", spec)


def _stage_and_publish(
    inputs: InputTables, table: str, source_dir: str, run_id: int
) -> None:
    import_log = _get_import_log(inputs, table)
    new_files = LandedFiles.find(inputs.spark, source_dir, import_log.read())
    n_files = new_files.listing.count()
    log.info("%d new files have landed for %s.", n_files, table)
    if not n_files:
        return
    raw_df = materialize(LANDING_READERS[table](new_files))
    staging_dir = f"_imports/staged/{uuid.uuid4().hex}"
    unusable_files_df = anti_join(
        new_files.listing, _filter_usable_rows(raw_df, table), ["file_id"]
    ).select("file")
    log_row_summary(unusable_files_df, f"Files that gave no rows for {table}")
    zoneless(conform_to_input_schema(raw_df, table)).write.parquet(
        f"{inputs.folder}/{staging_dir}"
    )
    import_log.insert_new(
        new_files.listing.withColumns(
            {"import_run": F.lit(run_id), "staged_in": F.lit(staging_dir)}
        )
    )


def _move_staged_rows(inputs: InputTables, table: str) -> None:
    """Move any remaining staged files from the latest commit into the table."""
    import_log = _get_import_log(inputs, table)
    if last_commit := import_log.last_commit():
        staging_folder = Folder(
            inputs.spark,
            f"{inputs.folder}/{import_log.read_since(last_commit - 1).first()['staged_in']}",
        )
        for name in _list_data_files(staging_folder):
            staging_folder.move(name, Folder(inputs.spark, inputs.path(table)))


def _filter_usable_rows(df: DataFrame, table: str) -> DataFrame:
    """Keep rows that contain a flight or reading. In feed tables each row is a raw response, which may have neither."""
    match table:
        case "history_responses":
            return classify_responses(df).filter("outcome = 'records'")
        case "weather_responses":
            return df.filter(classify_payload(WEATHER_VARIABLES) == "ok")
        case "track_weather":
            return df.filter(classify_payload(TRACK_WEATHER_VARIABLES) == "ok")
    return df


def _list_data_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
