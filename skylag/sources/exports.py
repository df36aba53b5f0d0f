"""Export datasets as CSV or Parquet files for downstream consumers.

A new export replaces the previous one only once it is complete. Spark, Hadoop and Arrow readers see a single copy in
the output directory, because staged and replaced exports live in underscore-prefixed directories, which those readers
ignore. Nothing is deleted, and unrelated files in the directory are left untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.errors import NoDataError
from skylag.files import Folder
from skylag.session import zoneless
from skylag.sources.journal import CommitLog, generate_attempt_name

# RFC 4180 quoting. Strings round-trip exactly: null is an empty field and the empty string is a pair of quotes.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Files with multiline fields are not splittable, so each must be small enough for a single task to read.
CSV_ROWS_PER_FILE = 1_000_000
UNFINISHED, REPLACED = "_unfinished", "_replaced"


def export_csv(rows: DataFrame, folder: str) -> str:
    """Publish ``rows`` as CSV with a header and return the export's path.

    Also records the number of rows containing line breaks. If there are none, the files can be read as splittable.
    """
    observation = Observation()
    string_cols = [
        F.col(f"`{name}`") for name, data_type in rows.dtypes if data_type == "string"
    ]
    observed = rows.observe(
        observation,
        F.count_if(F.concat_ws("", *string_cols).rlike(r"[\r\n]")).alias(
            "n_broken_rows"
        ),
    )
    writer = observed.write.format("csv").options(
        **CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    return _publish(rows.sparkSession, writer, folder, lambda: observation.get)


def export_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> str:
    """Publish ``rows`` as Parquet and return the export's path."""
    clustered = zoneless(
        rows.hint("rebalance", *partition_by) if partition_by else rows
    )
    return _publish(
        rows.sparkSession,
        clustered.write.format("parquet").partitionBy(*partition_by),
        folder,
    )


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest CSV export with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # The reader substitutes nullValue for empty fields. A unique sentinel keeps "" from being read as null.
    reader = spark.read.schema(struct_type).options(
        **CSV_DIALECT, nullValue=uuid.uuid4().hex
    )
    # Single-column exports need multiLine mode, since rows with a blank value would otherwise be skipped.
    is_splittable = (
        CommitLog(spark, f"{folder}/_journal").latest()[1].get("n_broken_rows") == 0
        and len(struct_type) > 1
    )
    return reader.csv(
        get_latest_export_path(spark, folder),
        multiLine=not is_splittable,
        mode="FAILFAST",
    )


def read_foreign_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external RFC 4180 CSV files with a header as strings, using ``multiLine`` mode only when needed.

    That mode is not splittable, so a quick scan first checks for multiline values, whose first line has an odd number
    of quotes.
    """
    unbalanced_lines = spark.read.text(path).filter(
        (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1
    )
    return spark.read.csv(
        path, header=True, escape='"', multiLine=not unbalanced_lines.isEmpty()
    )


def read_parquet_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest Parquet export."""
    return spark.read.schema(schema).parquet(get_latest_export_path(spark, folder))


def get_latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed export."""
    commit, entry = CommitLog(spark, f"{folder}/_journal").latest()
    if not commit:
        raise NoDataError(f"Nothing has been exported to {folder}.")
    is_in_output_dir = entry["files"] in Folder(spark, folder).names()
    return (
        f"{folder}/{entry['files']}"
        if is_in_output_dir
        else f"{folder}/{UNFINISHED}/{entry['files']}"
    )


def _publish(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    get_metadata: Callable[[], dict] = dict,
) -> str:
    commit_log = CommitLog(spark, f"{folder}/_journal")
    output_dir = Folder(spark, folder)
    staging_dir = Folder(spark, f"{folder}/{UNFINISHED}")
    last_commit, last_entry = commit_log.latest()
    # An export that failed right after committing leaves its predecessor in the output directory.
    replaced = [
        name
        for name in output_dir.names()
        if name in (last_entry.get("files"), *last_entry.get("replaces", ()))
    ]
    attempt = generate_attempt_name(last_commit + 1)
    writer.save(f"{staging_dir.path}/{attempt}")
    commit_log.publish(
        last_commit + 1, {"files": attempt, "replaces": replaced, **get_metadata()}
    )
    for name in replaced:
        output_dir.move(name, Folder(spark, f"{folder}/{REPLACED}"))
    staging_dir.move(attempt, output_dir)
    return f"{folder}/{attempt}"
