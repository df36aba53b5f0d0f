"""Discover the files in a landing directory, assign their load order and read their contents.

There is one file per response ever fetched, so the listing is distributed across tasks and kept in a DataFrame. Only
new files, identified by an anti-join, are opened. The tasks use PyArrow, which must have access to the directory.

Load order is by landing time, then by path. Parent directories may carry file metadata as Hive-style ``name=value``
partitions.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from skylag.files import resolve_hadoop_path, get_pyarrow_uri
from skylag.functions.text import iso_timestamp
from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join, anti_join
from skylag.operators.ordering import with_rank
from skylag.session import materialize, prepare_session

# Maximum directories a task lists beyond those assigned to it. The rest are redistributed in the next round.
FOLDERS_PER_TASK = 2_000
# Spark's built-in readers take their paths from the driver, so paths are collected in chunks of this size.
PATHS_PER_READ = 5_000
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_OPENING = 64 << 10
_LISTING_BATCH_SIZE = 10_000
# Each row is a file or, if only file_name is set, a directory that has not been listed yet.
_LISTING_SCHEMA = "file_name string, file string, file_bytes bigint, micros bigint"
# The file names that Spark and Hadoop ignore, and the characters they escape in file URLs.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_")
_URL_ESCAPE_PATTERN = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f]')


@dataclass(frozen=True)
class LandedFiles:
    """A set of files in ``folder``. ``listing`` is the :func:`list_files` output plus ``file_id`` and ``fetched_at``."""

    folder: str
    listing: DataFrame

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, known: DataFrame | None = None
    ) -> LandedFiles:
        """List all files, or only those missing from ``known``, continuing its ID sequence. No contents are read.

        ``fetched_at`` comes from the ``fetched_at=`` partition directory and falls back to the landing time.
        """
        files, last_id = list_files(spark, folder), 0
        if known is not None:
            files = anti_join(files, known, ["file"])
            last_id = known.agg(F.max("file_id")).first()[0] or 0
        metadata = {
            "file_id": F.col("file_id") + last_id,
            "fetched_at": F.coalesce(
                iso_timestamp(extract_partition_value("fetched_at")), "landed_at"
            ),
        }
        return cls(
            folder.rstrip("/"),
            with_rank(files, [], ["landed_at", "file"], "file_id").withColumns(
                metadata
            ),
        )

    def rows(self, reader: DataFrameReader) -> DataFrame:
        """Read the files with ``reader`` and join the rows to the listing. Requires at least one file.

        ``serial`` increases in row order within a file, provided the file is read as a single split.
        """
        min_id, max_id = self.listing.agg(F.min("file_id"), F.max("file_id")).first()
        relative_path = _get_relative_path(
            self.listing.sparkSession, self.folder, "_metadata.file_path"
        )

        def read_chunk(start: int) -> DataFrame:
            chunk = self.listing.filter(
                F.col("file_id").between(start, start + PATHS_PER_READ - 1)
            ).select("file_name")
            escaped_paths = [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", self.folder + name)
                for (name,) in chunk.collect()
            ]
            serial = F.monotonically_increasing_id().alias("serial")
            return materialize(
                reader.load(escaped_paths).select("*", relative_path, serial)
            )

        return lookup_join(
            union_all(*map(read_chunk, range(min_id, max_id + 1, PATHS_PER_READ))),
            self.listing,
            ["file_name"],
        )

    def bodies(self, *partition_columns: str) -> DataFrame:
        """Return the listing with each file's text as ``body`` and the given partition columns as strings."""
        uri = get_pyarrow_uri(self.listing.sparkSession, self.folder)

        def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                bodies, buffered_bytes = [], 0
                for count, name in enumerate(batch["file_name"].to_pylist(), start=1):
                    with filesystem.open_input_stream(
                        root + name, compression=None
                    ) as stream:
                        bodies.append(stream.read())
                    buffered_bytes += len(bodies[-1])
                    if buffered_bytes >= _BYTES_PER_BATCH or count == len(batch):
                        yield batch[count - len(bodies) : count].append_column(
                            "body", pa.array(bodies, pa.binary())
                        )
                        bodies, buffered_bytes = [], 0

        cost_bytes = (
            self.listing.agg(F.sum(F.col("file_bytes") + _BYTES_PER_OPENING)).first()[0]
            or 1
        )
        repartitioned = self.listing.repartition(
            math.ceil(cost_bytes / _BYTES_PER_TASK), "file_id"
        )
        contents = repartitioned.mapInArrow(
            read_bodies, f"{self.listing.schema.toDDL()}, body binary"
        )
        partition_values = {
            name: extract_partition_value(name) for name in partition_columns
        }
        return contents.withColumns(
            {"body": F.col("body").cast("string"), **partition_values}
        )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-hidden files in ``folder``, including empty ones. ``folder`` may also be a single file.

    ``file_name`` is relative to ``folder``, so moving the directory does not make its files appear new. ``file`` is
    the same path, URL-encoded. The result also includes ``file_bytes`` and ``landed_at``.
    """
    uri = get_pyarrow_uri(prepare_session(spark), folder)
    max_extra_dirs = FOLDERS_PER_TASK
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "file": pa.string(),
            "file_bytes": pa.int64(),
            "micros": pa.int64(),
        }
    )

    def iter_entries(dir_names: list[str]) -> Iterator[dict]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        queue = deque(dir_names)
        for _ in range(len(dir_names) + max_extra_dirs):
            if not queue:
                return
            name = queue.popleft()
            is_file = not name and filesystem.get_file_info(root).is_file
            for info in filesystem.get_file_info(
                [root] if is_file else fs.FileSelector(root + name)
            ):
                relative_path = info.path[len(root) :]
                if relative_path and _HIDDEN_FILE_PATTERN.fullmatch(info.base_name):
                    continue
                if info.is_file:
                    escaped = _URL_ESCAPE_PATTERN.sub(
                        lambda match: quote(match[0]), relative_path
                    )
                    yield dict(
                        zip(
                            schema.names,
                            (relative_path, escaped, info.size, info.mtime_ns // 1000),
                        )
                    )
                else:
                    queue.append(relative_path)
        yield from ({"file_name": name} for name in queue)

    def walk_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = iter_entries(batch["file_name"].to_pylist())
            while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("file_name"))
    listings = []
    while True:
        listings.append(materialize(dirs.mapInArrow(walk_dirs, _LISTING_SCHEMA)))
        pending_dirs = listings[-1].filter(F.isnull("file"))
        if not (n_pending := pending_dirs.count()):
            files = union_all(*listings).filter(F.isnotnull("file"))
            return files.withColumn("landed_at", F.timestamp_micros("micros")).drop(
                "micros"
            )
        n_tasks = max(
            min(n_pending, spark.sparkContext.defaultParallelism),
            math.ceil(n_pending / (max_extra_dirs + 1)),
        )
        dirs = pending_dirs.repartition(n_tasks, "file_name")


def extract_partition_value(name: str) -> Column:
    """Extract the value of the ``name=value`` partition directory from ``file``, or null if there is none.

    The value is decoded twice because it is escaped in the directory name and again in the URL.
    """
    escaped = F.nullif(F.regexp_extract("file", f"/{name}=([^/]*)/", 1), F.lit(""))
    return F.try_url_decode(
        F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%252B")))
    )


def _get_relative_path(spark: SparkSession, folder: str, url: str) -> Column:
    """Convert the ``url`` column to a decoded path relative to ``folder``, aliased as ``file_name``."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    decoded = F.url_decode(
        F.replace(
            F.regexp_replace(url, "^[^:]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(
        decoded, F.lit(len(filesystem.makeQualified(path).toUri().getPath()) + 1)
    ).alias("file_name")
