"""Helpers for directories and small JSON files on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from skylag.errors import ConcurrentWriteError


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that PyArrow can use inside a task to access the Spark path ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._files, self._here = resolve_hadoop_path(spark, self.path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._files.exists(self._here):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._here)
        )

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def read_json(self, name: str) -> dict:
        with closing(self._files.open(self._child(name))) as stream:
            return json.loads(stream.readAllBytes())

    def create_json(self, name: str, document: dict) -> None:
        """Atomically create a JSON file. Raises ``ConcurrentWriteError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(document, default=str).encode())
        if self.has_file(name) or not self._files.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was published by another writer."
            )

    def move(self, name: str, target: Folder) -> None:
        """Atomically move a file or directory into ``target``, which must be on the same file system."""
        self._files.mkdirs(target._here)
        if not self._files.rename(self._child(name), target._child(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} could not be moved to {target.path}."
            )

    def _child(self, name: str):
        return self._here.suffix(f"/{name}")
