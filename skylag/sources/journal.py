"""Commit log for publishing job output atomically.

Data is always written to a new directory and then committed with a single numbered log entry. A job that fails midway
commits nothing, readers never see partial output, and committed data is never overwritten.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from skylag.files import Folder


class CommitLog:
    """Append-only log of entries numbered consecutively from 1. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest commit number and its entry, or ``(0, {})`` if the log is empty.

        Streams add an entry per micro-batch, so this uses binary search instead of listing the directory.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        commit = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return commit, (
            self.folder.read_json(_format_entry_filename(commit)) if commit else {}
        )

    def publish(self, commit: int, entry: dict) -> None:
        self.folder.create_json(_format_entry_filename(commit), entry)

    def _is_free(self, commit: int) -> bool:
        return not self.folder.has_file(_format_entry_filename(commit))


def _format_entry_filename(commit: int) -> str:
    return f"{commit:08d}.json"


def generate_attempt_name(commit: int) -> str:
    """Return a unique data directory name for ``commit``, so retries do not collide with failed attempts."""
    return f"{commit:08d}-{uuid.uuid4().hex[:8]}"
