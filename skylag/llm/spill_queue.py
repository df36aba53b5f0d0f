"""A priority queue of suffix tuples that keeps one page in memory and spills the rest to disk."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import fs


class SpillFolder:
    """Spill directory for queue data beyond ``page_tuples``. Each file is written once and deleted when read back."""

    def __init__(self, uri: str, page_tuples: int):
        self.uri = re.sub("^s3[an]:", "s3:", uri)
        self.page_tuples = page_tuples
        self.n_written = 0
        # A row that includes its symbols is about eight times the size of a plain tuple.
        self.page_rows = max(page_tuples // 8, 4)

    def write(self, values: np.ndarray) -> str:
        filesystem, directory = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(directory)
        path = f"{directory}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(path) as stream:
            stream.write(values.tobytes())
        self.n_written += 1
        return path

    def take(self, path: str) -> np.ndarray:
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        with filesystem.open_input_file(path) as stream:
            values = np.frombuffer(stream.read(), np.int64)
        filesystem.delete_file(path)
        return values

    def store(self, batch: pa.RecordBatch) -> Callable[[], pa.RecordBatch]:
        """Spill ``batch`` and return a function that reads it back and deletes the file."""
        path = self.write(np.frombuffer(batch.serialize(), np.int64))
        schema = batch.schema
        return lambda: pa.ipc.read_record_batch(pa.py_buffer(self.take(path)), schema)


class SuffixQueue:
    """A queue of (position, common prefix) tuples with priorities ``0 .. size - 1``, each pushed before it is popped.

    Priorities are dense, so no heap is needed. Tuples for the current page are written directly to their slot. Tuples
    for later pages are buffered, and spilled to one file per page whenever the buffer fills.
    """

    def __init__(self, size: int, spill_folder: SpillFolder):
        self.size = size
        self.popped = 0
        self._folder = spill_folder
        self._page = np.empty(min(size, spill_folder.page_tuples), np.int64)
        self._page_start, self._page_end = 0, len(self._page)
        self._waiting = []
        self._n_waiting = 0
        self._files = defaultdict(list)

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, prefix_lengths: np.ndarray
    ) -> None:
        tuples = positions << 32 | prefix_lengths
        if self._page_end < self.size:
            in_current_page = priorities < self._page_end
            current_idx = np.flatnonzero(in_current_page)
            deferred_idx = np.flatnonzero(~in_current_page)
            self._waiting.append((priorities[deferred_idx], tuples[deferred_idx]))
            self._n_waiting += len(deferred_idx)
            if 2 * self._n_waiting >= len(self._page):
                self._spill()
            priorities = priorities[current_idx]
            tuples = tuples[current_idx]
        self._page[priorities - self._page_start] = tuples

    def pop(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next tuples with a priority below ``limit``, in order, stopping at the end of the page."""
        if self.popped == self._page_end:
            self._spill()
            self._page_start, self._page_end = self._page_end, self._page_end + len(
                self._page
            )
            for path in self._files.pop(self._page_start // len(self._page), []):
                priorities, tuples = self._folder.take(path).reshape(2, -1)
                self._page[priorities - self._page_start] = tuples
        tuples = self._page[self.popped - self._page_start : limit - self._page_start]
        self.popped += len(tuples)
        return tuples >> 32, tuples & 0xFFFFFFFF

    def _spill(self) -> None:
        if self._n_waiting:
            priorities, tuples = map(np.concatenate, zip(*self._waiting))
            page_ids = priorities // len(self._page)
            for page_id in np.flatnonzero(np.bincount(page_ids)).tolist():
                indices = np.flatnonzero(page_ids == page_id)
                self._files[page_id].append(
                    self._folder.write(
                        np.concatenate([priorities[indices], tuples[indices]])
                    )
                )
        self._waiting, self._n_waiting = [], 0
