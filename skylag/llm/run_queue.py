"""An external priority queue of rows ordered by ``key``, stored as sorted runs with only their first page in memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.spill_queue import SpillFolder

NO_BOUND = np.iinfo(np.int64).max
# Post-processes rows merged from several runs, given each row's run index and each run's floor.
MergeCallback = Callable[[pa.RecordBatch, np.ndarray, list[int]], pa.RecordBatch]


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``n_rows``. The last batch may be smaller."""
    buffered, remaining = [], n_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffered, batch[:remaining]])
            batch = batch[remaining:]
            buffered = []
            remaining = n_rows
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < n_rows:
        yield pa.concat_batches(buffered)


def external_sort_by_key(
    batches: Iterable[pa.RecordBatch], spill_folder: SpillFolder
) -> Iterator[pa.RecordBatch]:
    """Sort rows by ``key`` using an external merge sort."""
    queue = RunQueue(spill_folder)
    for page in rebatch_by_rows(batches, 4 * spill_folder.page_rows):
        queue.push([page.sort_by("key")])
    return queue.drain()


class _SortedRun:
    def __init__(
        self, batches: Iterable[pa.RecordBatch], spill_folder: SpillFolder, floor: int
    ):
        self.floor = floor
        self.size = 0
        self.head = None
        self._stored = deque()
        for page in rebatch_by_rows(batches, spill_folder.page_rows):
            if self.size:
                self._stored.append(spill_folder.store(page))
            else:
                self.head = page
            self.size += len(page)

    def drop(self, n_rows: int) -> None:
        self.head, self.size = self.head[n_rows:], self.size - n_rows
        if len(self.head) < 2 and self._stored:
            self.head = pa.concat_batches([self.head, self._stored.popleft()()])


class RunQueue:
    """A stable priority queue: rows are returned in key order, with ties in insertion order.

    The newest runs are merged whenever they outgrow the preceding run, which keeps the run count logarithmic. Each
    run has a ``floor`` that is passed to ``on_merge``; a merged run takes the minimum floor of its inputs.
    """

    def __init__(
        self,
        spill_folder: SpillFolder,
        on_merge: MergeCallback | None = None,
        runs: Iterable[_SortedRun] = (),
    ):
        self._folder = spill_folder
        self._mend = on_merge
        self._runs = list(runs)
        self._origins = np.empty(0, np.int64)

    @property
    def size(self) -> int:
        return sum(run.size for run in self._runs)

    def push(self, batches: Iterable[pa.RecordBatch], floor: int = NO_BOUND) -> None:
        """Add rows as a new run. They must already be sorted by key."""
        runs = self._runs
        runs.append(_SortedRun(batches, self._folder, floor))
        while len(runs) >= 4 and runs[-4].size <= sum(run.size for run in runs[-3:]):
            merged = RunQueue(self._folder, self._mend, runs[-4:]).drain()
            runs[-4:] = [
                _SortedRun(merged, self._folder, min(run.floor for run in runs[-4:]))
            ]

    def peek(self, rows_per_run: int) -> pa.RecordBatch:
        """Return the leading rows whose order can be determined from the first ``rows_per_run`` rows of each run.

        At least two rows are returned, if the queue has that many.
        """
        heads = {
            run_idx: run.head[:rows_per_run]
            for run_idx, run in enumerate(self._runs)
            if run.size
        }
        if partial_runs := [
            run_idx
            for run_idx, head in heads.items()
            if len(head) < self._runs[run_idx].size
        ]:
            cutoff_idx = min(
                partial_runs, key=lambda run_idx: heads[run_idx]["key"][-1].as_py()
            )
            cutoff_key = heads[cutoff_idx]["key"][-1]
            for run_idx, head in heads.items():
                heads[run_idx] = head[
                    : (pc.less if run_idx > cutoff_idx else pc.less_equal)(
                        head["key"], cutoff_key
                    ).true_count
                ]
        rows = pa.concat_batches(list(heads.values()))
        order = pc.sort_indices(rows["key"])
        self._origins = np.repeat(list(heads), list(map(len, heads.values())))[
            order.to_numpy()
        ]
        rows = rows.take(order)
        return (
            self._mend(rows, self._origins, [run.floor for run in self._runs])
            if self._mend
            else rows
        )

    def drop(self, n_rows: int) -> None:
        """Remove the first ``n_rows`` rows returned by the last :meth:`peek`."""
        for run, count in zip(self._runs, np.bincount(self._origins[:n_rows]).tolist()):
            if count:
                run.drop(count)

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Yield all rows in key order.

        The last row of each batch stays queued, so that ``on_merge`` sees every row together with its predecessor.
        """
        n_overlap = 0
        while self.size > n_overlap:
            rows = self.peek(self._folder.page_rows)
            yield rows[n_overlap:]
            self.drop(len(rows) - 1)
            n_overlap = 1
