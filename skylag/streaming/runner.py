"""Helpers for running ``foreachBatch`` streaming queries, individually or as a concurrent group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skylag.session import scratch_scope
from skylag.sources.keyed_table import KeyedTable

_POLL_SECONDS = 0.1


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    target: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch of ``stream``, checkpointing under the ``target`` table's path.

    Without an ``interval``, process all available data and block until done; call again to pick up new data. With an
    ``interval`` such as ``"1 minute"``, return immediately and leave the query running.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            batch_handler(batch)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{target.path}/_progress"
    )
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def await_caught_up(query: StreamingQuery, since: datetime) -> None:
    """Block until ``query`` completes a trigger that started at or after ``since``. Raise if it terminates first.

    Unlike ``processAllAvailable``, this returns even if input arrives continuously. An idle query reports progress
    every ``spark.sql.streaming.noDataProgressEventInterval``, ten seconds by default.
    """
    while (
        not (progress := query.lastProgress)
        or datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00")) < since
    ):
        if query.awaitTermination(_POLL_SECONDS):
            raise RuntimeError("A stream that this one depends on has been stopped.")


@dataclass(frozen=True)
class StreamGroup:
    """Concurrent streaming queries managed as a single query, ordered from upstream to downstream."""

    queries: Sequence[StreamingQuery]

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any query terminates, then stop the others and propagate its exception, if any."""
        try:
            while not any(
                query.awaitTermination(_POLL_SECONDS) for query in self.queries
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in reversed(self.queries):
            query.stop()
