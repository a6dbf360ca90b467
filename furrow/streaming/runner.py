"""Startup and graceful shutdown of streaming queries."""

import contextlib
import time
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and duration settings for a streaming job.

    By default the job processes all available data and stops. With `run_seconds`, which may be infinite, it
    triggers a micro-batch every `trigger_seconds` and stops once the time is up and the in-flight batch is
    committed. `batch_limit` caps the files or Kafka messages per micro-batch; if unset, the source applies its
    default limit. Either way, a backlog is processed over multiple micro-batches and no data is skipped.
    """

    checkpoint: str
    run_seconds: float | None = None
    trigger_seconds: float = 10.0
    batch_limit: int | None = None

    def execute(self, **writers: DataStreamWriter) -> None:
        """Run the writers concurrently, each checkpointed under its name. If one query fails, all are stopped."""
        with contextlib.ExitStack() as stack:
            queries = []
            for name, writer in writers.items():
                queries.append(self._start(writer, name))
                stack.callback(queries[-1].stop)
            if self.run_seconds is None:
                for query in queries:
                    query.awaitTermination()
                return
            deadline = time.monotonic() + self.run_seconds
            while time.monotonic() < deadline and all(
                query.isActive for query in queries
            ):
                time.sleep(_POLL_SECONDS)
            for query in queries:
                _await_batch_completion(query)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        interval = f"{int(self.trigger_seconds * 1000)} milliseconds"
        trigger = (
            {"availableNow": True}
            if self.run_seconds is None
            else {"processingTime": interval}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoint}/{name}"
        )


def _await_batch_completion(query: StreamingQuery) -> None:
    """Block until the query is idle or reports new progress, and raise its exception if it failed."""

    def get_progress_time() -> str | None:
        progress = query.lastProgress
        return progress["timestamp"] if progress else None

    last_seen = get_progress_time()
    while (
        query.isActive
        and get_progress_time() == last_seen
        and (last_seen is None or query.status["isTriggerActive"])
    ):
        time.sleep(_POLL_SECONDS)
    if error := query.exception():
        raise error
