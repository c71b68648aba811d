"""Lifecycle management for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from phrasewatch.functions.times import to_micros
from phrasewatch.session import TIMESTAMP_PUSHDOWN_CONF, session_settings
from phrasewatch.sources.store import Store

BatchHandler = Callable[[DataFrame, str], object]


class StreamRun:
    """Manages the streaming queries of one job, with their checkpoints in `store`.

    A *live* run lasts for its `with` block and closes windows as the watermark passes them. A *backlog* run processes
    all available data and stops, running its queries sequentially. It keeps all windows open until its last batch, so
    no row is late, and then closes them all, which is correct only if no more data will arrive. With `leave_open` it
    closes only the windows that a live run would have, so any later run can resume without data loss.

    The watermark waits for every topic partition seen so far, and for those in `partitions` from the start.
    """

    def __init__(
        self,
        store: Store,
        *,
        backlog: bool = False,
        leave_open: bool = False,
        partitions: Sequence[int] = (),
        trigger_seconds: float = 1.0,
    ) -> None:
        self.store = store
        self.backlog = backlog
        self.leave_open = leave_open
        self.partitions = partitions
        self.queries: dict[str, StreamingQuery] = {}
        live_trigger = {"processingTime": f"{to_micros(trigger_seconds)} microseconds"}
        self._trigger = {"availableNow": True} if backlog else live_trigger
        self._endless: set[str] = set()
        self._cleanup = ExitStack()

    def __enter__(self) -> StreamRun:
        # File sinks read this config from the caller's session on every batch, so it must stay set while queries run.
        self._cleanup.enter_context(
            session_settings(self.store.spark, TIMESTAMP_PUSHDOWN_CONF)
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start the named query, or resume it from its checkpoint."""
        writer = writer.option(
            "checkpointLocation", self.store.checkpoint_of(name)
        ).trigger(**self._trigger)
        with session_settings(self.store.spark, TIMESTAMP_PUSHDOWN_CONF):
            query = self.queries[name] = writer.start()
            self._cleanup.callback(query.stop)
            if self.backlog:
                query.awaitTermination()

    def for_each_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> None:
        """Call `handler` with each micro-batch and an idempotency token that is stable across replays."""
        sc = self.store.spark.sparkContext

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}")

        self.start(name, stream.writeStream.foreachBatch(process_batch))

    def repeat(self, name: str, step: Callable[[], bool]) -> None:
        """Call `step` on every trigger of a live run, or in a backlog run until it returns False (no work left)."""
        if self.backlog:
            while step():
                pass
        else:
            self._endless.add(name)
            trigger_stream = self.store.spark.readStream.format(
                "rate-micro-batch"
            ).load(rowsPerBatch=1)
            self.for_each_batch(name, trigger_stream, lambda *_: step())

    def catch_up(self) -> None:
        """Block until a live run's queries, except those started by `repeat`, have processed all available input."""
        for name, query in self.queries.items():
            if name not in self._endless:
                query.processAllAvailable()

    def wait(self, poll_seconds: int = 5) -> None:
        """Block until any query terminates, re-raising its exception if it failed."""
        queries = list(self.queries.values())
        while queries and all(query.isActive for query in queries):
            queries[0].awaitTermination(poll_seconds)
        for error in filter(None, (query.exception() for query in queries)):
            raise error
