"""Windowed aggregations whose watermark follows the slowest partition of the topic.

Spark's built-in watermark follows the latest record across all partitions, so one fast partition makes the rows of
all others late, and it can't be held back while reading a backlog. Instead, this module merges each micro-batch into
a state table of open windows. A window is evicted once the latest record of every partition is past its end.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import to_micros
from phrasewatch.session import TIMESTAMP_PUSHDOWN_CONF, session_settings
from phrasewatch.sources.folder_tables import ParquetFolders
from phrasewatch.sources.folders import StagingFolder, Folder, CommitLog
from phrasewatch.sources.store import Store
from phrasewatch.streaming.run import BatchHandler, StreamRun

log = logging.getLogger(__name__)

# Event time reached by each partition, in epoch microseconds.
PartitionEventTimes = Mapping[str, int]


@dataclass(frozen=True)
class WindowPolicy:
    """Defines how a job's windows are aggregated and when they close.

    `schema` must include `window_end`, and `merge` aggregates rows of that schema into one row per window and group.
    The watermark waits for all `partitions`, even before their first record arrives. Late rows (rows for a closed
    window) are dropped and counted by summing the `counted_by` column; if it is unset, they are emitted as an
    additional result for that window. If `steady` is false, partition event times are only estimates, and a later
    batch may move them backwards.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame]
    wait_seconds: float
    counted_by: str | None = None
    partitions: Collection[int] = ()
    steady: bool = True


def make_merge_fn(
    keys: Sequence[str], **aggregates: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a `merge` that groups by `window_end` and `keys`. Each aggregate must be able to re-aggregate its output."""
    return lambda df: df.groupBy("window_end", *keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def max_event_time_per_partition(messages: DataFrame) -> PartitionEventTimes:
    """Return the latest `record_time` for each `partition_no`, regardless of message content."""
    max_times_df = messages.groupBy("partition_no").agg(
        F.max(F.unix_micros("record_time"))
    )
    return {str(partition): time for partition, time in max_times_df.collect()}


def start_windowed_aggregation(
    run: StreamRun,
    name: str,
    stream: DataFrame,
    policy: WindowPolicy,
    transform_batch: Callable[[DataFrame, str], tuple[DataFrame, PartitionEventTimes]],
    emit: BatchHandler,
) -> None:
    """Convert each micro-batch to the policy's schema with `transform_batch`, and pass closed windows to `emit`.

    After a restart, either callback may be called again with the same token.
    """
    with session_settings(run.store.spark, TIMESTAMP_PUSHDOWN_CONF):
        state_store = _WindowStateStore(run.store, name, policy, emit)

        def process_batch(batch_df: DataFrame, token: str) -> None:
            if not state_store.has(token):
                state_store.add(
                    *transform_batch(batch_df, token), token, hold=run.backlog
                )

        run.for_each_batch(name, stream, process_batch)
        if run.backlog:
            state_store.close(everything=not run.leave_open)


def count_late_rows(store: Store, name: str) -> DataFrame:
    """Return the exact number of late rows dropped by the named job, as `late_rows` per `window_end`."""
    return (
        store.of_job(name)
        .table("late_rows")
        .read()
        .groupBy("window_end")
        .agg(F.sum("late_rows").alias("late_rows"))
    )


@dataclass(frozen=True)
class _WindowProgress:
    writer: str
    clocks: PartitionEventTimes
    batch: str | None = None
    closed_until: int | None = None
    version: int = 0
    open_since: int = 1  # open windows are stored in this and all later versions


class _WindowStateStore(ParquetFolders):
    """Versioned window state, partitioned into `fate=open`, `fate=closed` and `fate=late`, with progress metadata.

    Closed windows are emitted from the committed version, so a retry emits exactly the same rows.
    """

    def __init__(
        self, store: Store, name: str, policy: WindowPolicy, emit: BatchHandler
    ) -> None:
        super().__init__(
            Folder(store.spark, store.checkpoint_of(name)) / "windows", policy.schema
        )
        self._name = name
        self._rule = policy
        self._emit = emit
        self._late = store.of_job(name).table("late_rows")
        self._versions = CommitLog(self.folder, "versions")
        self._own_versions: list[StagingFolder] = []
        self._progress = _WindowProgress(writer=uuid.uuid4().hex, clocks={})
        if latest_version := self._versions.newest():
            self._progress = _WindowProgress(
                **json.loads(
                    (self.folder / latest_version.path / "_progress").read_text()
                )
            )
            self._pass_on()

    def has(self, token: str) -> bool:
        return self._progress.batch == token

    def add(
        self, df: DataFrame, event_times: PartitionEventTimes, token: str, *, hold: bool
    ) -> None:
        """Add a micro-batch. If `hold` is set, no windows close and merging with other open windows is deferred."""
        previous_times = self._progress.clocks
        if self._rule.steady:
            event_times = {
                partition: max(time, previous_times.get(partition, time))
                for partition, time in event_times.items()
            }
        progress = replace(
            self._progress, clocks={**previous_times, **event_times}, batch=token
        )
        df = df.select(*self._columns())
        if hold:
            self._save(df, progress, close_until=None)
        else:
            self._merge_and_close(
                self._open().union(df), progress, self._passed_by_all(progress.clocks)
            )

    def close(self, *, everything: bool) -> None:
        open_df = self._open()
        watermark = self._passed_by_all(self._progress.clocks)
        if everything:
            watermark = open_df.agg(F.max(F.unix_micros("window_end"))).first()[0]
        if watermark is not None:
            self._merge_and_close(open_df, self._progress, watermark)

    def _passed_by_all(self, event_times: PartitionEventTimes) -> int | None:
        has_all_partitions = event_times and all(
            str(partition) in event_times for partition in self._rule.partitions
        )
        return (
            min(event_times.values()) - to_micros(self._rule.wait_seconds)
            if has_all_partitions
            else None
        )

    def _open(self) -> DataFrame:
        paths = [
            f"{version.path}/fate=open"
            for version in self._versions.newest_first(self._progress.open_since - 1)
        ]
        return self._read(path for path in paths if (self.folder / path).exists())

    def _merge_and_close(
        self, df: DataFrame, progress: _WindowProgress, watermark: int | None
    ) -> None:
        self._save(df, replace(progress, open_since=progress.version + 1), watermark)
        while len(self._own_versions) > 1:
            self._own_versions.pop(0).discard()

    def _save(
        self, df: DataFrame, progress: _WindowProgress, close_until: int | None
    ) -> None:
        def ends_at_or_before(cutoff: int | None) -> Column:
            return F.unix_micros("window_end") <= F.lit(cutoff).cast("long")

        is_late = ends_at_or_before(
            progress.closed_until if self._rule.counted_by else None
        )
        status = (
            F.when(is_late, "late")
            .when(ends_at_or_before(close_until), "closed")
            .otherwise("open")
        )
        closed_until = max({progress.closed_until, close_until} - {None}, default=None)
        progress = replace(
            progress, closed_until=closed_until, version=progress.version + 1
        )

        staging = StagingFolder(self.folder)
        windows_df = self._rule.merge(df).select(*self._columns(), status.alias("fate"))
        windows_df.write.parquet(staging.path, partitionBy="fate")
        (staging / "_progress").write_text(json.dumps(asdict(progress)))
        self._versions.publish(staging)
        self._own_versions.append(staging)
        self._progress = progress
        self._pass_on()

    def _pass_on(self) -> None:
        path = self._versions.newest().path
        token = f"{self._progress.writer}-{self._progress.version}"
        contents = (self.folder / path).glob("*")
        if "_passed_on" in contents:
            return
        if "fate=closed" in contents:
            self._emit(self._read([f"{path}/fate=closed"]), token)
        if "fate=late" in contents:
            log.warning(
                "%s dropped rows of closed windows; its table late_rows counts them",
                self._name,
            )
            late_by_window = self._read([f"{path}/fate=late"]).groupBy("window_end")
            self._late.append(
                late_by_window.agg(F.sum(self._rule.counted_by).alias("late_rows")),
                token,
            )
        (self.folder / path / "_passed_on").create()
