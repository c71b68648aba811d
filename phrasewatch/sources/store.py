"""The tables and checkpoints of a deployment, stored under a single root folder."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from phrasewatch.session import new_scratch_folder
from phrasewatch.sources.folder_tables import DailyTable, SnapshotTable
from phrasewatch.sources.folders import Folder
from phrasewatch.sources.tables import SCHEMAS

_RANKED_SCHEMA = "window_end timestamp, pattern string, occurrence bigint, score double"
_REJECTS_SCHEMA = f"{SCHEMAS['log_messages']}, reason string"
_TIER_SCHEMA = "period_start timestamp, pattern string, occurrence bigint, active_seconds bigint, peak_per_second bigint"

# Table name -> (timestamp column whose UTC date is the partition key, schema).
DAILY_TABLES = {
    "entries": (
        "record_time",
        "message_id bigint, record_time timestamp, source_name string, log string, payload_seconds double, "
        "payload_time timestamp",
    ),
    "rejected_entries": (
        "record_time",
        f"{_REJECTS_SCHEMA}, log string, payload_seconds double",
    ),
    "matcher_quarantine": ("record_time", _REJECTS_SCHEMA),
    "backfill_quarantine": ("record_time", _REJECTS_SCHEMA),
    "distinct_messages": (
        "record_time",
        f"{SCHEMAS['log_messages']}, fingerprint bigint",
    ),
    "delivered": ("record_time", SCHEMAS["log_messages"]),
    "lines": (
        "record_time",
        "message_id bigint, partition_no bigint, offset_no bigint, record_time timestamp, source_name string, "
        "log string, payload string, reason string",
    ),
    "late_rows": ("window_end", "window_end timestamp, late_rows bigint"),
    "arrivals": (
        "record_time",
        "message_id bigint, partition_no bigint, record_time timestamp",
    ),
    "minute_closings": (
        "window_end",
        "window_end timestamp, closing_message_id bigint, slowest_partition bigint",
    ),
    "receipts": (
        "modified_at",
        "file_id bigint, object_key string, modified_at timestamp, messages bigint, blank_messages bigint, "
        "log_chars bigint",
    ),
    "ranked": ("window_end", f"{_RANKED_SCHEMA}, origin string"),
    "sliding_ranked": ("window_end", _RANKED_SCHEMA),
    "announcements": (
        "first_window_end",
        "pattern string, first_window_end timestamp, occurrence bigint, score double",
    ),
    "matches": (
        "match_time",
        f"{SCHEMAS['pattern_matches']}, message_id bigint, record_time timestamp",
    ),
    "archived_matches": (
        "match_time",
        f"{SCHEMAS['pattern_matches']}, message_id bigint, record_time timestamp",
    ),
    "replayed_matches": (
        "record_time",
        "message_id bigint, pattern string, record_time timestamp, ranked_at timestamp",
    ),
    "rollups": (
        "rollup_time",
        "second_start timestamp, pattern string, rollup_time timestamp, occurrence bigint, origin string",
    ),
    "minute_rollups": ("period_start", _TIER_SCHEMA),
    "hour_rollups": ("period_start", _TIER_SCHEMA),
    "day_rollups": ("period_start", _TIER_SCHEMA),
    "watch_hits": (
        "minute_start",
        "minute_start timestamp, pattern string, matched_lines bigint, first_message_id bigint",
    ),
    "bursts": (
        "burst_start",
        "pattern string, burst_start timestamp, burst_end timestamp, occurrence bigint",
    ),
}

SNAPSHOT_TABLES = {
    "totals": "pattern string, occurrence bigint, first_seen timestamp, last_seen timestamp, max_id bigint",
    "cursors": "viewer_id bigint, last_id bigint",
    "bookmark": "last_id bigint, position bigint",
    "offsets": "partition_no bigint, next_offset bigint",
    "shipment": "file_id bigint, object_key string, modified_at timestamp",
}


class Store:
    """Catalog of all tables that the jobs write. `root` must be accessible from all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared folder."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, name: str, extra_columns: str | None = None) -> DailyTable:
        """Return a table from `DAILY_TABLES`. `extra_columns` adds job-specific columns that other readers ignore."""
        time_column, schema = DAILY_TABLES[name]
        return DailyTable(
            self.root / name,
            f"{schema}, {extra_columns}" if extra_columns else schema,
            time_column,
        )

    def snapshot(self, name: str) -> SnapshotTable:
        """Return a table from `SNAPSHOT_TABLES`."""
        return SnapshotTable(self.root / name, SNAPSHOT_TABLES[name])

    def any_table(self, name: str) -> DailyTable | SnapshotTable:
        """Return the daily or snapshot table with the given name."""
        return self.table(name) if name in DAILY_TABLES else self.snapshot(name)

    def of_viewer(self, viewer_id: int | str) -> Store:
        """Return a store scoped to one viewer, so that viewers can save their cursors concurrently."""
        return self._within("viewers", str(viewer_id))

    def of_job(self, name: str) -> Store:
        """Return a store for one job's private tables."""
        return self._within("jobs", name)

    def of_group(self, name: str) -> Store:
        """Return a store scoped to one consumer group."""
        return self._within("groups", name)

    def written_tables(self) -> Iterator[DailyTable | SnapshotTable]:
        """Yield every table whose folder exists, including those in viewer, job and consumer group stores."""
        substores = [
            Store(self.spark, (self.root / path).path)
            for path in self.root.glob("{viewers,jobs,groups}/*")
        ]
        for store in (self, *substores):
            table_names = [
                name
                for name in store.root.glob("*")
                if name in DAILY_TABLES or name in SNAPSHOT_TABLES
            ]
            yield from map(store.any_table, table_names)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later writes, across all tables."""
        return [
            folder
            for table in self.written_tables()
            for folder in table.superseded_folders()
        ]

    def checkpoint_of(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return f"{self.root.path}/checkpoints/{query_name}"

    def _within(self, namespace: str, name: str) -> Store:
        if not re.fullmatch(r"[A-Za-z0-9-][A-Za-z0-9._-]*", name):
            raise ValueError(f"{name!r} can't name a folder of the store")
        return Store(self.spark, f"{self.root.path}/{namespace}/{name}")
