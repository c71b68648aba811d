"""Archive the log stream, partitioned by date and hour, so it can be reprocessed after topic retention expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import (
    HOUR,
    floor_time,
    period_index,
    utc_day,
    utc_hour,
)
from phrasewatch.operators.messages import decode_lines_with_rejects
from phrasewatch.sources.store import Store
from phrasewatch.streaming.run import StreamRun

_METADATA_COLUMNS = (
    "message_id",
    "partition_no",
    "offset_no",
    "record_time",
    "source_name",
)
_SCHEMA = (
    "message_id bigint, partition_no bigint, offset_no bigint, record_time timestamp, source_name string, "
    "log string, payload string, reason string, kind string, day date, hour int"
)


class LineArchive:
    """Archive of all topic messages, decoded once: valid ones under `kind=lines`, rejects under `kind=quarantine`.

    Spark's file sink commits each batch exactly once, and readers see only committed batches.
    """

    def __init__(self, store: Store) -> None:
        self._spark = store.spark
        self._path = f"{store.root.path}/archive"

    def start(self, run: StreamRun, messages: DataFrame) -> None:
        """Start writing the stream to the archive."""
        decoded = decode_lines_with_rejects(messages).select(
            *_METADATA_COLUMNS,
            "log",
            "payload",
            "reason",
            F.when(F.col("reason").isNull(), "lines")
            .otherwise("quarantine")
            .alias("kind"),
            utc_day("record_time").alias("day"),
            utc_hour("record_time").alias("hour"),
        )
        writer = decoded.writeStream.format("parquet").partitionBy(
            "kind", "day", "hour"
        )
        run.start("archive", writer.option("path", self._path))

    def lines(self) -> DataFrame:
        """Return all archived lines."""
        return self._of_kind(self._spark.read, "lines").select(
            *_METADATA_COLUMNS, "log"
        )

    def lines_between(self, start: Column, end: Column) -> DataFrame:
        """Return lines with `record_time` in [`start`, `end`), pruning hourly partitions outside that range."""
        partition_hour = F.unix_date("day").cast("long") * 24 + F.col("hour")
        return (
            self._of_kind(self._spark.read, "lines")
            .filter(
                partition_hour.between(
                    period_index(start, HOUR), period_index(end, HOUR)
                )
            )
            .filter((F.col("record_time") >= start) & (F.col("record_time") < end))
            .select(*_METADATA_COLUMNS, "log")
        )

    def quarantine(self) -> DataFrame:
        """Return messages that contained no log line, with their raw `payload` and rejection `reason`."""
        return self._of_kind(self._spark.read, "quarantine").select(
            *_METADATA_COLUMNS, "payload", "reason"
        )

    def contents(self) -> DataFrame:
        """Return the line count, offset range and total line length per hour and topic partition."""
        return (
            self.lines()
            .groupBy(
                floor_time("record_time", HOUR).alias("hour_start"), "partition_no"
            )
            .agg(
                F.count("*").alias("line_count"),
                F.min("offset_no").alias("first_offset"),
                F.max("offset_no").alias("last_offset"),
                F.sum(F.length("log")).alias("line_chars"),
            )
        )

    def _of_kind(self, reader, kind: str) -> DataFrame:
        return reader.schema(_SCHEMA).parquet(self._path).filter(F.col("kind") == kind)
