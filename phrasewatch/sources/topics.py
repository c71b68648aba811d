"""Message topics backed by Kafka or by a folder. Both are read with the `log_messages` schema."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.functions.ids import increasing_id
from phrasewatch.sources.folder_tables import DailyTable
from phrasewatch.sources.folders import Folder
from phrasewatch.sources.tables import SCHEMAS

_PARTITION_BITS = 16
_BATCH_MESSAGES_PER_CORE = 1_000_000


@dataclass(frozen=True)
class Reading:
    """Consumer group and starting position for a streaming read of a topic.

    `start` sets the Kafka starting offsets when there is no checkpoint: `earliest`, `latest`, or offsets as JSON.
    It defaults to `latest` for a live reader and `earliest` for a `backlog` reader.
    """

    group: str | None = None
    start: str | None = None
    backlog: bool = False


class Topic(Protocol):
    """Interface for publishing to and reading from a topic."""

    def publish(self, messages: DataFrame, token: str | None = None) -> bool:
        """Publish rows with `record_time`, `source_name` and `payload` columns.

        Returns False without publishing if the topic detects that a batch with this token was already published.
        """

    def read(self) -> DataFrame:
        """Read the retained messages as a batch DataFrame."""

    def read_stream(self, config: Reading = Reading()) -> DataFrame:
        """Read the messages as a stream, resuming from the checkpoint if there is one."""


class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per batch token.

    It has a single partition and is always read from the earliest message. `headers` is the schema of additional
    columns stored with each message.
    """

    def __init__(self, folder: Folder, headers: str | None = None) -> None:
        schema = ", ".join(filter(None, [SCHEMAS["log_messages"], headers]))
        self._table = DailyTable(folder, schema, "record_time")

    def publish(self, messages: DataFrame, token: str | None = None) -> bool:
        with_ids = messages.withColumn(
            "message_id", increasing_id(after=self._table.last_id("message_id"))
        )
        with_offsets = with_ids.withColumns(
            {"partition_no": F.lit(0), "offset_no": F.col("message_id")}
        )
        return self._table.append(with_offsets, token)

    def read(self) -> DataFrame:
        return self._table.read()

    def read_stream(self, config: Reading = Reading()) -> DataFrame:
        return self._table.read_stream(bounded=config.backlog)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Delivery is at-least-once: a retried batch may be duplicated."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str) -> None:
        self._spark = spark
        self._name = name
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(self, messages: DataFrame, token: str | None = None) -> bool:
        to_kafka_records(messages).write.format("kafka").mode("append").save(
            topic=self._name, **self._connection
        )
        return True

    def read(self) -> DataFrame:
        return from_kafka_records(
            self._spark.read.format("kafka").load(
                **self.reader_options(Reading(backlog=True))
            )
        )

    def read_stream(self, config: Reading = Reading()) -> DataFrame:
        return from_kafka_records(
            self._spark.readStream.format("kafka").load(**self.reader_options(config))
        )

    def reader_options(self, config: Reading = Reading()) -> dict[str, str]:
        """Build the Kafka source options. Offsets are tracked in the checkpoint, so the group is only a label."""
        options = {
            **self._connection,
            "subscribe": self._name,
            "startingOffsets": config.start
            or ("earliest" if config.backlog else "latest"),
            "maxOffsetsPerTrigger": str(
                _BATCH_MESSAGES_PER_CORE * self._spark.sparkContext.defaultParallelism
            ),
            "includeHeaders": "true",
        }
        return {**options, "groupIdPrefix": config.group} if config.group else options


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. The source name is a header, not the key, to avoid partition skew."""
    source_header = F.struct(
        F.lit("source_name").alias("key"),
        F.col("source_name").cast("binary").alias("value"),
    )
    return messages.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(source_header).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `log_messages` schema, deriving `message_id` from the offset and partition."""
    source_name = F.get(
        F.filter("headers", lambda header: header["key"] == "source_name"), 0
    )["value"]
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("record_time"),
        F.coalesce(source_name, "key").cast("string").alias("source_name"),
        F.col("value").cast("string").alias("payload"),
    )
