"""Ingestion plans: publish log lines to the topic, consume them, and monitor the health of both steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.jobs.ingest import publish_files, validate_and_store_messages
from phrasewatch.operators import topic_health
from phrasewatch.operators.lateness import audit_lateness
from phrasewatch.operators.messages import OK, decode_lines
from phrasewatch.plans import inputs
from phrasewatch.sources.store import Store
from phrasewatch.sources.tables import read_table, stream_table
from phrasewatch.sources.topics import FolderTopic
from phrasewatch.streaming.archive import LineArchive
from phrasewatch.streaming.closings import build_closing_report, start_minute_closings
from phrasewatch.streaming.intake import start_file_shipper, start_deduplication
from phrasewatch.streaming.run import StreamRun


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log files to a folder topic, and read back one message per line.

    This is the pipeline's entry point. Every line is sent, including blank and duplicate lines, trimmed of surrounding
    whitespace and timestamped with the send time.
    """
    topic = FolderTopic(
        Store.scratch(spark).root / "topic", headers="file_id bigint, line_no bigint"
    )
    publish_files(inputs.files(spark, data_dir), topic)
    return decode_lines(topic.read()).select("file_id", "line_no", "log", "payload")


def ingest_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each incoming log file once, and return the ingestion receipts.

    A receipt records a file's message count, blank message count and total characters, to help detect truncated or
    empty uploads.
    """
    run = inputs.create_backlog_run(spark)
    start_file_shipper(
        run,
        inputs.read_file_stream(spark, data_dir),
        FolderTopic(run.store.root / "topic"),
    )
    return run.store.table("receipts").read().drop("modified_at")


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected entries to separate tables, and return every message with its status.

    The result shows exactly how the matcher would parse each record. Rejected records are stored with their raw payload.
    """
    store = Store.scratch(spark)
    validate_and_store_messages(inputs.messages(spark, data_dir), store)
    valid_df = store.table("entries").read().withColumn("status", F.lit(OK))
    rejected_df = (
        store.table("rejected_entries").read().withColumnRenamed("reason", "status")
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "message_id", "status", "log", "payload_seconds", "payload_time"
    )


def archive_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to the hourly archive, and return a summary of its contents.

    Topic retention is limited, so the archive allows past hours to be mined again. Line counts and offset ranges per
    hour and partition serve as a completeness check.
    """
    run = inputs.create_backlog_run(spark)
    archive = LineArchive(run.store)
    archive.start(run, inputs.read_message_stream(spark, data_dir))
    return archive.contents()


def drop_resent_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream to remove producer retries.

    A retry resends the same source, time and payload, which would inflate every count. The record with the lowest
    `message_id` is kept.
    """
    run = inputs.create_backlog_run(spark)
    start_deduplication(run, stream_table(spark, data_dir, "log_messages"))
    return (
        run.store.table("distinct_messages")
        .read()
        .select("message_id", "record_time", "source_name", "payload")
    )


def window_closing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each one-minute window once the slowest partition has passed it, and report its message counts.

    The report identifies the partition that delays the rankings, how many messages were included by waiting for it,
    and how many still arrived too late.
    """
    partition_rows = (
        read_table(spark, data_dir, "log_messages")
        .select("partition_no")
        .distinct()
        .collect()
    )
    run = StreamRun(
        Store.scratch(spark),
        backlog=True,
        leave_open=True,
        partitions=[partition_no for (partition_no,) in partition_rows],
    )
    start_minute_closings(run, stream_table(spark, data_dir, "log_messages"))
    return build_closing_report(run.store)


def message_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per host.

    Counts messages that are unparseable, missing a timestamp or blank, to help identify faulty log shippers.
    """
    return topic_health.quality_by_source(inputs.messages(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each allowed-lateness setting would drop.

    Counts are computed per partition and setting from the stored offset order. Use them to choose how long a streaming
    job should wait for late data.
    """
    return audit_lateness(read_table(spark, data_dir, "log_messages"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's throughput per minute.

    Reports message count, bytes, peak messages per second and the highest-volume host, for cluster sizing.
    """
    return topic_health.throughput_per_minute(
        read_table(spark, data_dir, "log_messages")
    )


def approx_shipping_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between payload time and record time for each host.

    Matches are charted at their payload time, so a slow shipper or clock skew shifts them. Returns the approximate
    median, 95th and 99th percentiles.
    """
    return topic_health.estimate_shipping_lag(inputs.messages(spark, data_dir))
