"""Ingestion streams for the log topic: ship files as they arrive and deduplicate resent messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.operators.messages import (
    to_topic_messages,
    file_lines,
    summarize_files,
    deduplicate_messages,
    with_fingerprint,
)
from phrasewatch.session import cached
from phrasewatch.sources.files import resolve_object_key, list_log_files, read_log_files
from phrasewatch.sources.folder_tables import DailyTable
from phrasewatch.sources.folders import literal_glob
from phrasewatch.sources.topics import Topic
from phrasewatch.streaming.run import StreamRun

# Each batch takes the oldest unprocessed files up to these limits, and always at least one file.
MAX_FILES_PER_BATCH = 10_000
MAX_BATCH_BYTES_PER_CORE = 256 << 20


def start_file_shipper(run: StreamRun, files: DataFrame, topic: Topic) -> None:
    """Publish one message per line of each incoming file, then record the file in the `receipts` table."""
    receipts = run.store.table("receipts")
    run.for_each_batch(
        "file_shipper",
        files,
        lambda batch, token: _publish_files(batch, topic, receipts, token),
    )


def start_folder_shipper(run: StreamRun, folder: str, topic: Topic) -> None:
    """Like `start_file_shipper`, but discover text files by listing a folder recursively.

    Spark's file source skips files that are empty, re-uploaded or have an old modification time. Here, any listed file
    without a receipt is new. Each batch's manifest is saved before publishing, so an interrupted batch resumes with
    the same files; a file deleted in the meantime gets a receipt with zero counts.
    """
    spark = run.store.spark
    receipts = run.store.table("receipts")
    manifest = run.store.snapshot("shipment")

    def ship_next_batch() -> bool:
        token = manifest.token()
        if token is None or receipts.has(token):
            listed_files = list_log_files(spark, folder)
            new_files = listed_files.join(
                receipts.read_span_of(listed_files), "file_id", "left_anti"
            )
            if new_files.isEmpty():
                return False
            token = f"shipment-{int(token.rpartition('-')[2]) + 1 if token else 0}"
            manifest.write(
                _select_oldest_files(
                    new_files,
                    MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
                ),
                token,
            )
        files = manifest.read().withColumn("body", F.lit(None).cast("string"))
        existing_files = [
            file
            for (key,) in files.select("object_key").collect()
            if (file := resolve_object_key(spark, key)).exists()
        ]
        if existing_files:
            contents = read_log_files(
                spark, [literal_glob(file.path) for file in existing_files]
            ).drop("lines_before")
            files = files.unionByName(
                contents.join(F.broadcast(files), "file_id", "left_semi")
            )
        _publish_files(files, topic, receipts, token)
        return True

    run.repeat("folder_shipper", ship_next_batch)


def start_deduplication(run: StreamRun, messages: DataFrame) -> None:
    """Deduplicate messages into the `distinct_messages` table, keeping the copy with the lowest id.

    Unlike streaming state, the table never expires entries, so arbitrarily late duplicates are detected. Only stored
    fingerprints in the batch's time range are scanned; payloads are compared only in files with a matching fingerprint.
    """
    distinct_table = run.store.table("distinct_messages")

    def deduplicate_batch(batch: DataFrame, token: str) -> None:
        if distinct_table.has(token):
            return
        batch, existing = with_fingerprint(batch), distinct_table.read_span_of(batch)
        if not existing.inputFiles():
            distinct_table.append(deduplicate_messages(batch, existing), token)
            return
        file_path = F.col("_metadata.file_path")
        candidates = existing.select("fingerprint", file_path).join(
            batch, "fingerprint", "left_semi"
        )
        candidate_paths = [
            path for (path,) in candidates.select("file_path").distinct().collect()
        ]
        with cached(
            deduplicate_messages(
                batch, existing.filter(file_path.isin(candidate_paths))
            )
        ) as deduplicated:
            # Backlog batches can arrive out of id order, so a stored copy may need replacing by one with a lower id.
            replacements = deduplicated.filter(F.col("message_id") < F.col("stored_id"))
            if not replacements.isEmpty():
                superseded_keys = replacements.select(
                    "record_time", F.col("stored_id").alias("message_id")
                )
                distinct_table.upsert(
                    replacements.drop("stored_id"),
                    ["record_time", "message_id"],
                    replacing=superseded_keys,
                )
            distinct_table.append(
                deduplicated.filter(F.col("stored_id").isNull()), token
            )

    run.for_each_batch("resend_filter", messages, deduplicate_batch)


def _publish_files(
    files: DataFrame, topic: Topic, receipts: DailyTable, token: str
) -> None:
    if not receipts.has(token):
        with cached(file_lines(files, keep_empty_files=True)) as lines:
            topic.publish(
                to_topic_messages(lines.filter(F.col("log").isNotNull())), token
            )
            receipts.append(summarize_files(lines), token)


def _select_oldest_files(files: DataFrame, max_bytes: int) -> DataFrame:
    sort_columns = ["modified_at", "object_key"]
    preceding_bytes = F.sum("size").over(Window.orderBy(*sort_columns)) - F.col("size")
    return (
        files.orderBy(*sort_columns)
        .limit(MAX_FILES_PER_BATCH)
        .withColumn("fits", preceding_bytes < max_bytes)
        .filter("fits")
    )
