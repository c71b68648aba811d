"""Convert files to topic messages and decode messages into log lines. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions import payloads
from phrasewatch.functions.text import split_lines, strip
from phrasewatch.functions.times import wall_clock

OK = "ok"

LARGE_FILE_BYTES = 4 << 20
LINES_PER_PIECE = 4_096

_OFFSET_COLUMNS = ("partition_no", "offset_no")
_IDENTITY_COLUMNS = ("record_time", "source_name", "payload")


def split_large_files(files: DataFrame) -> DataFrame:
    """Split each large `body` into chunks of whole lines and repartition them across tasks.

    `lines_before` is each chunk's line offset within its file. Smaller files are not shuffled.
    """
    is_large = F.coalesce(F.octet_length("body"), F.lit(0)) > LARGE_FILE_BYTES
    chunk_lines = F.slice("lines", F.col("lines_before") + 1, LINES_PER_PIECE)
    chunks = (
        files.filter(is_large)
        .withColumn("lines", split_lines("body"))
        .withColumn(
            "lines_before",
            F.explode(
                F.sequence(F.lit(0), F.size("lines") - 1, F.lit(LINES_PER_PIECE))
            ),
        )
        .withColumn("body", F.concat_ws("\n", chunk_lines, F.lit("")))
        .drop("lines")
        .repartition("file_id", "lines_before")
    )
    return (
        files.filter(~is_large).withColumn("lines_before", F.lit(0)).unionByName(chunks)
    )


def file_lines(files: DataFrame, *, keep_empty_files: bool = False) -> DataFrame:
    """Explode each file's `body` into one row per line, with a 1-based `line_no` and the stripped text as `log`.

    With `keep_empty_files`, an empty file produces one row in which both columns are null.
    """
    other_columns = [name for name in files.columns if name != "body"]
    lines = (
        files.select(*other_columns, split_lines("body").alias("lines"))
        .select(*other_columns, F.posexplode_outer("lines").alias("line_no", "log"))
        .filter(F.lit(keep_empty_files) | F.col("line_no").isNotNull())
    )
    line_no = (
        F.col("line_no").cast("long")
        + 1
        + (F.col("lines_before") if "lines_before" in other_columns else 0)
    )
    return lines.withColumns({"line_no": line_no, "log": strip("log")}).drop(
        "lines_before"
    )


def to_topic_messages(lines: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Convert file lines to topic messages with a JSON `payload` and a `record_time` (the send time by default)."""
    timestamped_lines = lines.withColumn(
        "record_time", wall_clock() if sent_at is None else sent_at
    )
    payload = payloads.encode_payload(F.col("log"), F.col("record_time"))
    return timestamped_lines.withColumns(
        {"source_name": F.col("object_key"), "payload": payload}
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Compute the message count, blank message count and total log length per file."""
    return lines.groupBy("file_id", "object_key", "modified_at").agg(
        F.count("log").alias("messages"),
        F.count_if(F.col("log") == "").alias("blank_messages"),
        F.coalesce(F.sum(F.length("log")), F.lit(0)).alias("log_chars"),
    )


def with_fingerprint(messages: DataFrame) -> DataFrame:
    """Add a `fingerprint` hash of the deduplication key: source, record time and payload."""
    return messages.withColumn("fingerprint", F.xxhash64(*_IDENTITY_COLUMNS))


def deduplicate_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the lowest id, and add the id of any duplicate in `stored` as `stored_id`.

    Both inputs must have a `fingerprint`. The key columns are compared too, so hash collisions are not duplicates.
    """
    dedup_keys = ["fingerprint", *_IDENTITY_COLUMNS]
    deduplicated = (
        messages.groupBy(*dedup_keys)
        .agg(
            F.min("message_id").alias("message_id"),
            *(F.min_by(name, "message_id").alias(name) for name in _OFFSET_COLUMNS),
        )
        .alias("new")
    )
    join_condition = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in dedup_keys
    ]
    stored_id = F.col("stored.message_id").alias("stored_id")
    return deduplicated.join(stored.alias("stored"), join_condition, "left").select(
        "new.*", stored_id
    )


def decode_lines(messages: DataFrame) -> DataFrame:
    """Add each message's `log` line and a `status`: `not_object`, `no_log` or `ok`.

    The payload timestamp is ignored because the recognizer does not need it.
    """
    status = _decode_error_status().otherwise(OK)
    return (
        _with_payload_fields(messages, with_time=False)
        .withColumn("status", status)
        .drop("is_object")
    )


def decode_lines_with_rejects(messages: DataFrame) -> DataFrame:
    """Decode each message's `log` line, keeping the raw `payload` and a `reason` only for rejected messages."""
    is_rejected = F.col("status") != OK
    reject_columns = {
        "payload": F.when(is_rejected, F.col("payload")),
        "reason": F.when(is_rejected, F.col("status")),
    }
    return decode_lines(messages).withColumns(reject_columns).drop("status")


def extract_log_lines(messages: DataFrame) -> DataFrame:
    """Return the messages that contain a log line, with `log` in place of `payload`."""
    return (
        _with_payload_fields(messages, with_time=False)
        .filter(F.col("log").isNotNull())
        .drop("payload", "is_object")
    )


def decode_entries(messages: DataFrame) -> DataFrame:
    """Add the `log` line, the payload time and a `status` to each message.

    The status is the first that applies of `not_object`, `no_log`, `no_timestamp`, `bad_time` (outside the years
    1970 to 9999) and `ok`. `stated_seconds` holds the timestamp whenever it is numeric. `payload_seconds` is set for
    messages with both a log line and a timestamp, and is 0 if the timestamp is not numeric. `payload_time` is the
    same value as a timestamp, set only for `ok` messages.
    """
    epoch_seconds = F.coalesce("stated_seconds", F.lit(0.0))
    has_timestamp = F.col("has_timestamp")
    has_log_and_timestamp = F.col("log").isNotNull() & has_timestamp
    is_valid_time = payloads.is_valid_epoch_seconds(epoch_seconds)
    columns = {
        "payload_seconds": F.when(has_log_and_timestamp, epoch_seconds),
        "payload_time": F.when(
            has_log_and_timestamp & is_valid_time,
            payloads.to_millisecond_timestamp(epoch_seconds),
        ),
        "status": _decode_error_status()
        .when(~has_timestamp, "no_timestamp")
        .when(is_valid_time, OK)
        .otherwise("bad_time"),
    }
    return (
        _with_payload_fields(messages, with_time=True)
        .withColumns(columns)
        .drop("is_object", "has_timestamp")
    )


def fall_back_to_record_time(entries: DataFrame) -> DataFrame:
    """Accept every entry with a log line, falling back to the record time if the payload has no valid time."""
    status = F.when(F.col("log").isNotNull(), OK).otherwise(F.col("status"))
    return entries.withColumns(
        {"status": status, "payload_time": F.coalesce("payload_time", "record_time")}
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages whose status is `ok`."""
    return decoded.filter(F.col("status") == OK)


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages, with `status` renamed to `reason`."""
    return decoded.filter(F.col("status") != OK).withColumnRenamed("status", "reason")


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails the job on the first rejected message."""
    error_message = F.format_string(
        "message %d was rejected: %s", "message_id", "status"
    )
    return decoded.filter(F.assert_true(F.col("status") == OK, error_message).isNull())


def _with_payload_fields(messages: DataFrame, *, with_time: bool) -> DataFrame:
    payload = F.col("payload")
    fields = payloads.parse_payload_fields(payload, F.col("plain"), with_time=with_time)
    return messages.withColumn("plain", payloads.extract_simple_log(payload)).select(
        *messages.columns, fields
    )


def _decode_error_status() -> Column:
    return F.when(~F.col("is_object"), "not_object").when(
        F.col("log").isNull(), "no_log"
    )
