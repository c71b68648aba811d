"""Analyze which records a streaming job drops as late, based on their offset order in the topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.times import add_seconds, floor_time, window_end
from phrasewatch.operators import mining
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.messages import extract_log_lines
from phrasewatch.operators.ordering import with_preceding_aggregate
from phrasewatch.operators.segments import frequent_words
from phrasewatch.settings import (
    MIN_OCCURRENCE,
    RECOGNIZER_WATERMARK_DELAY_SECONDS,
    TOP_K,
    WINDOW_SECONDS,
)

# (window length, watermark delay) in seconds: the rollup's, the recognizer's, and two with longer delays.
DEFAULT_AUDIT_SETTINGS = ((1, 1), (60, 5), (60, 30), (60, 300))

_OFFSETS_PER_BLOCK = 1 << 16


def audit_lateness(
    messages: DataFrame, settings: Sequence[tuple[int, int]] = DEFAULT_AUDIT_SETTINGS
) -> DataFrame:
    """Count out-of-order and late messages per topic partition and setting.

    A message is dropped as late if an earlier offset in its partition has a record time at or after the message's
    window end plus the watermark delay.
    """
    max_preceding_time = F.col("high_mark")
    with_max_time = with_preceding_aggregate(
        messages.select("partition_no", "offset_no", "record_time"),
        "high_mark",
        F.col("record_time"),
        aggregate=F.max,
        merge=F.greatest,
        by=["partition_no"],
        position=F.col("offset_no"),
        block_size=_OFFSETS_PER_BLOCK,
    )
    lateness_metrics = [
        F.struct(
            F.lit(window_seconds).alias("window_seconds"),
            F.lit(delay_seconds).alias("allowance_seconds"),
            F.count("*").alias("messages"),
            F.count_if(F.col("record_time") < max_preceding_time).alias("out_of_order"),
            F.count_if(
                max_preceding_time
                >= add_seconds(window_end("record_time", window_seconds), delay_seconds)
            ).alias("late_messages"),
        )
        for window_seconds, delay_seconds in settings
    ]
    return (
        with_max_time.groupBy("partition_no")
        .agg(F.array(*lateness_metrics).alias("losses"))
        .select("partition_no", F.inline("losses"))
        .withColumn("late_share", F.col("late_messages") / F.col("messages"))
    )


def find_closing_offsets(
    messages: DataFrame, delay_seconds: int = RECOGNIZER_WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return the offset that closes each window, per `partition_no` and `window_end`; null if it never closes.

    Any message in the window after this offset is late, so late messages can be found without sorting them.
    """
    message_window = F.struct(
        window_end("record_time").alias("window_end"),
        F.lit(None).cast("long").alias("closer"),
    )
    latest_closed_window = F.struct(
        floor_time(add_seconds("record_time", -delay_seconds), WINDOW_SECONDS).alias(
            "window_end"
        ),
        F.col("offset_no").alias("closer"),
    )
    current_and_later_windows = Window.partitionBy("partition_no").orderBy(
        F.desc("window_end")
    )
    return (
        messages.select(
            "partition_no", F.inline(F.array(message_window, latest_closed_window))
        )
        .groupBy("partition_no", "window_end")
        .agg(F.min("closer").alias("closer"))
        .select(
            "partition_no",
            "window_end",
            F.min("closer").over(current_and_later_windows).alias("closing_offset"),
        )
    )


def rank_without_late_lines(
    messages: DataFrame, min_occurrence: int = MIN_OCCURRENCE, top_k: int = TOP_K
) -> DataFrame:
    """Return the ranking a streaming recognizer would have stored, with dropped counts in `late_occurrence`."""
    lines = mining.with_window_end(extract_log_lines(messages)).select(
        "partition_no", "offset_no", "window_end", "log"
    )
    flagged_lines = join_lookup(
        lines, find_closing_offsets(messages), ["partition_no", "window_end"]
    ).withColumn(
        "late", F.coalesce(F.col("offset_no") > F.col("closing_offset"), F.lit(False))
    )
    is_late = F.col("late")
    occurrence = F.col("occurrence")
    counts = (
        mining.count_patterns(
            flagged_lines,
            ["window_end", "late"],
            frequent_words(lines, mining.WINDOW_KEYS, min_occurrence),
        )
        .groupBy("window_end", "pattern", "words")
        .agg(
            F.sum(F.when(is_late, 0).otherwise(occurrence)).alias("occurrence"),
            F.sum(F.when(is_late, occurrence).otherwise(0)).alias("late_occurrence"),
        )
    )
    ranked = mining.top_patterns(
        mining.filter_frequent(counts, min_occurrence), mining.WINDOW_KEYS, top_k
    )
    return ranked.select(*mining.RANKED_COLUMNS, "late_occurrence")
