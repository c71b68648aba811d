"""Compute when each one-minute window of a topic closes, using the slowest partition's watermark.

Messages arrive in id order. A partition's watermark *passes* a window at its first message timestamped at or after the
window end plus the watermark delay. The window *closes* once every partition has passed it. The computation uses one
row per partition and minute with messages, and avoids a cross join of windows and partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.times import (
    DAY,
    MINUTE,
    add_seconds,
    period_index,
    window_end,
)
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import with_preceding_aggregate
from phrasewatch.session import materialize
from phrasewatch.settings import RECOGNIZER_WATERMARK_DELAY_SECONDS

_NEVER_CLOSED = (1 << 63) - 1
_MAX_MINUTE_INDEX = 1 << 40


def find_closing_messages(
    arrivals: DataFrame,
    minutes: DataFrame,
    partitions: Sequence[int],
    delay_seconds: float = RECOGNIZER_WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Return the `closing_message_id` and `slowest_partition` for each closed `window_end` in `minutes`."""
    sentinels = arrivals.sparkSession.range(1).select(
        F.explode(F.lit(list(partitions)).cast("array<bigint>")),
        F.lit(_MAX_MINUTE_INDEX),
        F.lit(_NEVER_CLOSED),
    )
    desc_window = Window.partitionBy("partition_no").orderBy(F.desc("passed"))
    # Windows beyond a partition's watermark are passed by the earliest message of any higher watermark, if one exists.
    events = (
        _find_watermark_advances(arrivals, delay_seconds)
        .union(sentinels)
        .select(
            F.lead("passed", default=-_MAX_MINUTE_INDEX)
            .over(desc_window)
            .alias("position"),
            F.struct(
                F.min("message_id").over(desc_window).alias("message_id"),
                "partition_no",
            ).alias("event"),
        )
    )
    closings = _lookup_preceding_event(
        minutes, period_index("window_end", MINUTE), events, latest=True
    )
    return closings.filter(F.col("found.message_id") < _NEVER_CLOSED).select(
        "window_end",
        F.col("found.message_id").alias("closing_message_id"),
        F.col("found.partition_no").alias("slowest_partition"),
    )


def summarize_window_lateness(
    arrivals: DataFrame,
    closings: DataFrame,
    delay_seconds: float = RECOGNIZER_WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Return each window's closing message (null while it is open) and its on-time and late message counts.

    `waited_messages` counts the on-time messages that would have been late under the fastest partition's watermark.
    """
    arrivals = arrivals.withColumn("window_end", window_end("record_time"))
    advances = _find_watermark_advances(arrivals, delay_seconds)
    events = advances.select(
        (-F.col("passed") - 1).alias("position"), F.col("message_id").alias("event")
    )
    minutes = arrivals.select("window_end").distinct()
    earliest_closings = _lookup_preceding_event(
        minutes, -period_index("window_end", MINUTE), events, latest=False
    )

    is_late = F.coalesce(
        F.col("message_id") > F.col("closing_message_id"), F.lit(False)
    )
    return (
        join_lookup(
            arrivals,
            earliest_closings.join(closings, "window_end", "left"),
            ["window_end"],
        )
        .groupBy("window_end", "closing_message_id", "slowest_partition")
        .agg(
            F.count_if(~is_late).alias("on_time_messages"),
            F.count_if(is_late).alias("late_messages"),
            F.count_if(~is_late & (F.col("message_id") > F.col("found"))).alias(
                "waited_messages"
            ),
        )
    )


def _find_watermark_advances(arrivals: DataFrame, delay_seconds: float) -> DataFrame:
    """Return the first message id for each partition and watermark minute index (`passed`)."""
    watermark_minute = period_index(
        add_seconds("record_time", -delay_seconds), MINUTE
    ).alias("passed")
    return arrivals.groupBy("partition_no", watermark_minute).agg(
        F.min("message_id").alias("message_id")
    )


def _lookup_preceding_event(
    minutes: DataFrame, position: Column, events: DataFrame, *, latest: bool
) -> DataFrame:
    """Return each `window_end` with `found`: the max (if `latest`) or min event among those at lower positions."""
    window_positions = minutes.select("window_end", position.alias("position"))
    aggregated = with_preceding_aggregate(
        materialize(window_positions.unionByName(events, allowMissingColumns=True)),
        "found",
        F.col("event"),
        aggregate=F.max if latest else F.min,
        merge=F.greatest if latest else F.least,
        position=F.col("position"),
        block_size=DAY // MINUTE,
    )
    return aggregated.filter(F.col("window_end").isNotNull()).select(
        "window_end", "found"
    )
