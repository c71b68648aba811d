"""Downstream consumers of the stored matches: a live feed, running totals, bursts and the database export.

The feed and bursts group by `match_time`, which comes from the host and is subject to clock skew. Their watermark uses
`record_time`, and late data is never dropped: a match for a closed window produces an additional count or burst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import add_seconds, floor_time, to_micros, window_end
from phrasewatch.operators.rollups import filter_complete_rows, merge_totals
from phrasewatch.settings import ROLLUP_WATERMARK_DELAY_SECONDS
from phrasewatch.sources.database import Database
from phrasewatch.sources.topics import Topic
from phrasewatch.streaming.run import StreamRun
from phrasewatch.streaming.windows import (
    PartitionEventTimes,
    WindowPolicy,
    make_merge_fn,
    start_windowed_aggregation,
)

FEED_WINDOW_SECONDS = 0.1
FEED_MESSAGE_SCHEMA = "time bigint, pattern string, occurrence bigint"
BURST_GAP_SECONDS = 10

_CLOCK_STEP_SECONDS = 0.001
_MAX_LEAD_SECONDS = 30


def start_match_feed(
    run: StreamRun,
    matches: DataFrame,
    topic: Topic,
    wait_seconds: float = ROLLUP_WATERMARK_DELAY_SECONDS,
) -> None:
    """Publish each pattern's count per 100 ms of match time as `{"time": epoch ms, "pattern", "occurrence"}`."""
    policy = WindowPolicy(
        "window_end timestamp, pattern string, occurrence bigint",
        make_merge_fn(["pattern"], occurrence=F.sum("occurrence")),
        wait_seconds,
        steady="record_time" in matches.columns,
    )

    def assign_windows(
        batch: DataFrame, _: str
    ) -> tuple[DataFrame, PartitionEventTimes]:
        return filter_complete_rows(batch).withColumn(
            "window_end", window_end("match_time", FEED_WINDOW_SECONDS)
        ), _clock(batch)

    def publish_counts(counts: DataFrame, token: str) -> None:
        window_start_ms = F.unix_millis(
            add_seconds("window_end", -FEED_WINDOW_SECONDS)
        ).alias("time")
        messages = counts.select(
            F.current_timestamp().alias("record_time"),
            F.lit("match_feed").alias("source_name"),
            F.to_json(F.struct(window_start_ms, "pattern", "occurrence")).alias(
                "payload"
            ),
        )
        topic.publish(messages, token)

    start_windowed_aggregation(
        run, "match_feed", matches, policy, assign_windows, publish_counts
    )


def read_match_feed(messages: DataFrame) -> DataFrame:
    """Parse the messages published by `start_match_feed`, keeping the raw JSON in `message`."""
    fields = F.inline(F.array(F.from_json("payload", FEED_MESSAGE_SCHEMA)))
    return messages.select(fields, F.col("payload").alias("message")).select(
        F.timestamp_millis("time").alias("window_start"),
        "pattern",
        "occurrence",
        "message",
    )


def start_pattern_totals(run: StreamRun, matches: DataFrame) -> None:
    """Merge every batch into the `totals` table, keyed by pattern. Late rows are always included."""
    totals = run.store.snapshot("totals")
    run.for_each_batch(
        "totals",
        matches,
        lambda batch, token: totals.write(merge_totals(totals.read(), batch), token),
    )


def start_pattern_bursts(
    run: StreamRun,
    matches: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    wait_seconds: float = ROLLUP_WATERMARK_DELAY_SECONDS,
) -> None:
    """Append each closed burst (a session of one pattern's matches at most `gap_seconds` apart) to `bursts`."""
    closes_at = add_seconds("burst_end", gap_seconds + _CLOCK_STEP_SECONDS)
    burst_aggs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("occurrence").alias("occurrence"),
    ]

    def merge_bursts(bursts: DataFrame) -> DataFrame:
        # Rows starting in the same gap-sized bucket always share a burst, so pre-aggregate to spread hot keys over tasks.
        buckets = bursts.groupBy("pattern", floor_time("burst_start", gap_seconds)).agg(
            *burst_aggs
        )
        duration_seconds = (
            F.unix_micros("burst_end") - F.unix_micros("burst_start")
        ).cast("decimal(18, 0)") / 1_000_000
        session = F.session_window(
            "burst_start", F.make_interval(secs=duration_seconds + gap_seconds)
        )
        return (
            buckets.groupBy("pattern", session)
            .agg(*burst_aggs)
            .withColumn("window_end", closes_at)
        )

    def to_bursts(batch: DataFrame, _: str) -> tuple[DataFrame, PartitionEventTimes]:
        initial_bursts = filter_complete_rows(batch).withColumns(
            {"burst_start": F.col("match_time"), "burst_end": F.col("match_time")}
        )
        return initial_bursts.withColumn("window_end", closes_at), _clock(batch)

    schema = "window_end timestamp, pattern string, burst_start timestamp, burst_end timestamp, occurrence bigint"
    policy = WindowPolicy(
        schema, merge_bursts, wait_seconds, steady="record_time" in matches.columns
    )
    start_windowed_aggregation(
        run, "bursts", matches, policy, to_bursts, run.store.table("bursts").append
    )


def start_database_export(
    run: StreamRun, database: Database, table_names: Iterable[str]
) -> None:
    """Export rows appended to `ranked`, `matches` or `rollups` to the dashboard database.

    A slow database delays only the export. Delivery is at-least-once: a batch interrupted mid-insert is inserted again,
    so the store's tables remain the source of truth.
    """
    insert_fns = {
        "ranked": database.append_ranked,
        "matches": database.append_matches,
        "rollups": database.append_rollups,
    }
    for name in table_names:
        new_rows = run.store.table(name).read_stream(bounded=True)
        run.for_each_batch(
            f"export_{name}",
            new_rows,
            lambda batch, _, insert=insert_fns[name]: insert(batch),
        )


def _clock(matches: DataFrame) -> PartitionEventTimes:
    """Return the max `record_time` or, without that column, the max `match_time` not far ahead of the median."""
    if "record_time" in matches.columns:
        event_time = F.unix_micros("record_time")
    else:
        event_time = F.unix_micros("match_time")
        median = matches.agg(F.percentile_approx(event_time, 0.5)).scalar()
        matches = matches.filter(event_time <= median + to_micros(_MAX_LEAD_SECONDS))
    return {
        "matches": max_time
        for max_time in matches.agg(F.max(event_time)).first()
        if max_time is not None
    }
