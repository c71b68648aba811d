"""The matcher job: store every pattern match in the log stream and roll up the counts per pattern and second."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import MINUTE, SECOND, add_seconds, window_end
from phrasewatch.operators.active import get_active_patterns, with_matches_as_of
from phrasewatch.operators.matching import PatternMatcher, contained_patterns
from phrasewatch.operators.messages import OK, decode_entries, extract_log_lines
from phrasewatch.operators.rollups import to_match_rows
from phrasewatch.session import SMALL_SPLITS_CONF, cached, session_settings
from phrasewatch.settings import (
    RECOGNIZER_WATERMARK_DELAY_SECONDS,
    RELOAD_SECONDS,
    ROLLUP_WATERMARK_DELAY_SECONDS,
)
from phrasewatch.streaming.run import StreamRun
from phrasewatch.streaming.windows import (
    PartitionEventTimes,
    WindowPolicy,
    make_merge_fn,
    max_event_time_per_partition,
    start_windowed_aggregation,
)

# Takes a batch's decoded lines and raw messages, and returns the lines with an array column of matching `patterns`.
Matcher = Callable[[DataFrame, DataFrame], DataFrame]


class LatestPatternsMatcher:
    """Matches lines against the patterns active at processing time, loaded on construction and reloaded when stale."""

    def __init__(
        self,
        read_ranked: Callable[[], DataFrame],
        top_k: int,
        reload_seconds: float = RELOAD_SECONDS,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self._read_ranked = read_ranked
        self._top_k = top_k
        self._reload_seconds = reload_seconds
        self._clock = clock
        self._loaded_at = clock()
        self._patterns = get_active_patterns(read_ranked(), top_k)
        self._search = contained_patterns(F.col("log"), self._patterns)

    def __call__(self, lines: DataFrame, _: DataFrame) -> DataFrame:
        now = self._clock()
        if now - self._loaded_at >= self._reload_seconds:
            patterns, self._loaded_at = (
                get_active_patterns(self._read_ranked(), self._top_k),
                now,
            )
            if patterns != self._patterns:
                self._patterns, self._search = patterns, contained_patterns(
                    F.col("log"), patterns
                )
        return lines.withColumn("patterns", self._search)


def make_as_of_matcher(read_ranked: Callable[[], DataFrame], top_k: int) -> Matcher:
    """Return a matcher that uses the patterns ranked as of each line's record time, regardless of the line's age."""

    def match(lines: DataFrame, messages: DataFrame) -> DataFrame:
        matched = with_matches_as_of(lines, read_ranked(), top_k, times=messages)
        return matched.withColumn("patterns", F.col("found.pattern"))

    return match


def start_matcher(run: StreamRun, messages: DataFrame, matcher: Matcher) -> None:
    """Append matches to the `matches` table with increasing ids, and each closed second's totals to `rollups`.

    Invalid messages go to `matcher_quarantine`. All messages advance the watermark, whether or not they match.
    """
    matches = run.store.table("matches")
    quarantine = run.store.table("matcher_quarantine")
    policy = WindowPolicy(
        "window_end timestamp, pattern string, match_time timestamp, message_id bigint, occurrence bigint",
        make_merge_fn(
            ["pattern"],
            match_time=F.min_by("match_time", "message_id"),
            message_id=F.min("message_id"),
            occurrence=F.sum("occurrence"),
        ),
        ROLLUP_WATERMARK_DELAY_SECONDS,
        counted_by="occurrence",
        partitions=run.partitions,
    )

    def match_batch(
        batch: DataFrame, token: str
    ) -> tuple[DataFrame, PartitionEventTimes]:
        # Read and decode the batch once. Only the match results are cached for the steps below, not the log lines.
        reject = F.when(
            F.col("status") != OK,
            F.struct(*batch.columns, F.col("status").alias("reason")),
        )
        results = matcher(decode_entries(batch), batch).select(
            "message_id",
            "partition_no",
            "record_time",
            "payload_time",
            "patterns",
            reject.alias("reject"),
        )
        is_rejected = F.col("reject").isNotNull()
        with cached(results):
            quarantine.append(
                results.filter(is_rejected).select("reject.*").hint("rebalance"), token
            )
            matched = results.filter(~is_rejected).withColumn(
                "pattern", F.explode("patterns")
            )
            matches.append(
                to_match_rows(matched, after_id=matches.last_id("match_id")), token
            )
            event_times = max_event_time_per_partition(results)
        # Aggregate the stored rows, because the active patterns may have changed by the time a batch is replayed.
        return (
            matches.read_batch(token).withColumn(
                "window_end", window_end("record_time", SECOND)
            ),
            event_times,
        )

    def write_rollups(rollups: DataFrame, token: str) -> None:
        time_columns = {
            "second_start": add_seconds("window_end", -SECOND),
            "rollup_time": F.col("match_time"),
        }
        run.store.table("rollups").append(
            rollups.withColumns({**time_columns, "origin": F.lit("streamed")}), token
        )

    with session_settings(run.store.spark, SMALL_SPLITS_CONF):
        start_windowed_aggregation(
            run, "matcher", messages, policy, match_batch, write_rollups
        )


def start_watch_list(run: StreamRun, messages: DataFrame, patterns: DataFrame) -> None:
    """Match the stream against a static pattern list and append each closed minute's hits to the `watch_hits` table."""
    matcher = PatternMatcher(patterns)
    policy = WindowPolicy(
        "window_end timestamp, pattern string, matched_lines bigint, first_message_id bigint",
        make_merge_fn(
            ["pattern"],
            matched_lines=F.sum("matched_lines"),
            first_message_id=F.min("first_message_id"),
        ),
        RECOGNIZER_WATERMARK_DELAY_SECONDS,
        counted_by="matched_lines",
        partitions=run.partitions,
    )

    def match_batch(batch: DataFrame, _: str) -> tuple[DataFrame, PartitionEventTimes]:
        lines = extract_log_lines(batch).select(
            window_end("record_time").alias("window_end"),
            F.col("message_id").alias("first_message_id"),
            "log",
        )
        return matcher.match(lines).withColumn(
            "matched_lines", F.lit(1)
        ), max_event_time_per_partition(batch)

    def write_hits(hits: DataFrame, token: str) -> None:
        run.store.table("watch_hits").append(
            hits.withColumn("minute_start", add_seconds("window_end", -MINUTE)), token
        )

    start_windowed_aggregation(
        run, "watch_list", messages, policy, match_batch, write_hits
    )
