"""The recognizer job and its variants: mine patterns from each window of the log stream when it closes.

Counting patterns in streaming state would require dozens of keys per line. Instead, lines are staged in the job's
`lines` table and an open window's state is just a counter. Closed windows are mined from that table as a batch, which
allows infrequent words to be pruned first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import add_seconds
from phrasewatch.operators import mining
from phrasewatch.operators.messages import decode_lines_with_rejects
from phrasewatch.operators.trends import find_first_appearances
from phrasewatch.settings import (
    RECOGNIZER_WATERMARK_DELAY_SECONDS,
    WINDOW_SECONDS,
    Settings,
)
from phrasewatch.sources.store import Store
from phrasewatch.streaming.run import StreamRun
from phrasewatch.streaming.windows import (
    PartitionEventTimes,
    WindowPolicy,
    make_merge_fn,
    max_event_time_per_partition,
    start_windowed_aggregation,
)

SLIDING_MINUTES = 5

# Takes the lines of the newly closed windows, a `window_end` predicate selecting those windows, and the batch token.
WindowMiner = Callable[[DataFrame, Column, str], None]


def start_recognizer(run: StreamRun, messages: DataFrame, settings: Settings) -> None:
    """Append each closed minute's top-k frequent patterns to the `ranked` table."""
    ranked = run.store.table("ranked")

    def rank_patterns(lines: DataFrame, _: Column, token: str) -> None:
        top_patterns = mining.recognize(lines, settings.min_occurrence, settings.top_k)
        ranked.append(top_patterns.withColumn("origin", F.lit("streamed")), token)

    _mine_closed_windows(run, "recognizer", messages, rank_patterns)


def start_sliding_recognizer(
    run: StreamRun,
    messages: DataFrame,
    settings: Settings,
    minutes: int = SLIDING_MINUTES,
) -> None:
    """Every minute, append the top-k patterns over a sliding window of `minutes` to the `sliding_ranked` table."""
    ranked = run.store.table("sliding_ranked")

    def rank_patterns(lines: DataFrame, is_newly_closed: Column, token: str) -> None:
        frequent = mining.sliding_frequent_patterns(
            mining.with_window_end(lines), minutes, settings.min_occurrence
        )
        ranked.append(
            mining.top_patterns(
                frequent.filter(is_newly_closed), mining.WINDOW_KEYS, settings.top_k
            ),
            token,
        )

    _mine_closed_windows(
        run, "sliding_recognizer", messages, rank_patterns, minutes=minutes
    )


def start_announcer(
    run: StreamRun,
    messages: DataFrame,
    settings: Settings,
    read_ranked: Callable[[], DataFrame],
) -> None:
    """Append each pattern to the `announcements` table when it first becomes frequent, unless it was ranked before.

    Patterns are deduplicated against the table itself, so streaming state does not grow with the number of patterns.
    """
    announcements = run.store.table("announcements")

    def announce_new_patterns(lines: DataFrame, _: Column, token: str) -> None:
        frequent = mining.frequent_patterns(
            mining.with_window_end(lines), mining.WINDOW_KEYS, settings.min_occurrence
        )
        new_patterns = find_first_appearances(frequent, read_ranked()).join(
            announcements.read(), "pattern", "left_anti"
        )
        announcements.append(new_patterns, token)

    _mine_closed_windows(run, "announcer", messages, announce_new_patterns)


def read_quarantine(store: Store, job_name: str = "recognizer") -> DataFrame:
    """Return messages in which a recognizer found no log line, with their raw `payload` and rejection `reason`."""
    return (
        store.of_job(job_name)
        .table("lines")
        .read()
        .filter(F.col("reason").isNotNull())
        .drop("log")
    )


def _mine_closed_windows(
    run: StreamRun,
    job_name: str,
    messages: DataFrame,
    miner: WindowMiner,
    minutes: int = 1,
) -> None:
    """Stage the decoded messages and pass the lines of newly closed windows to `miner`.

    Each window tracks the table's `position` before its first line, so mining can skip all earlier batches.
    """
    lines_table = run.store.of_job(job_name).table("lines")
    policy = WindowPolicy(
        "window_end timestamp, line_count bigint, position bigint",
        make_merge_fn([], line_count=F.sum("line_count"), position=F.min("position")),
        RECOGNIZER_WATERMARK_DELAY_SECONDS,
        counted_by="line_count",
        partitions=run.partitions,
    )
    record_time = F.col("record_time")
    has_line = F.col("reason").isNull()

    def stage_batch(
        batch: DataFrame, token: str
    ) -> tuple[DataFrame, PartitionEventTimes]:
        lines_table.append(decode_lines_with_rejects(batch), token)
        staged = lines_table.read_batch(token)
        counts = (
            mining.with_window_end(staged.filter(has_line))
            .groupBy("window_end")
            .agg(F.count("*").alias("line_count"))
        )
        window_ends = F.array(
            *(add_seconds("window_end", i * WINDOW_SECONDS) for i in range(minutes))
        )
        windows = counts.withColumn("window_end", F.explode(window_ends)).withColumn(
            "position", F.lit(lines_table.position() - 1)
        )
        return windows, max_event_time_per_partition(staged)

    def mine_windows(windows: DataFrame, token: str) -> None:
        end_micros = F.unix_micros("window_end")
        position, *end_bounds = windows.agg(
            F.min("position"), F.min(end_micros), F.max(end_micros)
        ).first()
        # Windows close in order, so those that close together form a contiguous range.
        first_end, last_end = (
            F.timestamp_micros(F.lit(micros)) for micros in end_bounds
        )
        in_range = (
            record_time >= add_seconds(first_end, -minutes * WINDOW_SECONDS)
        ) & (record_time < last_end)
        lines = (
            lines_table.read_since(position)
            .filter(has_line & in_range)
            .select("record_time", "log")
        )
        miner(lines, F.col("window_end").between(first_end, last_end), token)

    start_windowed_aggregation(
        run, job_name, messages, policy, stage_batch, mine_windows
    )
