"""Record when each one-minute window of the log stream closes, to find which partition holds back the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.operators.closings import (
    summarize_window_lateness,
    find_closing_messages,
)
from phrasewatch.operators.mining import with_window_end
from phrasewatch.settings import RECOGNIZER_WATERMARK_DELAY_SECONDS
from phrasewatch.sources.store import Store
from phrasewatch.streaming.run import StreamRun
from phrasewatch.streaming.windows import (
    PartitionEventTimes,
    WindowPolicy,
    max_event_time_per_partition,
    start_windowed_aggregation,
)


def start_minute_closings(run: StreamRun, messages: DataFrame) -> None:
    """Append each one-minute window to `minute_closings` once, when all of the run's partitions have advanced past it.

    All messages count, including malformed ones. Their id, partition and time are stored in the `arrivals` table.
    """
    if not run.partitions:
        raise ValueError("the run must name the partitions of the topic")
    arrivals = run.store.table("arrivals")
    closings = run.store.table("minute_closings")

    def record_arrivals(
        batch: DataFrame, token: str
    ) -> tuple[DataFrame, PartitionEventTimes]:
        arrivals.append(batch, token)
        stored_batch = arrivals.read_batch(token)
        return with_window_end(stored_batch), max_event_time_per_partition(stored_batch)

    def write_closings(windows: DataFrame, token: str) -> None:
        # A late message re-emits its window, but may also be that window's first message, so skip only recorded ones.
        new_windows = windows.join(
            closings.read_span_of(windows), "window_end", "left_anti"
        )
        first_end = new_windows.agg(F.min(F.unix_micros("window_end"))).first()[0]
        if first_end is not None:
            later_arrivals = arrivals.read().filter(
                F.col("record_time") > F.timestamp_micros(F.lit(first_end))
            )
            closings.append(
                find_closing_messages(later_arrivals, new_windows, run.partitions),
                token,
            )

    policy = WindowPolicy(
        "window_end timestamp",
        lambda windows: windows.distinct(),
        RECOGNIZER_WATERMARK_DELAY_SECONDS,
        partitions=run.partitions,
    )
    start_windowed_aggregation(
        run,
        "minute_closings",
        messages.select(*arrivals.schema.names),
        policy,
        record_arrivals,
        write_closings,
    )


def build_closing_report(store: Store) -> DataFrame:
    """Report each non-empty minute's closing, if any, and how many messages were on time, late or waited for."""
    return summarize_window_lateness(
        store.table("arrivals").read(), store.table("minute_closings").read()
    )
