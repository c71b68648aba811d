"""Determine the active patterns that the matcher searches for.

Active patterns are the distinct non-empty patterns in the latest `2 * top_k` rows (slots) of the ranked table.
Duplicate and invalid rows also occupy slots. If windows have fewer than `top_k` rows, the slots can span more than
two windows.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.scores import ranking_order
from phrasewatch.functions.times import DAY, MINUTE, add_seconds, floor_time, to_micros
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import top_per_group, with_preceding_aggregate
from phrasewatch.session import materialize
from phrasewatch.settings import TOP_K

RETAINED_WINDOWS = 2


def is_valid_pattern() -> Column:
    """Return a predicate that is true when `pattern` is neither null nor empty."""
    return F.col("pattern") != ""


def get_active_patterns(ranked: DataFrame, top_k: int = TOP_K) -> list[str]:
    """Return the currently active patterns, sorted. Collects at most `2 * top_k` rows regardless of table size."""
    latest = ranked.orderBy(F.desc("window_end"), *ranking_order()).limit(
        RETAINED_WINDOWS * top_k
    )
    return sorted({row.pattern for row in latest.collect() if row.pattern})


def build_active_timeline(ranked: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the patterns active `as_of` each stored window, with their latest `ranked_at` and number of `slots`."""
    return _build_slot_timeline(ranked, top_k).filter(is_valid_pattern())


def with_matches_as_of(
    lines: DataFrame,
    ranked: DataFrame,
    top_k: int = TOP_K,
    times: DataFrame | None = None,
) -> DataFrame:
    """Add `found`: the `pattern` and `ranked_at` of each matching pattern active at the line's `record_time`.

    The as-of lookup is implemented as an equi-join on the minute. `times` is an optional DataFrame that contains every
    record time in `lines` but is cheaper to scan, such as the messages before decoding.
    """
    record_time = F.col("record_time")
    minute = floor_time("record_time", MINUTE)
    minutes = (
        (lines if times is None else times).select(minute.alias("minute")).distinct()
    )
    valid_entry = F.when(is_valid_pattern(), F.struct("pattern", "ranked_at"))
    timeline = materialize(
        _build_slot_timeline(ranked, top_k)
        .groupBy("as_of")
        .agg(F.collect_list(valid_entry).alias("active"))
    )
    intervals = _split_into_validity_intervals(minutes, timeline).join(
        timeline, "as_of", "left"
    )
    matches = F.filter("active", lambda entry: F.contains("log", entry["pattern"]))
    return (
        join_lookup(lines.withColumn("minute", minute), intervals, ["minute"])
        .filter(
            (record_time >= F.col("valid_from")) & (record_time < F.col("valid_until"))
        )
        .select(*lines.columns, matches.alias("found"))
    )


def _build_slot_timeline(ranked: DataFrame, top_k: int) -> DataFrame:
    """Build the timeline including null and empty patterns, which also occupy slots.

    Rows are numbered globally so that each window can look up its slots with an equi-join on the row number.
    """
    num_slots = RETAINED_WINDOWS * top_k
    numbered = with_preceding_aggregate(
        top_per_group(ranked, ["window_end"], ranking_order(), num_slots).select(
            "window_end", "pattern", "place"
        ),
        "newer_rows",
        F.lit(1),
        aggregate=F.sum,
        merge=operator.add,
        position=-F.unix_micros("window_end"),
        block_size=to_micros(DAY),
    ).withColumn("row_no", F.coalesce("newer_rows", F.lit(0)) + F.col("place"))
    window_slots = numbered.filter(F.col("place") == 1).select(
        F.col("window_end").alias("as_of"),
        F.explode(F.sequence("row_no", F.col("row_no") + num_slots - 1)).alias(
            "row_no"
        ),
    )
    return (
        window_slots.join(numbered, "row_no")
        .groupBy("as_of", "pattern")
        .agg(
            F.max("window_end").alias("ranked_at"),
            F.count("*").cast("int").alias("slots"),
        )
    )


def _split_into_validity_intervals(
    minutes: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Split each minute into validity intervals, each with the latest timeline `as_of` in effect during it."""
    boundaries = (
        minutes.select(
            F.col("minute").alias("valid_from"), F.lit(True).alias("has_lines")
        )
        .unionByName(
            timeline.select(F.col("as_of").alias("valid_from"), "as_of"),
            allowMissingColumns=True,
        )
        .groupBy("valid_from")
        .agg(F.max("has_lines").alias("has_lines"), F.max("as_of").alias("as_of"))
    )
    minute_window = Window.partitionBy("minute").orderBy("valid_from")
    return (
        with_preceding_aggregate(
            boundaries,
            "earlier_as_of",
            F.col("as_of"),
            aggregate=F.max,
            merge=F.greatest,
            position=F.unix_micros("valid_from"),
            block_size=to_micros(DAY),
        )
        .withColumn("minute", floor_time("valid_from", MINUTE))
        .select(
            "minute",
            "valid_from",
            F.coalesce(
                F.lead("valid_from").over(minute_window), add_seconds("minute", MINUTE)
            ).alias("valid_until"),
            F.coalesce("as_of", "earlier_as_of").alias("as_of"),
            F.max("has_lines").over(minute_window).alias("has_lines"),
        )
        .filter("has_lines")
        .drop("has_lines")
    )
