"""Match lines retrospectively against their own window's ranking, which the live matcher only gets after it ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.operators import mining
from phrasewatch.operators.active import with_matches_as_of
from phrasewatch.operators.joins import join_lookup
from phrasewatch.session import materialize
from phrasewatch.settings import MIN_OCCURRENCE, TOP_K

DEFAULT_TOP_K_VALUES = (1, 5, 10, 20, 50)


def sweep_top_k(
    lines: DataFrame,
    top_k_values: Sequence[int] = DEFAULT_TOP_K_VALUES,
    min_occurrence: int = MIN_OCCURRENCE,
) -> DataFrame:
    """For each `top_k`, count the lines covered by their own window's top patterns and the match rows produced."""
    ranked = mining.mine_top_patterns(
        lines, mining.WINDOW_KEYS, min_occurrence, max(top_k_values)
    )
    match_count = F.size(F.filter("places", lambda rank: rank <= F.col("top_k")))
    return (
        _with_same_window_matches(lines, ranked)
        .groupBy(F.col("held.place").alias("places"))
        .agg(F.count("*").alias("copies"))
        .withColumn("top_k", F.explode(F.lit(list(top_k_values))))
        .groupBy("top_k")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(F.when(match_count > 0, F.col("copies")).otherwise(0)).alias(
                "matched_lines"
            ),
            F.sum(
                F.when(match_count > 0, match_count * F.col("copies")).otherwise(0)
            ).alias("match_rows"),
        )
        .withColumn("coverage", F.col("matched_lines") / F.col("line_count"))
    )


def find_missed_onsets(
    lines: DataFrame, min_occurrence: int = MIN_OCCURRENCE, top_k: int = TOP_K
) -> DataFrame:
    """Count the lines the live matcher missed for each pattern that was inactive during the window that ranked it."""
    ranked = materialize(
        mining.mine_top_patterns(lines, mining.WINDOW_KEYS, min_occurrence, top_k)
    )
    match_counts = materialize(
        _with_same_window_matches(lines, ranked)
        .select("window_end", "record_time", F.inline_outer("held"))
        .groupBy("window_end", F.col("pattern").alias("log"))
        .agg(
            F.count("*").alias("missed_lines"),
            F.min("record_time").alias("record_time"),
        )
        .filter(F.col("log").isNotNull())
    )
    # Treat the pattern text as a log line: the pattern was active if it appears among that line's matches.
    was_active = F.coalesce(
        F.array_contains("found.pattern", F.col("log")), F.lit(False)
    )
    return (
        with_matches_as_of(match_counts, ranked, top_k)
        .filter(~was_active)
        .select(
            "window_end",
            F.col("log").alias("pattern"),
            "missed_lines",
            F.col("record_time").alias("first_missed"),
        )
    )


def _with_same_window_matches(lines: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add `held`: each matching `pattern` and its rank (`place`) in the line's window, or null if it has no ranking."""
    entries = F.sort_array(F.collect_list(F.struct("place", "pattern")))
    rankings = ranked.groupBy("window_end").agg(entries.alias("held"))
    matches = F.filter("held", lambda entry: F.contains("log", entry["pattern"]))
    return join_lookup(lines, rankings, mining.WINDOW_KEYS, "left").withColumn(
        "held", matches
    )
