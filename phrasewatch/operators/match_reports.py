"""Reports on pattern matches and coverage over log lines.

Reports that take patterns as a list are intended for the matcher's small set of active patterns. Reports that take
a DataFrame scale to any number of patterns.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.text import pad_with_spaces
from phrasewatch.functions.times import MINUTE, add_seconds, floor_time, period_index
from phrasewatch.operators.matching import (
    contained_patterns,
    count_match_sets,
    match_lines,
    match_pattern_table,
)
from phrasewatch.operators.ordering import (
    balanced_block_id,
    select_with_neighbours,
    top_per_group,
)
from phrasewatch.session import materialize

_COVER_SCHEMA = pa.schema(
    [
        ("round_no", pa.int32()),
        ("pattern", pa.string()),
        ("new_lines", pa.int64()),
        ("covered_lines", pa.int64()),
    ]
)


def find_unmatched_lines(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the lines that contain none of the patterns."""
    return lines.filter(F.size(_matched_patterns(patterns)) == 0)


def coverage_per_minute(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Compute the line count, matched line count, match row count and coverage ratio per minute."""
    return (
        lines.select(
            floor_time("record_time", MINUTE).alias("minute_start"),
            F.size(_matched_patterns(patterns)).alias("hits"),
        )
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("hits") > 0).alias("matched_lines"),
            F.sum("hits").alias("match_rows"),
        )
        .withColumn("coverage", F.col("matched_lines") / F.col("line_count"))
    )


def tag_with_longest_pattern(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Tag each line with its number of `hits` and its longest matching `pattern`, so each line is counted once."""
    longest_pattern = F.aggregate(
        "found",
        F.get("found", 0),
        lambda acc, pattern: F.when(
            F.length(pattern) > F.length(acc), pattern
        ).otherwise(acc),
    )
    return lines.select(
        "message_id", _matched_patterns(patterns).alias("found")
    ).select(
        "message_id", longest_pattern.alias("pattern"), F.size("found").alias("hits")
    )


def get_latest_examples(
    lines: DataFrame, patterns: Sequence[str], limit_per_pattern: int = 3
) -> DataFrame:
    """Return the latest distinct lines matching each pattern, with their number of `copies`."""
    distinct_lines = (
        lines.filter(F.size(_matched_patterns(patterns)) > 0)
        .groupBy("log")
        .agg(F.count("*").alias("copies"), F.max("message_id").alias("last_message_id"))
    )
    return top_per_group(
        match_lines(distinct_lines, patterns),
        ["pattern"],
        [F.desc("last_message_id")],
        limit_per_pattern,
    ).select("pattern", "place", "log", "copies", "last_message_id")


def get_top_sources(
    lines: DataFrame, patterns: Sequence[str], limit_per_pattern: int = 3
) -> DataFrame:
    """Return the hosts with the most `matched_lines` per pattern, with their `line_share` of its total matches."""
    counts = (
        match_lines(lines, patterns)
        .groupBy("pattern", "source_name")
        .agg(F.count("*").alias("matched_lines"))
    )
    totals = counts.groupBy("pattern").agg(
        F.sum("matched_lines").alias("total"), F.count("*").alias("sources")
    )
    return (
        top_per_group(
            counts,
            ["pattern"],
            [F.desc("matched_lines"), F.asc("source_name")],
            limit_per_pattern,
        )
        .join(totals, "pattern")
        .withColumn("line_share", F.col("matched_lines") / F.col("total"))
        .select(
            "pattern", "place", "source_name", "matched_lines", "line_share", "sources"
        )
    )


def audit_word_boundaries(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count matched lines per pattern, broken down into whole-word and partial-word matches."""
    all_patterns = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(patterns)).cast("array<string>")).alias("pattern")
    )
    return (
        match_lines(lines, patterns)
        .select(
            "pattern",
            pad_with_spaces("log").contains(pad_with_spaces("pattern")).alias("whole"),
        )
        .unionByName(all_patterns, allowMissingColumns=True)
        .groupBy("pattern")
        .agg(
            F.count("whole").alias("matched_lines"),
            F.count_if("whole").alias("whole_word_lines"),
            F.count_if(~F.col("whole")).alias("inside_word_lines"),
        )
    )


def compute_cooccurrence(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Compute individual and joint line counts and the Jaccard similarity for each pair of co-occurring patterns.

    Lines are pre-aggregated by their set of matched patterns, so pairs are generated per distinct set, not per line.
    """
    pairs = (
        lines.groupBy(_matched_patterns(patterns).alias("found"))
        .count()
        .select("*", F.posexplode_outer("found").alias("place", "pattern_a"))
        .withColumn(
            "pattern_b",
            F.explode(F.slice("found", F.col("place") + 1, F.size("found"))),
        )
        .groupBy("pattern_a", "pattern_b")
        .agg(F.sum("count").alias("both_lines"))
    )
    joint_count = F.col("both_lines")
    is_self_pair = F.col("pattern_a") == F.col("pattern_b")

    def count_pattern_lines(pattern_column: str) -> Column:
        return F.max(F.when(is_self_pair, joint_count)).over(
            Window.partitionBy(pattern_column)
        )

    return (
        pairs.withColumns(
            {
                "lines_a": count_pattern_lines("pattern_a"),
                "lines_b": count_pattern_lines("pattern_b"),
            }
        )
        .filter(~is_self_pair)
        .withColumn(
            "jaccard", joint_count / (F.col("lines_a") + F.col("lines_b") - joint_count)
        )
    )


def summarize_pattern_usage(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return `matched_lines`, `first_seen` and `last_seen` for every pattern, including those with no matches."""
    return (
        match_pattern_table(lines.select("message_id", "record_time", "log"), patterns)
        .unionByName(patterns, allowMissingColumns=True)
        .groupBy("pattern")
        .agg(
            F.count("record_time").alias("matched_lines"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )


def greedy_set_cover(
    lines: DataFrame, patterns: DataFrame, max_patterns: int = 20
) -> DataFrame:
    """Iteratively select the pattern that matches the most lines not yet covered.

    Lines are matched only once. Each iteration then operates on the distinct sets of matched patterns.
    """
    match_sets = materialize(count_match_sets(lines, patterns))
    selected_rows, covered_lines = [], 0
    while len(selected_rows) < max_patterns:
        selected_patterns = F.lit([row["pattern"] for row in selected_rows]).cast(
            "array<string>"
        )
        best_candidate = (
            match_sets.filter(~F.arrays_overlap("patterns", selected_patterns))
            .select(F.explode("patterns").alias("pattern"), "line_count")
            .groupBy("pattern")
            .agg(F.sum("line_count").alias("new_lines"))
            .orderBy(F.desc("new_lines"), F.length("pattern").desc(), "pattern")
            .first()
        )
        if best_candidate is None:
            break
        covered_lines += best_candidate.new_lines
        selected_rows.append(
            {
                "round_no": len(selected_rows) + 1,
                **best_candidate.asDict(),
                "covered_lines": covered_lines,
            }
        )
    return lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_rows, _COVER_SCHEMA)
    )


def count_pattern_sequences(
    lines: DataFrame, patterns: DataFrame, within_seconds: int = 5
) -> DataFrame:
    """Count the lines of each pattern followed by each other pattern on the same host within `within_seconds`.

    Time is bucketed into periods of `within_seconds`. A line is followed by a pattern if that pattern's last line in
    the same period is later, or its first line in the next period is within the time limit. Each line therefore joins
    to one summary row per pattern, which avoids a self-join of the host's lines.
    """
    record_time = F.col("record_time")
    lines_with_source = lines.filter(F.col("source_name").isNotNull()).select(
        "message_id", "source_name", "record_time", "log"
    )
    match_counts = materialize(
        match_pattern_table(lines_with_source, patterns)
        .groupBy("source_name", "pattern", "record_time")
        .agg(F.count("*").alias("line_count"))
        .withColumn("period", period_index(record_time, within_seconds))
    )
    periods_ahead = F.col("periods_ahead")
    period_summaries = (
        match_counts.withColumn("periods_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            "source_name",
            (F.col("period") - periods_ahead).alias("period"),
            F.col("pattern").alias("next_pattern"),
        )
        .agg(
            F.max(F.when(periods_ahead == 0, record_time)).alias("last_here"),
            F.min(F.when(periods_ahead == 1, record_time)).alias("first_ahead"),
        )
    )
    is_followed = (F.col("last_here") > record_time) | (
        F.col("first_ahead") <= add_seconds(record_time, within_seconds)
    )
    sequence_counts = (
        match_counts.join(period_summaries, ["source_name", "period"])
        .filter((F.col("pattern") != F.col("next_pattern")) & is_followed)
        .groupBy("pattern", "next_pattern")
        .agg(F.sum("line_count").alias("followed_lines"))
    )
    return sequence_counts.join(
        match_counts.groupBy("pattern").agg(F.sum("line_count").alias("first_lines")),
        "pattern",
    ).select(
        F.col("pattern").alias("first_pattern"),
        "next_pattern",
        "first_lines",
        "followed_lines",
        (F.col("followed_lines") / F.col("first_lines")).alias("follow_share"),
    )


def search_with_context(
    lines: DataFrame, search_text: str, sort_keys: DataFrame | None = None
) -> DataFrame:
    """Return the lines that contain `search_text`, each with the previous and next line from the same host.

    `sort_keys` is an optional DataFrame that is cheaper to scan and has the lines' ids, sources and record times,
    such as the raw messages.
    """
    has_source = F.col("source_name").isNotNull()
    sort_key = F.array(
        F.xxhash64("source_name"), F.unix_micros("record_time"), "message_id"
    )
    return select_with_neighbours(
        lines.filter(has_source).select(
            "message_id", "source_name", "record_time", "log"
        ),
        "log",
        wanted=F.col("log").contains(search_text),
        by=["source_name"],
        order=["record_time", "message_id"],
        block=balanced_block_id(
            (lines if sort_keys is None else sort_keys).filter(has_source), sort_key
        ),
    ).drop("record_time")


def _matched_patterns(patterns: Sequence[str]) -> Column:
    return contained_patterns(F.col("log"), patterns)
