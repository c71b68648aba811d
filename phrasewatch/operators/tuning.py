"""Reports for tuning the recognizer. Each mines the lines once, regardless of how many settings it compares."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.text import strip
from phrasewatch.operators import mining
from phrasewatch.operators.joins import with_matching_subscribers
from phrasewatch.operators.segments import to_unsplit_segments
from phrasewatch.operators.suffixes import (
    BlockPatterns,
    scan_patterns,
    sum_by_other_columns,
)
from phrasewatch.session import materialize, small_tasks
from phrasewatch.settings import (
    MAX_WORDS,
    MIN_OCCURRENCE,
    NUMERIC_SETTINGS,
    RECOGNIZER_SETTINGS,
    TOP_K,
    WHOLE_NUMBER_REGEX,
)

SWEEP_THRESHOLDS = (30, 100, 300, 1000, 3000)


def length_profile(lines: DataFrame, min_occurrence: int = MIN_OCCURRENCE) -> DataFrame:
    """Return total positions, distinct and frequent pattern counts, and max occurrence per window and pattern length.

    Distinct patterns can't be counted from the frequent words alone, so no vocabulary is built. Whole lines are scanned
    instead, and patterns whose count is final are pre-aggregated within each task into a histogram of occurrences.
    """
    by = list(mining.WINDOW_KEYS)

    def aggregate_block(patterns: BlockPatterns) -> pa.Table:
        final_indices = np.flatnonzero(~patterns.is_open)
        open_indices = np.flatnonzero(patterns.is_open)
        final_counts = pa.table(
            {
                "window_end": patterns.block["window_end"].take(
                    patterns.first_row[final_indices]
                ),
                "words": np.full(len(final_indices), patterns.words, np.int32),
                "occurrence": patterns.occurrence[final_indices],
                "alike": np.ones(len(final_indices), np.int64),
            }
        )
        return pa.concat_tables(
            [
                sum_by_other_columns(final_counts, "alike"),
                patterns.listed(open_indices, by),
            ],
            promote_options="default",
        )

    total_words = lines.agg(F.sum(F.array_size(F.split("log", " ")))).first()[0] or 0
    segments_df = to_unsplit_segments(lines.select(*by, "log"), by)
    occurrence = F.col("occurrence")
    pattern_count = F.col("alike")
    return (
        scan_patterns(
            segments_df,
            total_words,
            MAX_WORDS,
            aggregate_block,
            by=by,
            further=["alike"],
        )
        .withColumn("final", F.when(F.col("pattern").isNull(), occurrence))
        .groupBy(*by, "words", "pattern", "final")
        .agg(
            F.coalesce("final", F.sum(occurrence)).alias("occurrence"),
            F.coalesce(F.sum(pattern_count), F.lit(1)).alias("alike"),
        )
        .groupBy(*by, "words")
        .agg(
            F.sum(occurrence * pattern_count).alias("positions"),
            F.sum(pattern_count).alias("distinct_patterns"),
            F.sum(
                F.when(occurrence >= min_occurrence, pattern_count).otherwise(0)
            ).alias("frequent_patterns"),
            F.max(occurrence).alias("top_occurrence"),
        )
    )


def sweep_thresholds(
    lines: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS, top_k: int = TOP_K
) -> DataFrame:
    """For each occurrence threshold, report how many patterns meet it, in how many windows, and their max length."""
    threshold_col = F.explode(F.lit(list(thresholds))).alias("min_occurrence")
    grouping_sets = [["min_occurrence", "window_end"], ["min_occurrence", "pattern"]]
    frequent_df = materialize(
        mining.frequent_patterns(lines, mining.WINDOW_KEYS, min(thresholds)).drop(
            "score"
        )
    )
    counts_df = (
        frequent_df.select("*", threshold_col)
        .filter(F.col("occurrence") >= F.col("min_occurrence"))
        .groupingSets(grouping_sets, "min_occurrence", "window_end", "pattern")
        .agg(F.count("*").alias("pairs"), F.max("words").alias("words"))
    )
    patterns_in_window = F.when(
        F.col("window_end").isNotNull(), F.col("pairs")
    ).otherwise(0)
    totals_df = (
        counts_df.unionByName(
            lines.sparkSession.range(1).select(threshold_col), allowMissingColumns=True
        )
        .groupBy("min_occurrence")
        .agg(
            F.sum(patterns_in_window).alias("frequent_pairs"),
            F.count("pattern").alias("distinct_patterns"),
            F.count("window_end").alias("minutes_with_any"),
            F.count_if(patterns_in_window >= top_k).alias("minutes_filled"),
            F.coalesce(F.max("words"), F.lit(0)).alias("max_words"),
        )
    )
    with small_tasks(frequent_df):
        return materialize(totals_df)


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """Parse `min_occurrence` and `top_k` from `settings_text`, listing any invalid settings in `settings_at_fault`."""
    settings = {name: _parse_positive_setting(name) for name in RECOGNIZER_SETTINGS}
    invalid_settings = F.array_compact(
        F.array(*(F.when(value.isNull(), name) for name, value in settings.items()))
    )
    return profiles.select(
        "profile_name",
        *(value.alias(NUMERIC_SETTINGS[name]) for name, value in settings.items()),
        invalid_settings.alias("settings_at_fault"),
    )


def recognize_per_profile(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank each window's patterns under every valid parsed profile."""
    valid_df = profiles.filter(F.size("settings_at_fault") == 0).select(
        "profile_name", "min_occurrence", "top_k"
    )
    profile_count, min_threshold, max_top_k = valid_df.agg(
        F.count("*"), F.min("min_occurrence"), F.max("top_k")
    ).first()
    frequent_df = mining.frequent_patterns(
        lines if profile_count else lines.limit(0),
        mining.WINDOW_KEYS,
        min_threshold or 1,
    )
    per_profile_df = with_matching_subscribers(
        frequent_df,
        valid_df,
        profile_count,
        lambda profile: F.col("occurrence") >= profile["min_occurrence"],
    ).select(*mining.RANKED_COLUMNS, F.inline("audience"))
    return (
        mining.top_patterns(
            per_profile_df, ["profile_name", "window_end"], max_top_k or 1
        )
        .filter(F.col("place") <= F.col("top_k"))
        .select("profile_name", *mining.RANKED_COLUMNS, "place")
    )


def _parse_positive_setting(name: str) -> Column:
    """Return the last value assigned to `name` in `settings_text`, or null if it is not a positive integer."""

    def assigns_setting(line: Column) -> Column:
        return line.contains("=") & (strip(F.substring_index(line, "=", 1)) == name)

    last_assignment = F.try_element_at(
        F.filter(F.split("settings_text", "\n"), assigns_setting), F.lit(-1)
    )
    value = strip(F.substr(last_assignment, F.instr(last_assignment, "=") + 1))
    return F.when(
        value.rlike(rf"\A{WHOLE_NUMBER_REGEX}\z"),
        F.nullif(value.try_cast("int"), F.lit(0)),
    )
