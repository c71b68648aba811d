"""Trend analysis: new patterns, rising patterns, host-specific patterns, and patterns with masked variable fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.scores import score
from phrasewatch.functions.text import WILDCARD, mask_numbers, word_count, split_words
from phrasewatch.functions.times import add_seconds
from phrasewatch.operators import mining
from phrasewatch.operators.ordering import top_per_group
from phrasewatch.operators.segments import frequent_words, word_key
from phrasewatch.session import materialize
from phrasewatch.settings import MIN_OCCURRENCE, TOP_K, WINDOW_SECONDS


def find_first_appearances(frequent_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Return each frequent pattern's earliest window, excluding patterns already ranked in an earlier window."""
    first_seen_df = frequent_df.groupBy("pattern").agg(
        F.min("window_end").alias("first_window_end"),
        F.min_by("occurrence", "window_end").alias("occurrence"),
        F.min_by("score", "window_end").alias("score"),
    )
    first_ranked_df = ranked_df.groupBy("pattern").agg(
        F.min("window_end").alias("known_since")
    )
    is_new = F.coalesce(F.col("known_since") >= F.col("first_window_end"), F.lit(True))
    return (
        first_seen_df.join(first_ranked_df, "pattern", "left")
        .filter(is_new)
        .drop("known_since")
    )


def find_rising_patterns(
    lines: DataFrame,
    min_occurrence: int = MIN_OCCURRENCE,
    min_growth: int = 3,
    top_k: int = TOP_K,
) -> DataFrame:
    """Return the frequent patterns with the largest gain over the previous window, per `window_end`.

    A pattern must grow by a factor of at least `min_growth`. The previous count is exact even when it is below
    `min_occurrence`, because each window's frequent words are also added to the previous window's vocabulary.
    """
    window_ends = F.explode(
        F.array("window_end", add_seconds("window_end", -WINDOW_SECONDS))
    )
    vocabulary = frequent_words(lines, mining.WINDOW_KEYS, min_occurrence).withColumn(
        "window_end", window_ends
    )
    current = F.col("occurrence")
    previous = F.col("previous_occurrence")
    is_previous = F.col("windows_on") == 1
    rising_df = (
        mining.count_patterns(lines, mining.WINDOW_KEYS, vocabulary)
        .withColumn("windows_on", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn(
            "window_end",
            add_seconds("window_end", F.col("windows_on") * WINDOW_SECONDS),
        )
        .groupBy("window_end", "pattern", "words")
        .agg(
            F.sum(F.when(is_previous, 0).otherwise(current)).alias("occurrence"),
            F.sum(F.when(is_previous, current).otherwise(0)).alias(
                "previous_occurrence"
            ),
        )
        .filter((current >= min_occurrence) & (current >= min_growth * previous))
        .select(
            "window_end",
            "pattern",
            current,
            previous,
            score(current - previous, F.col("words")).alias("gain_score"),
        )
    )
    sort_order = [F.desc("gain_score"), F.desc("occurrence"), F.asc("pattern")]
    return top_per_group(rising_df, mining.WINDOW_KEYS, sort_order, top_k).drop("place")


def masked_frequent_patterns(
    lines: DataFrame, by: Sequence[str], min_occurrence: int = MIN_OCCURRENCE
) -> DataFrame:
    """Mine frequent patterns after masking words that contain a digit. Wildcard-only patterns are dropped."""
    # Masked lines are highly repetitive, so it is cheaper to mask once and mine the deduplicated lines.
    masked_df = materialize(
        lines.groupBy(*by, mask_numbers("log").alias("log")).agg(
            F.count("*").alias("copies")
        )
    )
    frequent_df = mining.frequent_patterns(masked_df, by, min_occurrence)
    return frequent_df.filter(
        F.size(F.array_remove(split_words("pattern"), WILDCARD)) > 0
    )


def find_signature_patterns(lines: DataFrame, min_lines: int, top_k: int) -> DataFrame:
    """Return the top patterns per `source_name`, ranked by that source's share of all lines containing the pattern.

    A pattern must appear in at least `min_lines` of the source's lines.
    """
    lines = lines.filter(F.col("source_name").isNotNull())
    # A word that is frequent on any host is kept for all hosts, so that cross-host totals are complete.
    host_words_df = frequent_words(lines, ["source_name"], min_lines)
    vocabulary = host_words_df.groupBy("word_key").agg(
        F.sum("occurrence").alias("occurrence")
    )
    counts_df = mining.count_lines_per_pattern(
        lines, ["source_name"], vocabulary, min_lines=min_lines
    )
    shares_df = (
        # Each window partition is small: a pattern has at most one row per host.
        counts_df.withColumn(
            "all_lines", F.sum("line_count").over(Window.partitionBy("pattern"))
        )
        .filter(F.col("source_name").isNotNull() & (F.col("line_count") >= min_lines))
        .withColumnRenamed("line_count", "source_lines")
        .withColumn("source_share", F.col("source_lines") / F.col("all_lines"))
    )
    sort_order = [
        F.desc("source_share"),
        F.desc("source_lines"),
        word_count("pattern").desc(),
        F.asc("pattern"),
    ]
    return top_per_group(shares_df, ["source_name"], sort_order, top_k).select(
        "source_name", "pattern", "place", "source_lines", "all_lines", "source_share"
    )


def top_patterns_with_reach(
    lines: DataFrame, min_occurrence: int, top_k: int
) -> DataFrame:
    """Return the overall `top_k` patterns with the number of lines (`line_count`) and `sources` containing each."""
    top_df = materialize(mining.mine_top_patterns(lines, [], min_occurrence, top_k))
    top_words_df = top_df.select(
        F.explode(split_words("pattern")).alias("word"), "occurrence"
    )
    vocabulary = top_words_df.select(word_key(F.col("word")), "occurrence")
    reach_df = (
        mining.count_lines_per_pattern(lines, ["source_name"], vocabulary)
        .groupBy("pattern")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("source_name").alias("sources"),
        )
    )
    return top_df.join(reach_df, "pattern").select(
        "pattern", "place", "occurrence", "score", "line_count", "sources"
    )
