"""Audit, compact and analyze the history of the stored ranked-pattern table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.scores import score
from phrasewatch.functions.text import word_count
from phrasewatch.functions.times import DAY, add_seconds, to_micros
from phrasewatch.operators import mining
from phrasewatch.operators.active import is_valid_pattern
from phrasewatch.operators.ordering import with_preceding_aggregate
from phrasewatch.settings import MIN_OCCURRENCE, TOP_K, WINDOW_SECONDS


def audit_windows(
    ranked: DataFrame, min_occurrence: int = MIN_OCCURRENCE, top_k: int = TOP_K
) -> DataFrame:
    """Count the incomplete, duplicate, below-minimum and incorrectly scored rows in each stored window."""
    occurrence = F.col("occurrence")
    is_complete = F.coalesce(
        is_valid_pattern() & occurrence.isNotNull() & F.col("score").isNotNull(),
        F.lit(False),
    )
    violation_counts = {
        "incomplete_rows": F.count_if(~is_complete),
        "repeated_rows": F.count_if(is_complete)
        - F.count_distinct(F.when(is_complete, F.col("pattern"))),
        "below_minimum": F.count_if(is_complete & (occurrence < min_occurrence)),
        "wrong_score": F.count_if(
            is_complete & (F.col("score") != score(occurrence, word_count("pattern")))
        ),
    }
    return (
        ranked.groupBy("window_end")
        .agg(
            F.count("*").alias("stored_rows"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .withColumn(
            "is_sound",
            (F.col("stored_rows") <= top_k) & (F.greatest(*violation_counts) == 0),
        )
    )


def compact_windows(
    ranked: DataFrame, min_occurrence: int = MIN_OCCURRENCE, top_k: int = TOP_K
) -> DataFrame:
    """Deduplicate by window and pattern using the maximum count, then rescore and keep the `top_k` per window."""
    counts = (
        ranked.filter(
            (F.trim("pattern") != "") & (F.col("occurrence") >= min_occurrence)
        )
        .groupBy("window_end", "pattern")
        .agg(F.max("occurrence").alias("occurrence"))
        .withColumn("score", score(F.col("occurrence"), word_count("pattern")))
    )
    return mining.top_patterns(counts, mining.WINDOW_KEYS, top_k)


def compute_pattern_lifetimes(ranked: DataFrame) -> DataFrame:
    """Return each run of consecutive windows in which a pattern was ranked, with its peak count."""
    pattern_window = Window.partitionBy("pattern").orderBy("window_end")
    is_consecutive = F.lag("window_end").over(pattern_window) == add_seconds(
        "window_end", -WINDOW_SECONDS
    )
    return (
        ranked.filter(is_valid_pattern())
        .groupBy("pattern", "window_end")
        .agg(F.max("occurrence").alias("occurrence"))
        .withColumn(
            "starts", F.when(is_consecutive, None).otherwise(F.col("window_end"))
        )
        .withColumn("first_window_end", F.max("starts").over(pattern_window))
        .groupBy("pattern", "first_window_end")
        .agg(
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.max("occurrence").alias("peak_occurrence"),
        )
    )


def compute_ranking_churn(ranked: DataFrame) -> DataFrame:
    """List the patterns that `entered` or `departed` since the previous stored window, and count those that stayed."""
    window_patterns = (
        ranked.filter(is_valid_pattern()).select("window_end", "pattern").distinct()
    )
    window_pairs = with_preceding_aggregate(
        window_patterns.select("window_end").distinct(),
        "previous_window_end",
        F.col("window_end"),
        aggregate=F.max,
        merge=F.greatest,
        position=F.unix_micros("window_end"),
        block_size=to_micros(DAY),
    ).filter(F.col("previous_window_end").isNotNull())
    in_current = F.col("now")
    in_previous = F.col("before")
    is_current_side = F.col("side") == F.col("window_end")
    return (
        window_pairs.withColumn(
            "side", F.explode(F.array("window_end", "previous_window_end"))
        )
        .join(window_patterns.withColumnRenamed("window_end", "side"), "side")
        .groupBy("window_end", "previous_window_end", "pattern")
        .agg(
            F.max(is_current_side).alias("now"), F.max(~is_current_side).alias("before")
        )
        .groupBy("window_end", "previous_window_end")
        .agg(
            F.sort_array(F.collect_list(F.when(~in_previous, F.col("pattern")))).alias(
                "entered"
            ),
            F.sort_array(F.collect_list(F.when(~in_current, F.col("pattern")))).alias(
                "departed"
            ),
            F.count_if(in_current & in_previous).alias("stayed"),
            (F.count_if(in_current & in_previous) / F.count("*")).alias("overlap"),
        )
    )
