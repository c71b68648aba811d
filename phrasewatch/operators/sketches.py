"""Reports that use fixed-size sketches to avoid shuffling the long tail of rare words and patterns."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.text import split_words_with_spaces, split_words
from phrasewatch.functions.times import DAY, to_micros
from phrasewatch.operators.matching import match_pattern_table
from phrasewatch.operators.mining import count_patterns
from phrasewatch.operators.ordering import with_preceding_aggregate
from phrasewatch.operators.segments import word_key
from phrasewatch.session import materialize, session_settings
from phrasewatch.settings import MAX_WORDS

# 2^14 HyperLogLog registers give a standard error of 0.8%, and negligible error at low cardinality.
_HLL_BITS = 14
# A frequent-items sketch tracking n items reports every item whose share of the input exceeds this factor / n.
_GUARANTEED_REPORT_FACTOR = 5.25
# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64
# By default, a task with more than 128 groups falls back from in-memory hash aggregation to sorting all its rows.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"
}


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """For each pattern length (`words`), find the patterns that fill at least `min_share` of its `positions`.

    Sketches identify the few candidate words such a pattern can contain, and a second pass counts only patterns made
    of those words. Because of that second pass, `estimated_occurrence` is exact.
    """
    # A line containing an n-word pattern has at most n words per position of that length. Each word of a heavy hitter
    # therefore has at least 1/n of the pattern's share among lines of n or more words, and so in at least one group
    # of those lines.
    max_items_tracked = math.ceil(_GUARANTEED_REPORT_FACTOR * MAX_WORDS / min_share)
    line_words = F.least(F.size("all_words"), F.lit(MAX_WORDS)).alias("line_words")
    min_count = F.floor(min_share * F.col("word_count") / F.col("line_words"))
    group_stats = materialize(
        lines.select(
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            split_words("log").alias("all_words"),
        )
        .select(
            "merge_group",
            line_words,
            F.posexplode_outer("all_words").alias("place", "word"),
        )
        .filter(F.col("place").isNotNull())
        .groupBy("merge_group", "line_words")
        .agg(
            F.count_if(F.col("place") == 0).alias("line_count"),
            F.count("word").alias("word_count"),
            F.call_function(
                "approx_top_k",
                "word",
                F.lit(max_items_tracked),
                F.lit(max_items_tracked),
            ).alias("common"),
        )
        .withColumn(
            "common", F.filter("common", lambda word: word["count"] >= min_count)
        )
    )
    vocabulary = group_stats.select(F.inline("common")).select(
        word_key(F.col("item")), F.col("count").alias("occurrence")
    )
    pattern_length = F.col("words")
    position_counts = (
        group_stats.withColumn("words", F.explode(F.sequence(F.lit(1), "line_words")))
        .groupBy("words")
        .agg(
            F.sum(
                F.col("word_count") - (pattern_length - 1) * F.col("line_count")
            ).alias("positions")
        )
    )
    return (
        count_patterns(lines, [], vocabulary)
        .join(
            F.broadcast(position_counts), "words"
        )  # Safe to broadcast: one row per pattern length.
        .filter(F.col("occurrence") / F.col("positions") >= min_share)
        .select(
            "pattern",
            "words",
            "positions",
            F.col("occurrence").alias("estimated_occurrence"),
        )
    )


def estimate_distinct_patterns(lines: DataFrame) -> DataFrame:
    """Per `window_end`, count pattern positions and estimate the distinct patterns in the window and cumulatively.

    Pattern strings are never built: each hash is computed incrementally from the prefix hash and the next word.
    """
    word_positions = (
        lines.select("window_end", split_words_with_spaces("log").alias("spaced"))
        .select(
            "*",
            F.posexplode_outer("spaced").alias("place", "word"),
            F.lit(0).alias("stem"),
        )
        .filter(F.col("place").isNotNull())
    )
    for offset in range(MAX_WORDS):
        word = F.get("spaced", F.col("place") + offset)
        pattern_hash = F.when(word.isNotNull(), F.xxhash64("stem", F.rtrim(word)))
        word_positions = word_positions.withColumns(
            {f"key_{offset}": pattern_hash, "stem": F.xxhash64("stem", word)}
        )
    sketches_by_length = [
        F.hll_sketch_agg(f"key_{offset}", _HLL_BITS) for offset in range(MAX_WORDS)
    ]
    window_sketches = (
        word_positions.withColumn(
            "positions", F.least(F.size("spaced") - F.col("place"), F.lit(MAX_WORDS))
        )
        .groupBy("window_end")
        .agg(
            F.sum("positions").alias("positions"),
            reduce(F.hll_union, sketches_by_length).alias("sketch"),
        )
    )
    with session_settings(lines.sparkSession, _SKETCH_AGGREGATION_CONF):
        window_sketches = materialize(window_sketches)
    sketch = F.col("sketch")
    return with_preceding_aggregate(
        window_sketches,
        "earlier",
        sketch,
        aggregate=F.hll_union_agg,
        merge=F.hll_union,
        position=F.unix_micros("window_end"),
        block_size=to_micros(DAY),
    ).select(
        "window_end",
        "positions",
        F.hll_sketch_estimate(sketch).alias("distinct_in_window"),
        F.hll_sketch_estimate(F.coalesce(F.hll_union(sketch, "earlier"), sketch)).alias(
            "distinct_so_far"
        ),
    )


def estimate_pattern_reach(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each matched pattern, count `matched_lines` exactly and estimate its distinct hosts and line texts."""

    def estimate_distinct(key: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(key, _HLL_BITS))

    keyed_lines = lines.select(
        "message_id",
        "log",
        F.xxhash64("log").alias("text_key"),
        F.when(F.col("source_name").isNotNull(), F.xxhash64("source_name")).alias(
            "source_key"
        ),
    )
    return (
        match_pattern_table(keyed_lines, patterns)
        .groupBy("pattern")
        .agg(
            F.count("*").alias("matched_lines"),
            estimate_distinct(F.col("source_key")).alias("estimated_sources"),
            estimate_distinct(F.col("text_key")).alias("estimated_variants"),
        )
    )
