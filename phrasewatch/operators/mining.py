"""Count patterns: word n-grams at every position within a line, preserving case and inner whitespace.

`lines` is any DataFrame with a `log` column, and `by` lists the grouping columns, such as a window, a host or a
file. All counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.scores import ranking_order, score
from phrasewatch.functions.text import (
    join_word_slice,
    split_words_with_spaces,
    split_words,
)
from phrasewatch.functions.times import add_seconds, window_end
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import top_per_group
from phrasewatch.operators.segments import (
    count_segments,
    frequent_words,
    split_at_rare_words,
    total_occurrence,
)
from phrasewatch.operators.suffixes import (
    BlockPatterns,
    scan_patterns,
    sum_by_other_columns,
    task_count,
)
from phrasewatch.session import materialize
from phrasewatch.settings import MAX_WORDS, MIN_OCCURRENCE, TOP_K, WINDOW_SECONDS

WINDOW_KEYS = ("window_end",)
RANKED_COLUMNS = ("window_end", "pattern", "occurrence", "score")

# Up to this many words, all patterns fit in one task's memory, and exploding them takes fewer steps than sorting.
MAX_EXPANDED_WORDS = 1_000_000

_WORDS_PER_CHUNK = 64


def with_window_end(
    lines: DataFrame, time_column: str = "record_time", seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add `window_end`, the exclusive end of each line's tumbling window."""
    return lines.withColumn("window_end", window_end(time_column, seconds))


def explode_word_positions(lines: DataFrame) -> DataFrame:
    """Return one row per word, with its 1-based `word_no` and `start_char` and the suffix length `suffix_chars`."""
    other_columns = [name for name in lines.columns if name != "log"]

    def prefix_length(words_column: str, index_column: str):
        return F.length(F.concat_ws("", F.slice(words_column, 1, F.col(index_column))))

    # Compute offsets from the start of each chunk rather than the line to avoid quadratic time on very long lines.
    chunks = (
        lines.filter(F.trim("log") != "")
        .select(
            *other_columns, F.length("log").alias("chars"), F.ltrim("log").alias("text")
        )
        .select(
            *other_columns,
            "chars",
            F.length("text").alias("text_chars"),
            split_words_with_spaces("text").alias("spaced"),
        )
        .withColumn(
            "skipped",
            F.explode(
                F.sequence(F.lit(0), F.size("spaced") - 1, F.lit(_WORDS_PER_CHUNK))
            ),
        )
        .withColumn(
            "chars_left", F.col("text_chars") - prefix_length("spaced", "skipped")
        )
        .withColumn("chunk", F.slice("spaced", F.col("skipped") + 1, _WORDS_PER_CHUNK))
    )
    suffix_chars = F.col("chars_left") - prefix_length("chunk", "place")
    return chunks.select(
        "*", F.posexplode_outer("chunk").alias("place", "word")
    ).select(
        *other_columns,
        (F.col("skipped") + F.col("place") + 1).alias("word_no"),
        F.rtrim("word").alias("word"),
        (F.col("chars") - suffix_chars + 1).alias("start_char"),
        suffix_chars.alias("suffix_chars"),
    )


def explode_candidate_patterns(
    rows: DataFrame, text_column: str = "log", max_words: int = MAX_WORDS
) -> DataFrame:
    """Explode `text_column` into one row per occurrence of each `pattern` of 1 to `max_words` `words`."""
    other_columns = [name for name in rows.columns if name != text_column]
    return (
        rows.select(
            *other_columns, split_words_with_spaces(text_column).alias("spaced")
        )
        .select("*", F.posexplode_outer("spaced").alias("place", "first_word"))
        .filter(F.col("place").isNotNull())
        .select(
            *other_columns,
            F.slice("spaced", F.col("place") + 1, max_words).alias("ahead"),
        )
        .withColumn("words", F.explode(F.sequence(F.lit(1), F.size("ahead"))))
        .select(
            *other_columns,
            "words",
            join_word_slice("ahead", 1, F.col("words")).alias("pattern"),
        )
    )


def count_patterns(
    lines: DataFrame,
    by: Sequence[str],
    vocabulary: DataFrame,
    max_words: int = MAX_WORDS,
    min_occurrence: int = 1,
    *,
    keep_next_word: bool = False,
) -> DataFrame:
    """Count the `occurrence` per group of every pattern made of vocabulary words. Other patterns may also appear.

    Patterns below `min_occurrence` may be omitted. With `keep_next_word`, the last word of a pattern may be any word.
    """

    def select_candidates(patterns: BlockPatterns) -> pa.Table:
        return patterns.listed(np.flatnonzero(patterns.may_reach(min_occurrence)), by)

    if (total_words := total_occurrence(vocabulary)) <= MAX_EXPANDED_WORDS:
        segments = count_segments(lines, by, vocabulary, keep_next_word=keep_next_word)
        counts = explode_candidate_patterns(
            segments, "segment", max_words
        ).withColumnRenamed("copies", "occurrence")
    else:
        segments = split_at_rare_words(
            lines, by, vocabulary, keep_next_word=keep_next_word, may_join=False
        )
        partial_counts = scan_patterns(
            segments, total_words, max_words, select_candidates, by=by
        )
        # A task rarely emits the same pattern twice, so map-side aggregation would only waste memory.
        counts = partial_counts.repartition(
            task_count(lines, total_words), *by, "pattern"
        )
    return counts.groupBy(*by, "pattern", "words").agg(
        F.sum("occurrence").alias("occurrence")
    )


def count_lines_per_pattern(
    lines: DataFrame,
    by: Sequence[str],
    vocabulary: DataFrame,
    max_words: int = MAX_WORDS,
    min_lines: int = 1,
) -> DataFrame:
    """Like `count_patterns`, but `line_count` counts each pattern at most once per line.

    Patterns that do not reach `min_lines` in any group may be omitted. For the rest, group counts below `min_lines`
    may be combined into a row with null `by` columns, so the total across groups is still complete.
    """
    by = list(by)

    def count_per_group(patterns: BlockPatterns) -> pa.Table:
        group_counts = patterns.parts(patterns.may_reach(min_lines), by)
        candidates = group_counts.filter(
            patterns.is_open[group_counts["number"]]
            | (group_counts["occurrence"].to_numpy() >= min_lines)
        )
        pattern_ids = candidates["number"].to_numpy()
        counts = candidates["occurrence"].to_numpy()
        residual_counts = patterns.occurrence.copy()
        np.subtract.at(residual_counts, pattern_ids, counts)
        residual_ids = np.flatnonzero(
            (residual_counts > 0) & (residual_counts < patterns.occurrence)
        )
        group_rows = patterns.listed(
            pattern_ids, occurrence=counts, **{name: candidates[name] for name in by}
        )
        return pa.concat_tables(
            [
                group_rows,
                patterns.listed(residual_ids, occurrence=residual_counts[residual_ids]),
            ],
            promote_options="default",
        )

    segments = split_at_rare_words(lines, by, vocabulary, may_join=False)
    return (
        scan_patterns(
            segments,
            total_occurrence(vocabulary),
            max_words,
            count_per_group,
            across=by,
            once_per_line=True,
        )
        .groupBy(*by, "pattern")
        .agg(F.sum("occurrence").alias("line_count"))
    )


def filter_frequent(counts: DataFrame, min_occurrence: int) -> DataFrame:
    """Keep the patterns that reach `min_occurrence` and add their `score`."""
    occurrence = F.col("occurrence")
    return counts.filter(occurrence >= min_occurrence).withColumn(
        "score", score(occurrence, F.col("words"))
    )


def frequent_patterns(
    lines: DataFrame,
    by: Sequence[str],
    min_occurrence: int = MIN_OCCURRENCE,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return each `pattern` that reaches `min_occurrence` in its group, with its `occurrence`, `words` and `score`."""
    vocabulary = frequent_words(lines, by, min_occurrence)
    return filter_frequent(
        count_patterns(lines, by, vocabulary, max_words, min_occurrence), min_occurrence
    )


def sliding_frequent_patterns(
    lines: DataFrame, num_windows: int, min_occurrence: int = MIN_OCCURRENCE
) -> DataFrame:
    """Return the frequent patterns in a sliding window of `num_windows` tumbling windows up to each `window_end`.

    Each line is counted once, in its own tumbling window. The scan co-locates a pattern's counts from all windows and
    sums them per sliding window, emitting only the sums that may reach `min_occurrence`.
    """

    def sum_sliding_windows(patterns: BlockPatterns) -> pa.Table:
        counts = patterns.parts(patterns.may_reach(min_occurrence), WINDOW_KEYS)
        window_ends = [
            pc.add(counts["window_end"], timedelta(seconds=step * WINDOW_SECONDS))
            for step in range(num_windows)
        ]
        sums = sum_by_other_columns(
            pa.concat_tables(
                counts.set_column(0, "window_end", end) for end in window_ends
            ),
            "occurrence",
        )
        sums = sums.filter(
            patterns.is_open[sums["number"]]
            | (sums["occurrence"].to_numpy() >= min_occurrence)
        )
        return patterns.listed(
            sums["number"].to_numpy(),
            window_end=sums["window_end"],
            occurrence=sums["occurrence"],
        )

    # A word that is frequent in a sliding window must reach min_occurrence / num_windows in one of its tumbling windows.
    candidate_words = frequent_words(
        lines, WINDOW_KEYS, math.ceil(min_occurrence / num_windows)
    )
    nearby_window_ends = F.array(
        *(
            add_seconds("window_end", step * WINDOW_SECONDS)
            for step in range(1 - num_windows, num_windows)
        )
    )
    vocabulary = candidate_words.withColumn(
        "window_end", F.explode(nearby_window_ends)
    ).dropDuplicates(["window_end", "word_key"])
    segments = split_at_rare_words(lines, WINDOW_KEYS, vocabulary, may_join=False)
    counts = scan_patterns(
        segments,
        total_occurrence(candidate_words),
        MAX_WORDS,
        sum_sliding_windows,
        across=WINDOW_KEYS,
    )
    totals = counts.groupBy("window_end", "pattern", "words").agg(
        F.sum("occurrence").alias("occurrence")
    )
    return filter_frequent(totals, min_occurrence)


def top_patterns(scored: DataFrame, by: Sequence[str], top_k: int = TOP_K) -> DataFrame:
    """Return the `top_k` patterns by score per group, ranked in `place`. Overlapping patterns rank separately."""
    return top_per_group(scored, by, ranking_order(), top_k)


def mine_top_patterns(
    lines: DataFrame,
    by: Sequence[str],
    min_occurrence: int = MIN_OCCURRENCE,
    top_k: int = TOP_K,
) -> DataFrame:
    """Return the `top_patterns` of `frequent_patterns`, pruning candidates that cannot reach the top `top_k`."""
    vocabulary = _prune_vocabulary_for_top_k(
        frequent_words(lines, by, min_occurrence), by, min_occurrence, top_k
    )
    counts = count_patterns(lines, by, vocabulary, MAX_WORDS, min_occurrence)
    return top_patterns(filter_frequent(counts, min_occurrence), by, top_k)


def recognize(
    lines: DataFrame,
    min_occurrence: int = MIN_OCCURRENCE,
    top_k: int = TOP_K,
    time_column: str = "record_time",
) -> DataFrame:
    """Return each minute's top frequent patterns as rows of the ranked table."""
    return mine_top_patterns(
        with_window_end(lines, time_column), WINDOW_KEYS, min_occurrence, top_k
    ).select(*RANKED_COLUMNS)


def _prune_vocabulary_for_top_k(
    vocabulary: DataFrame, by: Sequence[str], min_occurrence: int, top_k: int
) -> DataFrame:
    """Keep the frequent words that could be part of one of their group's `top_k` patterns.

    Single words are patterns too, so the `top_k`-th most frequent word sets a score threshold that even the longest
    pattern must reach. The threshold grows with data volume: even when millions of words pass a fixed minimum, only a
    few thousand remain candidates.
    """
    occurrence = F.col("occurrence")
    max_score_multiplier = 2 ** (MAX_WORDS - 1)
    high_frequency_words = vocabulary.filter(
        occurrence > min_occurrence * max_score_multiplier
    )
    if high_frequency_words.count() < top_k:
        return vocabulary
    kth_words = top_per_group(
        high_frequency_words, by, [occurrence.desc()], top_k
    ).filter(F.col("place") == top_k)
    thresholds = kth_words.select(*by, occurrence.alias("bar"))
    with_thresholds = (
        join_lookup(vocabulary, thresholds, by, "left")
        if by
        else vocabulary.withColumn("bar", thresholds.scalar())
    )
    return materialize(
        with_thresholds.filter(
            occurrence * max_score_multiplier >= F.coalesce("bar", F.lit(0))
        ).drop("bar")
    )
