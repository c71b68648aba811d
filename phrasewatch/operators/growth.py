"""Relate patterns to their extensions: best extensions, closed patterns, maximal n-grams and pattern families."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.scores import score
from phrasewatch.functions.text import (
    join_word_slice,
    split_words_with_spaces,
    drop_first_word,
    drop_last_word,
)
from phrasewatch.operators.components import connected_components
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.segments import (
    count_segments,
    frequent_words,
    split_at_rare_words,
    total_occurrence,
)
from phrasewatch.operators.suffixes import BlockPatterns, scan_patterns
from phrasewatch.session import materialize, small_tasks
from phrasewatch.settings import MAX_WORDS, MIN_OCCURRENCE

FAMILY_MIN_WORDS = 4

# Initial and maximum number of n-gram lengths covered by one pass of `find_maximal_ngrams`.
_INITIAL_STRIDE = 32
_MAX_STRIDE = 256


def find_best_extensions(
    lines: DataFrame, by: Sequence[str], min_occurrence: int = MIN_OCCURRENCE
) -> DataFrame:
    """Find the best one-word extension, frequent or not, of each frequent pattern below the word limit.

    `keeps_score` is true if the best extension has at least half the pattern's occurrences and so scores no lower.
    """
    vocabulary = frequent_words(lines, by, min_occurrence)
    segments = split_at_rare_words(
        lines, by, vocabulary, keep_next_word=True, may_join=False
    )
    prune = partial(
        _prune_prefixes_and_extensions, by=by, min_occurrence=min_occurrence
    )
    counts = (
        scan_patterns(
            segments,
            total_occurrence(vocabulary),
            MAX_WORDS,
            prune,
            by=by,
            further=["stands_for"],
        )
        .groupBy(*by, "pattern", "words")
        .agg(
            F.sum("occurrence").alias("occurrence"),
            F.max("stands_for").alias("stands_for"),
        )
    )
    words = F.col("words")
    occurrence = F.col("occurrence")
    prefixes = F.array(
        F.when((occurrence >= min_occurrence) & (words < MAX_WORDS), F.col("pattern")),
        F.when(words > 1, drop_last_word("pattern")),
    )
    is_extension = F.col("pattern") != F.col("stem")
    best_occurrence = F.coalesce(-F.col("best.rarity"), F.lit(0))
    return (
        counts.withColumn("stem", F.explode(F.array_compact(prefixes)))
        .groupBy(*by, "stem")
        .agg(
            F.max(F.when(~is_extension, occurrence)).alias("occurrence"),
            F.sum(F.when(is_extension, F.col("stands_for")).otherwise(0)).alias(
                "extensions"
            ),
            F.min(
                F.when(is_extension, F.struct((-occurrence).alias("rarity"), "pattern"))
            ).alias("best"),
        )
        .filter(occurrence.isNotNull())
        .select(
            *by,
            F.col("stem").alias("pattern"),
            "occurrence",
            "extensions",
            F.col("best.pattern").alias("best_extension"),
            best_occurrence.alias("best_occurrence"),
            (2 * best_occurrence >= occurrence).alias("keeps_score"),
        )
    )


def _prune_prefixes_and_extensions(
    patterns: BlockPatterns, by: Sequence[str], min_occurrence: int
) -> pa.Table:
    """Keep potentially frequent patterns and the best rare extension of each; `stands_for` counts the rare ones."""
    is_candidate = patterns.may_reach(min_occurrence)
    weights = is_candidate.astype(np.int64)
    if prefixes := patterns.shorter:
        prefix_ids = (
            np.searchsorted(prefixes.first_row, patterns.first_row, side="right") - 1
        )
        rare_ids = np.flatnonzero(
            ~is_candidate & prefixes.may_reach(min_occurrence)[prefix_ids]
        )
        sort_keys = [
            ("stem", "ascending"),
            ("occurrence", "descending"),
            ("pattern", "ascending"),
        ]
        rare_ids = rare_ids[
            pc.sort_indices(
                patterns.listed(rare_ids, stem=prefix_ids[rare_ids]), sort_keys
            )
        ]
        _, group_starts, group_sizes = np.unique(
            prefix_ids[rare_ids], return_index=True, return_counts=True
        )
        weights[rare_ids[group_starts]] = group_sizes
    return patterns.listed(np.flatnonzero(weights), by, stands_for=weights[weights > 0])


def find_closed_patterns(frequent: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the closed frequent patterns: those with no one-word extension that has the same occurrence count.

    Each pattern emits itself and its prefix and suffix that are one word shorter, all with its own count. A pattern
    is dropped if it is also emitted as a prefix or suffix with the same count.
    """
    words = F.col("words")

    def build_entry(pattern: Column, is_subpattern: bool) -> Column:
        length = words - int(is_subpattern)
        return F.struct(
            pattern.alias("pattern"),
            length.alias("words"),
            F.lit(is_subpattern).alias("is_part"),
        )

    entries = F.array(
        build_entry(F.col("pattern"), False),
        build_entry(drop_first_word("pattern"), True),
        build_entry(drop_last_word("pattern"), True),
    )
    return (
        frequent.select(*by, "occurrence", F.inline(entries))
        .filter(words > 0)
        .groupBy(*by, "pattern", "words", "occurrence")
        .agg(F.max("is_part").alias("is_part"))
        .filter(~F.col("is_part"))
        .select(
            *by,
            "pattern",
            "words",
            "occurrence",
            score(F.col("occurrence"), words).alias("score"),
        )
    )


def find_maximal_ngrams(
    lines: DataFrame, by: Sequence[str], min_occurrence: int = MIN_OCCURRENCE
) -> DataFrame:
    """Return the frequent n-grams of any length that have no frequent extension at either end.

    Each pass counts a range of lengths, and the next pass extends the n-grams that reached the top of that range.
    An n-gram that is always preceded by the same word cannot start a maximal n-gram and is pruned, so a long message
    is only extended from its first word.
    """
    segments = count_segments(lines, by, frequent_words(lines, by, min_occurrence))
    positions = (
        materialize(segments)
        .select(*by, "copies", split_words_with_spaces("segment").alias("spaced"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.size("spaced"))))
    )
    results, starts, min_length = [], positions, 1
    while True:
        max_length = min_length + min(max(min_length, _INITIAL_STRIDE), _MAX_STRIDE)
        ngrams = materialize(
            _find_frequent_ngrams(starts, by, min_length, max_length, min_occurrence)
        )
        results.append(_filter_maximal_ngrams(ngrams, by, max_length, min_occurrence))
        frontier = ngrams.filter(
            (F.col("words") == max_length)
            & (F.col("after_one_word") < F.col("occurrence"))
        )
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, results)
        min_length = max_length
        valid_starts = positions.filter(
            F.size("spaced") - F.col("place") + 1 >= min_length
        )
        prefixes = valid_starts.withColumn(
            "pattern", join_word_slice("spaced", F.col("place"), min_length)
        )
        starts = join_lookup(
            prefixes, frontier.select(*by, "pattern"), [*by, "pattern"]
        ).drop("pattern")


def _find_frequent_ngrams(
    starts: DataFrame,
    by: Sequence[str],
    min_length: int,
    max_length: int,
    min_occurrence: int,
) -> DataFrame:
    """Return frequent n-grams in the length range; `after_one_word` is the count of the most common preceding word."""
    context = [
        F.get("spaced", F.col("place") - 2).alias("word_before"),
        F.slice("spaced", F.col("place"), max_length).alias("ahead"),
    ]
    return (
        starts.groupBy(*by, *context)
        .agg(F.sum("copies").alias("copies"))
        .withColumn("words", F.explode(F.sequence(F.lit(min_length), F.size("ahead"))))
        .groupBy(
            *by,
            join_word_slice("ahead", 1, F.col("words")).alias("pattern"),
            "words",
            "word_before",
        )
        .agg(F.sum("copies").alias("copies"))
        .groupBy(*by, "pattern", "words")
        .agg(
            F.sum("copies").alias("occurrence"),
            F.max(
                F.when(F.col("word_before").isNotNull(), F.col("copies")).otherwise(0)
            ).alias("after_one_word"),
        )
        .filter(F.col("occurrence") >= min_occurrence)
    )


def _filter_maximal_ngrams(
    ngrams: DataFrame, by: Sequence[str], max_length: int, min_occurrence: int
) -> DataFrame:
    prefixes = ngrams.filter(F.col("words") > 1).select(
        *by, drop_last_word("pattern").alias("pattern")
    )
    return (
        ngrams.filter(
            (F.col("words") < max_length) & (F.col("after_one_word") < min_occurrence)
        )
        .join(prefixes, [*by, "pattern"], "left_anti")
        .select(*by, "pattern", "words", "occurrence")
    )


def group_into_families(
    frequent: DataFrame, min_words: int = FAMILY_MIN_WORDS
) -> DataFrame:
    """Group frequent patterns of at least `min_words` words into families by direct or transitive overlap.

    Returns each member with its `family_head` (the highest-scoring member) and `family_size`. Every subpattern of a
    frequent pattern is also frequent, so it is enough to compute connected components with the shortest members as
    nodes and those one word longer as edges. Each member is then assigned to the component of its prefix.
    """
    members = materialize(frequent.filter(F.col("words") >= min_words))
    edges = members.filter(F.col("words") == min_words + 1).select(
        drop_last_word("pattern").alias("node"),
        drop_first_word("pattern").alias("other"),
    )
    top_pattern = F.min(F.struct(-F.col("score"), -F.col("occurrence"), "pattern"))[
        "pattern"
    ]
    with small_tasks(members):
        assignments = materialize(
            members.withColumn(
                "node",
                join_word_slice(split_words_with_spaces("pattern"), 1, min_words),
            )
            .join(connected_components(edges), "node", "left")
            .select(
                "pattern",
                "occurrence",
                "score",
                F.coalesce("root", "node").alias("family"),
            )
        )
        families = assignments.groupBy("family").agg(
            top_pattern.alias("family_head"), F.count("*").alias("family_size")
        )
        enriched = join_lookup(assignments, families, ["family"])
        return materialize(
            enriched.select("pattern", "occurrence", "family_head", "family_size")
        )
