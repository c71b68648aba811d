"""Match lines against patterns.

A line matches a pattern if it contains it as a case-sensitive literal substring, even inside a word. Repeated
occurrences count as one match. The strategy depends on the number of patterns: short lists are checked one pattern at
a time in the JVM, and long lists use a broadcast Aho-Corasick automaton. Both run map-side, without shuffling lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SCANNED_PATTERNS = 64
MAX_AUTOMATON_BYTES = 4 << 20


def contained_patterns(log: Column, patterns: Sequence[str]) -> Column:
    """Return an array of the `patterns` found in the line, sorted by code point. Patterns must be non-empty."""
    patterns = sorted(set(patterns))
    if len(patterns) > MAX_SCANNED_PATTERNS:
        return _search_with_automaton(log, patterns)
    return F.filter(
        F.lit(patterns).cast("array<string>"), lambda pattern: log.contains(pattern)
    )


def match_lines(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per line and matching `pattern`."""
    return lines.withColumn(
        "pattern", F.explode(contained_patterns(F.col("log"), patterns))
    )


class PatternMatcher:
    """Matcher for a table of distinct non-empty patterns of any size, reusable across batches of lines.

    Patterns are hash-partitioned into shards of about `MAX_AUTOMATON_BYTES`. Each shard is matched in a separate pass
    over the lines, so a task only needs to load one shard.
    """

    def __init__(self, patterns: DataFrame) -> None:
        pattern_count, total_bytes = patterns.agg(
            F.count("*"), F.sum(F.octet_length("pattern"))
        ).first()
        shard_count = (
            min(pattern_count, math.ceil(total_bytes / max(MAX_AUTOMATON_BYTES, 1)))
            if pattern_count
            else 1
        )
        shard = F.pmod(F.hash("pattern"), F.lit(shard_count))
        self._searches = [
            contained_patterns(
                F.col("log"),
                patterns.filter(shard == shard_id).toArrow()["pattern"].to_pylist(),
            )
            for shard_id in range(shard_count)
        ]

    def match(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and matching pattern, with `pattern` in place of `log`."""
        shard_matches = (
            lines.withColumn("pattern", F.explode(search)).drop("log")
            for search in self._searches
        )
        return reduce(DataFrame.union, shard_matches)

    def match_sets(self, lines: DataFrame) -> DataFrame:
        """Return the sorted `patterns` that each line matches. Lines with no matches may be omitted."""
        if len(self._searches) == 1:
            return lines.select(self._searches[0].alias("patterns"))
        matches_by_line = self.match(lines.select("message_id", "log")).groupBy(
            "message_id"
        )
        return matches_by_line.agg(
            F.sort_array(F.collect_list("pattern")).alias("patterns")
        ).drop("message_id")


def match_pattern_table(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match a single batch of lines against a table of patterns; see `PatternMatcher`."""
    return PatternMatcher(patterns).match(lines)


def count_match_sets(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the `line_count` for each distinct set of matched `patterns`."""
    return (
        PatternMatcher(patterns)
        .match_sets(lines)
        .groupBy("patterns")
        .agg(F.count("*").alias("line_count"))
    )


def _search_with_automaton(log: Column, patterns: list[str]) -> Column:
    # Python workers cache broadcast values across tasks, so later tasks reuse the automaton built by the first one.
    broadcast_state = SparkContext.getOrCreate().broadcast({"patterns": patterns})

    @F.arrow_udf("array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = broadcast_state.value
        if "automaton" not in cache:
            new_automaton = ahocorasick.Automaton()
            for pattern_id, pattern in enumerate(cache["patterns"]):
                new_automaton.add_word(pattern, pattern_id)
            new_automaton.make_automaton()
            cache.update(
                automaton=new_automaton, names=pa.array(cache["patterns"], pa.string())
            )
        automaton = cache["automaton"]
        pattern_array = cache["names"]
        for lines in batches:
            ids_per_line = [
                sorted({pattern_id for _, pattern_id in automaton.iter(line or "")})
                for line in lines.to_pylist()
            ]
            matched_ids = pa.array(ids_per_line, pa.list_(pa.int32()))
            yield pa.ListArray.from_arrays(
                matched_ids.offsets, pattern_array.take(matched_ids.values)
            )

    return search(log)
