"""Split lines at rare words to prune the input before counting patterns.

A pattern is never more frequent than any of its words, so a frequent pattern lies within a *segment*: a maximal run
of frequent words. Log lines differ mostly in IDs, timestamps and numbers, which are rare. The segments between them
are highly repetitive and can be aggregated before the shuffle.

A *vocabulary* lists the words to keep. It has the columns `word_key` and `occurrence`; any other columns define its
*scope*, such as the window in which the word is frequent. False positives cost time but do not change any count, so
words and scopes can safely be hashed.

Each row of `lines` represents one line, unless the optional `copies` column gives a line count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasewatch.session import materialize, small_tasks

# Maximum number of vocabulary entries to broadcast (32 MB of hashes).
MAX_BROADCAST_WORDS = 4_000_000


def frequent_words(
    lines: DataFrame, by: Sequence[str], min_occurrence: int
) -> DataFrame:
    """Build the vocabulary of words that occur at least `min_occurrence` times in their `by` group.

    This requires a full scan of the lines, so the result is materialized eagerly. Cardinality is high: nearly every
    line adds a new word, and each word needs a counter until the aggregation finishes.
    """
    words = lines.select(
        *by, _copies_column(lines), F.explode(F.split("log", " ")).alias("word")
    )
    with small_tasks(words):
        return materialize(
            words.where(F.col("word") != "")
            .groupBy(*by, "word")
            .agg(F.sum("copies").alias("occurrence"))
            .where(F.col("occurrence") >= min_occurrence)
            .select(*by, word_key(F.col("word")), "occurrence")
        )


def total_occurrence(vocabulary: DataFrame) -> int:
    """Return the total number of word occurrences covered by the vocabulary."""
    return vocabulary.agg(F.sum("occurrence")).first()[0] or 0


def word_key(word: Column) -> Column:
    """Hash a word to its vocabulary key. CRC-32 is used because it is built into both Spark and Python."""
    return F.crc32(word).alias("word_key")


def split_at_rare_words(
    lines: DataFrame,
    by: Sequence[str],
    vocabulary: DataFrame,
    *,
    keep_next_word: bool = False,
    may_join: bool = True,
) -> DataFrame:
    """Split lines at rare words, returning the `by` columns, `segments` and the count of identical splits (`copies`).

    A segment may be blank or have surrounding spaces. With `keep_next_word`, it includes the rare word that ends it.
    The vocabulary's scope columns must be a subset of `by`. If `may_join` is false, lines are never shuffled, so they
    are left unsplit when the vocabulary is too large to broadcast.
    """
    scope_columns = [
        name for name in vocabulary.columns if name not in ("word_key", "occurrence")
    ]
    scope_key = F.xxhash64(*scope_columns, F.lit(0))
    entries = vocabulary.select(
        scope_key.bitwiseXOR(F.col("word_key")).alias("entry"), "occurrence"
    )
    keyed_lines = lines.where(F.col("log") != "").select(
        *by, "log", _copies_column(lines), scope_key.alias("scope_key")
    )
    if entries.count() <= MAX_BROADCAST_WORDS:
        return _split_by_broadcast(keyed_lines, list(by), entries, keep_next_word)
    return (
        _split_by_join(keyed_lines, list(by), entries, keep_next_word)
        if may_join
        else to_unsplit_segments(lines, by)
    )


def to_unsplit_segments(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each non-empty line as a single segment, in the output schema of `split_at_rare_words`."""
    return lines.where(F.col("log") != "").select(
        *by, _copies_column(lines), F.array("log").alias("segments")
    )


def count_segments(
    lines: DataFrame,
    by: Sequence[str],
    vocabulary: DataFrame,
    *,
    keep_next_word: bool = False,
) -> DataFrame:
    """Count the `copies` of each distinct `segment` per group."""
    return (
        split_at_rare_words(lines, by, vocabulary, keep_next_word=keep_next_word)
        .select(*by, "copies", F.explode_outer("segments").alias("segment"))
        .withColumn("segment", F.trim("segment"))
        .where(F.col("segment") != "")
        .groupBy(*by, "segment")
        .agg(F.sum("copies").alias("copies"))
    )


def _copies_column(lines: DataFrame) -> Column:
    return (
        F.col("copies")
        if "copies" in lines.columns
        else F.lit(1).cast("long").alias("copies")
    )


def _split_by_broadcast(
    lines: DataFrame, by: list[str], entries: DataFrame, keep_next_word: bool
) -> DataFrame:
    """Split lines map-side using a broadcast vocabulary.

    Spark interprets its array functions element by element. Arrow's vectorized kernels look up a whole batch of words
    at once, which is faster despite the overhead of transferring the data to Python.
    """
    vocabulary_index = lines.sparkSession.sparkContext.broadcast(
        pd.Index(entries.toArrow()["entry"].unique().to_numpy())
    )
    delimiter = b"\xff"  # This byte never occurs in valid UTF-8.

    def build_keep_mask(words: pa.Array, scope_keys: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        word_keys = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        in_vocabulary = (
            vocabulary_index.value.get_indexer(
                scope_keys.to_numpy() ^ word_keys[encoded.indices.to_numpy()]
            )
            >= 0
        )
        # Keep empty tokens: they represent consecutive spaces, which are part of the pattern.
        return in_vocabulary | (pc.binary_length(words).to_numpy() == 0)

    def insert_delimiters(batch: pa.RecordBatch) -> pa.Array:
        line_words = pc.split_pattern(batch["log"].cast(pa.binary()), " ")
        words = line_words.values
        keep_mask = build_keep_mask(
            words, batch["scope_key"].take(line_words.value_parent_indices())
        )
        replacements = delimiter
        if keep_next_word:
            replacements = pc.if_else(
                np.roll(keep_mask, 1),
                pc.binary_join_element_wise(words, delimiter, b""),
                delimiter,
            )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                line_words.offsets, pc.if_else(keep_mask, words, replacements)
            ),
            b" ",
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            delimited = pa.table(batch).append_column(
                "marked", insert_delimiters(batch)
            )
            grouped = delimited.group_by([*by, "marked"], use_threads=False).aggregate(
                [("copies", "sum")]
            )
            segments = pc.split_pattern(grouped["marked"], delimiter).cast(
                pa.list_(batch["log"].type)
            )
            columns = {name: grouped[name] for name in by} | {
                "copies": grouped["copies_sum"],
                "segments": segments,
            }
            yield from pa.table(columns).to_batches()

    segment_fields = StructType.fromDDL("copies bigint, segments array<string>")
    return lines.mapInArrow(
        split_batches, StructType([*lines.select(*by).schema, *segment_fields])
    )


def _split_by_join(
    lines: DataFrame, by: list[str], entries: DataFrame, keep_next_word: bool
) -> DataFrame:
    """Split lines using a sort-merge join, first removing hot keys with a broadcast anti join to avoid skew."""
    # Fewer than MAX_BROADCAST_WORDS entries can exceed this threshold, so the hot keys always fit in a broadcast.
    hot_key_threshold = (
        entries.agg(F.sum("occurrence")).first()[0] / MAX_BROADCAST_WORDS
    )
    line_key = F.unhex(F.sha2(F.concat_ws(" ", "scope_key", "log"), 256))
    distinct_lines = lines.groupBy(*by, "scope_key", "log").agg(
        F.sum("copies").alias("copies"), line_key.alias("line_key")
    )
    rare_word_positions = (
        distinct_lines.select(
            "line_key",
            "scope_key",
            F.posexplode(F.split("log", " ")).alias("place", "word"),
        )
        .where(F.col("word") != "")
        .select(
            "line_key",
            "place",
            F.col("scope_key").bitwiseXOR(word_key(F.col("word"))).alias("entry"),
        )
        .join(
            F.broadcast(entries.where(F.col("occurrence") > hot_key_threshold)),
            "entry",
            "left_anti",
        )
        .join(entries.hint("merge"), "entry", "left_anti")
        .groupBy("line_key")
        .agg(F.sort_array(F.collect_set("place")).alias("cuts"))
    )

    def slice_segment(previous_split: Column, next_split: Column) -> Column:
        length = (
            next_split - previous_split
            if keep_next_word
            else next_split - previous_split - 1
        )
        return F.array_join(F.slice("words", previous_split + 2, length), " ")

    split_points = F.coalesce("cuts", F.array().cast("array<int>"))
    segments = F.zip_with(
        F.array_prepend(split_points, -1),
        F.array_append(split_points, F.size("words")),
        slice_segment,
    )
    return (
        distinct_lines.join(rare_word_positions, "line_key", "left")
        .withColumn("words", F.split("log", " "))
        .select(*by, "copies", segments.alias("segments"))
    )
