"""Count patterns from sorted suffixes, without shuffling or hashing rare patterns.

A *suffix* is the longest pattern starting at a given word, and every pattern is a prefix of some suffix. Each word
therefore produces one row instead of ten. After sorting, suffixes with a common prefix are adjacent, so a task can
count them block by block, with memory usage independent of the number of distinct patterns.

Suffixes are range-partitioned, so neither a large group nor a common first word causes skew. Only patterns in a block's
first or last row can continue in another block. Their partial counts are always emitted, to be summed downstream.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORDS_PER_TASK = 2_000_000
BLOCK_BYTES = 2 << 20


class _TokenizedTexts:
    """Texts tokenized into one flat word sequence. Text `n` spans word indices `[bounds[n], bounds[n + 1])`."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.split_pattern(texts.cast(pa.binary()), " ")
        # Empty tokens represent consecutive spaces.
        self._pieces = tokens.values
        self._places = np.flatnonzero(pc.binary_length(self._pieces).to_numpy())
        self.bounds = np.searchsorted(self._places, tokens.offsets.to_numpy())

    def runs(self, first_words: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the given word spans as bytes, preserving their internal spacing."""
        starts = self._places[first_words]
        token_counts = self._places[first_words + lengths - 1] + 1 - starts
        offsets = np.append(0, np.cumsum(token_counts))
        tokens = self._pieces.take(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], token_counts)
        )
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b" ")

    def shared(
        self, first_words: np.ndarray, lengths: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return each span's common prefix length, in words, with the previous span; 0 if not in `candidates`."""
        positions = self._places
        token_ids = self._pieces.dictionary_encode().indices.to_numpy()
        prefix_lengths = np.zeros(len(first_words), np.int32)
        starts = positions[first_words]
        for offset in range(lengths.max(initial=0)):
            candidates = candidates[
                (lengths[candidates] > offset) & (lengths[candidates - 1] > offset)
            ]
            current = positions[first_words[candidates] + offset]
            previous = positions[first_words[candidates - 1] + offset]
            same_spacing = (
                current - starts[candidates] == previous - starts[candidates - 1]
            )
            candidates = candidates[
                same_spacing & (token_ids[current] == token_ids[previous])
            ]
            prefix_lengths[candidates] += 1
        return prefix_lengths


@dataclass(frozen=True)
class BlockPatterns:
    """The distinct patterns of one length in a `block` of sorted suffixes, indexed from 0.

    `rows` holds the indices of the suffixes that are long enough; each adds its `copies` to the pattern whose index is
    in `numbers`. Each pattern has a `first_row`, an `occurrence` within the block, and an `is_open` flag that is set
    if other blocks may add to its count.
    """

    block: pa.Table
    words: int
    rows: np.ndarray
    copies: np.ndarray
    numbers: np.ndarray
    first_row: np.ndarray
    occurrence: np.ndarray
    is_open: np.ndarray
    shorter: BlockPatterns | None
    suffixes: _TokenizedTexts

    def listed(
        self, pattern_ids: np.ndarray, by: Sequence[str] = (), **columns: object
    ) -> pa.Table:
        """Return the given patterns as rows of `by`, `pattern`, `words` and `occurrence`, adding or replacing `columns`."""
        rows = self.first_row[pattern_ids]
        return pa.table(
            {
                **{name: self.block[name].take(rows) for name in by},
                "pattern": self.suffixes.runs(self.suffixes.bounds[rows], self.words),
                "words": np.full(len(rows), self.words, np.int32),
                "occurrence": self.occurrence[pattern_ids],
                **columns,
            }
        )

    def may_reach(self, min_occurrence: int) -> np.ndarray:
        """Return a mask of the patterns that meet `min_occurrence` or could once other blocks' counts are added."""
        return self.is_open | (self.occurrence >= min_occurrence)

    def parts(self, wanted: np.ndarray, across: Sequence[str]) -> pa.Table:
        """Sum `occurrence` by pattern index (`number`) and the `across` columns, for patterns in the `wanted` mask."""
        row_mask = wanted[self.numbers]
        values = {name: self.block[name].take(self.rows[row_mask]) for name in across}
        return sum_by_other_columns(
            pa.table(
                {
                    **values,
                    "number": self.numbers[row_mask],
                    "occurrence": self.copies[row_mask],
                }
            ),
            "occurrence",
        )


def sum_by_other_columns(rows: pa.Table, name: str) -> pa.Table:
    """Sum the column `name`, grouping by all other columns."""
    keys = [column for column in rows.column_names if column != name]
    return (
        rows.group_by(keys, use_threads=False)
        .aggregate([(name, "sum")])
        .rename_columns({f"{name}_sum": name})
    )


def task_count(lines: DataFrame, word_count: int) -> int:
    """Return the number of tasks to use for counting the patterns in `word_count` words."""
    return max(
        math.ceil(word_count / WORDS_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )


def scan_patterns(
    lines: DataFrame,
    word_count: int,
    max_words: int,
    report_fn: Callable[[BlockPatterns], pa.Table],
    *,
    by: Sequence[str] = (),
    across: Sequence[str] = (),
    once_per_line: bool = False,
    further: Sequence[str] = (),
) -> DataFrame:
    """Apply `report_fn` to the patterns of each block and length, and return the combined output.

    `lines` must have `segments` and `copies` columns. `word_count` is an estimate used only to set the number of tasks.
    Groups in `by` are counted independently, while groups in `across` are counted together in the same blocks. The
    output has the `by` and `across` columns, `pattern`, `words`, `occurrence`, and the bigint columns in `further`.
    """
    keys, block_bytes = [*by, *across], BLOCK_BYTES

    def build_schema(*columns: str) -> StructType:
        return StructType(
            [*lines.select(*keys).schema, *StructType.fromDDL(", ".join(columns))]
        ).toNullable()

    suffix_schema = build_schema("suffix binary", "repeated int", "copies bigint")
    output_schema = build_schema(
        "pattern binary",
        "words int",
        *(f"{name} bigint" for name in ("occurrence", *further)),
    )

    def generate_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_bytes):
            # Sorted suffixes compress much better in the shuffle.
            suffixes = _count_suffixes(block, keys, max_words, once_per_line).sort_by(
                "suffix"
            )
            yield from suffixes.select(suffix_schema.names).to_batches()

    def count_block_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_bytes):
            for patterns in _patterns(block, by):
                yield from report_fn(patterns).select(output_schema.names).to_batches()

    return (
        lines.select(*keys, "segments", "copies")
        .mapInArrow(generate_suffixes, suffix_schema)
        .repartitionByRange(task_count(lines, word_count), *by, "suffix", *across)
        .sortWithinPartitions(*by, "suffix")
        .mapInArrow(count_block_patterns, output_schema)
        .withColumn("pattern", F.col("pattern").cast("string"))
    )


def _rebatch(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows into blocks of roughly `block_bytes`, regardless of the input batch size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(1, len(batch) * block_bytes // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes + buffer[-1].nbytes // 2 >= block_bytes:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _count_suffixes(
    lines: pa.Table, keys: Sequence[str], max_words: int, once_per_line: bool
) -> pa.Table:
    """Count the `copies` of each distinct `suffix`. Its first `repeated` words are counted elsewhere in the same line."""
    segments = lines["segments"].combine_chunks()
    words = _TokenizedTexts(segments.flatten())
    first_words = np.arange(words.bounds[-1])
    segment_lengths = np.diff(words.bounds)
    lengths = np.minimum(
        np.repeat(words.bounds[1:], segment_lengths) - first_words, max_words
    )
    line_indices = np.repeat(
        segments.value_parent_indices().to_numpy(), segment_lengths
    )
    # Without the trailing space, "a\tb" would sort between "a" and "a b".
    suffixes = pc.binary_join_element_wise(words.runs(first_words, lengths), b"", b" ")
    repeated = np.zeros(len(first_words), np.int32)
    if once_per_line:
        line_suffixes = pa.record_batch({"line": line_indices, "suffix": suffixes})
        order = (
            pc.sort_indices(
                line_suffixes, [("line", "ascending"), ("suffix", "ascending")]
            )
            .to_numpy()
            .astype(np.int64)
        )
        repeated[order] = words.shared(
            order, lengths[order], np.flatnonzero(np.diff(line_indices) == 0) + 1
        )
    columns = {name: lines[name].take(line_indices) for name in (*keys, "copies")}
    return sum_by_other_columns(
        pa.table({**columns, "suffix": suffixes, "repeated": repeated}), "copies"
    )


def _patterns(block: pa.Table, by: Sequence[str]) -> Iterator[BlockPatterns]:
    suffixes = _TokenizedTexts(block["suffix"].combine_chunks())
    lengths = np.diff(suffixes.bounds)
    same_group = np.ones(len(block) - 1, bool)
    for name in by:
        same_group &= (
            np.diff(
                block[name]
                .combine_chunks()
                .dictionary_encode("encode")
                .indices.to_numpy()
            )
            == 0
        )
    prefix_lengths = suffixes.shared(
        suffixes.bounds[:-1], lengths, np.flatnonzero(same_group) + 1
    )
    all_copies = block["copies"].to_numpy()
    repeated = block["repeated"].to_numpy()
    patterns = None
    for pattern_length in range(1, lengths.max() + 1):
        rows = np.flatnonzero(lengths >= pattern_length)
        is_first = prefix_lengths[rows] < pattern_length
        starts = np.flatnonzero(is_first)
        pattern_ids = np.cumsum(is_first) - 1
        copies = all_copies[rows] * (repeated[rows] < pattern_length)
        is_open = rows[starts] == 0
        is_open[-1] |= rows[-1] == len(block) - 1
        occurrence = np.add.reduceat(copies, starts)
        patterns = BlockPatterns(
            block,
            pattern_length,
            rows,
            copies,
            pattern_ids,
            rows[starts],
            occurrence,
            is_open,
            patterns,
            suffixes,
        )
        yield patterns
