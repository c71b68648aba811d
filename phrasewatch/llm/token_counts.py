"""Exact token counts using vectorised BPE merging.

The distinct words in a block of texts are stored in one ragged array. Each iteration merges the lowest-ranked pair
of every word at once and drops the words with no mergeable pair. A word's final length is its token count, so the
token id sequences of the texts are never materialised.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from phrasewatch.llm.blocks import map_blocks, to_utf8_bytes
from phrasewatch.llm.vocabulary import NO_MERGE, TEXT_BLOCK_SIZE, Vocabulary, WordBatch


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text, without truncating or adding special tokens. Null or empty text gives 0.

    Each result depends only on the row's text, so other columns, duplicate rows and empty tables need no handling.
    """

    def count_block(texts: pa.Array) -> pa.Array:
        words = vocabulary.split(texts)
        cumulative_counts = np.append(
            0, np.cumsum(count_tokens_per_word(words, vocabulary)[words.occurrences])
        )
        return pa.array(np.diff(cumulative_counts[words.text_offsets]), pa.int64())

    return map_blocks(to_utf8_bytes(text), count_block, "bigint", TEXT_BLOCK_SIZE)


def count_tokens_per_word(words: WordBatch, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count of each distinct word."""
    symbols = words.symbols.copy()
    ranks = vocabulary.ranks_of(symbols, np.roll(symbols, -1))
    lengths = np.diff(words.starts, append=len(symbols))
    active = np.arange(len(lengths))
    while len(active):
        active_lengths = lengths[active]
        starts = np.cumsum(active_lengths) - active_lengths
        min_ranks = np.minimum.reduceat(ranks, starts)
        keep_mask = np.repeat(min_ranks != NO_MERGE, active_lengths)
        positions = np.flatnonzero(
            keep_mask & (ranks == np.repeat(min_ranks, active_lengths))
        )
        word_indices = np.searchsorted(starts, positions, side="right") - 1
        can_merge = vocabulary.merge_at_once(
            ranks[positions], word_indices, np.diff(positions, prepend=-2) == 1
        )
        positions = positions[can_merge]
        word_indices = word_indices[can_merge]

        symbols[positions] = vocabulary.merges[ranks[positions], 2]
        keep_mask[positions + 1] = False
        is_merged = np.zeros(len(symbols), bool)
        is_merged[positions] = True
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        positions = np.flatnonzero(is_merged[keep_mask])
        for affected in (positions - 1, positions):
            ranks[affected] = vocabulary.ranks_of(
                symbols[affected], symbols[affected + 1]
            )

        lengths[active] -= np.bincount(word_indices, minlength=len(active))
        active = active[min_ranks != NO_MERGE]
    return lengths - 1
