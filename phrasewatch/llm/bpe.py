"""Byte-level BPE encoding by merge replay, and decoding.

Words are encoded in batches. Each task concatenates the distinct words in its part of the corpus, indexes the
positions of each token pair, and applies the vocabulary's merges to the whole batch in rank order, as in training.
Each merge visits only its indexed positions and reindexes only the adjacent pairs.

Words are not deduplicated across tasks: shuffling a word and its tokens costs more than encoding it again.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from phrasewatch.llm.blocks import map_blocks, to_utf8_bytes
from phrasewatch.llm.vocabulary import (
    GAP,
    NO_MERGE,
    TEXT_BLOCK_SIZE,
    Vocabulary,
    WordBatch,
)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, without truncation. Null or empty text yields an empty array.

    Each result depends only on the row's text, so other columns, duplicate rows and empty input need no special
    handling.
    """
    return map_blocks(
        to_utf8_bytes(text),
        lambda texts: _encode_block(texts, vocabulary),
        "array<int>",
        TEXT_BLOCK_SIZE,
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens = vocabulary.tokens
    return map_blocks(
        token_ids.cast("array<bigint>"),
        lambda block: _decode_block(block, tokens),
        "binary",
    )


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one pass, returning `token_ids` and `decoded_sha256`, the digest of the decoded bytes."""

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = _encode_block(texts, vocabulary)
        digests = [
            hashlib.sha256(raw).hexdigest()
            for raw in _decode_block(token_ids, vocabulary.tokens).to_pylist()
        ]
        return pa.StructArray.from_arrays(
            [token_ids, digests], ["token_ids", "decoded_sha256"]
        )

    return_type = "struct<token_ids: array<int>, decoded_sha256: string>"
    return map_blocks(to_utf8_bytes(text), round_trip, return_type, TEXT_BLOCK_SIZE)


def token_ids_digest(token_ids: Column) -> Column:
    """Return the hex SHA-256 digest of the ids, formatted as decimals separated by single spaces."""
    return F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256)


def apply_merges(words: WordBatch, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges in rank order and return the token ids of each distinct word."""
    symbols = words.symbols.copy()
    all_positions = np.arange(len(symbols))
    prev_pos = np.roll(all_positions, 1)
    next_pos = np.roll(all_positions, -1)
    index = _PairIndex()

    def index_pairs_at(positions: np.ndarray) -> None:
        index.add(
            vocabulary.ranks_of(symbols[positions], symbols[next_pos[positions]]),
            positions,
        )

    index_pairs_at(all_positions)
    while index:
        rank, positions = index.pop_lowest()
        left, right, merged = vocabulary.merges[rank]
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        to_merge = positions
        if left == right or vocabulary.enables_lower_rank[rank]:
            word_ids = np.searchsorted(words.starts, positions, side="right")
            to_merge = positions[
                vocabulary.merge_at_once(
                    rank, word_ids, prev_pos[positions] == np.roll(positions, 1)
                )
            ]

        removed = next_pos[to_merge]
        symbols[to_merge], symbols[removed] = merged, GAP
        next_pos[to_merge] = next_pos[removed]
        prev_pos[next_pos[to_merge]] = to_merge
        index_pairs_at(np.concatenate([prev_pos[to_merge], positions]))

    token_positions = np.flatnonzero(symbols != GAP)
    offsets = np.append(
        np.searchsorted(token_positions, words.starts), len(token_positions)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), symbols[token_positions])


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    words = vocabulary.split(texts)
    word_tokens = apply_merges(words, vocabulary).take(words.occurrences)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(words.text_offsets), word_tokens.values
    )


def _decode_block(block: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = block.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = pc.subtract(block.offsets, block.offsets[0])
    token_bytes = pa.ListArray.from_arrays(
        offsets, tokens.take(pc.if_else(in_vocab, ids, None)), mask=block.is_null()
    )
    return pc.binary_join(token_bytes, b"")


class _PairIndex:
    """Maps the rank of each mergeable pair to its positions at indexing time. Entries may be stale."""

    def __init__(self) -> None:
        self._sites: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != NO_MERGE)
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(_differs_from_previous(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._sites:
                heapq.heappush(self._ranks, rank)
            self._sites.setdefault(rank, []).append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its distinct positions in ascending order."""
        rank = heapq.heappop(self._ranks)
        positions = np.sort(np.concatenate(self._sites.pop(rank)))
        return rank, positions[_differs_from_previous(positions)]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
