"""Array-backed byte-level BPE vocabularies, and pre-tokenisation of texts into the words that merges apply to.

A vocabulary is loaded on the driver and serialised with the tasks. Its size is independent of the corpus.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The pre-tokenisation regex that the 50,000-token byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts are tokenised in blocks of this many bytes. Each distinct word is merged only once per block.
TEXT_BLOCK_SIZE = 5 << 20

GAP = -1
NO_MERGE = np.iinfo(np.int32).max


class WordBatch(NamedTuple):
    """A dictionary-encoded batch of texts: distinct words in a ragged array, and texts as word index sequences."""

    symbols: (
        np.ndarray
    )  # each word's token ids before merging, followed by a GAP separator
    starts: np.ndarray  # start offset of each word in `symbols`
    occurrences: np.ndarray  # word index at each position in the texts
    text_offsets: (
        np.ndarray
    )  # start offset of each text in `occurrences`, plus the final end offset


class Vocabulary:
    """Tokens and their merges in rank order.

    If `whole_words` is set, a word found in the vocabulary maps directly to one token without merging. `specials` are
    special tokens, which also map directly to one token and are extracted from a text before pre-tokenisation.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        *,
        whole_words: bool,
        specials: Sequence[str] = (),
        split_pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)

        whole_tokens = (
            list(ids) if whole_words else [special.encode() for special in specials]
        )
        self._whole_words = pa.array(whole_tokens, pa.binary())
        self._whole_ids = np.array([ids[word] for word in whole_tokens], int)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._word = regex.compile(split_pattern)
        special_pattern = "|".join(
            map(re.escape, sorted(specials, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern})") if specials else None
        self._words_end_at_spaces = (
            split_pattern == SPLIT_PATTERN and " " not in "".join(specials)
        )

        left, right, merged = self.merges.T
        self._pairs = _PairHashTable(left, right)
        ranks = np.arange(len(merged))
        first_use_rank = np.full(len(self.tokens), NO_MERGE)
        np.minimum.at(first_use_rank, np.concatenate([left, right]), np.tile(ranks, 2))
        self.enables_lower_rank = first_use_rank[merged] < ranks

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or NO_MERGE."""
        return self._pairs.find(left, right)

    def merge_at_once(
        self,
        ranks: np.ndarray | int,
        word_indices: np.ndarray,
        overlaps_previous: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the occurrences of each word's lowest-ranked pair that can be merged in a single step.

        The result matches sequential left-to-right merging, so in a run such as "aaaaa" every other occurrence is
        selected. If a merge can create a lower-ranked pair, which never happens for vocabularies in training order,
        only the first occurrence in the word is selected.
        """
        indices = np.arange(len(word_indices))
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        is_first_in_word = np.diff(word_indices, prepend=-1) != 0
        return ((indices - run_starts) % 2 == 0) & (
            is_first_in_word | ~self.enables_lower_rank[ranks]
        )

    def split(self, texts: pa.Array) -> WordBatch:
        """Split UTF-8 texts into words. The regex runs only once per distinct space-delimited segment."""
        segments = _split_before_spaces(texts, cut=self._words_end_at_spaces)
        encoded_segments = segments.values.dictionary_encode()
        word_lists = map(
            self._words_of, encoded_segments.dictionary.cast(pa.string()).to_pylist()
        )
        segment_words = pa.array(word_lists, pa.list_(pa.binary()))
        words = segment_words.values.dictionary_encode()
        word_indices = pa.ListArray.from_arrays(
            segment_words.offsets, words.indices
        ).take(encoded_segments.indices)
        text_offsets = word_indices.offsets.take(segments.offsets)
        return WordBatch(
            *self._spell(words.dictionary),
            word_indices.values.to_numpy(),
            text_offsets.to_numpy(),
        )

    def _words_of(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return self._word.findall(text)
        words = []
        for i, part in enumerate(self._special.split(text)):
            words += [part] if i % 2 else self._word.findall(part)
        return words

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole_word_indices = (
            pc.index_in(words, self._whole_words).fill_null(-1).to_numpy()
        )
        is_whole = whole_word_indices >= 0
        raw, offsets = _get_bytes_and_offsets(
            pc.binary_join_element_wise(pc.if_else(is_whole, b" ", words), b"", b" ")
        )
        symbols = self._byte_ids[raw]
        symbols[offsets[:-1][is_whole]] = self._whole_ids[whole_word_indices[is_whole]]
        symbols[offsets[1:] - 1] = GAP
        return symbols, offsets[:-1]


class _PairHashTable:
    """A linear-probing hash table that maps token id pairs to their list indices, with vectorised lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self._keys = _pair_keys(left, right)
        self._bits = (4 * len(self._keys)).bit_length() + 1
        self._places = np.full(1 << self._bits, NO_MERGE, np.int32)
        for index, slot in enumerate(self._slots(self._keys).tolist()):
            while self._places[slot] != NO_MERGE:
                slot -= 1
            self._places[slot] = index

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        slots = self._slots(keys)
        indices = self._places[slots]
        pending = np.flatnonzero(indices != NO_MERGE)
        while len(pending := pending[self._keys[indices[pending]] != keys[pending]]):
            slots[pending] -= 1
            indices[pending] = self._places[slots[pending]]
            pending = pending[indices[pending] != NO_MERGE]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(tokenizer_dir) / name


def read_rank_file(path: str | Path, split_pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a vocabulary in tiktoken format: each line has a base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Vocabulary(
        ranks,
        list(_recover_merges(ranks)),
        whole_words=True,
        split_pattern=split_pattern,
    )


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE in `tokenizers` format. As in that library, an added token's text encodes to that token."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_config(config)
    model = config["model"]
    unicode_to_byte = _unicode_to_byte_map()

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    ids.update(
        {content.encode(): token_id for content, token_id in added_tokens.items()}
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    return Vocabulary(
        ids,
        merges,
        whole_words=model.get("ignore_merges", False),
        specials=list(added_tokens),
    )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        raise ValueError(
            "the tokenizer is not a byte-level BPE with the standard split"
        )
    if any(unsupported_options):
        raise ValueError(
            "normalisers, dropout, affixes and added tokens that strip white space are not supported"
        )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the bytes they encode in JSON vocabularies: space and non-printable Latin-1."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _recover_merges(ranks: Mapping[bytes, int]) -> Iterator[tuple[bytes, bytes]]:
    """Yield the merge pair that forms each token, in rank order.

    A rank file allows any two parts of a token to merge. However, a token's bytes merge in the same order in every
    context, so it can only be formed by the final pair left when BPE is run on the token alone.
    """
    for token in sorted(ranks, key=ranks.get):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min(
                (ranks.get(parts[i] + parts[i + 1], NO_MERGE), i)
                for i in range(len(parts) - 1)
            )
            if rank == NO_MERGE:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            yield parts[0], parts[1]


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a null-free array, and each value's start offset plus the final end offset."""
    offsets = np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


def _split_before_spaces(texts: pa.Array, cut: bool) -> pa.ListArray:
    """If `cut` is set, split before each space after a visible ASCII character, always a SPLIT_PATTERN boundary."""
    raw, text_offsets = _get_bytes_and_offsets(texts)
    is_start = np.zeros(len(raw) + 1, bool)
    is_start[1:-1] = (
        cut & (raw[1:] == ord(" ")) & (raw[:-1] > ord(" ")) & (raw[:-1] <= ord("~"))
    )
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(raw)]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), segments
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
