"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from phrasewatch.llm.blocks import map_texts

_WHITESPACE = list(b" \t\n\v\f\r")
_SYMBOLS = list(b"#*$%&|<>")
_EXCLAMATION_AND_QUESTION_MARKS = list(b"!?")
_UPPERCASE = slice(ord("A"), ord("Z") + 1)
_DIGITS = slice(ord("0"), ord("9") + 1)
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class TextCounts(NamedTuple):
    """Statistics for one text. Words are delimited by ASCII whitespace and lines by line feeds."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters in #*$%&|<>
    n_exclamations: int  # characters in !?
    n_capitals: int  # characters in A-Z
    n_digits: int  # characters in 0-9
    n_lines: int  # non-blank lines
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_distinct_words: int
    n_stutters: int  # words equal to the previous word
    n_repeat_words: (
        int  # words covered by a repeated trigram, including its first occurrence
    )


def text_counts(text: Column) -> Column:
    """Return the `TextCounts` of each text as a struct, with all zeros for null or empty text."""
    fields = ", ".join(f"{name}: bigint" for name in TextCounts._fields)
    return map_texts(text, count_text, f"struct<{fields}>")


def count_text(text: bytes) -> TextCounts:
    """Compute the statistics for a single UTF-8 text."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text)
        - byte_counts[_CONTINUATION_BYTES].sum()
        - byte_counts[_WHITESPACE].sum(),
        n_symbols=byte_counts[_SYMBOLS].sum(),
        n_exclamations=byte_counts[_EXCLAMATION_AND_QUESTION_MARKS].sum(),
        n_capitals=byte_counts[_UPPERCASE].sum(),
        n_digits=byte_counts[_DIGITS].sum(),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_distinct_words=len(set(words)),
        n_stutters=sum(map(eq, words, words[1:])),
        n_repeat_words=_count_repeated_trigram_words(words),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams))
        > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool)))
