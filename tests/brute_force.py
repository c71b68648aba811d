"""Brute-force reference implementation of pattern recognition, used to compute expected results in tests."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable


def words(text: str) -> list[str]:
    return re.findall("[^ ]+", text)


def extract_patterns(line: str, max_words: int = 10) -> list[str]:
    spans = [word.span() for word in re.finditer("[^ ]+", line)]
    return [
        line[start:end]
        for i, (start, _) in enumerate(spans)
        for _, end in spans[i : i + max_words]
    ]


def count_frequent_patterns(
    lines: Iterable[str], min_occurrence: int, max_words: int = 10
) -> dict[str, int]:
    counts = Counter(
        pattern for line in lines for pattern in extract_patterns(line, max_words)
    )
    return {
        pattern: count for pattern, count in counts.items() if count >= min_occurrence
    }


def immediate_subpatterns(pattern: str) -> list[str]:
    """Return the two subpatterns formed by removing the first word and the last word, respectively."""
    return [re.sub(r"\A[^ ]+ *", "", pattern), re.sub(r" *[^ ]+\Z", "", pattern)]
