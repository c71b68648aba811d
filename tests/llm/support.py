"""Synthetic corpora and pure-Python reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "salt",
    "origin",
    "draw",
    "document",
    "spans",
    "place",
    "host",
    "score",
    "a.b",
    "c d",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "It's 12,345.6 o'clock,  they'll say\r\n\r\n\tindented   \n",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cseparator \x00 nul",
    "e\u0301 \u00e9 \u00df \u0130 K \u4e2d\u6587 \U0001f600\U0001f468\u200d\U0001f469 \u00b2\u00bd",
    "a" * 50_001,
    "same line\n" * 2_000,
]


def generate_prose(seed: int, num_words: int, per_line: int = 12) -> str:
    """Generate synthetic sentences. Texts from different seeds share no five-word shingle."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "co",
        "de",
        "el",
        "fi",
        "gu",
        "ha",
        "in",
        "jo",
        "ka",
        "lu",
        "mo",
        "ne",
        "or",
        "pi",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, num_words, per_line)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None], source: str | None = "web"
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("counts")
    )


def write_data_folder(
    folder: Path, documents: Iterable[Sequence], labels: Iterable[Sequence] = ()
) -> str:
    """Write the documents and labels to `folder` as Parquet files and return its path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        folder / "labels.parquet",
    )
    return str(folder)


def read_texts(folder: str) -> dict[int, str | None]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_similar_pairs(
    texts: Sequence[str | None], threshold: float = 0.8, width: int = 5
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of texts at or above the threshold, keyed by their list indices."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    similarity = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in candidate_pairs
    }
    return {pair: value for pair, value in similarity.items() if value >= threshold}


def brute_force_components(
    texts: Sequence[str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Return each text's index, the smallest index in its connected component, and its degree."""
    neighbours = defaultdict(set)
    for a, b in brute_force_similar_pairs(texts, threshold):
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in range(len(texts)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return [
        (node, component_ids[node], len(neighbours[node])) for node in range(len(texts))
    ]
