"""Detect license notices with an exact set-similarity join of text blocks and templates, using Spark built-ins.

Tokens are word bigrams, so matching is sensitive to word order but not to line wrapping. A block matches a template
if it contains at least a `threshold` fraction of the template's tokens. Blocks are sliding windows twice as long as
the longest template, with 50% overlap, so every notice falls entirely within one block.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Tokens are sorted by
ascending corpus frequency. Two sets with an overlap of `needed` tokens must share a token outside their last
`needed - 1` (prefix filter), have at least `needed` tokens (length filter), and have that many from the first shared
token onwards (positional filter). The filters have no false negatives, and the candidate pairs are verified exactly.

Texts are read once and never shuffled. Tokens outside the template vocabulary cannot match, so they are dropped early.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasewatch.llm.columns import let, sanitize_text
from phrasewatch.llm.license_templates import PHRASES, TEMPLATES, LicenseNotice
from phrasewatch.session import materialize

# All broadcast tables are derived from the templates, so this limit also bounds their size.
MAX_TEMPLATE_CHARS = 1 << 20

_WORD_REGEX = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    *,
    phrases: Sequence[LicenseNotice] = PHRASES,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each document's full text and return one row with `doc_id`, `n_words` and two sorted arrays of matches.

    - `places`: the starting `word` offset (0-based) and `label` of each phrase occurrence.
    - `blocks`: the starting `word` offset, `label` and `containment` of each block that matches a template.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters; only A-Z are lowercased. A null text is
    treated as empty and has no matches. `doc_id` is passed through even if null or duplicated, and other columns are
    ignored. Empty input returns an empty result.
    """
    token_lists = [_word_bigrams(template.text) for template in templates]
    if not (
        token_lists
        and all(token_lists)
        and phrases
        and all(_split_words(phrase.text) for phrase in phrases)
    ):
        raise ValueError(
            "there must be phrases of a word or more, and templates of two words or more"
        )
    if (
        not 0 < threshold <= 1
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"need 0 < threshold <= 1, and templates of at most {MAX_TEMPLATE_CHARS} characters in all"
        )
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(set(tokens))) for tokens in token_lists
    ]

    scanned = materialize(
        _scan_texts(
            docs, phrases, {token for tokens in token_lists for token in tokens}
        )
    )
    hits = scanned.select("row_id", F.inline("hits"))
    template_tokens = _explode_template_tokens(
        docs.sparkSession, templates, token_lists, min_overlaps
    )
    ranks = F.broadcast(materialize(_rank_tokens_by_rarity(hits, template_tokens)))
    template_sets = _collect_sorted_ranks(
        template_tokens.join(ranks, "token"), ["template", "label", "needed"], "wanted"
    )
    blocks = _build_overlapping_blocks(
        hits.join(ranks, "token"), stride=max(map(len, token_lists))
    )

    template_matches = (
        _containment_join(blocks, materialize(template_sets), min(min_overlaps))
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("word", "label", "containment"))).alias(
                "blocks"
            )
        )
    )
    return scanned.join(template_matches, "row_id", "left").select(
        "doc_id", "n_words", "places", F.coalesce("blocks", F.array()).alias("blocks")
    )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_REGEX, text.encode().lower().decode())


def _word_bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(_split_words(text))]


def _scan_texts(
    docs: DataFrame, phrases: Sequence[LicenseNotice], vocabulary: set[str]
) -> DataFrame:
    """Return each document's `row_id`, `n_words`, phrase matches (`places`) and template token offsets (`hits`)."""
    tokenized_phrases = [
        (phrase.label, _split_words(phrase.text)) for phrase in phrases
    ]
    first_words = {token.partition(" ")[0] for token in vocabulary} | {
        pattern[0] for _, pattern in tokenized_phrases
    }

    def scan_words(words: Column) -> Column:
        def token_at(start: Column) -> Column:
            return F.concat(words[start], F.lit(" "), F.get(words, start + 1))

        def match_phrase(label: str, pattern: list[str], starts: Column) -> Column:
            match_starts = F.filter(
                starts,
                lambda i: (words[i] == pattern[0])
                & (F.slice(words, i + 1, len(pattern)) == F.lit(pattern)),
            )
            return F.transform(
                match_starts,
                lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")),
            )

        def build_result(starts: Column) -> Column:
            hit_starts = F.filter(
                starts, lambda i: token_at(i).isin(sorted(vocabulary))
            )
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.sort_array(
                    F.concat(
                        *(match_phrase(*phrase, starts) for phrase in tokenized_phrases)
                    )
                ).alias("places"),
                F.transform(
                    hit_starts,
                    lambda i: F.struct(i.alias("word"), token_at(i).alias("token")),
                ).alias("hits"),
            )

        candidate_starts = F.transform(
            words, lambda word, i: F.when(word.isin(sorted(first_words)), i)
        )
        return let(F.array_compact(candidate_starts), build_result)

    lowercased = F.translate(
        sanitize_text(F.col("text")), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_REGEX), 0)
    scanned = docs.select("doc_id", F.inline(F.array(let(words, scan_words))))
    return scanned.withColumn("row_id", F.monotonically_increasing_id())


def _explode_template_tokens(
    spark: SparkSession,
    templates: Sequence[LicenseNotice],
    token_lists: list[list[str]],
    needed: list[int],
) -> DataFrame:
    rows = [
        F.struct(
            F.lit(template_id),
            F.lit(template.label),
            F.lit(min_overlap),
            F.lit("\n".join(tokens)),
        )
        for template_id, (template, tokens, min_overlap) in enumerate(
            zip(templates, token_lists, needed)
        )
    ]
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return df.toDF("template", "label", "needed", "token").withColumn(
        "token", F.explode(F.split("token", "\n"))
    )


def _rank_tokens_by_rarity(hits: DataFrame, template_tokens: DataFrame) -> DataFrame:
    """Rank the template tokens by ascending frequency in the whole corpus."""
    occurrences = hits.select("token", F.lit(1).alias("times")).union(
        template_tokens.select("token", F.lit(0))
    )
    frequencies = occurrences.groupBy("token").agg(F.sum("times").alias("frequency"))
    return frequencies.select(
        "token", F.row_number().over(Window.orderBy("frequency", "token")).alias("rank")
    )


def _collect_sorted_ranks(ranked: DataFrame, keys: list[str], name: str) -> DataFrame:
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_set("rank")).alias(name))


def _build_overlapping_blocks(hits: DataFrame, stride: int) -> DataFrame:
    """Return each block's starting `word` and token ranks (`present`). Each hit falls in up to two blocks."""
    block_start = F.col("word") - F.col("word") % stride
    block_hits = hits.withColumn(
        "word", F.explode(F.array(block_start - stride, block_start))
    ).filter(F.col("word") >= 0)
    return _collect_sorted_ranks(block_hits, ["row_id", "word"], "present")


def _containment_join(
    blocks: DataFrame, templates: DataFrame, min_overlap: int
) -> DataFrame:
    def prefix(ranks_col: str, needed: Column | int) -> Column:
        return F.slice(ranks_col, 1, F.size(ranks_col) - needed + 1)

    prefix_index = templates.select(
        "template", "needed", F.explode(prefix("wanted", F.col("needed"))).alias("rank")
    )
    candidate_blocks = blocks.filter(F.size("present") >= min_overlap)
    probes = candidate_blocks.select(
        "*", F.posexplode(prefix("present", min_overlap)).alias("position", "rank")
    )
    positional_filter = F.size("present") - F.col("position") >= F.col("needed")
    overlap = F.array_intersect("present", "wanted")
    return (
        probes.join(F.broadcast(prefix_index), "rank")
        .filter(positional_filter)
        .join(F.broadcast(templates.drop("needed")), "template")
        # The join emits a pair once per shared prefix token, so deduplicate by keeping only the first.
        .filter(
            (F.get(overlap, 0) == F.col("rank")) & (F.size(overlap) >= F.col("needed"))
        )
        .select(
            "row_id",
            "word",
            "label",
            (F.size(overlap) / F.size("wanted")).alias("containment"),
        )
    )
