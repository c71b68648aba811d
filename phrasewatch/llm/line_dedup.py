"""Deduplicate runs of lines across the corpus, at any position in a document, using content-defined chunking.

A rolling hash is computed over the hashes of the last few lines, and a chunk ends at each local minimum. Boundaries
therefore depend only on nearby lines: prepending text to a passage does not shift the boundaries inside it. Chunks
whose fingerprint occurs more than once are duplicate candidates. Only candidates are compared byte for byte, and the
first occurrence in the corpus is kept.

A duplicated passage rarely aligns with chunk boundaries, so its outer lines share chunks with other text. Each match
is therefore extended line by line into the surrounding context, for as long as an earlier copy has the same lines.
A passage of a few long lines may contain no complete chunk, so such passages are also compared, unless they are
already covered by duplicate chunks.

Chunks are compared only in aggregations, which use map-side partial aggregation, and every join key is a document or
a position in one. A hot chunk shared by a third of the corpus therefore causes no task skew.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from phrasewatch.llm.blocks import map_texts
from phrasewatch.llm.columns import (
    let,
    pack_columns,
    doc_sort_key,
    unpack_columns,
    sanitize_text,
)
from phrasewatch.session import materialize

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 0x1F3D5B79A1C3E5F7
_CONTEXTS_SCHEMA = (
    "array<struct<forward: boolean, starts: array<int>, digests: array<int>>>"
)
_SPAN_SCHEMA = "struct<start: int, end: int, next: int>"
_CHUNKS_SCHEMA = f"array<struct<span: {_SPAN_SCHEMA}, fingerprint: bigint, flanks: {_CONTEXTS_SCHEMA}, touches: int>>"
_OCCURRENCE_COLUMNS = ["document", "span", "fingerprint"]


class LineSpan(NamedTuple):
    """A chunk's 0-based line range: content in [`start`, `end`), then any trailing blank lines in [`end`, `next`)."""

    start: int
    end: int
    next: int


class ChunkContext(NamedTuple):
    """The lines on one side of a chunk that a passage can extend into without containing another complete chunk."""

    forward: bool
    starts: list[
        int
    ]  # non-blank line numbers in ascending order, followed by the end of the context
    digests: list[
        int
    ]  # per line, a cumulative hash of that line and all lines between it and the chunk


class Chunk(NamedTuple):
    """A content-defined chunk (the lines between two boundaries), or a passage, emitted once per chunk it overlaps."""

    span: LineSpan
    fingerprint: int
    flanks: list[ChunkContext]
    touches: int | None  # for a passage, the first line of the overlapping chunk


def remove_duplicate_chunks(
    docs: DataFrame,
    *,
    window: int = 2,
    reach: int = 1,
    passage_words: int | None = 50,
    extend_matches: bool = True,
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Remove duplicate chunks from each `text`, and add the number of removed lines as the column `count_as`.

    The rolling hash covers `window` lines, and a boundary is a local minimum within `reach` lines. A chunk has more
    than `reach` non-blank lines, and 2 * `reach` + 1 on average. The first occurrence is kept, ordered by `doc_id`
    (nulls last) and then by position in the document. Trailing blank lines are removed with their chunk. With
    `extend_matches`, so are adjacent lines that also match an earlier copy. Unless `passage_words` is None, every
    minimal run of whole lines exceeding that word count is also treated as a chunk. Other duplicate lines are kept.

    No rows are dropped. Null and empty texts are unchanged, and a text with all its lines removed becomes empty.
    Rows with the same id and text are treated as one document and get the same result; different texts with the same
    id are ordered by their hash. Other columns are passed through, except that an existing `count_as` column is
    overwritten. Empty input returns an empty result.
    """
    if window < 1 or reach < 1 or (passage_words or 0) < 0:
        raise ValueError(
            "window and reach must be at least 1, and passage_words must not be negative"
        )
    doc_key = doc_sort_key(F.col("doc_id"), F.xxhash64("text"))
    text = F.col("text").cast("string")
    chunk_text = partial(
        cut_into_chunks, window=window, reach=reach, passage_words=passage_words
    )
    texts = docs.select(doc_key.alias("document"), text)
    chunks = materialize(
        texts.select("document", F.inline(map_texts(text, chunk_text, _CHUNKS_SCHEMA)))
    )
    anchors = materialize(
        _find_duplicate_candidates(
            chunks.filter(F.col("touches").isNull()).drop("touches")
        )
    )
    extra_spans = _find_uncovered_passages(chunks, anchors)
    if extend_matches:
        extra_spans = extra_spans.union(_get_context_lines(anchors))
    candidates = anchors.select(_OCCURRENCE_COLUMNS).union(
        materialize(_find_duplicate_candidates(extra_spans).select(_OCCURRENCE_COLUMNS))
    )

    # Keep the texts separate from the other columns, so that comparison and line removal reuse one shuffle of them.
    texts = texts.dropDuplicates(["document"])
    passthrough = pack_columns(docs, document=doc_key).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    duplicates = candidates.join(
        _find_first_occurrences(texts, candidates), _OCCURRENCE_COLUMNS, "left_anti"
    )
    removed_lines = F.array_distinct(
        F.flatten(
            F.transform("found", lambda span: F.sequence(span.start, span.next - 1))
        )
    )
    removals = _collect_per_document(duplicates, F.col("span")).select(
        "document", removed_lines.alias("removed")
    )
    return unpack_columns(
        texts.join(removals, "document", "left").join(passthrough, "document"),
        {
            "text": F.when(F.col("removed").isNull(), text).otherwise(
                _drop_lines(text, F.col("removed"))
            ),
            count_as: F.zeroifnull(F.array_size("removed")).cast("long"),
        },
    )


def cut_into_chunks(
    text: bytes, window: int, reach: int, passage_words: int | None
) -> list[Chunk]:
    """Return a text's non-overlapping content-defined chunks, followed by its passages."""
    lines = text.split(b"\n")
    non_blank = [line_no for line_no, line in enumerate(lines) if line.strip()]
    hashes = _rolling_hashes(
        [xxh3_64_intdigest(lines[line_no]) for line_no in non_blank], window
    )
    boundaries = [
        i + 1
        for i in range(reach, len(non_blank) - reach - 1)
        if hashes[i] < min(hashes[i - reach : i] + hashes[i + 1 : i + reach + 1])
    ]
    starts = [*non_blank, len(lines)]

    def build_chunk(
        begin: int,
        end: int,
        contexts: list[ChunkContext],
        overlapping_start: int | None = None,
    ) -> Chunk:
        span = LineSpan(starts[begin], starts[end - 1] + 1, starts[end])
        return Chunk(
            span,
            _fingerprint(b"\n".join(lines[span.start : span.end])),
            contexts,
            overlapping_start,
        )

    def build_context(begin: int, end: int, step: int) -> ChunkContext:
        context_lines = [lines[line_no] for line_no in non_blank[begin:end][::step]]
        return ChunkContext(
            step > 0, starts[begin : end + 1], _prefix_hashes(context_lines)[::step]
        )

    # Boundaries within this margin of a passage's edge depend on the surrounding text, so each context extends
    # that far past the neighbouring boundary.
    margin = window + reach - 1
    bounds = (
        [0, 0, *boundaries, len(non_blank), len(non_blank)]
        if len(non_blank) > reach
        else []
    )
    chunks = [
        build_chunk(
            begin,
            end,
            [
                build_context(max(prev_begin - margin, 0), begin, -1),
                build_context(end, next_end + margin, 1),
            ],
        )
        for prev_begin, begin, end, next_end in zip(
            bounds, bounds[1:], bounds[2:], bounds[3:]
        )
    ]
    if passage_words is not None:
        word_counts = [
            len(lines[line_no].split(maxsplit=passage_words)) for line_no in non_blank
        ]
        chunk_starts = [starts[i] for i in (0, *boundaries)]
        for begin, end in _minimal_ranges(word_counts, passage_words):
            overlapping_starts = chunk_starts[
                bisect_right(boundaries, begin) : bisect_left(boundaries, end) + 1
            ]
            chunks += [
                build_chunk(begin, end, [], start) for start in overlapping_starts
            ]
    return chunks


def _minimal_ranges(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Yield the half-open ranges whose sum exceeds `limit`, but would not without their first or last element."""
    prefix_sums = [0, *accumulate(sizes)]
    for begin in range(len(sizes)):
        end = bisect_right(prefix_sums, prefix_sums[begin] + limit)
        if end <= len(sizes) and prefix_sums[end] - prefix_sums[begin + 1] <= limit:
            yield begin, end


def _rolling_hashes(hashes: list[int], window: int) -> list[int]:
    outgoing_weight = pow(_HASH_BASE, window, _HASH_MODULUS)
    window_hashes, window_hash = [], 0
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        window_hash = (
            window_hash * _HASH_BASE + incoming - outgoing * outgoing_weight
        ) % _HASH_MODULUS
        window_hashes.append(window_hash)
    return window_hashes


def _prefix_hashes(lines: list[bytes]) -> list[int]:
    return list(
        accumulate(lines, lambda acc, line: xxh32_intdigest(line, acc) >> 1, initial=0)
    )[1:]


def _fingerprint(chunk: bytes) -> int:
    return xxh3_64_intdigest(chunk) >> 1


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Return the rows whose fingerprint occurs at multiple locations, flagging the first with `is_first`."""
    location = F.struct("document", "span")
    first_occurrences = (
        chunks.groupBy("fingerprint")
        .agg(
            (F.min(F.xxhash64(location)) == F.max(F.xxhash64(location))).alias("alone"),
            F.min(location).alias("place"),
        )
        .select("place.*", "fingerprint", "alone")
    )
    flagged = chunks.join(first_occurrences, _OCCURRENCE_COLUMNS, "left").withColumn(
        "is_first", F.col("alone").isNotNull()
    )
    return flagged.filter(~F.col("alone").eqNullSafe(True)).drop("alone")


def _find_uncovered_passages(chunks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the passages not fully covered by duplicate chunks, to avoid comparing the same lines twice."""
    duplicates = anchors.filter(~F.col("is_first")).select(
        "document", F.col("span.start").alias("touches")
    )
    passages = chunks.filter(F.col("touches").isNotNull())
    return passages.join(duplicates, ["document", "touches"], "left_anti").select(
        _OCCURRENCE_COLUMNS
    )


def _get_context_lines(anchors: DataFrame) -> DataFrame:
    """Return the lines around each candidate chunk, fingerprinted by chunk, direction and cumulative line hash.

    Contexts that extend into a duplicate chunk are skipped, so the interior of a duplicated passage adds no rows.
    """
    boundary = F.when(F.col("forward"), F.col("span.next")).otherwise(
        F.col("span.start")
    )
    contexts = anchors.select(
        *_OCCURRENCE_COLUMNS, "is_first", F.inline("flanks")
    ).withColumn("boundary", boundary)
    duplicate_edges = contexts.filter(~F.col("is_first")).select(
        "document", "boundary", (~F.col("forward")).alias("forward")
    )

    def build_line_struct(digest: Column, i: Column) -> Column:
        start = F.col("starts")[i]
        next_start = F.col("starts")[i + 1]
        span = F.struct(
            start.alias("start"), (start + 1).alias("end"), next_start.alias("next")
        )
        return F.struct(
            span.alias("span"),
            F.xxhash64("fingerprint", "forward", digest).alias("fingerprint"),
        )

    outer_contexts = contexts.join(
        duplicate_edges, ["document", "boundary", "forward"], "left_anti"
    )
    return outer_contexts.select(
        "document", F.inline(F.transform("digests", build_line_struct))
    )


def _find_first_occurrences(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct (fingerprint, content) pair among the candidates."""

    def extract_contents(lines: Column) -> Column:
        def with_content(candidate: Column) -> Column:
            span_lines = F.slice(
                lines,
                candidate.span.start + 1,
                candidate.span.end - candidate.span.start,
            )
            return candidate.withField("content", F.array_join(span_lines, "\n"))

        return F.transform("found", with_content)

    return (
        texts.join(
            _collect_per_document(candidates, F.struct("span", "fingerprint")),
            "document",
        )
        .select(
            "document", F.inline(let(_split_lines(F.col("text")), extract_contents))
        )
        .groupBy("fingerprint", "content")
        .agg(F.min(F.struct("document", "span")).alias("place"))
        .select("place.*", "fingerprint")
    )


def _collect_per_document(occurrences: DataFrame, value: Column) -> DataFrame:
    return occurrences.groupBy("document").agg(
        F.sort_array(F.collect_set(value)).alias("found")
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(let(_split_lines(text), filter_lines), "\n")


def _split_lines(text: Column) -> Column:
    return F.split(sanitize_text(text), "\n")
