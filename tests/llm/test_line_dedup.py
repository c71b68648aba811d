import re
from itertools import pairwise

import pytest

from phrasewatch.llm import line_dedup
from phrasewatch.llm.line_dedup import cut_into_chunks, remove_duplicate_chunks
from phrasewatch.llm.queries import deduplicated_lines
from phrasewatch.llm.tables import read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    make_document_rows,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows

PASSAGE = generate_prose(1000, 40 * 12)
SHIFTED_PASSAGE_TEXTS = [
    f"{generate_prose(lead, 12 * lead)}\n{PASSAGE}\n{generate_prose(100 + lead, 36)}"
    for lead in range(1, 9)
]


def reference_line_dedup(
    texts: list, extend_matches: bool = True, passage_words: int | None = 50
) -> list[str | None]:
    first_occurrences = {}
    seen_keys = set()
    cleaned = []
    for doc_index, text in enumerate(texts):
        lines, removed_lines, duplicate_chunks, duplicate_starts = (
            (text or "").split("\n"),
            set(),
            set(),
            set(),
        )
        chunks = cut_into_chunks((text or "").encode(), 2, 1, passage_words)
        for index, ((start, end, next_start), _, _, overlap_start) in enumerate(chunks):
            if overlap_start in duplicate_starts:
                continue
            if first_occurrences.setdefault(
                (overlap_start is None, *lines[start:end]), (doc_index, start)
            ) != (doc_index, start):
                removed_lines.update(range(start, next_start))
                if overlap_start is None:
                    duplicate_chunks.add(index)
                    duplicate_starts.add(start)
        for index, (span, _, flanks, _) in enumerate(chunks if extend_matches else []):
            for step, flank in zip((-1, 1), flanks):
                match_key = (tuple(lines[span.start : span.end]), step)
                for start, next_start in (
                    []
                    if index + step in duplicate_chunks
                    else list(pairwise(flank.starts))[::step]
                ):
                    if (match_key := (*match_key, lines[start])) in seen_keys:
                        removed_lines.update(range(start, next_start))
                    seen_keys.add(match_key)
        cleaned.append(
            text
            and "\n".join(
                line for index, line in enumerate(lines) if index not in removed_lines
            )
        )
    return cleaned


def test_sample_matches_sequential_reference(spark, sample_tables):
    texts = dict(sorted(read_texts(sample_tables.folder).items()))

    actual = rows(deduplicated_lines(spark, sample_tables.folder), "doc_id", "text")

    assert actual == list(zip(texts, reference_line_dedup(list(texts.values()))))


def test_removes_duplicate_passage_at_any_offset_and_keeps_surrounding_lines(spark):
    actual = rows(
        remove_duplicate_chunks(
            make_documents_df(spark, make_document_rows(SHIFTED_PASSAGE_TEXTS))
        ),
        "doc_id",
        "text",
        "n_removed_lines",
    )

    assert actual[0] == (0, SHIFTED_PASSAGE_TEXTS[0], 0)
    for doc_id, text, removed_count in actual[1:]:
        removed_lines = set(SHIFTED_PASSAGE_TEXTS[doc_id].split("\n")) - set(
            text.split("\n")
        )
        assert removed_lines == set(PASSAGE.split("\n")) and removed_count == 40


@pytest.mark.parametrize(
    ("window", "reach", "gap"), [(2, 1, "\n"), (2, 1, "\n\n"), (3, 2, "\n")]
)
def test_removes_duplicate_passages_at_exact_boundaries(spark, window, reach, gap):
    parts = [
        (
            generate_prose(seed, 12 * (seed % 5)),
            generate_prose(2000 + seed % 50, 360),
            generate_prose(500 + seed, 48),
        )
        for seed in range(150)
    ]

    def join_sections(*sections: str) -> str:
        return "\n".join(filter(None, sections)).replace("\n", gap)

    docs = make_documents_df(
        spark, make_document_rows(join_sections(*sections) for sections in parts)
    )
    cleaned = remove_duplicate_chunks(
        docs, window=window, reach=reach, passage_words=None
    )
    actual = [text for _, text in rows(cleaned, "doc_id", "text")]

    assert actual[:50] == [join_sections(*sections) for sections in parts[:50]]
    assert actual[50:] == [join_sections(head, tail) for head, _, tail in parts[50:]]


def test_removes_duplicate_passage_over_fifty_words_at_any_line_width(spark):
    widths = [1, 5, 12, 17, 26, 50, 51]
    parts = [
        (
            generate_prose(n, 24),
            generate_prose(3000 + n % 7, 51, widths[n % 7]),
            generate_prose(500 + n, 36),
        )
        for n in range(70)
    ]
    texts = ["\n".join(sections) for sections in parts]

    actual = [
        text
        for _, text in rows(
            remove_duplicate_chunks(
                make_documents_df(spark, make_document_rows(texts))
            ),
            "doc_id",
            "text",
        )
    ]

    assert actual == texts[:7] + [f"{head}\n{tail}" for head, _, tail in parts[7:]]


@pytest.mark.parametrize(("window", "reach"), [(1, 1), (2, 1), (3, 2)])
def test_chunks_are_contiguous_and_span_multiple_lines(window, reach):
    spans = [
        chunk.span for chunk in cut_into_chunks(PASSAGE.encode(), window, reach, None)
    ]

    assert [start for start, _, _ in spans] + [40] == [0] + [
        next_start for _, _, next_start in spans
    ]
    assert len(spans) > 3 and all(end - start > reach for start, end, _ in spans)


def test_chunk_fingerprint_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", lambda chunk: 7)

    chunks_only = {"extend_matches": False, "passage_words": None}
    actual = rows(
        remove_duplicate_chunks(
            make_documents_df(spark, make_document_rows(SHIFTED_PASSAGE_TEXTS)),
            **chunks_only,
        ),
        "doc_id",
        "text",
    )

    assert actual == list(
        enumerate(reference_line_dedup(SHIFTED_PASSAGE_TEXTS, **chunks_only))
    )


def test_flank_and_passage_hash_collisions_do_not_remove_distinct_text(
    spark, monkeypatch
):
    def cut_with_hash_collisions(text, **kwargs):
        chunks = []
        for span, fingerprint, flanks, overlap_start in cut_into_chunks(text, **kwargs):
            colliding_flanks = [
                (forward, starts, [7] * len(digests))
                for forward, starts, digests in flanks
            ]
            chunks.append(
                (
                    span,
                    fingerprint if overlap_start is None else 7,
                    colliding_flanks,
                    overlap_start,
                )
            )
        return chunks

    monkeypatch.setattr(line_dedup, "cut_into_chunks", cut_with_hash_collisions)

    actual = rows(
        remove_duplicate_chunks(
            make_documents_df(spark, make_document_rows(SHIFTED_PASSAGE_TEXTS))
        ),
        "doc_id",
        "text",
    )

    assert actual == list(enumerate(reference_line_dedup(SHIFTED_PASSAGE_TEXTS)))


def test_handles_edge_cases_single_lines_and_duplicates_within_a_document(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one\n\n\n",
        "one\n\n\n",
        "\na\n\nb\n\n",
        "a\n\nb",
        "\n".join([PASSAGE] * 500),
    ]

    actual = [
        text
        for _, text in rows(
            remove_duplicate_chunks(
                make_documents_df(spark, make_document_rows(texts))
            ),
            "doc_id",
            "text",
        )
    ]

    assert actual == reference_line_dedup(texts)
    assert actual[len(EDGE_CASE_TEXTS) :][:4] == EDGE_CASE_TEXTS[:4]
    assert actual[-5:-1] == ["one\n\n\n", "one\n\n\n", "\na\n\nb\n\n", ""]
    assert len(PASSAGE) <= len(actual[-1]) < 2 * len(PASSAGE)


@pytest.mark.parametrize(("limit", "removed"), [(50, [0, 1, 3]), (None, [0, 0, 3])])
def test_removes_duplicate_line_over_fifty_words_regardless_of_context(
    spark, limit, removed
):
    long_line = generate_prose(1, 51, per_line=99)
    short_line = generate_prose(2, 50, per_line=99)
    texts = [
        f"{long_line}\nfirst\n{short_line}",
        f"{short_line}\nsecond\n{long_line}",
        f"{long_line}\nfirst\n{short_line}",
    ]

    cleaned = remove_duplicate_chunks(
        make_documents_df(spark, make_document_rows(texts)), passage_words=limit
    )

    assert rows(cleaned, "doc_id", "n_removed_lines") == list(enumerate(removed))


def test_duplicate_rows_get_same_result_and_null_id_sorts_last(spark):
    values = [
        (None, "a\nb", None),
        (7, "a\nb", "x"),
        (7, "a\nb", "x"),
        (8, "a\nb", "y"),
        (8, "c\nd", "y"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, values))

    cleaned = remove_duplicate_chunks(docs)

    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    assert rows(cleaned, "doc_id", "text", "n_removed_lines", "spans") == [
        (None, "", 2, "own spans"),
        (7, "a\nb", 0, "own spans"),
        (7, "a\nb", 0, "own spans"),
        (8, "", 2, "own spans"),
        (8, "c\nd", 0, "own spans"),
    ]


def test_texts_are_shuffled_once(spark, tmp_path):
    cleaned = remove_duplicate_chunks(
        read_documents(
            spark,
            write_data_folder(tmp_path, make_document_rows(SHIFTED_PASSAGE_TEXTS)),
        )
    )
    cleaned.collect()

    assert re.search(r"ReusedExchange .*\nOutput .*first#", physical_plan(cleaned))


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_chunks(make_documents_df(spark, [])).isEmpty()
