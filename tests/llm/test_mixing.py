from collections import Counter, defaultdict

import pytest

from phrasewatch.llm.mixing import (
    MixConfig,
    mix_sources,
    weights_by_name,
    allocate_budget,
    with_repeat_counts,
)
from phrasewatch.llm.queries import DEFAULT_MIX, source_mix
from phrasewatch.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_documents_df,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import make_df, rows

SOURCES = ["b", "B", "a", "\uffff", "\U0001f600", "", None, "a", "a"]
CORPUS = [
    (doc_id, generate_prose(doc_id, 5 + doc_id % 40), SOURCES[doc_id % 9])
    for doc_id in range(450)
]


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_mix_matches_reference(spark, folder: str) -> None:
    actual = source_mix(spark, folder).collect()
    texts = read_texts(folder)
    rows_by_source = defaultdict(list)
    for row in actual:
        assert row.size == len((texts[row.doc_id] or "").encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }

    assert len(actual) == len(texts)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.repeats for row in source_rows)
            - min(row.repeats for row in source_rows)
            <= 1
        )


def test_sample_mix_meets_targets(spark, sample_tables):
    assert_mix_matches_reference(spark, sample_tables.folder)


def test_edge_case_texts_and_sources_meet_targets(spark, tmp_path):
    edge_case_rows = [
        (1000 + index, text, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, None, "wordless")]

    assert_mix_matches_reference(
        spark, write_data_folder(tmp_path, CORPUS + edge_case_rows)
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0.1, [20, 47, 47, 0]),
        (1, [20, 200, 920, 0]),
        (9, [20, 200, 2000, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(
    spark, budget, expected
):
    values = [(0, 10, 1), (1, 100, 1), (2, 1000, 1), (3, 30, 0)]
    sources = make_df(spark, "source int, source_size bigint, weight double", values)

    assert [
        target
        for _, target in rows(allocate_budget(sources, budget, 2), "source", "target")
    ] == pytest.approx(expected)


def test_sampling_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs = with_conflicting_columns(make_documents_df(spark, CORPUS))
    weights = weights_by_name({"a": 3, None: 2}, default=1)

    baseline = rows(with_repeat_counts(docs, MixConfig(weights)), "doc_id", "repeats")
    reseeded = rows(
        with_repeat_counts(docs, MixConfig(weights, seed=1)), "doc_id", "repeats"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)

    assert (
        rows(
            with_repeat_counts(docs.repartition(5), MixConfig(weights)),
            "doc_id",
            "repeats",
        )
        == baseline
        != reseeded
    )


def test_mix_repeats_whole_rows_and_gives_duplicates_same_repeat_count(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, CORPUS + CORPUS[:30])
    ).withColumnRenamed("score", "repeats")

    mixed = mix_sources(docs, DEFAULT_MIX)
    repeat_counts = rows(with_repeat_counts(docs, DEFAULT_MIX), "doc_id", "repeats")

    assert mixed.columns == docs.columns
    assert len(set(repeat_counts)) == len(CORPUS)
    expected = Counter(
        (doc_id, "own score")
        for doc_id, repeats in repeat_counts
        for _ in range(repeats)
    )
    assert Counter(rows(mixed, "doc_id", "repeats")) == expected


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, []), DEFAULT_MIX).isEmpty()
