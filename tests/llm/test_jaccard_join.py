import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from phrasewatch.llm import jaccard_tiles
from phrasewatch.llm.chosen_path import ChosenPathSearch
from phrasewatch.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from phrasewatch.llm.queries import near_duplicates
from phrasewatch.llm.shingles import BYTES_PER_SLOT, minhash_signature, shingle_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    replace_words,
    make_document_rows,
    generate_prose,
    brute_force_similar_pairs,
    read_texts,
    with_conflicting_columns,
)
from tests.support import estimate_size_in_bytes, rows


def make_numbered_words(prefix: object, num_words: int) -> str:
    return " ".join(f"{prefix}-{i}" for i in range(num_words))


def test_matches_brute_force_on_sample_data(spark, sample_tables):
    texts = [text for _, text in sorted(read_texts(sample_tables.folder).items())]

    assert rows(near_duplicates(spark, sample_tables.folder)) == brute_force_components(
        texts
    )


def test_matches_brute_force_on_chains_threshold_boundaries_and_edge_cases(spark):
    chain = [generate_prose(1, 200)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 3))
    long_text = generate_prose(2, 60_000)
    boundary_texts = [
        make_numbered_words("a", 104),
        make_numbered_words("a", 84),
        make_numbered_words("b", 104),
        make_numbered_words("b", 83),
    ]
    shared_prefix_texts = [
        long_text,
        replace_words(long_text, 1, 300),
        f"{long_text[:100_000]} {generate_prose(3, 40_000)}",
    ]
    texts = [
        *boundary_texts,
        *chain,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        "two\nwords",
        "Two words",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_document_rows(texts))
    )

    actual = rows(cluster_near_duplicates(docs_df))

    assert actual == brute_force_components(texts)
    assert actual[:4] == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]


def test_skewed_groups_are_split_and_tiled_without_losing_edges(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "TEXTS_PER_BLOCK", 16)
    dense_cluster = [
        replace_words(generate_prose(1, 150), seed, 1) for seed in range(120)
    ]
    sparse_cluster = [
        replace_words(generate_prose(2, 150), seed, 1 + seed % 8) for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{generate_prose(3, 60)} {generate_prose(100 + seed // 2, 90)} {seed}"
        for seed in range(200)
    ]
    texts = (
        dense_cluster + sparse_cluster + shared_prefix_texts + [sparse_cluster[0]] * 200
    )
    docs_df = make_documents_df(spark, make_document_rows(texts))
    search = ChosenPathSearch(small_bucket=64)
    expected = brute_force_components(texts)

    assert rows(cluster_near_duplicates(docs_df, search=search)) == expected
    assert rows(drop_near_duplicates(docs_df, search=search), "doc_id") == sorted(
        {(component_id,) for _, component_id, _ in expected}
    )


def test_oversized_buckets_at_max_depth_do_not_lose_edges(spark):
    texts = [
        f"{generate_prose(3, 100)} {generate_prose(100 + seed // 2, 50)} {seed}"
        for seed in range(300)
    ]

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, make_document_rows(texts)),
        search=ChosenPathSearch(small_bucket=8, max_depth=2),
    )

    assert rows(clusters_df) == brute_force_components(texts)


def test_candidate_size_estimate_does_not_grow_with_depth(spark):
    texts = [
        f"{generate_prose(3, 100)} {generate_prose(100 + seed, 50)}"
        for seed in range(100)
    ]
    signatures = [minhash_signature(shingle_hashes(text.encode(), 5)) for text in texts]
    signatures_df = spark.createDataFrame(
        pa.table({"set_id": range(100), "sample": signatures})
    )

    edges_df = ChosenPathSearch(small_bucket=8, max_depth=3).candidate_edges(
        signatures_df
    )

    assert estimate_size_in_bytes(edges_df) < 1e40


def test_texts_sharing_only_a_template_are_pruned_before_tiling(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "TEXTS_PER_BLOCK", 8)
    texts = [
        f"{make_numbered_words('shared', 84)} {make_numbered_words(prefix, 21)}"
        for prefix in range(100)
    ]
    texts += [
        make_numbered_words("shared", 84),
        f"{make_numbered_words('shared', 84)} {make_numbered_words('enough', 20)}",
    ]
    tiled_row_counts = []
    original_in_blocks = jaccard_tiles._in_blocks
    monkeypatch.setattr(
        jaccard_tiles,
        "_in_blocks",
        lambda *args: tiled_row_counts.append(args[0].count())
        or original_in_blocks(*args),
    )

    assert rows(
        find_similar_pairs(make_documents_df(spark, make_document_rows(texts)))
    ) == [(100, 101, 0.8)]
    assert tiled_row_counts == [2]


def test_pairs_use_first_doc_id_of_exact_duplicates(spark):
    texts = [
        replace_words(generate_prose(seed % 4, 150), seed, 1 + seed % 3)
        for seed in range(24)
    ]

    actual = rows(
        find_similar_pairs(
            make_documents_df(spark, make_document_rows(texts * 2)),
            width=3,
            search=ChosenPathSearch(threshold=0.45),
        )
    )

    assert {
        (left_id, right_id): jaccard for left_id, right_id, jaccard in actual
    } == brute_force_similar_pairs(texts, 0.45, width=3)


@pytest.mark.parametrize("recall", [0.8, 0.99])
def test_meets_target_recall_for_pairs_exactly_at_threshold(spark, recall):
    texts = [
        make_numbered_words(prefix, num_words)
        for prefix in range(1500)
        for num_words in (104, 84)
    ]

    pairs_df = find_similar_pairs(
        make_documents_df(spark, make_document_rows(texts)),
        search=ChosenPathSearch(recall=recall),
    )

    assert pairs_df.count() >= recall * 1500


def test_miss_probability_increases_with_depth_and_decreases_with_repetitions():
    miss_probability = ChosenPathSearch().miss_probability

    assert miss_probability([1]) == pytest.approx(0.75 * 0.2 + 0.25 * 0.2**2, abs=1e-3)
    assert (
        miss_probability([3, 3])
        < miss_probability([1])
        < miss_probability([3])
        < miss_probability([])
        == pytest.approx(1)
    )


def test_minhash_match_rate_is_consistent_with_independent_slots():
    def compute_slots(text: str) -> np.ndarray:
        return np.frombuffer(
            minhash_signature(shingle_hashes(text.encode(), 5)), np.uint8
        ).reshape(BYTES_PER_SLOT, -1)

    match_rates = [
        (
            compute_slots(make_numbered_words(prefix, 104))
            == compute_slots(make_numbered_words(prefix, 84))
        )
        .all(axis=0)
        .mean()
        for prefix in range(2000)
    ]

    assert (np.mean(match_rates), np.std(match_rates)) == pytest.approx(
        (0.8, (0.8 * 0.2 / 128) ** 0.5), abs=0.003
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_prose(seed, 150) for seed in range(4))
    doc_rows = [
        (None, a, "w"),
        (5, replace_words(a, 1, 1), "y"),
        (5, replace_words(a, 1, 1), "x"),
        (9, a, "z"),
    ]
    doc_rows += [
        (None, b, None),
        (None, b, None),
        (7, c, "x"),
        (7, d, "x"),
        (2, None, "x"),
        (3, "", "x"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, doc_rows))

    deduplicated_df = drop_near_duplicates(docs_df)
    clusters_df = cluster_near_duplicates(docs_df).filter(
        F.col("doc_id").isNull() | (F.col("doc_id") > 7)
    )

    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "source") == [
        (None, None),
        (2, "x"),
        (5, "x"),
        (7, "x"),
        (7, "x"),
    ]
    assert rows(clusters_df) == [
        (None, None, 1),
        (None, None, 1),
        (None, 5, 3),
        (9, 5, 3),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
