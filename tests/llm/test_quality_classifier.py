import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phrasewatch.llm.quality_classifier import (
    FEATURE_COUNT,
    fit_quality_model,
    filter_by_score,
)
from phrasewatch.llm.queries import quality_scores, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_data_folder,
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def junk(seed: int) -> str:
    # Synthetic, deliberately corrupted text.
    words = generate_prose(seed, 60 + seed).split()
    corrupted_variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        words[:1] * len(words),
    ]
    return " ".join(corrupted_variants[seed % 3])


TEXTS = [
    junk(seed) if seed % 4 == 0 else generate_prose(seed, 20 + seed)
    for seed in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(200)]


def test_held_out_sample_has_high_recall_for_each_class(spark, sample_tables):
    scored = collect_by_id(quality_scores(spark, sample_tables.folder))
    labels = pq.read_table(f"{sample_tables.folder}/labels.parquet").to_pylist()

    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in scored.items())
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in labels
            if row["quality"] == quality and is_held_out(row["doc_id"])
        ]
        assert (
            np.mean([scored[doc_id]["predicted"] == quality for doc_id in held_out_ids])
            >= 0.95
        )


def test_held_out_duplicate_and_null_labels_do_not_affect_scores(spark, tmp_path):
    noisy_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in LABELS
    ]
    noisy_labels += [*noisy_labels[:50], (None, 1), (3, None)]

    baseline_rows = rows(
        quality_scores(
            spark,
            write_data_folder(tmp_path / "plain", make_document_rows(TEXTS), LABELS),
        )
    )
    noisy_rows = rows(
        quality_scores(
            spark,
            write_data_folder(
                tmp_path / "noisy", make_document_rows(TEXTS, source=None), noisy_labels
            ),
        )
    )

    assert [(doc_id, predicted) for doc_id, _, _, predicted in baseline_rows] == LABELS
    assert [row[2] for row in noisy_rows] == pytest.approx(
        [row[2] for row in baseline_rows], rel=1e-6
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(0.3, 1.3, (40, FEATURE_COUNT)),
        rng.normal(0, 1, (90, FEATURE_COUNT)),
    ]
    values = [(point.tolist(), label) for label in (0, 1) for point in classes[label]]
    examples = spark.createDataFrame(values, "features array<double>, label int")

    model = fit_quality_model(examples, pooling=0.4, sphering=0.2)
    scores = [
        row[0] for row in examples.select(model.score(F.col("features"))).collect()
    ]

    pooled_cov = (
        sum(len(points) * np.cov(points.T, bias=True) for points in classes) / 130
    )
    scale = np.outer(np.sqrt(np.diag(pooled_cov)), np.sqrt(np.diag(pooled_cov)))
    weighted_densities = []
    for points in classes:
        blended_cov = (0.6 * np.cov(points.T, bias=True) + 0.4 * pooled_cov) / scale
        covariance = (
            0.8 * blended_cov
            + 0.2 * np.trace(blended_cov) / FEATURE_COUNT * np.eye(FEATURE_COUNT)
        ) * scale
        centered = np.vstack(classes) - points.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        weighted_densities.append(
            (len(points) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(
        weighted_densities[1] / sum(weighted_densities), abs=1e-4
    )


def test_scores_edge_case_rows_and_detects_junk_at_end_of_long_text(spark, tmp_path):
    text_with_junk_suffix = (
        generate_prose(1, 5_000)
        + " "
        + " ".join(junk(seed) for seed in range(0, 600, 3))
    )
    edge_case_rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (900, text_with_junk_suffix, "web")
    ] * 2
    edge_case_rows += [(901, None, ""), (902, "", "")]

    scored = rows(
        quality_scores(
            spark,
            write_data_folder(
                tmp_path, make_document_rows(TEXTS) + edge_case_rows, LABELS
            ),
        )
    )

    assert len(scored) == len(TEXTS) + len(edge_case_rows)
    assert all(
        held_out is not None and 0 <= score <= 1 for _, held_out, score, _ in scored
    )
    assert [predicted for doc_id, _, _, predicted in scored if doc_id == 900] == [0, 0]
    assert scored[-2][2] == scored[-1][2]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 2), ([(0, 1)], 2 / 3), ([(0, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, tmp_path, labels, expected
):
    scored = quality_scores(
        spark, write_data_folder(tmp_path, make_document_rows(TEXTS[:3]), labels)
    )

    assert [score for (score,) in rows(scored, "score")] == pytest.approx(
        [expected] * 3
    )


def test_filter_preserves_columns_and_handles_empty_input(spark, tmp_path):
    model = train_quality_model(
        spark, write_data_folder(tmp_path, make_document_rows(TEXTS), LABELS)
    )
    docs = with_conflicting_columns(
        make_documents_df(
            spark, make_document_rows([junk(301), generate_prose(302, 80)])
        )
    )

    assert filter_by_score(docs, model).collect() == docs.collect()[1:]
    assert filter_by_score(make_documents_df(spark, []), model).isEmpty()
    assert quality_scores(spark, write_data_folder(tmp_path / "empty", [])).isEmpty()
