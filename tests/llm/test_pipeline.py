import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phrasewatch.llm.tables import read_documents
from phrasewatch.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    replace_words,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_quality_classifier import LABELS, TEXTS
from tests.support import rows

SINGLE_LINE_TEXT = generate_prose(500, 150).replace("\n", " ")
INJECTED_DOCUMENTS = [
    (300, TEXTS[101], "web"),
    (301, f"{generate_prose(501, 48)}\n{TEXTS[199]}", "web"),
    (302, SINGLE_LINE_TEXT, "web"),
    (303, replace_words(SINGLE_LINE_TEXT, 1, 1).replace("1", "i"), "web"),
]


@pytest.fixture
def folder(tmp_path):
    return write_data_folder(
        tmp_path, make_document_rows(TEXTS) + INJECTED_DOCUMENTS, LABELS
    )


def test_pipeline_applies_every_stage(spark, tokenizer_dir, folder):
    texts = {
        doc_id: text
        for doc_id, text, _ in make_document_rows(TEXTS) + INJECTED_DOCUMENTS
    }

    actual = rows(
        corpus_pipeline.run_pipeline(spark, folder), "doc_id", "decoded_sha256"
    )

    repeat_counts = Counter(doc_id for doc_id, _ in actual)
    assert repeat_counts.keys() == {doc_id for doc_id, label in LABELS if label} | {
        301,
        302,
    }
    assert set(repeat_counts.values()) == {1, 2}
    assert {
        doc_id
        for doc_id, digest in actual
        if digest != hashlib.sha256(texts[doc_id].encode()).hexdigest()
    } == {301}


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_case_rows_and_extra_columns(
    spark, tokenizer_dir, folder, tmp_path, is_empty
):
    values = (
        []
        if is_empty
        else [(None, text, None) for text in EDGE_CASE_TEXTS]
        + make_document_rows(EDGE_CASE_TEXTS) * 2
        + INJECTED_DOCUMENTS
    )
    docs = read_documents(
        spark, write_data_folder(tmp_path / "odd", values)
    ).withColumn("n_chars", F.length("text"))
    docs = with_conflicting_columns(docs)

    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        assert result.isEmpty() == is_empty
        assert result.filter(
            ~F.col("n_chars").eqNullSafe(F.length("text")) | (F.col("row") != "own row")
        ).isEmpty()
    assert len(corpus_pipeline.encode(spark, docs, folder).collect()) == len(values)
