import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from phrasewatch.llm import license_scan
from phrasewatch.llm.license_scan import scan_licenses
from phrasewatch.llm.license_templates import PHRASES, LicenseNotice
from phrasewatch.llm.queries import license_findings
from phrasewatch.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_data_folder,
    make_documents_df,
    make_document_rows,
    generate_prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def assert_phrases_are_found(spark, folder: str) -> dict:
    actual = collect_by_id(license_findings(spark, folder))
    for doc_id, text in read_texts(folder).items():
        words = tokenize_words(text)
        matches = [
            (i, label)
            for label, phrase in PHRASES
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + len(phrase.split())] == phrase.split()
        ]
        expected = {
            "n_words": len(words),
            "n_base": len(matches),
            "first_word": min(matches)[0] if matches else None,
            "last_word": max(matches)[0] if matches else None,
            "base_labels": ",".join(sorted({label for _, label in matches})),
        }
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert {label for _, label in matches} <= set(
            actual[doc_id]["labels"].split(",")
        )
    return actual


def test_finds_license_phrases_in_sample_data(spark, sample_tables):
    assert_phrases_are_found(spark, sample_tables.folder)


def test_finds_notices_despite_line_wrapping_and_minor_edits(spark, tmp_path):
    expected = {
        "MIT-License; the APACHE\nlicense, mit license. General_Public  LICENSE": (
            "apache,gpl,mit",
            0,
        ),
        "permit license, mit\u00a0license, mit licenses, M\u0130T license, general public": (
            "",
            0,
        ),
        f"{generate_prose(1, 80_000)}\nLicensed under CC BY-NC 4.0.": ("cc-by-nc", 1),
        " * Redistribution and use in source and binary\n * forms, with or without changes, are permitted\n"
        " * provided that the following conditions are met:": ("bsd", 18 / 20),
        "met are conditions following the that provided permitted are modification without or with forms": (
            "",
            0,
        ),
    }

    actual = assert_phrases_are_found(
        spark,
        write_data_folder(tmp_path, make_document_rows([*expected, *EDGE_CASE_TEXTS])),
    )

    assert [
        (actual[doc_id]["labels"], actual[doc_id]["score"]) for doc_id in range(5)
    ] == list(expected.values())


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_filters_do_not_drop_blocks_that_match_a_template(spark, threshold):
    rng = random.Random(3)

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdef", weights=[9, 5, 3, 2, 1, 1], k=num_words))

    templates = [
        LicenseNotice(f"t{num_words}", generate_text(num_words))
        for num_words in range(2, 14)
    ]
    texts = [generate_text(rng.randint(0, 90)) for _ in range(150)]
    expected = []
    for text in texts:
        bigrams = list(pairwise(text.split()))
        matches = []
        for start in range(0, len(bigrams), 12):
            for label, template_text in sorted(templates):
                template_bigrams = set(pairwise(template_text.split()))
                containment = Fraction(
                    len(template_bigrams & set(bigrams[start : start + 24])),
                    len(template_bigrams),
                )
                if containment >= Fraction(threshold):
                    matches.append(
                        {
                            "word": start,
                            "label": label,
                            "containment": float(containment),
                        }
                    )
        expected.append(matches)

    actual = collect_by_id(
        scan_licenses(
            make_documents_df(spark, make_document_rows(texts)),
            templates=templates,
            threshold=float(threshold),
        )
    )

    assert [actual[doc_id]["blocks"] for doc_id in range(len(texts))] == expected


def test_rows_with_null_or_duplicate_ids_are_not_merged(spark):
    doc_rows = [
        (None, "all rights", None),
        (None, "rights reserved", None),
        *[(1, "All rights reserved.", "x")] * 2,
    ]

    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, doc_rows))
    )

    assert (
        rows(result_df, "doc_id", "blocks.label")
        == [(None, [])] * 2 + [(1, ["rights-reserved"])] * 2
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_physical_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        license_scan,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )

    captured_dfs.append(
        license_findings(
            spark, write_data_folder(tmp_path, make_document_rows(["mit license"]))
        )
    )

    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "\n".join(map(physical_plan, captured_dfs)),
    )
