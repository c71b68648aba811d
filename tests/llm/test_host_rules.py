import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasewatch.llm.host_rules import BetaPrior, apply_host_rules, extract_host
from phrasewatch.llm.queries import host_rule_results
from phrasewatch.operators import joins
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
from tests.support import make_df, rows


def reference_counts(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def assert_counts_match_reference(spark, folder: str) -> None:
    actual = collect_by_id(host_rule_results(spark, folder))
    for doc_id, text in read_texts(folder).items():
        expected = reference_counts(text or "")
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (expected["base_failed"] and actual[doc_id]["kept"])


def test_counts_match_reference_on_sample_data(spark, sample_tables):
    assert_counts_match_reference(spark, sample_tables.folder)


def test_counts_match_reference_on_edge_cases_and_rule_boundaries(spark, tmp_path):
    repeated_text = " ".join([generate_prose(1, 15), "between", generate_prose(1, 15)])
    boundary_texts = [
        generate_prose(2, 49),
        generate_prose(2, 50),
        f"{repeated_text} {generate_prose(3, 29)}",
        f"{repeated_text} {generate_prose(3, 28)}",
    ]
    boundary_texts += ["a\r\na\n \n \na", "x " * 4]

    assert_counts_match_reference(
        spark,
        write_data_folder(
            tmp_path, make_document_rows(EDGE_CASE_TEXTS + boundary_texts)
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_high_failure_rate_rejects_host_only_with_enough_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    host_stats = {f"site{i}.example": (2 + i % 5, 40) for i in range(40)}
    host_stats |= {
        "spam.example": (150, 200),
        "unlucky.example": (2, 3),
        None: (60, 61),
    }
    doc_rows = [
        (
            int(page >= num_failures),
            generate_prose(page, 60) if page >= num_failures else "buy now",
            host and f"https://www.{host}/{page}",
        )
        for host, (num_failures, num_pages) in host_stats.items()
        for page in range(num_pages)
    ]

    result_df = apply_host_rules(
        with_conflicting_columns(make_documents_df(spark, doc_rows))
    )
    actual = rows(result_df, "doc_id", "host", "host_rate", "kept")

    assert len(actual) == len(doc_rows)
    assert {host for is_clean, host, _, is_kept in actual if is_kept != is_clean} == {
        "spam.example"
    }
    rates = {host: rate for _, host, rate, _ in actual}
    assert (
        0.15 < rates["unlucky.example"] < 0.5
        and 0.7 < rates["spam.example"] < 0.75
        and rates[None] is None
    )


def test_prior_fit_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(2)
    page_counts = rng.integers(1, 200, 5_000)
    failure_counts = rng.binomial(page_counts, rng.beta(4, 16, len(page_counts)))

    prior = BetaPrior.fit(
        make_df(
            spark,
            "host_docs bigint, host_failures bigint",
            zip(page_counts, failure_counts),
        )
    )

    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.15)


def test_single_host_is_not_rejected_and_empty_input_returns_no_rows(spark):
    result_df = apply_host_rules(
        make_documents_df(
            spark, make_document_rows([generate_prose(1, 60), "", None, "short"])
        )
    )

    assert rows(result_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]
    assert apply_host_rules(make_documents_df(spark, [])).isEmpty()


def test_extracts_normalized_host_from_url(spark):
    expected = {
        "HTTPS://user@WWW.Example.org:8080/a?b=c@d": "example.org",
        "news.example.org./x": "news.example.org",
        "http://[::1]:80/": "[::1]",
        "src7": "src7",
        "": None,
        None: None,
    }
    urls_df = make_df(spark, "address string", zip(expected))

    assert (
        dict(rows(urls_df.select("address", extract_host(F.col("address")))))
        == expected
    )
