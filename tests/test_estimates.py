"""Check that sketch-based plans stay within their error bounds of the exact SQL results."""

import math

import pytest

from phrasewatch.plans import (
    intake,
    intake_sql,
    matching,
    matching_sql,
    recognition,
    recognition_sql,
)
from tests.support import normalize_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_pattern_counts_are_within_five_percent(spark, tables):
    estimated = normalize_rows(
        recognition.approx_distinct_patterns(spark, tables.folder).toArrow()
    )

    exact = tables.rows(recognition_sql.DISTINCT_PER_MINUTE)
    assert estimated == [
        (end, positions, approx_count(per_minute), approx_count(cumulative))
        for end, positions, per_minute, cumulative in exact
    ]


def test_pattern_reach_is_within_five_percent(spark, tables):
    estimated = normalize_rows(
        matching.approx_pattern_reach(spark, tables.folder).toArrow()
    )

    exact = tables.rows(matching_sql.EXACT_REACH)
    assert estimated == [
        (pattern, lines, approx_count(sources), approx_count(texts))
        for pattern, lines, sources, texts in exact
    ]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, tables):
    estimated = normalize_rows(
        intake.approx_shipping_lag(spark, tables.folder).toArrow()
    )

    lags_by_source = dict(tables.rows(intake_sql.SORTED_LAGS))
    assert {row[:2] for row in estimated} == {
        (source, len(lags)) for source, lags in lags_by_source.items()
    }
    for source, count, *quantiles in estimated:
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert (
                lags_by_source[source][min_rank - 1] - 1e-5
                <= lag
                <= lags_by_source[source][max_rank - 1] + 1e-5
            )
