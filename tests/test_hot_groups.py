"""Tests that splitting skewed groups across tasks gives the same results as processing each group whole."""

import operator
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasewatch.operators import correlations, joins, messages, ordering
from phrasewatch.operators.rollups import MAX_LISTED_POLLS, delta_totals
from phrasewatch.session import session_settings
from tests.support import timestamp_at, make_df, rows


@pytest.fixture
def series():
    """Return (group, position, value) rows, skewed so that most belong to one group."""
    rng = Random(1)
    positions = sorted(rng.sample(range(-500, 500), 400))
    return [
        (rng.choice(["hot", "hot", "hot", "cold"]), position, rng.randrange(-5, 9))
        for position in positions
    ]


@pytest.fixture
def series_frame(spark, series):
    return make_df(spark, "name string, position bigint, value bigint", series)


def test_running_totals_carry_across_blocks(series, series_frame):
    result_df = ordering.with_preceding_aggregate(
        series_frame,
        "before",
        F.col("value"),
        aggregate=F.sum,
        merge=operator.add,
        by=["name"],
        position=F.col("position"),
        block_size=16,
    )

    for name, position, _, preceding_sum in rows(result_df):
        preceding_values = [
            value for group, pos, value in series if group == name and pos < position
        ]
        assert preceding_sum == (sum(preceding_values) if preceding_values else None)


def test_trailing_sums_include_rows_from_previous_block(series, series_frame):
    result_df = ordering.with_trailing_sums(
        series_frame,
        {"recent": F.col("value")},
        by=["name"],
        position="position",
        first=7,
        last=1,
    )

    assert rows(result_df) == sorted(
        (
            name,
            position,
            row_value,
            sum(
                value
                for group, pos, value in series
                if group == name and 1 <= position - pos <= 7
            ),
        )
        for name, position, row_value in series
    )


def test_lag_and_lead_values_are_found_across_blocks(series, series_frame):
    block_id = ordering.balanced_block_id(
        series_frame, F.array(F.xxhash64("name"), "position")
    )

    result_df = ordering.select_with_neighbours(
        series_frame,
        "value",
        wanted=F.col("value") > 4,
        by=["name"],
        order=["position"],
        block=block_id,
    )

    expected = []
    for name in ("cold", "hot"):
        group = [row for row in series if row[0] == name]
        values = [None, *(row[2] for row in group), None]
        expected += [
            (*row, values[i], values[i + 2])
            for i, row in enumerate(group)
            if row[2] > 4
        ]
    assert rows(result_df) == expected
    assert (
        max(count for _, count in rows(series_frame.groupBy(block_id).count()))
        < len(series) / 8
    )


def test_large_top_k_applies_per_partition_limit_first(spark, series, series_frame):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        top_df = ordering.top_per_group(series_frame, ["name"], [F.desc("position")], 2)

    hot_positions = [position for name, position, _ in series if name == "hot"]
    assert rows(top_df.filter("name = 'hot'"), "place", "position") == [
        (1, hot_positions[-1]),
        (2, hot_positions[-2]),
    ]


def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, series, series_frame, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lookup_df = make_df(spark, "name string, label int", [("hot", 1), ("absent", 2)])

    joined_df = joins.join_lookup(series_frame, lookup_df, ["name"], "left")

    assert rows(joined_df) == [
        (*row, 1 if row[0] == "hot" else None) for row in sorted(series)
    ]


@pytest.mark.parametrize("listed_polls", [MAX_LISTED_POLLS, 0])
def test_delta_totals_respect_cursor_and_lookback_boundaries(
    spark, monkeypatch, listed_polls
):
    monkeypatch.setattr("phrasewatch.operators.rollups.MAX_LISTED_POLLS", listed_polls)
    matches = [(i, timestamp_at(i * 7 % 23), "pq"[i % 2], 1) for i in range(200)]
    polls = [
        (i, i * 37 % 210 or None, timestamp_at(300 + i * 5 % 24)) for i in range(30)
    ]

    expected = []
    for viewer_id, last_id, _ in polls:
        new_matches = [
            match
            for match in matches
            if match[0] > (last_id or -1)
            and match[1] > timestamp_at(viewer_id * 5 % 24)
        ]
        for pattern in "pq":
            if ids := [match[0] for match in new_matches if match[2] == pattern]:
                expected.append(
                    (viewer_id, pattern, len(ids), ids[-1], new_matches[-1][0])
                )

    matches_df = make_df(spark, "pattern_matches", matches)
    assert (
        rows(delta_totals(matches_df, make_df(spark, "viewer_cursors", polls)))
        == expected
    )
    assert rows(delta_totals(matches_df, make_df(spark, "viewer_cursors", []))) == []


def test_delta_totals_are_computed_per_viewer_across_pages(spark, monkeypatch):
    monkeypatch.setattr(joins, "SUBSCRIBERS_PER_PAGE", 2)
    matches_df = make_df(
        spark, "pattern_matches", [(i, timestamp_at(i), "p", 1) for i in range(1, 10)]
    )
    polls_df = make_df(
        spark, "viewer_cursors", [(i, i, timestamp_at(0)) for i in range(12)]
    )

    assert rows(delta_totals(matches_df, polls_df)) == [
        (i, "p", 9 - i, 9, 9) for i in range(9)
    ]


def test_correlations_match_numpy_across_pattern_blocks_and_time_spans(
    spark, monkeypatch
):
    monkeypatch.setattr(correlations, "PATTERNS_PER_BLOCK", 3)
    monkeypatch.setattr(correlations, "MINUTES_PER_SPAN", 16)
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.uniform(1, 9, 60), size=(10, 60))
    rollups = [
        (timestamp_at(60 * minute), f"p{row}", count)
        for (row, minute), count in np.ndenumerate(counts)
        if count
    ]
    rollups += [(timestamp_at(60 * minute), "constant", 4) for minute in range(60)]

    result_df = correlations.find_correlated_patterns(
        make_df(spark, "pattern_rollups", rollups)
    )

    expected = [
        (
            f"p{a}",
            f"p{b}",
            pytest.approx(correlation),
            np.count_nonzero(counts[a] * counts[b]),
        )
        for (a, b), correlation in np.ndenumerate(np.corrcoef(counts))
        if a < b and correlation >= 0.5
    ]
    assert rows(result_df) == expected != []


def test_splitting_large_file_into_chunks_preserves_lines(spark, monkeypatch):
    monkeypatch.setattr(messages, "LARGE_FILE_BYTES", 8)
    monkeypatch.setattr(messages, "LINES_PER_PIECE", 2)
    files_df = make_df(
        spark,
        "file_id bigint, body string",
        enumerate(["a\r\n\n\n b \x0bc\n\nlast", "small\n", "", None]),
    )

    chunks_df = messages.split_large_files(files_df)

    assert rows(chunks_df.groupBy("file_id").count()) == [
        (0, 4),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert rows(messages.file_lines(chunks_df)) == rows(messages.file_lines(files_df))
