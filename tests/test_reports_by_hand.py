"""Edge case tests for reports, using small inputs and hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from phrasewatch.plans import charts, intake, matching, rankings, recognition
from phrasewatch.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_message_rows,
    make_payload,
    rows,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given rows as input tables and runs a plan on them."""

    def run_plan(plan, **tables):
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], records), tmp_path / f"{name}.parquet"
            )
        return plan(spark, str(tmp_path))

    return run_plan


def make_repeated_messages(*line_specs):
    """Build message rows from (seconds after noon, log line, repeat count) tuples."""
    return make_message_rows(
        (seconds, log) for seconds, log, count in line_specs for _ in range(count)
    )


def test_threshold_sweep_is_inclusive_and_counts_twenty_patterns_as_full_window(report):
    single_word_lines = [(0, f"w{i}", 30) for i in range(17)] + [
        (60, f"w{i}", 30) for i in range(18)
    ]
    messages = make_repeated_messages(
        (0, "a b", 100), (60, "a", 99), (120, "a", 29), *single_word_lines
    )

    assert rows(report(recognition.threshold_sweep, log_messages=messages)) == [
        (30, 39, 21, 2, 1, 2),
        (100, 3, 3, 1, 0, 2),
        (300, 0, 0, 0, 0, 0),
        (1000, 0, 0, 0, 0, 0),
        (3000, 0, 0, 0, 0, 0),
    ]


def test_pattern_is_closed_if_more_frequent_than_extensions_or_at_max_length(report):
    messages = make_repeated_messages(
        (0, "a  b c", 300), (1, "b", 1), (60, "0 1 2 3 4 5 6 7 8 9 x", 300)
    )

    result_df = report(recognition.closed_top_patterns, log_messages=messages)

    assert rows(result_df, "window_end", "place", "pattern", "occurrence") == [
        (timestamp_at(60), 1, "a  b c", 300),
        (timestamp_at(60), 2, "b", 301),
        (timestamp_at(120), 1, "0 1 2 3 4 5 6 7 8 9", 300),
        (timestamp_at(120), 2, "1 2 3 4 5 6 7 8 9 x", 300),
    ]


def test_record_is_late_once_its_partition_reaches_allowed_lateness(report):
    times_by_partition = {0: (64.999, 10, 65, 11, 65), 1: (0,)}
    messages = [
        (10 * partition + offset, partition, offset, timestamp_at(seconds), None, None)
        for partition in times_by_partition
        for offset, seconds in enumerate(times_by_partition[partition])
    ]

    actual = rows(report(intake.late_record_audit, log_messages=messages))

    assert actual[:3] == [
        (0, 1, 1, 5, 2, 2, 0.4),
        (0, 60, 5, 5, 2, 1, 0.2),
        (0, 60, 30, 5, 2, 0, 0),
    ]
    assert actual[4] == (1, 1, 1, 1, 0, 0, 0)


def test_throughput_counts_bytes_and_breaks_ties_by_source_name(report):
    records = [
        (0, "b", "\u00e9"),
        (0.999, "B", None),
        (1, None, "abc"),
        (59.999, None, ""),
        (60, None, "x"),
    ]
    messages = [
        (i, 0, i, timestamp_at(seconds), *rest)
        for i, (seconds, *rest) in enumerate(records)
    ]

    actual = rows(report(intake.topic_throughput, log_messages=messages))

    assert actual == [
        (timestamp_at(0), 4, 5, 2, 2, "B"),
        (timestamp_at(60), 1, 1, 1, 0, None),
    ]


def test_reconciliation_only_covers_minutes_with_counts_in_both_tables(report):
    raw_matches = [
        (0, "same", 1),
        (59.999, "same", 1),
        (1, "more", 1),
        (2, "raw", 1),
        (60, "same", 1),
    ]
    rollups = [
        (timestamp_at(3), "same", 2),
        (timestamp_at(3), "more", 4),
        (timestamp_at(3), "zero", 0),
        (timestamp_at(60), "same", None),
    ]
    matches = [
        (i, timestamp_at(seconds), *rest)
        for i, (seconds, *rest) in enumerate(raw_matches)
    ]

    assert rows(
        report(
            charts.rollup_reconciliation,
            pattern_matches=matches,
            pattern_rollups=rollups,
        )
    ) == [
        (timestamp_at(0), "more", 1, 4, 3, "differs"),
        (timestamp_at(0), "raw", 1, 0, -1, "raw_only"),
        (timestamp_at(0), "same", 2, 2, 0, "equal"),
        (timestamp_at(0), "zero", 0, 0, 0, "rollup_only"),
    ]


def test_pattern_outside_top_k_is_included_in_hourly_total_and_previous_hour_count(
    report,
):
    rollups = [(timestamp_at(3599.999), pattern, 2) for pattern in "abcdefghijk"] + [
        (timestamp_at(3600), "k", 5),
        (timestamp_at(10_800), "k", 0),
    ]

    actual = rows(report(charts.hourly_top_patterns, pattern_rollups=rollups))

    assert actual[9:] == [
        (timestamp_at(0), "j", 10, 2, 1 / 11, 0),
        (timestamp_at(3600), "k", 1, 5, 1, 2),
        (timestamp_at(10_800), "k", 1, 0, None, 0),
    ]


def test_percentiles_use_nearest_rank_and_skip_empty_seconds(report):
    rollups = [(timestamp_at(7 * total), "a", total) for total in range(1, 21)] + [
        (timestamp_at(0.1), "b", 2),
        (timestamp_at(0.9), "b", 2),
    ]

    actual = rows(report(charts.pattern_rate_percentiles, pattern_rollups=rollups))

    assert actual == [("a", 20, 10, 19, 20, 20), ("b", 1, 4, 4, 4, 4)]


def test_lifetimes_split_on_gaps_and_deduplicate_windows(report):
    records = [
        (60, "a", 5),
        (120, "a", 7),
        (120, "a", 9),
        (240, "a", None),
        (60, "", 1),
        (60, None, 1),
    ]

    result_df = report(
        rankings.pattern_lifetimes,
        ranked_patterns=[(timestamp_at(end), *rest, None) for end, *rest in records],
    )

    assert rows(result_df) == [
        ("a", timestamp_at(60), timestamp_at(120), 2, 9),
        ("a", timestamp_at(240), timestamp_at(240), 1, None),
    ]


def test_busiest_source_share_is_computed_over_all_sources(report):
    messages = [
        (i, 0, i, timestamp_at(0), source, make_payload("x x"))
        for i, source in enumerate("ddcba")
    ]

    result_df = report(
        matching.pattern_busiest_sources,
        log_messages=messages,
        ranked_patterns=[(timestamp_at(0), "x", 1, 1.0)],
    )

    assert rows(result_df) == [
        ("x", 1, "d", 2, 0.4, 4),
        ("x", 2, "a", 1, 0.2, 4),
        ("x", 3, "b", 1, 0.2, 4),
    ]


def test_larger_top_k_increases_coverage_and_match_row_count(report):
    messages = make_repeated_messages(
        (0, "a b", 300), (1, "c", 300), (2, "rare", 299), (60, "a b", 101)
    )

    actual = rows(report(matching.top_k_coverage_sweep, log_messages=messages))

    assert actual[:2] == [(1, 1000, 300, 300, 0.3), (5, 1000, 899, 1499, 0.899)]


def test_missed_onsets_only_include_first_ranked_window(report):
    messages = make_repeated_messages((5, "ab", 300), (3, "crab", 1), (60, "ab", 300))

    assert rows(report(matching.missed_pattern_onsets, log_messages=messages)) == [
        (timestamp_at(60), "ab", 301, timestamp_at(3))
    ]
