"""Suffix-based pattern counting is exact regardless of block boundaries and prunes rare patterns within each task."""

from collections import Counter

import pytest

from phrasewatch.operators import growth, mining, segments, suffixes, trends, tuning
from tests import brute_force
from tests.support import timestamp_at, make_df, rows
from tests.test_mining import generate_random_lines

LINES_BY_MINUTE = {
    timestamp_at(60): generate_random_lines(1),
    timestamp_at(120): generate_random_lines(2, 40),
    timestamp_at(240): generate_random_lines(3),
}
LINES_BY_MINUTE[timestamp_at(300)] = [
    "a",
    "a\tb",
    "a b",
    "k a",
    "k a\tb",
    "k  a",
    "k",
    "k",
    "j a",
    "j a\tb",
    "j",
    "j",
    "j",
]


@pytest.fixture
def lines(spark):
    values = [
        (window_end, log)
        for window_end, logs in LINES_BY_MINUTE.items()
        for log in [*logs, None]
    ]
    return make_df(spark, "window_end timestamp, log string", values)


@pytest.fixture(params=[400, suffixes.BLOCK_BYTES])
def any_block_size(request, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", request.param)


def spy_on_scans(monkeypatch, module) -> list:
    """Patch the module's scan_patterns and return a list that records the result of each call."""
    scans = []

    def recording_scan_patterns(*args, **kwargs):
        scans.append(suffixes.scan_patterns(*args, **kwargs))
        return scans[-1]

    monkeypatch.setattr(module, "scan_patterns", recording_scan_patterns)
    return scans


def count_distinct_patterns() -> int:
    return sum(
        len(brute_force.count_frequent_patterns(logs, 1))
        for logs in LINES_BY_MINUTE.values()
    )


@pytest.mark.usefixtures("any_block_size")
def test_length_profile_matches_brute_force(lines):
    counts_by_key = {}
    for window_end, logs in LINES_BY_MINUTE.items():
        for pattern, count in brute_force.count_frequent_patterns(logs, 1).items():
            counts_by_key.setdefault(
                (window_end, len(brute_force.words(pattern))), []
            ).append(count)

    expected = [
        (*key, sum(counts), len(counts), sum(n >= 5 for n in counts), max(counts))
        for key, counts in counts_by_key.items()
    ]
    assert Counter(rows(tuning.length_profile(lines, 5))) == Counter(expected)


def test_length_profile_is_empty_for_blank_lines(lines):
    assert rows(tuning.length_profile(lines.filter("trim(log) = ''"))) == []


def test_length_profile_scan_emits_aggregates_instead_of_patterns(lines, monkeypatch):
    scans = spy_on_scans(monkeypatch, tuning)

    tuning.length_profile(lines)

    assert scans[0].count() < count_distinct_patterns() / 5


@pytest.mark.usefixtures("any_block_size")
@pytest.mark.parametrize("broadcast_words", [segments.MAX_BROADCAST_WORDS, 3])
def test_sliding_windows_match_brute_force(lines, monkeypatch, broadcast_words):
    monkeypatch.setattr(segments, "MAX_BROADCAST_WORDS", broadcast_words)
    expected = []
    for second in range(60, 600, 60):
        logs = [
            log
            for offset in (0, 60, 120)
            for log in LINES_BY_MINUTE.get(timestamp_at(second - offset), [])
        ]
        expected += [
            (timestamp_at(second), *entry)
            for entry in brute_force.count_frequent_patterns(logs, 8).items()
        ]

    result_df = mining.sliding_frequent_patterns(lines, 3, 8)

    assert rows(result_df, "window_end", "pattern", "occurrence") == sorted(expected)


def test_sliding_window_scan_prunes_rare_patterns(lines, monkeypatch):
    scans = spy_on_scans(monkeypatch, mining)

    mining.sliding_frequent_patterns(lines, 5, 30)

    assert scans[0].count() < count_distinct_patterns() / 2


@pytest.mark.usefixtures("any_block_size")
def test_signatures_count_each_line_once_and_totals_include_hosts_below_threshold(
    lines,
):
    line_counts = Counter(
        (source, pattern)
        for source in LINES_BY_MINUTE
        for log in LINES_BY_MINUTE[source]
        for pattern in set(brute_force.extract_patterns(log))
    )

    result_df = trends.find_signature_patterns(
        lines.toDF("source_name", "log"), min_lines=5, top_k=900
    )

    expected = [
        (*key, count, sum(line_counts[source, key[1]] for source in LINES_BY_MINUTE))
        for key, count in line_counts.items()
        if count >= 5
    ]
    assert rows(
        result_df, "source_name", "pattern", "source_lines", "all_lines"
    ) == sorted(expected)


def test_signature_scan_prunes_patterns_rare_on_every_host(lines, monkeypatch):
    scans = spy_on_scans(monkeypatch, mining)

    trends.find_signature_patterns(
        lines.toDF("source_name", "log"), min_lines=10, top_k=5
    )

    assert scans[0].count() < count_distinct_patterns() / 10


@pytest.fixture
def heavy_load(monkeypatch):
    """Lower the size thresholds so small inputs take the heavy-load path, and return the recorded scan results."""
    monkeypatch.setattr(mining, "MAX_EXPANDED_WORDS", 10)
    monkeypatch.setattr(suffixes, "WORDS_PER_TASK", 250)
    return spy_on_scans(monkeypatch, mining)


@pytest.mark.usefixtures("any_block_size", "heavy_load")
def test_heavy_load_counts_each_group_separately_including_null_key(spark):
    logs_by_host = {
        "hot": generate_random_lines(1, 600),
        "cold": generate_random_lines(2, 60),
        None: generate_random_lines(3),
    }
    lines = make_df(
        spark,
        "host string, log string",
        [(host, log) for host in logs_by_host for log in logs_by_host[host]],
    )

    result_df = mining.frequent_patterns(lines, ["host"], 5)

    expected = [
        (host, *entry)
        for host, logs in logs_by_host.items()
        for entry in brute_force.count_frequent_patterns(logs, 5).items()
    ]
    assert Counter(rows(result_df, "host", "pattern", "occurrence")) == Counter(
        expected
    )


def test_heavy_load_ranks_per_profile_without_materializing_rare_patterns(
    spark, lines, heavy_load
):
    profiles_df = make_df(
        spark, "job_settings", [("low", "patternMinOccurrence = 7\ntopKnum = 900")]
    )

    result_df = tuning.recognize_per_profile(lines, tuning.parse_profiles(profiles_df))

    expected = [
        (window_end, *entry)
        for window_end, logs in LINES_BY_MINUTE.items()
        for entry in brute_force.count_frequent_patterns(logs, 7).items()
    ]
    assert rows(result_df, "window_end", "pattern", "occurrence") == sorted(expected)
    assert heavy_load[0].count() < count_distinct_patterns() / 10


@pytest.mark.usefixtures("any_block_size")
def test_best_extension_matches_brute_force_and_breaks_ties_by_code_point(lines):
    expected = []
    for window_end, logs in LINES_BY_MINUTE.items():
        extensions_by_prefix = {}
        for pattern, count in brute_force.count_frequent_patterns(logs, 1).items():
            extensions_by_prefix.setdefault(
                brute_force.immediate_subpatterns(pattern)[1], []
            ).append((-count, pattern))
        for prefix, count in brute_force.count_frequent_patterns(
            logs, 5, max_words=9
        ).items():
            negated_count, best_extension = min(
                extensions_by_prefix.get(prefix, []), default=(0, None)
            )
            expected.append(
                (
                    window_end,
                    prefix,
                    count,
                    len(extensions_by_prefix.get(prefix, [])),
                    best_extension,
                    -negated_count,
                    -2 * negated_count >= count,
                )
            )

    assert rows(growth.find_best_extensions(lines, mining.WINDOW_KEYS, 5)) == sorted(
        expected
    )


def test_extension_scan_aggregates_rare_extensions_per_prefix(spark, monkeypatch):
    scans = spy_on_scans(monkeypatch, growth)
    lines = make_df(
        spark, "log string", [(f"user u{user_id}",) for user_id in range(5000)]
    )

    assert rows(growth.find_best_extensions(lines, [], 5)) == [
        ("user", 5000, 5000, "user u0", 1, False)
    ]
    assert scans[0].count() < 1000


def test_heavy_load_scales_threshold_sweep_partitions_with_word_count(
    lines, heavy_load
):
    result_df = tuning.sweep_thresholds(lines, [3, 20])

    expected = [
        (
            threshold,
            sum(
                len(brute_force.count_frequent_patterns(logs, threshold))
                for logs in LINES_BY_MINUTE.values()
            ),
        )
        for threshold in (3, 20)
    ]
    assert rows(result_df, "min_occurrence", "frequent_pairs") == expected
    total_words = segments.total_occurrence(
        segments.frequent_words(lines, mining.WINDOW_KEYS, 3)
    )
    assert heavy_load[0].rdd.getNumPartitions() >= total_words / suffixes.WORDS_PER_TASK


def test_heavy_load_distributes_ungrouped_lines_across_tasks_despite_common_prefix(
    spark, heavy_load
):
    logs = [
        f"job has moved on to n{first} n{second}"
        for first in range(60)
        for second in range(60)
    ]

    result_df = growth.group_into_families(
        mining.frequent_patterns(make_df(spark, "log string", zip(logs)), [], 100)
    )

    family_head = "job has moved on to"
    assert rows(result_df) == [
        (pattern, 3600, family_head, 3)
        for pattern in ("has moved on to", "job has moved on", family_head)
    ]
    assert heavy_load[0].filter("pattern = 'job'").count() > 1
    assert heavy_load[0].count() < len(logs)
