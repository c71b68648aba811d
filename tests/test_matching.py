from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from phrasewatch.operators import joins, matching
from phrasewatch.operators.active import get_active_patterns, with_matches_as_of
from phrasewatch.operators.match_reports import greedy_set_cover
from phrasewatch.operators.pattern_lists import validate_pattern_lists
from tests.support import timestamp_at, make_df, rows


@pytest.fixture(params=["one by one", "automaton", "shards"])
def any_method(request, monkeypatch):
    """Run a test with each matching strategy by overriding the pattern list size thresholds that select one."""
    monkeypatch.setattr(
        matching, "MAX_SCANNED_PATTERNS", 1_000 if request.param == "one by one" else 0
    )
    if request.param == "shards":
        monkeypatch.setattr(matching, "MAX_AUTOMATON_BYTES", 300)


def make_lines_and_patterns_dfs(spark, logs, patterns):
    lines_df = make_df(spark, "message_id bigint, log string", enumerate(logs))
    return lines_df, make_df(
        spark, "pattern string", [(pattern,) for pattern in patterns]
    )


@pytest.mark.usefixtures("any_method")
class TestEveryMethod:
    def test_matches_literal_substring_once_per_line(self, spark):
        logs = ["INFORM done", "x x x", "", None, "50%_*\\"]

        matches_df = matching.match_pattern_table(
            *make_lines_and_patterns_dfs(
                spark, logs, ["INFO", "info", "x", "%_*\\", "5_%"]
            )
        )

        assert rows(matches_df) == [(0, "INFO"), (1, "x"), (4, "%_*\\")]

    def test_overlapping_patterns_agree_with_python_substring_search(self, spark):
        rng = Random(1)
        logs = [
            "".join(rng.choices("aab é\U0001f600\x00", k=rng.randrange(60)))
            for _ in range(120)
        ]
        patterns = {
            log[start : start + size]
            for log in logs[:25]
            for start, size in [(0, 1), (3, 3), (2, 45)]
        } - {""}
        inputs = make_lines_and_patterns_dfs(spark, logs, patterns)

        expected = [
            tuple(sorted(pattern for pattern in patterns if pattern in log))
            for log in logs
        ]
        assert rows(matching.match_pattern_table(*inputs)) == [
            (n, text) for n, matched in enumerate(expected) for text in matched
        ]
        match_sets = {
            tuple(matched): count
            for matched, count in rows(matching.count_match_sets(*inputs))
            if matched
        }
        assert match_sets == Counter(filter(None, expected))

    def test_empty_pattern_list_matches_nothing(self, spark):
        assert (
            rows(
                matching.match_pattern_table(
                    *make_lines_and_patterns_dfs(spark, ["a"], [])
                )
            )
            == []
        )


def test_set_cover_breaks_ties_by_longer_pattern_and_stops_when_coverage_cannot_grow(
    spark,
):
    cover_df = greedy_set_cover(
        *make_lines_and_patterns_dfs(
            spark, ["ab", "ab", "ab c", "c", "other"], ["a", "ab", "c", "unused"]
        )
    )

    assert rows(cover_df) == [(1, "ab", 3, 3), (2, "c", 1, 4)]


def make_ranked_patterns_df(spark, timed_patterns):
    return make_df(
        spark,
        "ranked_patterns",
        [
            (timestamp_at(seconds), pattern, 300, 600.0)
            for seconds, pattern in timed_patterns
        ],
    )


def test_active_patterns_include_older_windows_when_recent_windows_have_few_rows(spark):
    ranked_df = make_ranked_patterns_df(
        spark, [(180, "a"), (120, "a"), (120, "b"), (60, "c"), (0, "d")]
    )

    assert get_active_patterns(ranked_df, top_k=2) == ["a", "b", "c"]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_as_of_matching_uses_only_patterns_active_at_record_time(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ranked_df = make_ranked_patterns_df(
        spark, [(0, "a"), (30.5, "b"), (120, None), (120, ""), (180, "c")]
    )
    times = [-0.001, 0, 30.499, 30.5, 120, 900_000]
    lines_df = make_df(
        spark,
        "record_time timestamp, log string",
        [(timestamp_at(seconds), "a b c") for seconds in times],
    )

    matches_df = with_matches_as_of(lines_df, ranked_df, top_k=1).select(
        "record_time", F.inline_outer("found")
    )

    assert rows(matches_df) == [
        (timestamp_at(-0.001), None, None),
        (timestamp_at(0), "a", timestamp_at(0)),
        (timestamp_at(30.499), "a", timestamp_at(0)),
        (timestamp_at(30.5), "a", timestamp_at(0)),
        (timestamp_at(30.5), "b", timestamp_at(30.5)),
        (timestamp_at(120), None, None),
        (timestamp_at(900_000), "c", timestamp_at(180)),
    ]


def test_pattern_is_parsed_from_first_csv_field_without_trimming(spark):
    cases = [
        (" a \\,note", " a \\", "ok"),
        ('"b,""c""" ignored,note', 'b,"c"', "ok"),
        ('d"e', 'd"e', "ok"),
        ('" a \\"', " a \\", "repeat"),
        ('"open""', None, "unclosed"),
        ('"",note', None, "empty"),
        (None, None, "empty"),
    ]
    pattern_lists_df = make_df(
        spark, "pattern_lists", [(i, "watch", case[0]) for i, case in enumerate(cases)]
    )

    assert [row[2:] for row in rows(validate_pattern_lists(pattern_lists_df))] == [
        case[1:] for case in cases
    ]
