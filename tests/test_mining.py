from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from phrasewatch.functions.text import mask_numbers
from phrasewatch.operators import growth, mining, segments
from phrasewatch.operators.components import connected_components
from phrasewatch.session import session_settings
from tests import brute_force
from tests.support import timestamp_at, estimate_size_in_bytes, make_df, rows


def make_lines_df(spark, logs):
    return make_df(spark, "log string", [(log,) for log in logs])


def mine_frequent_patterns(spark, logs, min_occurrence):
    return dict(
        rows(
            mining.frequent_patterns(make_lines_df(spark, logs), [], min_occurrence),
            "pattern",
            "occurrence",
        )
    )


def generate_random_lines(seed, count=300):
    """Generate unevenly spaced lines of common and rare words, plus a repeated line that exceeds the word limit."""
    rng = Random(seed)
    common_words = ["a", "a", "b", "B", "c\td", "é", "é", "\x00", " ", "\U0001f600"]

    def generate_word():
        return (
            rng.choice(common_words)
            if rng.random() < 0.8
            else f"id{rng.randrange(300)}"
        )

    def generate_line():
        return "".join(
            rng.choice(["", " ", " ", " ", " ", "  "]) + generate_word()
            for _ in range(rng.randrange(14))
        )

    return (
        [generate_line() for _ in range(count)]
        + ["n o p q r s t u v w x y z "] * 6
        + ["", "  "]
    )


@pytest.fixture(params=["broadcast", "join"])
def vocabulary_lookup(request, monkeypatch):
    """Run a test with a broadcast vocabulary and with one that exceeds the broadcast threshold."""
    if request.param == "join":
        monkeypatch.setattr(segments, "MAX_BROADCAST_WORDS", 12)


def test_longer_patterns_rank_first_and_window_end_is_exclusive(spark):
    lines_df = make_df(
        spark,
        "record_time timestamp, log string",
        [
            (timestamp_at(0), "b a"),
            (timestamp_at(59.999), "b a c"),
            (timestamp_at(60), "b a"),
        ],
    )

    assert rows(mining.recognize(lines_df, min_occurrence=2, top_k=2)) == [
        (timestamp_at(60), "a", 2, 4.0),
        (timestamp_at(60), "b a", 2, 8.0),
    ]


def test_counts_overlapping_occurrences(spark):
    assert mine_frequent_patterns(spark, ["x x x"], 2) == {"x": 3, "x x": 2}


def test_inner_spaces_are_significant_and_outer_spaces_are_ignored(spark):
    assert mine_frequent_patterns(
        spark, ["a b", " a b  ", "a  b", "a\tb", None], 2
    ) == {"a": 3, "b": 3, "a b": 2}


def test_patterns_have_at_most_ten_words(spark):
    patterns = mine_frequent_patterns(spark, [" ".join("abcdefghijklmn")], 1)

    assert Counter(len(pattern.split()) for pattern in patterns) == {
        length: 15 - length for length in range(1, 11)
    }


@pytest.mark.parametrize("logs", [[], ["", None], ["all words are rare"]])
def test_returns_no_patterns_without_frequent_words(spark, logs):
    assert mine_frequent_patterns(spark, logs, 2) == {}


@pytest.mark.usefixtures("vocabulary_lookup")
class TestAgainstBruteForce:
    def test_counts_patterns_per_group(self, spark):
        logs_by_host = {
            "hot": generate_random_lines(1, 600),
            "cold": generate_random_lines(2, 60),
            None: generate_random_lines(3),
        }
        lines_df = make_df(
            spark,
            "host string, log string",
            [(host, log) for host in logs_by_host for log in logs_by_host[host]],
        )

        patterns_df = mining.frequent_patterns(lines_df, ["host"], 5)

        expected = [
            (host, *entry)
            for host, logs in logs_by_host.items()
            for entry in brute_force.count_frequent_patterns(logs, 5).items()
        ]
        assert Counter(rows(patterns_df, "host", "pattern", "occurrence")) == Counter(
            expected
        )

    def test_extension_counts_include_rare_extensions(self, spark):
        logs = generate_random_lines(4)

        extensions_df = growth.find_best_extensions(make_lines_df(spark, logs), [], 5)

        extension_counts = Counter(
            brute_force.immediate_subpatterns(pattern)[1]
            for pattern in brute_force.count_frequent_patterns(logs, 1)
        )
        base_patterns = brute_force.count_frequent_patterns(logs, 5, max_words=9)
        assert dict(rows(extensions_df, "pattern", "extensions")) == {
            base: extension_counts[base] for base in base_patterns
        }

    def test_lines_are_counted_once_per_pattern(self, spark):
        logs = generate_random_lines(5)
        lines_df = make_lines_df(spark, logs)

        counts_df = mining.count_lines_per_pattern(
            lines_df, [], segments.frequent_words(lines_df, [], 5)
        )

        expected = Counter(
            pattern
            for log in logs
            for pattern in set(brute_force.extract_patterns(log))
        )
        assert rows(counts_df.filter("line_count >= 5")) == sorted(
            entry for entry in expected.items() if entry[1] >= 5
        )


@pytest.mark.parametrize("by", [[], ["host"]])
def test_high_volume_input_prunes_words_that_cannot_reach_top_k(spark, by, monkeypatch):
    borderline_pattern = "a b c d e f g h i j"
    copies = {
        "x": 51_200,
        "y": 60_000,
        borderline_pattern: 101,
        "k l m n o p q r s t": 99,
    }
    lines_df = make_df(spark, "log string, copies bigint", copies.items()).withColumn(
        "host", F.lit("h")
    )
    vocabulary_sizes = []
    original_count_patterns = mining.count_patterns
    monkeypatch.setattr(
        mining,
        "count_patterns",
        lambda *args: vocabulary_sizes.append(args[2].count())
        or original_count_patterns(*args),
    )

    top_df = mining.mine_top_patterns(lines_df, by, min_occurrence=2, top_k=2)

    assert rows(top_df, "place", "pattern") == [(1, "y"), (2, borderline_pattern)]
    assert vocabulary_sizes == [12]


def test_maximal_ngrams_can_exceed_word_limit(spark):
    long_line = " ".join(f"w{i}" for i in range(90))
    logs = [
        long_line,
        f"a {long_line}",
        f"{long_line}  b",
        long_line[:200],
        "z " * 70,
        *generate_random_lines(6, 100),
    ]

    maximal_df = growth.find_maximal_ngrams(make_lines_df(spark, logs), [], 3)

    ngram_counts = brute_force.count_frequent_patterns(logs, 3, max_words=100)
    non_maximal = {
        subpattern
        for ngram in ngram_counts
        for subpattern in brute_force.immediate_subpatterns(ngram)
    }
    assert rows(maximal_df, "pattern", "occurrence") == sorted(
        entry for entry in ngram_counts.items() if entry[0] not in non_maximal
    )


def test_word_positions_use_code_points_and_suffix_includes_trailing_spaces(spark):
    positions_df = mining.explode_word_positions(
        make_lines_df(spark, ["  \U0001f600\tb  c ", "   "])
    )

    assert rows(positions_df) == [(1, "\U0001f600\tb", 3, 7), (2, "c", 8, 2)]


def test_mask_numbers_replaces_whole_words_containing_ascii_digits(spark):
    masked_df = make_lines_df(spark, [" 1 a2b  c\n3 ٥ x  "]).select(mask_numbers("log"))

    assert rows(masked_df) == [("<*> <*> <*> ٥ x",)]


def test_connected_components_span_partitions(spark):
    path_nodes = Random(1).sample(range(100, 300), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (7, 7),
    ]

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = dict(
            rows(
                connected_components(make_df(spark, "node bigint, other bigint", edges))
            )
        )

    assert roots == {
        **dict.fromkeys(range(101, 300), 100),
        **dict.fromkeys([50, *range(11, 40)], 10),
    }


def test_connected_components_size_estimate_does_not_grow_with_iterations(spark):
    edges_df = spark.range(12).select(
        F.col("id").alias("node"), (F.col("id") + 1).alias("other")
    )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = connected_components(edges_df)

    assert rows(roots_df) == [(node, 0) for node in range(1, 13)]
    assert estimate_size_in_bytes(roots_df) < 1e6
