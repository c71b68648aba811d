"""Pattern matching plans: the matcher, the jobs that use it, and match reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasewatch.functions.times import MINUTE
from phrasewatch.jobs.backfill import backfill_matches
from phrasewatch.jobs.chain import run_files_to_totals
from phrasewatch.operators import hindsight, match_reports
from phrasewatch.operators.pattern_lists import validate_pattern_lists
from phrasewatch.operators.rollups import sum_per_period
from phrasewatch.operators.sketches import estimate_pattern_reach
from phrasewatch.operators.topic_health import source_or_unknown
from phrasewatch.plans import inputs
from phrasewatch.settings import TOP_K, Settings
from phrasewatch.sources.store import Store
from phrasewatch.sources.tables import read_table
from phrasewatch.streaming.coupled import start_recognizer_and_matcher
from phrasewatch.streaming.matcher import (
    LatestPatternsMatcher,
    start_matcher,
    start_watch_list,
)


def matcher_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming matcher and return the raw match table.

    The table has one row per message and matching active pattern, stamped with the payload time. Viewers and all
    downstream aggregations are based on these rows.
    """
    matches = _run_matcher(spark, data_dir).table("matches").read()
    return matches.select("message_id", "pattern", "match_time", "occurrence")


def matcher_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming matcher and return the per-second rollup table.

    The table has one row per pattern and second regardless of input volume, which keeps chart queries fast.
    """
    return _run_matcher(spark, data_dir).table("rollups").read().drop("origin")


def recognize_and_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streaming jobs from an empty ranked table and return matched line counts per minute and pattern.

    No patterns are supplied up front: each minute's lines are matched against patterns mined from earlier minutes.
    """
    run = inputs.create_backlog_run(spark)
    messages = inputs.read_message_stream(spark, data_dir)
    start_recognizer_and_matcher(run, messages, messages, Settings())
    minute_counts = sum_per_period(
        run.store.table("rollups").read(), "second_start", MINUTE, "minute_start"
    )
    return minute_counts.withColumnRenamed("occurrence", "matched_lines")


def files_to_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the log files and return matched line and file counts per active pattern.

    Shipping, ranking and matching run in one batch. The minimum occurrence is lowered because the files have fewer
    lines per minute.
    """
    return run_files_to_totals(
        inputs.files(spark, data_dir), Store.scratch(spark), Settings(min_occurrence=30)
    )


def matcher_backfill_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the matcher, matching each line against the patterns ranked as of its record time.

    A live matcher's output depends on when it reloads patterns. The replay is deterministic, so it can backfill gaps.
    """
    store = Store.scratch(spark)
    ranked = read_table(spark, data_dir, "ranked_patterns")
    backfill_matches(inputs.messages(spark, data_dir), ranked, store, Settings())
    return store.table("replayed_matches").read()


def parse_pattern_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually maintained pattern lists and flag invalid and duplicate rows.

    A row's pattern is its first CSV field, untrimmed. Without validation, an unclosed quote would silently drop a
    pattern.
    """
    return validate_pattern_lists(read_table(spark, data_dir, "pattern_lists"))


def match_watch_list_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stream against the watch list and return match counts per minute.

    Some important phrases are too rare to ever be ranked, so operators list them manually.
    """
    run = inputs.create_backlog_run(spark)
    start_watch_list(
        run,
        inputs.read_message_stream(spark, data_dir),
        inputs.read_pattern_list(spark, data_dir, "watch"),
    )
    return run.store.table("watch_hits").read()


def match_pattern_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the first and last match time of each library pattern.

    Patterns with no matches are included because they are the candidates for removal.
    """
    return match_reports.summarize_pattern_usage(
        inputs.lines(spark, data_dir),
        inputs.read_pattern_list(spark, data_dir, "library"),
    )


def greedy_pattern_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 20 library patterns by greedy set cover.

    Each iteration picks the pattern that matches the most uncovered lines. The result makes a good watch list.
    """
    return match_reports.greedy_set_cover(
        inputs.lines(spark, data_dir),
        inputs.read_pattern_list(spark, data_dir, "library"),
    )


def pattern_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one watch list pattern is followed by another on the same host within five seconds.

    A high `follow_share` suggests that the first message is an early warning of the second.
    """
    return match_reports.count_pattern_sequences(
        inputs.lines(spark, data_dir),
        inputs.read_pattern_list(spark, data_dir, "watch"),
    )


def approx_pattern_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts and distinct line texts for each watch list pattern.

    A high match count alone could mean either one host repeating a line or a fleet-wide problem.
    """
    return estimate_pattern_reach(
        inputs.lines(spark, data_dir),
        inputs.read_pattern_list(spark, data_dir, "watch"),
    )


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each minute's lines that match an active pattern.

    Falling coverage means the charts are missing activity. `match_rows` measures the load on the match table.
    """
    return match_reports.coverage_per_minute(
        inputs.lines(spark, data_dir), inputs.load_active_patterns(spark, data_dir)
    )


def best_pattern_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each line with the longest active pattern it contains.

    Overlapping patterns count the same line several times. With one tag per line, the shares sum to 100%.
    """
    return match_reports.tag_with_longest_pattern(
        inputs.lines(spark, data_dir), inputs.load_active_patterns(spark, data_dir)
    )


def pattern_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest distinct lines for each active pattern.

    Use this to drill down from a chart series to the underlying log text.
    """
    return match_reports.get_latest_examples(
        inputs.lines(spark, data_dir), inputs.load_active_patterns(spark, data_dir)
    )


def pattern_busiest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts per active pattern, to distinguish one noisy host from a widespread problem.

    Each row includes the host's share of the pattern's matched lines. `sources` counts all hosts with a match.
    """
    lines = inputs.lines(spark, data_dir).select(source_or_unknown(), "log")
    return match_reports.get_top_sources(
        lines, inputs.load_active_patterns(spark, data_dir)
    )


def top_k_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line coverage and match row counts for five values of K.

    Each minute's lines are matched against that minute's own ranking. Choose the K at which coverage plateaus.
    """
    return hindsight.sweep_top_k(inputs.lines(spark, data_dir))


def missed_pattern_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that got a pattern ranked but were processed before the matcher loaded that pattern.

    These lines make up the first minute of every incident, which is missing from the charts.
    """
    return hindsight.find_missed_onsets(inputs.lines(spark, data_dir))


def match_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in which each active pattern matches only inside words.

    The recognizer counts whole words but the matcher searches for substrings, so a short pattern can produce false
    positives.
    """
    return match_reports.audit_word_boundaries(
        inputs.lines(spark, data_dir), inputs.load_active_patterns(spark, data_dir)
    )


def pattern_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of active patterns that match the same lines.

    Two patterns with a Jaccard similarity near 1 produce the same time series, so a chart needs only one of them.
    """
    return match_reports.compute_cooccurrence(
        inputs.lines(spark, data_dir), inputs.load_active_patterns(spark, data_dir)
    )


def match_context_lines(
    spark: SparkSession, data_dir: str, searched: str = "ERROR"
) -> DataFrame:
    """Return each line that contains the search text, with the previous and next lines from the same host.

    The cause of an error is often in the host's previous line, which can be far away in the topic because lines
    from different hosts are interleaved.
    """
    raw_messages = read_table(spark, data_dir, "log_messages")
    return match_reports.search_with_context(
        inputs.lines(spark, data_dir), searched, raw_messages
    )


def _run_matcher(spark: SparkSession, data_dir: str) -> Store:
    run = inputs.create_backlog_run(spark)
    matcher = LatestPatternsMatcher(
        lambda: read_table(spark, data_dir, "ranked_patterns"), TOP_K
    )
    start_matcher(run, inputs.read_message_stream(spark, data_dir), matcher)
    return run.store
