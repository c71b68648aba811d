"""Pattern mining plans: the recognizer, its variants, and diagnostic and tuning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phrasewatch.jobs.backfill import backfill_rankings, compare_profiles
from phrasewatch.jobs.maintenance import import_ranked
from phrasewatch.operators import growth, mining, sketches, trends, tuning
from phrasewatch.operators.lateness import rank_without_late_lines
from phrasewatch.operators.match_reports import find_unmatched_lines
from phrasewatch.operators.messages import file_lines
from phrasewatch.operators.mining import WINDOW_KEYS, RANKED_COLUMNS
from phrasewatch.operators.topic_health import source_or_unknown
from phrasewatch.plans import inputs
from phrasewatch.settings import MIN_OCCURRENCE, Settings
from phrasewatch.sources.store import Store
from phrasewatch.sources.tables import read_table
from phrasewatch.streaming.recognizer import (
    start_announcer,
    start_recognizer,
    start_sliding_recognizer,
)

_TOP_PATTERN_COLUMNS = ("pattern", "place", "occurrence", "score")


def recognizer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming recognizer and return the ranked table.

    Each one-minute window keeps its top 20 patterns with at least 300 occurrences. The matcher then searches for
    these patterns.
    """
    run = inputs.create_backlog_run(spark)
    start_recognizer(run, inputs.read_message_stream(spark, data_dir), Settings())
    return run.store.table("ranked").read().select(*RANKED_COLUMNS)


def top_patterns_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recognizer's output as a single batch query, without writing a table.

    This is the quickest way to explore the data retained in a topic.
    """
    return mining.recognize(inputs.lines(spark, data_dir))


def top_patterns_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top patterns over a five-minute window that slides every minute.

    A steady, low-rate message can reach the minimum occurrence over five minutes without ever reaching it in one.
    """
    run = inputs.create_backlog_run(spark)
    start_sliding_recognizer(
        run, inputs.read_message_stream(spark, data_dir), Settings()
    )
    return run.store.table("sliding_ranked").read()


def new_patterns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first window in which each pattern became frequent, excluding previously ranked patterns.

    A message that has never been frequent before is worth an alert, but only once.
    """
    run = inputs.create_backlog_run(spark)
    messages = inputs.read_message_stream(spark, data_dir)
    start_announcer(
        run,
        messages,
        Settings(),
        lambda: read_table(spark, data_dir, "ranked_patterns"),
    )
    return run.store.table("announcements").read()


def recognizer_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the windows retained in the topic and upsert them into a copy of the ranked table.

    Use this to recover from an outage or to include late data. `origin` distinguishes recomputed from stored rows.
    """
    store = Store.scratch(spark)
    import_ranked(read_table(spark, data_dir, "ranked_patterns"), store)
    backfill_rankings(inputs.messages(spark, data_dir), store, Settings())
    return store.table("ranked").read()


def recognizer_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank patterns, excluding the late records that a live run would have dropped.

    `late_occurrence` counts the occurrences that arrived after the 5-second watermark delay, which shows whether a
    backfill is worth running.
    """
    return rank_without_late_lines(inputs.messages(spark, data_dir))


def recognizer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking for each valid settings profile.

    Use this to compare settings files before deploying one. The lines are mined once for all profiles, and invalid
    profiles are logged.
    """
    return compare_profiles(
        inputs.messages(spark, data_dir), read_table(spark, data_dir, "job_settings")
    )


def line_word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into its words and their positions.

    Every pattern starts at one of these positions, so this helps explain why a phrase was or wasn't counted.
    """
    return mining.explode_word_positions(
        inputs.lines(spark, data_dir).select("message_id", "log")
    )


def frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent patterns per minute, before the top-k limit is applied.

    Use this to find a phrase that was expected in the ranking but was outranked.
    """
    return mining.frequent_patterns(inputs.lines(spark, data_dir), WINDOW_KEYS)


def pattern_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate, distinct and frequent patterns per minute and pattern length.

    If many patterns are still frequent at ten words, the word limit is truncating messages.
    """
    return tuning.length_profile(inputs.lines(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recognizer's results for five minimum occurrence thresholds.

    A threshold that is too high leaves some minutes without a full ranking; one that is too low only adds runtime.
    """
    return tuning.sweep_thresholds(inputs.lines(spark, data_dir))


def pattern_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the one-word extensions of each minute's frequent patterns.

    This explains why a ranked pattern ends where it does: many rare extensions indicate a variable field, while one
    common extension indicates more static text.
    """
    return growth.find_best_extensions(inputs.lines(spark, data_dir), WINDOW_KEYS)


def closed_top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each minute's closed patterns, excluding those that occur only as part of a longer pattern.

    Otherwise, sub-patterns of one long message can fill the entire top 20.
    """
    closed_patterns = growth.find_closed_patterns(
        frequent_patterns(spark, data_dir), WINDOW_KEYS
    )
    return mining.top_patterns(closed_patterns, WINDOW_KEYS).select(
        *RANKED_COLUMNS, "place"
    )


def longest_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's maximal frequent n-grams, ignoring the word limit.

    A frequent n-gram is maximal if no one-word extension at either end is also frequent. These complete messages
    are easier to read than overlapping fragments.
    """
    return growth.find_maximal_ngrams(inputs.lines(spark, data_dir), WINDOW_KEYS)


def pattern_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic's frequent patterns into families (connected components), one per message.

    Two patterns of at least four words are linked if removing the first or last word of one yields the other. Each
    family is named after its highest-scoring member.
    """
    return growth.group_into_families(
        mining.frequent_patterns(inputs.lines(spark, data_dir), [])
    )


def masked_top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each minute's patterns after masking IDs, timestamps and numbers.

    Every word that contains a digit is replaced with `<*>`, so a pattern can span a message's variable fields.
    """
    frequent = trends.masked_frequent_patterns(
        inputs.lines(spark, data_dir), WINDOW_KEYS
    )
    return mining.top_patterns(frequent, WINDOW_KEYS).select(*RANKED_COLUMNS)


def emerging_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns whose count spiked relative to the previous minute.

    The standard ranking is dominated by steady background noise. This one requires at least a threefold increase
    and scores only the gain.
    """
    return trends.find_rising_patterns(inputs.lines(spark, data_dir))


def top_patterns_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 patterns across the whole topic, with line and host counts.

    No time windows are applied. Use this for a first look at an unfamiliar log.
    """
    return trends.top_patterns_with_reach(
        inputs.lines(spark, data_dir), MIN_OCCURRENCE, top_k=100
    )


def top_patterns_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patterns per host.

    Hosts are counted separately and with a lower minimum occurrence, so low-volume hosts are still represented.
    """
    lines = inputs.lines(spark, data_dir).select(source_or_unknown(), "log")
    return mining.mine_top_patterns(
        lines, ["source_name"], min_occurrence=30, top_k=10
    ).select("source_name", *_TOP_PATTERN_COLUMNS)


def top_patterns_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five patterns per stored file.

    This summarizes a file's contents without shipping it to the topic.
    """
    lines = file_lines(inputs.files(spark, data_dir))
    return mining.mine_top_patterns(
        lines, ["file_id"], min_occurrence=10, top_k=5
    ).select("file_id", *_TOP_PATTERN_COLUMNS)


def source_signature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive patterns per host.

    Patterns are ranked by the host's share of all lines that contain them. A share near 1 suggests a local fault.
    """
    return trends.find_signature_patterns(
        inputs.lines(spark, data_dir), min_lines=30, top_k=5
    )


def unmatched_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 patterns among lines that match no active pattern.

    This reveals frequent activity that does not appear in any chart.
    """
    unmatched_lines = find_unmatched_lines(
        inputs.lines(spark, data_dir), inputs.load_active_patterns(spark, data_dir)
    )
    return mining.mine_top_patterns(unmatched_lines, [], top_k=50).select(
        *_TOP_PATTERN_COLUMNS
    )


def approx_frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters for each pattern length using sketches.

    Returns the patterns that account for at least 0.5% of all occurrences of their length. The threshold is
    relative, so it needs no tuning as the topic grows.
    """
    return sketches.find_heavy_hitters(inputs.lines(spark, data_dir))


def approx_distinct_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patterns, per minute and cumulatively.

    This is the number of counters needed without pruning. A sudden increase indicates a new variable field.
    """
    return sketches.estimate_distinct_patterns(inputs.lines(spark, data_dir))
