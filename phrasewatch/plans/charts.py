"""Plans over the stored matches and rollups: viewers, feeds, charts, alerts and table maintenance."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.jobs import maintenance
from phrasewatch.jobs.viewer import poll_viewers
from phrasewatch.operators import series
from phrasewatch.operators.correlations import find_correlated_patterns
from phrasewatch.operators.rollups import reconcile_rollups, summarize_retention
from phrasewatch.plans import inputs
from phrasewatch.sources.store import Store
from phrasewatch.sources.tables import read_table, stream_table
from phrasewatch.sources.topics import FolderTopic
from phrasewatch.streaming import consumers

DASHBOARD_START = datetime(2025, 3, 10, 23, 0, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 3, 10, 23, 58, tzinfo=UTC)


def viewer_delta_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's totals for recent matches stored since its cursor.

    The updated cursors are saved, so no viewer sees a match twice.
    """
    return poll_viewers(
        _read_matches(spark, data_dir),
        read_table(spark, data_dir, "viewer_cursors"),
        Store.scratch(spark),
    )


def match_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the match counts per 100 ms to a folder topic, and read them back.

    Consumers can subscribe to this small feed instead of polling the match table.
    """
    run = inputs.create_backlog_run(spark)
    topic = FolderTopic(run.store.root / "feed")
    consumers.start_match_feed(
        run, stream_table(spark, data_dir, "pattern_matches"), topic
    )
    return consumers.read_match_feed(topic.read())


def pattern_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored matches into the live per-pattern totals table and return it.

    The table gives each pattern's total count and first and last seen times without scanning the matches.
    """
    run = inputs.create_backlog_run(spark)
    consumers.start_pattern_totals(
        run, stream_table(spark, data_dir, "pattern_matches")
    )
    return run.store.snapshot("totals").read()


def pattern_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the match stream into bursts per pattern.

    A burst ends after a gap of more than 10 seconds, so an incident raises one alert instead of thousands.
    """
    run = inputs.create_backlog_run(spark)
    consumers.start_pattern_bursts(
        run, stream_table(spark, data_dir, "pattern_matches")
    )
    return run.store.table("bursts").read()


def rollup_rebuild_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the aggregated raw matches into a copy of the rollup table and return the result.

    Raw matches include late data, so their sums overwrite the stored ones. `origin` records whether each row was kept,
    inserted or replaced.
    """
    store = Store.scratch(spark)
    maintenance.import_rollups(_rollups(spark, data_dir), store)
    maintenance.rebuild_rollups(_read_matches(spark, data_dir), store)
    return store.table("rollups").read().drop("rollup_time")


def match_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive expired rows from a copy of the match table, and summarize the archived and retained rows.

    Viewers have a five-minute lookback, so older rows only slow down polling.
    """
    store = Store.scratch(spark)
    maintenance.import_matches(_read_matches(spark, data_dir), store)
    maintenance.archive_matches(store, cutoff)
    return summarize_retention(
        store.table("archived_matches").read(), store.table("matches").read()
    )


def rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the minute, hour and day rollup tables and return their union.

    Multi-week charts read these instead of per-second rollups. Each row keeps its peak per-second count, so short
    spikes stay visible.
    """
    store = Store.scratch(spark)
    maintenance.build_tiers(_rollups(spark, data_dir), store)
    tier_dfs = (
        store.table(f"{grain}_rollups").read().select(F.lit(grain).alias("grain"), "*")
        for grain in maintenance.TIER_SECONDS
    )
    return reduce(DataFrame.unionByName, tier_dfs)


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rollups against the raw matches, per minute and pattern.

    For minutes covered by both tables, a difference means that matches were lost or double-counted.
    """
    return reconcile_rollups(_rollups(spark, data_dir), _read_matches(spark, data_dir))


def dashboard_minute_series(
    spark: SparkSession, data_dir: str, start: datetime = DASHBOARD_START
) -> DataFrame:
    """Return a one-hour, per-minute time series for each of the ten most matched patterns.

    Missing minutes are zero-filled and each series has a running total, so it can be plotted directly.
    """
    return series.build_minute_chart(_rollups(spark, data_dir), start)


def hourly_top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most matched patterns per hour.

    Each row includes the pattern's share of the hour and its count in the previous hour, for use as a shift summary.
    """
    return series.top_patterns_per_hour(_rollups(spark, data_dir))


def trailing_five_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pattern's rolling total over the viewer's five-minute lookback, at every second it matched.

    Use it to backtest an alert threshold before it goes live.
    """
    return series.trailing_totals(_read_matches(spark, data_dir))


def pattern_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pattern's percentile and peak matches per second.

    Percentiles are exact and cover only seconds with matches. Use them to set chart scales and alert thresholds.
    """
    return series.rate_percentiles(_rollups(spark, data_dir))


def pattern_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a pattern's match count spikes above its baseline from the preceding 30 minutes.

    A spike has at least 50 matches and is more than four standard deviations above the baseline mean.
    """
    return series.detect_spikes(_rollups(spark, data_dir))


def pattern_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than ten minutes in which a known pattern did not appear.

    A stopped heartbeat produces no line to match. A gap that extends to the end of the data is flagged `ongoing`.
    """
    return series.detect_silences(_rollups(spark, data_dir))


def pattern_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of patterns whose per-minute counts are correlated.

    Pairs with a correlation of at least 0.5 may share a root cause, even if they never appear in the same line.
    """
    return find_correlated_patterns(_rollups(spark, data_dir))


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pattern_matches")


def _rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pattern_rollups")
