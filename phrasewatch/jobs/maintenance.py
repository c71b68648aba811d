"""Table maintenance: imports, compaction, rollup rebuilds, downsampling and archival."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import DAY, HOUR, MINUTE
from phrasewatch.operators.ranked_history import compact_windows
from phrasewatch.operators.rollups import (
    downsample_tier,
    key_by_second,
    merge_rebuilt_rollups,
    to_per_second_tier,
)
from phrasewatch.settings import Settings
from phrasewatch.sources.folder_tables import DailyTable
from phrasewatch.sources.store import Store

TIER_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def import_ranked(ranked: DataFrame, store: Store) -> None:
    """Overwrite the ranked table with rows in the `ranked_patterns` schema."""
    store.table("ranked").replace(ranked.withColumn("origin", F.lit("stored")))


def import_matches(matches: DataFrame, store: Store) -> None:
    """Overwrite the raw match table with rows in the `pattern_matches` schema."""
    store.table("matches").replace(
        matches.withColumns({"message_id": F.lit(None), "record_time": F.lit(None)})
    )


def import_rollups(rollups: DataFrame, store: Store) -> None:
    """Overwrite the rollup table with rows in the `pattern_rollups` schema, reduced to one per second and pattern."""
    store.table("rollups").replace(
        key_by_second(rollups, "rollup_time").withColumn("origin", F.lit("kept"))
    )


def compact_tables(store: Store) -> None:
    """Compact the small files appended by streaming jobs without changing any rows. Concurrent appends are safe."""
    for table in store.written_tables():
        if isinstance(table, DailyTable):
            table.compact()


def compact_ranked(store: Store, settings: Settings) -> None:
    """Repair the ranked table after restarts: drop duplicate and invalid rows, then rescore and keep the top k."""

    def compact(ranked: DataFrame) -> DataFrame:
        return compact_windows(
            ranked, settings.min_occurrence, settings.top_k
        ).withColumn("origin", F.lit("compacted"))

    store.table("ranked").rewrite(compact)


def rebuild_rollups(matches: DataFrame, store: Store) -> None:
    """Upsert per-second sums of raw matches into the rollup table, rewriting only the affected date partitions."""
    table = store.table("rollups")
    table.rewrite(
        lambda existing: merge_rebuilt_rollups(existing, matches),
        table.days_of(matches, "match_time"),
    )


def build_tiers(rollups: DataFrame, store: Store) -> None:
    """Write `minute_rollups`, `hour_rollups` and `day_rollups`, downsampling each from the previous tier."""
    previous_tier = to_per_second_tier(rollups)
    for grain, seconds in TIER_SECONDS.items():
        table = store.table(f"{grain}_rollups")
        table.replace(downsample_tier(previous_tier, seconds))
        previous_tier = table.read()


def archive_matches(store: Store, cutoff: datetime) -> None:
    """Move raw matches with `match_time` at or before `cutoff` from `matches` to `archived_matches`.

    Rows are archived before they are deleted, and ids already in the archive are skipped, so retrying a run that
    failed between the two steps neither loses nor duplicates rows.
    """
    matches_table = store.table("matches")
    archive_table = store.table("archived_matches")
    is_expired = F.col("match_time") <= F.lit(cutoff)

    def archive_expired_rows(df: DataFrame) -> DataFrame:
        expired = df.filter(is_expired)
        archive_table.append(
            expired.join(
                archive_table.read_span_of(expired),
                ["match_id", "match_time"],
                "left_anti",
            )
        )
        return df.filter(~is_expired)

    matches_table.rewrite(
        archive_expired_rows,
        matches_table.days_of(matches_table.read().filter(is_expired)),
    )
