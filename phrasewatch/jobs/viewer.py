"""Incremental, cursor-based polling of the raw match table for viewers."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.operators.rollups import filter_complete_rows, delta_totals
from phrasewatch.session import materialize
from phrasewatch.settings import VIEWER_HORIZON_SECONDS
from phrasewatch.sources.database import Database
from phrasewatch.sources.store import Store


def poll_viewers(matches: DataFrame, polls: DataFrame, store: Store) -> DataFrame:
    """Return each viewer's totals since its cursor, and save the updated cursors to the `cursors` table.

    `polls` has the columns `viewer_id`, `polled_at` and a nullable `last_id`. Each viewer resumes from the greater of
    `last_id` and its saved cursor. The cursor doesn't advance if there are no new matches.
    """
    cursors_table = store.snapshot("cursors")
    saved_cursors = cursors_table.read()
    resumed_polls = polls.join(
        saved_cursors.withColumnRenamed("last_id", "saved_id"), "viewer_id", "left"
    ).withColumn("last_id", F.greatest("last_id", "saved_id"))
    totals = materialize(delta_totals(matches, resumed_polls))
    cursors = saved_cursors.union(polls.select("viewer_id", "last_id")).union(
        totals.select("viewer_id", "next_cursor")
    )
    cursors_table.write(
        cursors.groupBy("viewer_id").agg(F.max("last_id").alias("last_id"))
    )
    return totals


def poll_viewer(
    store: Store, viewer_id: int, database: Database | None = None
) -> DataFrame:
    """Return the `occurrence` total and `max_id` per `pattern` for recent matches since the viewer's last poll.

    If `database` is given, the aggregation is pushed down to it. Otherwise, only the batches appended to the store's
    table since the last poll are read.
    """
    matches_table = store.table("matches")
    bookmark = store.of_viewer(viewer_id).snapshot("bookmark")
    last_id, last_position = bookmark.read().first() or (-1, 0)
    after_time = datetime.now(UTC) - timedelta(seconds=VIEWER_HORIZON_SECONDS)
    if database:
        position = last_position
        totals = database.sum_matches(last_id, after_time)
    else:
        position = matches_table.position()
        appended = filter_complete_rows(matches_table.read_since(last_position))
        new_matches = appended.filter(
            (F.col("match_id") > last_id) & (F.col("match_time") > F.lit(after_time))
        )
        totals = new_matches.groupBy("pattern").agg(
            F.sum("occurrence").alias("occurrence"), F.max("match_id").alias("max_id")
        )
    totals = materialize(totals)
    if position != last_position or not totals.isEmpty():
        next_cursor = F.coalesce(F.max("max_id"), F.lit(last_id))
        bookmark.write(
            totals.agg(next_cursor.alias("last_id"), F.lit(position).alias("position"))
        )
    return totals
