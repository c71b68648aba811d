"""Build, merge and reconcile raw matches and their rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.ids import increasing_id
from phrasewatch.functions.times import MINUTE, SECOND, add_seconds, floor_time
from phrasewatch.operators.joins import with_matching_subscribers
from phrasewatch.operators.ordering import range_index
from phrasewatch.settings import VIEWER_HORIZON_SECONDS

# Maximum number of polls whose cursors and time cutoffs are serialized with the tasks (4 MB).
MAX_LISTED_POLLS = 1 << 18


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Keep the matches or rollups whose pattern and occurrence are both non-null."""
    return df.filter(F.col("pattern").isNotNull() & F.col("occurrence").isNotNull())


def sum_per_period(
    df: DataFrame, time_column: str, seconds: float, period_column: str
) -> DataFrame:
    """Sum `occurrence` per pattern and non-empty period, with the period start in `period_column`."""
    period_start = floor_time(time_column, seconds).alias(period_column)
    return (
        filter_complete_rows(df)
        .groupBy(period_start, "pattern")
        .agg(F.sum("occurrence").alias("occurrence"))
    )


def to_match_rows(matched_entries: DataFrame, after_id: int) -> DataFrame:
    """Convert matched entries to raw match rows, using the payload time and assigning IDs above `after_id`."""
    return matched_entries.withColumns(
        {
            "match_id": increasing_id(after_id),
            "match_time": F.col("payload_time"),
            "occurrence": F.lit(1),
        }
    )


def rollup_matches(matches: DataFrame) -> DataFrame:
    """Sum matches per pattern and second of record time, keeping the payload time of the first to arrive."""
    return matches.groupBy(
        floor_time("record_time", SECOND).alias("second_start"), "pattern"
    ).agg(
        F.min_by("match_time", "message_id").alias("rollup_time"),
        F.sum("occurrence").alias("occurrence"),
    )


def key_by_second(df: DataFrame, time_column: str) -> DataFrame:
    """Aggregate matches or rollups into one rollup row per pattern and second of `time_column`."""
    return (
        filter_complete_rows(df)
        .groupBy(floor_time(time_column, SECOND).alias("second_start"), "pattern")
        .agg(
            F.min(time_column).alias("rollup_time"),
            F.sum("occurrence").alias("occurrence"),
        )
    )


def merge_rebuilt_rollups(rollups: DataFrame, matches: DataFrame) -> DataFrame:
    """Upsert counts rebuilt from the raw matches into the rollups, keyed by second and pattern.

    `origin` indicates whether the row was `inserted`, `replaced` or `kept`.
    """
    raw_count = F.col("raw_occurrence")
    rollup_count = F.col("rollup_occurrence")
    return _outer_join_period_sums(matches, rollups, SECOND, "second_start").select(
        "second_start",
        "pattern",
        F.col("first_time").alias("rollup_time"),
        F.coalesce(raw_count, rollup_count).alias("occurrence"),
        F.when(raw_count.isNull(), "kept")
        .when(rollup_count.isNull(), "inserted")
        .otherwise("replaced")
        .alias("origin"),
    )


def reconcile_rollups(rollups: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare rollup and raw match counts per pattern, for the minutes present in both tables."""
    raw_count = F.col("raw_occurrence")
    rollup_count = F.col("rollup_occurrence")
    sums = _outer_join_period_sums(matches, rollups, MINUTE, "minute_start")
    coverage = sums.groupBy("minute_start").agg(
        ((F.count(raw_count) > 0) & (F.count(rollup_count) > 0)).alias("in_both")
    )
    status = (
        F.when(rollup_count.isNull(), "raw_only")
        .when(raw_count.isNull(), "rollup_only")
        .when(raw_count == rollup_count, "equal")
    ).otherwise("differs")
    return (
        sums.join(coverage.filter("in_both"), "minute_start", "left_semi")
        .withColumn("status", status)
        .fillna(0, ["raw_occurrence", "rollup_occurrence"])
        .select(
            "minute_start",
            "pattern",
            raw_count,
            rollup_count,
            (rollup_count - raw_count).alias("difference"),
            "status",
        )
    )


def to_per_second_tier(rollups: DataFrame) -> DataFrame:
    """Convert rollups to the tier schema expected by `downsample_tier`."""
    return sum_per_period(rollups, "rollup_time", SECOND, "period_start").withColumns(
        {"active_seconds": F.lit(1), "peak_per_second": F.col("occurrence")}
    )


def downsample_tier(tier: DataFrame, seconds: int) -> DataFrame:
    """Aggregate a tier into longer periods, with the total count, active seconds and peak per-second count."""
    return tier.groupBy(
        floor_time("period_start", seconds).alias("period_start"), "pattern"
    ).agg(
        F.sum("occurrence").alias("occurrence"),
        F.sum("active_seconds").alias("active_seconds"),
        F.max("peak_per_second").alias("peak_per_second"),
    )


def merge_totals(totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge new matches into the running totals per pattern."""
    increments = filter_complete_rows(matches).select(
        "pattern",
        "occurrence",
        F.col("match_time").alias("first_seen"),
        F.col("match_time").alias("last_seen"),
        F.col("match_id").alias("max_id"),
    )
    return (
        increments.unionByName(totals)
        .groupBy("pattern")
        .agg(
            F.sum("occurrence").alias("occurrence"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("max_id").alias("max_id"),
        )
    )


def delta_totals(
    matches: DataFrame, polls: DataFrame, horizon_seconds: int = VIEWER_HORIZON_SECONDS
) -> DataFrame:
    """For each poll and pattern, sum the matches after the viewer's `last_id` and within the horizon of `polled_at`.

    `next_cursor` is the highest ID the viewer has now seen. The oldest cursor and time cutoff are pushed down to the
    scan. Matches that fall between the same cursors and cutoffs are pre-aggregated before the join with the viewers.
    Above `MAX_LISTED_POLLS` polls, pre-aggregation is skipped; the result is the same.
    """
    viewers = polls.select(
        "viewer_id",
        F.coalesce("last_id", F.lit(-1)).alias("after_id"),
        add_seconds("polled_at", -horizon_seconds).alias("after_time"),
    )
    poll_count, min_id, min_micros = viewers.agg(
        F.count("*"), F.min("after_id"), F.unix_micros(F.min("after_time"))
    ).first()

    def is_after(cursor: Column, cutoff: Column) -> Column:
        return (F.col("match_id") > cursor) & (F.col("match_time") > cutoff)

    recent = filter_complete_rows(matches).filter(
        is_after(F.lit(min_id), F.timestamp_micros(F.lit(min_micros).cast("long")))
    )
    if poll_count <= MAX_LISTED_POLLS:
        recent = _preaggregate_between_cursors(recent, viewers)
    aggregates = [
        F.sum("occurrence").alias("occurrence"),
        F.max("max_id").alias("max_id"),
    ]
    return (
        with_matching_subscribers(
            recent,
            viewers,
            poll_count,
            lambda viewer: is_after(viewer["after_id"], viewer["after_time"]),
        )
        .withColumnRenamed("match_id", "max_id")
        .groupBy(F.col("audience.viewer_id").alias("viewer_ids"), "pattern")
        .agg(*aggregates)
        .withColumn("viewer_id", F.explode_outer("viewer_ids"))
        .filter(F.col("viewer_id").isNotNull())
        .groupBy("viewer_id", "pattern")
        .agg(*aggregates)
        .withColumn(
            "next_cursor", F.max("max_id").over(Window.partitionBy("viewer_id"))
        )
    )


def summarize_retention(archived: DataFrame, retained: DataFrame) -> DataFrame:
    """Count archived and retained rows and occurrences per pattern, treating a null pattern as an empty string."""
    combined = archived.withColumn("side", F.lit("archived")).unionByName(
        retained.withColumn("side", F.lit("kept"))
    )
    aggregates = []
    for side in ("archived", "kept"):
        is_side = F.col("side") == side
        aggregates.append(F.count_if(is_side).alias(f"{side}_rows"))
        aggregates.append(
            F.coalesce(F.sum(F.when(is_side, F.col("occurrence"))), F.lit(0)).alias(
                f"{side}_occurrence"
            )
        )
    return combined.groupBy(F.coalesce("pattern", F.lit("")).alias("pattern")).agg(
        *aggregates
    )


def _preaggregate_between_cursors(matches: DataFrame, viewers: DataFrame) -> DataFrame:
    """Aggregate each pattern's matches into buckets bounded by the viewers' cursors and time cutoffs."""
    cursors, cutoffs = viewers.agg(
        F.collect_set("after_id"), F.collect_set(F.unix_micros("after_time"))
    ).first()
    cursor_bucket = range_index(F.col("match_id") - 1, cursors).alias("cursors_passed")
    cutoff_bucket = range_index(F.unix_micros("match_time") - 1, cutoffs).alias(
        "horizons_passed"
    )
    return matches.groupBy("pattern", cursor_bucket, cutoff_bucket).agg(
        F.sum("occurrence").alias("occurrence"),
        F.max("match_id").alias("match_id"),
        F.max("match_time").alias("match_time"),
    )


def _outer_join_period_sums(
    matches: DataFrame, rollups: DataFrame, seconds: int, period_column: str
) -> DataFrame:
    """Full outer join both tables' sums per period and pattern, using a union so that only one shuffle is needed."""
    match_rows = filter_complete_rows(matches).withColumnsRenamed(
        {"match_time": "time", "occurrence": "raw"}
    )
    rollup_rows = filter_complete_rows(rollups).withColumnsRenamed(
        {"rollup_time": "time", "occurrence": "stored"}
    )
    return (
        match_rows.unionByName(rollup_rows, allowMissingColumns=True)
        .groupBy(floor_time("time", seconds).alias(period_column), "pattern")
        .agg(
            F.min("time").alias("first_time"),
            F.sum("raw").alias("raw_occurrence"),
            F.sum("stored").alias("rollup_occurrence"),
        )
    )
