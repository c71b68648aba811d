"""Time series charts and alerts over the stored match counts.

Rows are first aggregated per pattern and period. This limits skew: each pattern then has at most one row per period,
regardless of its share of the matches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    SECOND,
    add_seconds,
    to_micros,
    period_index,
)
from phrasewatch.operators.ordering import top_per_group, with_trailing_sums
from phrasewatch.operators.rollups import filter_complete_rows, sum_per_period
from phrasewatch.settings import VIEWER_HORIZON_SECONDS

RATE_PERCENTILES = (50, 95, 99)


def sum_per_minute(rollups: DataFrame) -> DataFrame:
    """Sum `occurrence` per pattern and `minute_start`, omitting minutes without rollups."""
    return sum_per_period(rollups, "rollup_time", MINUTE, "minute_start")


def filter_known_time(rollups: DataFrame) -> DataFrame:
    """Keep rollups timestamped after the epoch, which is the sentinel for an unparseable payload time."""
    return rollups.filter(F.col("rollup_time") > F.timestamp_seconds(F.lit(0)))


def build_minute_chart(
    rollups: DataFrame, start: datetime, minutes: int = 60, top_k: int = 10
) -> DataFrame:
    """Build a zero-filled minute series with running totals for the top patterns. `start` must be minute-aligned."""
    start_time = F.lit(start)
    rollup_time = F.col("rollup_time")
    patterns = (
        sum_per_minute(
            rollups.filter(
                (rollup_time >= start_time)
                & (rollup_time < add_seconds(start_time, minutes * MINUTE))
            )
        )
        .groupBy("pattern")
        .agg(
            F.sum("occurrence").alias("total"),
            F.map_from_entries(
                F.collect_list(F.struct("minute_start", "occurrence"))
            ).alias("sums"),
        )
    )
    time_axis = F.transform(
        F.sequence(F.lit(0), F.lit(minutes - 1)),
        lambda offset: add_seconds(start_time, offset * MINUTE),
    )
    return (
        top_per_group(patterns, [], [F.desc("total"), F.asc("pattern")], top_k)
        .select("pattern", F.explode(time_axis).alias("minute_start"), "place", "sums")
        .withColumn(
            "occurrence", F.coalesce(F.try_element_at("sums", "minute_start"), F.lit(0))
        )
        .drop("sums")
        .withColumn(
            "running_total",
            F.sum("occurrence").over(
                Window.partitionBy("pattern").orderBy("minute_start")
            ),
        )
    )


def top_patterns_per_hour(rollups: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each hour's most matched patterns, with their share of the hourly total and their previous-hour count."""
    hourly_counts = sum_per_period(rollups, "rollup_time", HOUR, "hour_start")
    hourly_totals = hourly_counts.groupBy("hour_start").agg(
        F.sum("occurrence").alias("total")
    )
    previous_counts = hourly_counts.select(
        add_seconds("hour_start", HOUR).alias("hour_start"),
        "pattern",
        F.col("occurrence").alias("previous"),
    )
    return (
        top_per_group(
            hourly_counts,
            ["hour_start"],
            [F.desc("occurrence"), F.asc("pattern")],
            top_k,
        )
        .join(hourly_totals, "hour_start")
        .join(previous_counts, ["hour_start", "pattern"], "left")
        .select(
            "hour_start",
            "pattern",
            "place",
            "occurrence",
            F.try_divide("occurrence", "total").alias("hour_share"),
            F.coalesce("previous", F.lit(0)).alias("previous_occurrence"),
        )
    )


def trailing_totals(
    matches: DataFrame, horizon_seconds: int = VIEWER_HORIZON_SECONDS
) -> DataFrame:
    """For each second in which a pattern matched, compute its rolling sum over the horizon ending with that second."""
    per_second_counts = sum_per_period(matches, "match_time", SECOND, "second_start")
    return with_trailing_sums(
        per_second_counts.withColumn("second_no", period_index("second_start", SECOND)),
        {"trailing_occurrence": F.col("occurrence")},
        by=["pattern"],
        position="second_no",
        first=horizon_seconds - 1,
        last=0,
    ).select("pattern", "second_start", "occurrence", "trailing_occurrence")


def rate_percentiles(rollups: DataFrame) -> DataFrame:
    """Compute each pattern's exact percentiles of matches per active second from a histogram of per-second counts."""
    pattern_window = Window.partitionBy("pattern")
    histogram = (
        sum_per_period(rollups, "rollup_time", SECOND, "second_start")
        .groupBy("pattern", "occurrence")
        .agg(F.count("*").alias("seconds"))
        .withColumn(
            "up_to_here", F.sum("seconds").over(pattern_window.orderBy("occurrence"))
        )
        .withColumn("active_seconds", F.sum("seconds").over(pattern_window))
    )
    percentiles = [
        F.min(
            F.when(
                100 * F.col("up_to_here") >= n * F.col("active_seconds"),
                F.col("occurrence"),
            )
        ).alias(f"p{n}")
        for n in RATE_PERCENTILES
    ]
    peak = F.max("occurrence").alias("peak_per_second")
    return histogram.groupBy("pattern", "active_seconds").agg(*percentiles, peak)


def detect_spikes(
    rollups: DataFrame,
    baseline_minutes: int = 30,
    min_occurrence: int = 50,
    min_z: float = 4,
) -> DataFrame:
    """Find minutes where a pattern's z-score exceeds `min_z`. The trailing baseline counts empty minutes as zero."""
    # Use exact integer arithmetic until the square root, so a constant baseline has a standard deviation of exactly 0.
    exact_count = F.col("occurrence").cast("decimal(18,0)")
    total, n = F.col("total"), baseline_minutes
    scaled_stddev = F.sqrt(n * F.col("squares") - total * total)
    baselines = with_trailing_sums(
        sum_per_minute(rollups).withColumn(
            "minute_no", period_index("minute_start", MINUTE)
        ),
        {"total": exact_count, "squares": exact_count * exact_count},
        by=["pattern"],
        position="minute_no",
        first=baseline_minutes,
        last=1,
    )
    return baselines.select(
        "pattern",
        "minute_start",
        "occurrence",
        (total.cast("double") / n).alias("baseline_mean"),
        (scaled_stddev / n).alias("baseline_deviation"),
        (
            (n * exact_count - total).cast("double")
            / F.greatest(scaled_stddev, F.lit(float(n)))
        ).alias("z_score"),
    ).filter((F.col("occurrence") >= min_occurrence) & (F.col("z_score") > min_z))


def detect_silences(rollups: DataFrame, longer_than_seconds: int = 600) -> DataFrame:
    """Find long gaps between a pattern's rollups, including an `ongoing` gap from its last one to the end of the data.

    Rollups are bucketed into periods of `longer_than_seconds`. A qualifying gap cannot fit inside one period, so only
    the first and last timestamps of each period are compared.
    """
    valid_rollups = filter_known_time(filter_complete_rows(rollups))
    resume_time = F.lead("first_time").over(
        Window.partitionBy("pattern").orderBy("period")
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (
        valid_rollups.groupBy(
            "pattern", period_index("rollup_time", longer_than_seconds).alias("period")
        )
        .agg(
            F.min("rollup_time").alias("first_time"),
            F.max("rollup_time").alias("silent_from"),
        )
        .withColumn("resumes", resume_time)
        .withColumn(
            "silent_until",
            F.coalesce("resumes", valid_rollups.agg(F.max("rollup_time")).scalar()),
        )
        .filter(gap_micros > to_micros(longer_than_seconds))
        .select(
            "pattern",
            "silent_from",
            "silent_until",
            (gap_micros / MICROS_PER_SECOND).alias("silent_seconds"),
            F.col("resumes").isNull().alias("ongoing"),
        )
    )
