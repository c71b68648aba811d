"""Unsupervised detection of minutes whose pattern distribution deviates from the baseline.

Shares are square-root transformed so that rare and common patterns have the same sampling noise. The baseline is
each pattern's mean and variance of the transformed share over all minutes. Each pattern gets a z-score per minute,
whose denominator combines the pattern's own variance, the sampling noise of low-traffic minutes, and a floor that
keeps tiny shares from causing false positives. Higher traffic with the same distribution is not an anomaly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.models.regimes import compute_pattern_shares
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import with_global_rank
from phrasewatch.operators.series import filter_known_time
from phrasewatch.session import materialize

# A pattern is an outlier in a minute if it is at least this many standard deviations from its mean.
MIN_DEVIATIONS = 3.0
# Lower bound on the standard deviation of a square-root share.
DEVIATION_FLOOR = 0.02


def rank_anomalous_minutes(rollups: DataFrame) -> DataFrame:
    """Return one row per anomalous minute and outlier `pattern`.

    `place` ranks the minutes by `departure`, the L2 norm of their outlier patterns' absolute z-scores (`deviations`).
    `observed_share` and `normal_share` show whether a pattern spiked or dropped.
    """
    observed_shares = materialize(compute_pattern_shares(filter_known_time(rollups)))
    minutes = observed_shares.select("minute_start", "total").distinct()
    minute_count = max(minutes.count(), 1)
    mean_root = F.col("mean_root")
    mean_share = F.col("normal_share")
    baseline = materialize(
        observed_shares.groupBy("pattern").agg(
            (F.sum(F.sqrt("share")) / minute_count).alias("mean_root"),
            (F.sum("share") / minute_count).alias("normal_share"),
        )
    )
    # Only these patterns can be outliers when absent. Their squared means sum to at most 1, so there are under 300.
    expected_patterns = (
        baseline.filter(mean_root >= MIN_DEVIATIONS * DEVIATION_FLOOR)
        .agg(F.collect_list("pattern"))
        .scalar()
    )
    shares = (
        minutes.withColumn("expected", expected_patterns)
        .select(
            "minute_start",
            "total",
            F.explode("expected").alias("pattern"),
            F.lit(0.0).alias("share"),
        )
        .unionByName(observed_shares.drop("occurrence"))
        .groupBy("minute_start", "total", "pattern")
        .agg(F.max("share").alias("share"))
    )
    variance = (
        mean_share
        - mean_root * mean_root
        + 1 / (4 * F.col("total"))
        + DEVIATION_FLOOR**2
    )
    outliers = materialize(
        shares.join(baseline, "pattern")
        .withColumn("deviations", F.abs(F.sqrt("share") - mean_root) / F.sqrt(variance))
        .filter(F.col("deviations") >= MIN_DEVIATIONS)
    )
    scores = outliers.groupBy("minute_start", F.col("total").alias("occurrence")).agg(
        F.round(F.sqrt(F.sum(F.pow("deviations", 2))), 6).alias("departure")
    )
    ranked = with_global_rank(scores, [F.desc("departure"), F.asc("minute_start")])
    return join_lookup(outliers, ranked, ["minute_start"]).select(
        "place",
        "minute_start",
        "occurrence",
        "departure",
        "pattern",
        "deviations",
        F.col("share").alias("observed_share"),
        "normal_share",
    )
