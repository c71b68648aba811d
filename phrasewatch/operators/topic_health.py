"""Health reports for the log topic: throughput, and message quality and timestamp lag per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import MINUTE, SECOND, epoch_seconds, floor_time
from phrasewatch.operators.messages import decode_entries

UNKNOWN_SOURCE = "(unknown)"
LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}

# The quantile sketch has a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def source_or_unknown() -> Column:
    """Return `source_name`, with nulls replaced by `UNKNOWN_SOURCE`."""
    return F.coalesce("source_name", F.lit(UNKNOWN_SOURCE)).alias("source_name")


def quality_by_source(messages: DataFrame) -> DataFrame:
    """Per host, count messages with no log line, no timestamp or a blank line, and report the maximum line length."""
    return (
        decode_entries(messages)
        .groupBy(source_or_unknown())
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("log").isNull()).alias("unreadable"),
            F.count_if(F.col("status") == "no_timestamp").alias("untimed"),
            F.count_if(F.trim("log") == "").alias("blank"),
            F.max(F.length("log")).cast("long").alias("longest_line"),
        )
        .withColumn("unreadable_share", F.col("unreadable") / F.col("messages"))
    )


def throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Per minute, report message and byte totals, peak messages per second, the host count and the busiest host."""
    message_sizes = messages.select(
        floor_time("record_time", MINUTE).alias("minute_start"),
        floor_time("record_time", SECOND).alias("second"),
        "source_name",
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes"),
    )
    grouping_sets = [["minute_start", "second"], ["minute_start", "source_name"]]
    counts = message_sizes.groupingSets(
        grouping_sets, "minute_start", "second", "source_name"
    ).agg(F.count("*").alias("messages"), F.sum("bytes").alias("bytes"))

    def per_second_value(column: str) -> Column:
        return F.when(F.col("second").isNotNull(), F.col(column))

    source_sort_key = F.when(
        F.col("source_name").isNotNull(), F.struct(-F.col("messages"), "source_name")
    )
    return counts.groupBy("minute_start").agg(
        F.sum(per_second_value("messages")).alias("messages"),
        F.sum(per_second_value("bytes")).alias("payload_bytes"),
        F.max(per_second_value("messages")).alias("peak_per_second"),
        F.count("source_name").alias("sources"),
        F.min(source_sort_key)["source_name"].alias("busiest_source"),
    )


def estimate_shipping_lag(messages: DataFrame) -> DataFrame:
    """Estimate per-host quantiles of the lag, in seconds, from payload timestamp to record time."""
    lag = epoch_seconds("record_time") - F.col("stated_seconds")
    quantiles = F.percentile_approx(
        lag, list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        decode_entries(messages)
        .groupBy(source_or_unknown())
        .agg(F.count(lag).alias("messages"), quantiles.alias("lags"))
        .filter(F.col("messages") > 0)
        .select(
            "source_name",
            "messages",
            *(F.col("lags")[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )
