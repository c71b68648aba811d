"""Forecast each pattern's per-minute match count from the preceding minutes using ridge autoregression."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import DAY, MINUTE, add_seconds, period_index
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.series import sum_per_minute
from phrasewatch.session import materialize


def forecast_rates(
    rollups: DataFrame, train_before: datetime, lags: int = 3, min_minutes: int = 10
) -> DataFrame:
    """Fit on the minutes before `train_before` and return `occurrence` and `forecast` for each remaining minute.

    Only minutes with rollups for some pattern are used, and a pattern needs rollups in at least `min_minutes` training
    minutes to get a model. The normal equations are plain sums, and a minute whose target and lags are all zero adds
    only to the sample count, so no pattern's series is ever zero-filled or collected into a single task.
    """
    series = materialize(sum_per_minute(rollups))
    minutes = series.select("minute_start").distinct()
    is_training = F.col("minute_start") < F.lit(train_before)
    day = period_index("minute_start", DAY)
    num_training_minutes, test_days = minutes.agg(
        F.count_if(is_training), F.collect_set(F.when(~is_training, day))
    ).first()

    lagged = (
        series.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lags))))
        .groupBy(
            "pattern",
            add_seconds("minute_start", F.col("lag") * MINUTE).alias("minute_start"),
        )
        .agg(
            *(
                F.max(F.when(F.col("lag") == lag, F.col("occurrence"))).alias(f"y{lag}")
                for lag in range(lags + 1)
            )
        )
    )
    target, *lag_features = (
        F.coalesce(f"y{lag}", F.lit(0)).cast("double") for lag in range(lags + 1)
    )
    features = [F.lit(1.0), *lag_features]
    gram = [F.sum(a * b) for a in features for b in features]
    gram[0] = F.lit(float(num_training_minutes))
    models = (
        lagged.join(minutes.filter(is_training), "minute_start", "left_semi")
        .groupBy("pattern")
        .agg(
            F.count("y0").alias("minutes"),
            F.array(*gram).alias("gram"),
            F.array(*(F.sum(feature * target) for feature in features)).alias(
                "moments"
            ),
        )
        .filter(F.col("minutes") >= min_minutes)
        .select(
            "pattern",
            _solve_ridge(F.col("gram"), F.col("moments"), len(features)).alias(
                "weights"
            ),
        )
    )

    forecast = sum(F.col("weights")[i] * feature for i, feature in enumerate(features))
    # Broadcast the test minutes, after a size check, so that output rows are generated in the models' partitions.
    models_by_day = models.withColumn(
        "day", F.explode(F.lit(test_days).cast("array<bigint>"))
    )
    return (
        join_lookup(
            models_by_day,
            minutes.filter(~is_training).withColumn("day", day),
            ["day"],
            spread_by=["pattern"],
        )
        .join(lagged.filter(~is_training), ["pattern", "minute_start"], "left")
        .select(
            "pattern",
            "minute_start",
            F.coalesce("y0", F.lit(0)).alias("occurrence"),
            forecast.alias("forecast"),
        )
    )


def _solve_ridge(gram: Column, moments: Column, num_features: int) -> Column:
    @F.arrow_udf("array<double>")
    def solve(gram_batch: pa.Array, moments_batch: pa.Array) -> pa.Array:
        lhs = gram_batch.flatten().to_numpy().reshape(
            -1, num_features, num_features
        ) + np.eye(num_features)
        rhs = moments_batch.flatten().to_numpy().reshape(-1, num_features, 1)
        try:
            weights = np.linalg.solve(lhs, rhs)
        except np.linalg.LinAlgError:
            # For a constant series with very large values, the penalty is lost to rounding and the matrix is singular.
            weights = np.linalg.pinv(lhs) @ rhs
        return pa.array(weights[:, :, 0].tolist(), pa.list_(pa.float64()))

    return solve(gram, moments)
