"""Cluster minutes into operating regimes by their pattern distribution.

Spark ML's k-means runs on fixed-size hashed features, so its centroids stay small regardless of the number of patterns.
The result is then validated, and refined if needed, in the original feature space, where centroids are DataFrames.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasewatch.operators.series import sum_per_minute
from phrasewatch.session import materialize

NUM_REGIMES = 4
# The clustering has converged once at most this fraction of the minutes is closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.01

_HASHED_DIMENSIONS = 1 << 12
_SEED = 1
# Squares are summed in fixed point, so that identical minutes get identical distances regardless of summation order.
_FIXED_POINT_SCALE = float(1 << 60)


def compute_pattern_shares(rollups: DataFrame) -> DataFrame:
    """Return the `occurrence`, minute `total` and `share` of that total for each minute and pattern with matches."""
    counts = sum_per_minute(rollups.filter(F.col("occurrence") > 0))
    totals = counts.groupBy("minute_start").agg(F.sum("occurrence").alias("total"))
    return counts.join(totals, "minute_start").withColumn(
        "share", F.col("occurrence") / F.col("total")
    )


def cluster_minutes(rollups: DataFrame, regimes: int = NUM_REGIMES) -> DataFrame:
    """Return each minute's `occurrence`, `regime` and `centre_distance`, the distance to its regime's centroid."""
    shares = materialize(compute_pattern_shares(rollups))
    assignments = _cluster_hashed_features(shares, regimes)
    while True:
        distances = materialize(
            _compute_centroid_distances(shares, assignments, regimes)
        )
        next_regime = _reassign_regimes(distances, regimes)
        if next_regime is None:
            distance = F.sqrt(F.get("squares", "regime") / _FIXED_POINT_SCALE).alias(
                "centre_distance"
            )
            return distances.select("minute_start", "occurrence", "regime", distance)
        assignments = distances.select("minute_start", next_regime.alias("regime"))


def _reassign_regimes(distances: DataFrame, regimes: int) -> Column | None:
    """Return each minute's regime for the next iteration, or None if the clustering has converged."""
    own_dist = F.get("squares", "regime")
    min_dist = F.array_min("squares")
    mix_key = F.col("mix_key")
    # Identical distributions share a key, so only a regime with at least two distinct keys can seed an empty regime.
    candidate = F.when(
        F.min(mix_key) < F.max(mix_key),
        F.max(F.struct(own_dist.alias("square"), mix_key)),
    )
    stats = (
        distances.groupBy("regime")
        .agg(
            F.count("*").alias("minutes"),
            F.count_if(own_dist > min_dist).alias("misplaced"),
            candidate.alias("spare"),
        )
        .collect()
    )
    empty_regimes = set(range(regimes)) - {row.regime for row in stats}
    farthest = max((row.spare for row in stats if row.spare), default=None)
    if empty_regimes and farthest:
        return F.when(mix_key == farthest.mix_key, min(empty_regimes)).otherwise(
            F.col("regime")
        )
    if sum(row.misplaced for row in stats) > MAX_MISASSIGNED_FRACTION * sum(
        row.minutes for row in stats
    ):
        return F.when(
            own_dist > min_dist, F.array_position("squares", min_dist).cast("int") - 1
        ).otherwise(F.col("regime"))
    return None


def _cluster_hashed_features(shares: DataFrame, regimes: int) -> DataFrame:
    """Assign each minute an initial `regime` by running k-means on feature-hashed pattern shares."""
    entries = F.sort_array(
        F.collect_list(
            F.struct("slot", (F.col("occurrence") / F.col("total")).alias("share"))
        )
    )
    vectors = materialize(
        shares.groupBy(
            "minute_start",
            "total",
            F.pmod(F.hash("pattern"), F.lit(_HASHED_DIMENSIONS)).alias("slot"),
        )
        .agg(F.sum("occurrence").alias("occurrence"))
        .groupBy("minute_start")
        .agg(entries.alias("entries"))
        .select(
            "minute_start",
            _sparse_vector(F.col("entries.slot"), F.col("entries.share")).alias(
                "features"
            ),
        )
        .sortWithinPartitions("minute_start")
    )
    if vectors.isEmpty():
        return vectors.select("minute_start", F.lit(0).alias("regime"))
    # The block solver fails if there are fewer distinct vectors than clusters.
    model = KMeans(
        k=regimes, seed=_SEED, maxIter=100, solver="row", predictionCol="regime"
    ).fit(vectors)
    return model.transform(vectors).select("minute_start", "regime")


def _sparse_vector(indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from its JSON representation, since no built-in function creates one."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(_HASHED_DIMENSIONS).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _compute_centroid_distances(
    shares: DataFrame, assignments: DataFrame, regimes: int
) -> DataFrame:
    """Return each minute's regime and `squares`, its squared distance to each centroid (null for an empty regime)."""
    regime_sizes = dict(assignments.groupBy("regime").count().collect())
    labeled = shares.join(assignments, "minute_start")

    def fixed_point_square(value: Column) -> Column:
        return (value * value * _FIXED_POINT_SCALE).cast("long")

    def mean_share(regime: int) -> Column:
        share_sum = F.sum(
            F.when(F.col("regime") == regime, F.col("share")).otherwise(0.0)
        )
        return F.try_divide(share_sum, F.lit(regime_sizes.get(regime, 0)))

    centroids = materialize(
        labeled.groupBy("pattern").agg(
            F.array(*map(mean_share, range(regimes))).alias("centre")
        )
    )
    coordinates = [F.col("centre")[regime] for regime in range(regimes)]
    # Start from the centroid's squared norm (its distance to the zero vector), then adjust for each pattern present.
    squared_norms = centroids.agg(
        *(F.sum(fixed_point_square(coord)) for coord in coordinates)
    ).first()
    squared_distances = [
        F.lit(squared_norm).cast("long")
        + F.sum(fixed_point_square(F.col("share") - coord) - fixed_point_square(coord))
        for squared_norm, coord in zip(squared_norms, coordinates)
    ]
    return (
        labeled.join(centroids, "pattern")
        .groupBy("minute_start", "regime")
        .agg(
            F.sum("occurrence").alias("occurrence"),
            F.array(*squared_distances).alias("squares"),
            F.bit_xor(F.xxhash64("pattern", "share")).alias("mix_key"),
        )
    )
