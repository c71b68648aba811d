"""Find patterns whose per-minute time series are correlated."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.times import MINUTE, period_index
from phrasewatch.operators.ordering import with_global_rank
from phrasewatch.operators.series import sum_per_minute
from phrasewatch.session import materialize

# A tile covers two blocks of patterns over one time span. These sizes cap each block's matrix at 16 MB.
PATTERNS_PER_BLOCK = 1_024
MINUTES_PER_SPAN = 2_048

_PARTIAL_SUMS_SCHEMA = "left bigint, right bigint, number bigint, total double, squares double, products array<double>, shared array<int>"


def find_correlated_patterns(
    rollups: DataFrame, min_correlation: float = 0.5, min_shared_minutes: int = 10
) -> DataFrame:
    """Compute exact Pearson correlations over all minutes that have rollups, treating missing counts as 0.

    A self-join on the minute would produce too many rows, so this uses block matrix multiplication. Patterns are
    indexed and split into blocks, each task multiplies the pattern-by-minute matrices of two blocks over one time span,
    and the partial products are summed across spans. A longer history therefore increases the number of tasks but not
    their size. Only pairs that meet both thresholds are emitted as rows.
    """
    counts = materialize(sum_per_minute(rollups))
    num_minutes = counts.select("minute_start").distinct().count()
    value = F.col("occurrence").cast("double")
    row_count = F.count("*")
    has_variance = (F.min(value) < F.max(value)) | (
        (row_count < num_minutes) & (F.max(value) != 0)
    )
    candidates = (
        counts.groupBy("pattern")
        .agg((has_variance & (row_count >= min_shared_minutes)).alias("can"))
        .filter("can")
    )
    indexed = with_global_rank(candidates, [F.col("pattern")]).select(
        "pattern", (F.col("place") - 1).alias("number")
    )
    patterns = materialize(indexed)
    pattern_count = patterns.count()
    block_size = max(1, min(PATTERNS_PER_BLOCK, pattern_count))
    span_size = MINUTES_PER_SPAN

    def compute_partial_sums(tile: pa.Table) -> pa.Table:
        """Compute each pattern's sums over the span, plus the left block's dot products with the right block."""
        left = tile["left"][0].as_py()
        right = tile["right"][0].as_py()
        pattern_ids, rows = np.unique(tile["number"].to_numpy(), return_inverse=True)
        values, present = np.zeros((2, len(pattern_ids), span_size))
        (
            values[rows, tile["minute"].to_numpy()],
            present[rows, tile["minute"].to_numpy()],
        ) = (tile["value"].to_numpy(), 1)
        is_left = pattern_ids // block_size == left
        is_right = pattern_ids // block_size == right
        products, shared = np.zeros((2, len(pattern_ids), block_size))
        pairs = np.ix_(is_left, pattern_ids[is_right] % block_size)
        products[pairs], shared[pairs] = (
            values[is_left] @ values[is_right].T,
            present[is_left] @ present[is_right].T,
        )
        offsets = np.append(0, np.cumsum(is_left * block_size)).astype(np.int32)
        return pa.table(
            {
                "left": np.full(len(pattern_ids), left),
                "right": np.full(len(pattern_ids), right),
                "number": pattern_ids,
                "total": values.sum(axis=1),
                "squares": np.square(values).sum(axis=1),
                "products": pa.ListArray.from_arrays(
                    offsets, products[is_left].ravel()
                ),
                "shared": pa.ListArray.from_arrays(
                    offsets, shared[is_left].ravel().astype(np.int32)
                ),
            }
        )

    def compute_correlations(
        partial_sums: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Accumulate two blocks' partial sums one batch at a time and yield the pairs that meet the thresholds."""
        (totals, squares), (products, shared) = np.zeros((2, 2, block_size)), np.zeros(
            (2, block_size, block_size)
        )
        for batch in partial_sums:
            blocks = batch["left"][0].as_py(), batch["right"][0].as_py()
            block, offset = np.divmod(batch["number"].to_numpy(), block_size)
            for side, mask in enumerate(block == block_id for block_id in blocks):
                np.add.at(totals[side], offset[mask], batch["total"].to_numpy()[mask])
                np.add.at(
                    squares[side], offset[mask], batch["squares"].to_numpy()[mask]
                )
            for sums, name in ((products, "products"), (shared, "shared")):
                np.add.at(
                    sums,
                    offset[block == blocks[0]],
                    batch[name].flatten().to_numpy().reshape(-1, block_size),
                )
        # Padding in the last block has zero variance, so its correlations are NaN and get filtered out.
        var_products = np.outer(*(num_minutes * squares - totals * totals))
        correlations = (num_minutes * products - np.outer(*totals)) / np.sqrt(
            np.where(var_products > 0, var_products, np.nan)
        )
        meets_thresholds = (correlations >= min_correlation) & (
            shared >= min_shared_minutes
        )
        a, b = np.nonzero(
            np.triu(meets_thresholds, 1) if blocks[0] == blocks[1] else meets_thresholds
        )
        pair_ids = {"a": blocks[0] * block_size + a, "b": blocks[1] * block_size + b}
        yield pa.record_batch(
            {
                **pair_ids,
                "correlation": correlations[a, b],
                "shared_minutes": shared[a, b].astype(int),
            }
        )

    block = F.floor(F.col("number") / block_size)
    other_block = F.col("partner").cast("long")
    return (
        counts.join(patterns, "pattern")
        .withColumn(
            "partner",
            F.explode(
                F.sequence(F.lit(0), F.lit(math.ceil(pattern_count / block_size) - 1))
            ),
        )
        .select(
            F.least(block, other_block).alias("left"),
            F.greatest(block, other_block).alias("right"),
            period_index("minute_start", span_size * MINUTE).alias("span"),
            F.pmod(period_index("minute_start", MINUTE), F.lit(span_size)).alias(
                "minute"
            ),
            "number",
            value.alias("value"),
        )
        .groupBy("left", "right", "span")
        .applyInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("left", "right")
        .applyInArrow(
            compute_correlations,
            "a bigint, b bigint, correlation double, shared_minutes bigint",
        )
        .join(patterns.toDF("pattern_a", "a"), "a")
        .join(patterns.toDF("pattern_b", "b"), "b")
        .select("pattern_a", "pattern_b", "correlation", "shared_minutes")
    )
