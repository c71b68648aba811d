"""Order-dependent operations (top-k, running totals, lag/lead) that avoid sorting a whole group in one task."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasewatch.session import materialize

_BLOCKS_PER_TASK = 8
_MAX_BLOCKS = 1 << 16
_IDS_PER_PARTITION = 1 << 33


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank as `place`.

    Each task keeps only `limit` rows per group before the final shuffle. Spark does this automatically up to
    `windowGroupLimitThreshold`; for larger limits, the step is added explicitly.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("place", row_number).filter(F.col("place") <= limit)

    if not by:
        return rank_and_limit(df.orderBy(*order).limit(limit), by)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("task", F.spark_partition_id()), [*by, "task"]
        ).drop("task")
    return rank_and_limit(df, by)


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    value: Column,
    *,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    position: Column,
    block_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column`: the aggregate of `value` over the group's rows with a smaller `position`, or null if none.

    `position` must be an integer. Each block of `block_size` positions is scanned independently, and only one partial
    aggregate per block is scanned across the group. `aggregate` must therefore be valid on its own partial results
    (as sum and max are), and `merge` combines two such results. The columns in `by` must not be null.
    """
    keys = [*by, "block"]
    with_blocks = df.withColumn("block", position - F.pmod(position, F.lit(block_size)))

    def aggregate_preceding(
        values: Column, partition_keys: Sequence[str], order: Column
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(order)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.when(
            F.count(values).over(preceding_window) > 0,
            aggregate(values).over(preceding_window),
        )

    block_prefixes = (
        with_blocks.groupBy(*keys)
        .agg(aggregate(value).alias("summary"))
        .select(
            *keys,
            aggregate_preceding(F.col("summary"), by, F.col("block")).alias("carried"),
        )
    )
    prior_blocks_agg = F.col("carried")
    in_block_agg = F.col("within")
    return (
        with_blocks.withColumn("within", aggregate_preceding(value, keys, position))
        .join(block_prefixes, keys)
        .withColumn(
            output_column,
            F.coalesce(
                merge(prior_blocks_agg, in_block_agg), prior_blocks_agg, in_block_agg
            ),
        )
        .select(*df.columns, output_column)
    )


def with_global_rank(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based global row number, `place`. Rows are range-partitioned, and only partition sizes are combined."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )
    with_preceding_counts = with_preceding_aggregate(
        sorted_df,
        "ahead",
        F.lit(1),
        aggregate=F.sum,
        merge=operator.add,
        position=F.col("position"),
        block_size=_IDS_PER_PARTITION,
    )
    return with_preceding_counts.select(
        *df.columns, (F.coalesce("ahead", F.lit(0)) + 1).alias("place")
    )


def balanced_block_id(df: DataFrame, sort_key: Column) -> Column:
    """Return a block id expression that splits `df` into consecutive `sort_key` ranges of roughly equal row count.

    The key must be a unique array of longs. Range boundaries are a bounded sample of keys chosen by hash, so they
    adapt to data skew and are deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_count = min(num_partitions * _BLOCKS_PER_TASK, _MAX_BLOCKS)
    sampled_rows = (
        df.select(sort_key.alias("key"))
        .orderBy(F.xxhash64("key"))
        .limit(block_count)
        .collect()
    )
    return range_index(sort_key, [row.key for row in sampled_rows], "array<bigint>")


def range_index(
    key: Column, boundaries: Collection, key_type: str = "bigint"
) -> Column:
    """Return the number of `boundaries` less than or equal to `key`, using binary search."""
    # Passing a single JSON string is much faster than creating one literal per number.
    sorted_boundaries = F.from_json(
        F.lit(json.dumps(sorted(boundaries))), f"array<{key_type}>"
    )
    halving_strides = F.lit(
        [1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(halving_strides, F.lit(0), advance)


def select_with_neighbours(
    df: DataFrame,
    column: str,
    *,
    wanted: Column,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Return the rows matching `wanted`, with `previous_<column>` and `next_<column>` from the unfiltered input.

    `column` must not be null, and `block` must split each group into ranges of `order`. Lag and lead are computed
    within each block; a second pass over only the first and last row of each block fills in the boundary values.
    """
    previous_column = f"previous_{column}"
    next_column = f"next_{column}"
    block_window = Window.partitionBy(*by, "block").orderBy(*order)
    lag = F.lag(column).over(block_window)
    lead = F.lead(column).over(block_window)
    is_boundary_row = F.col(previous_column).isNull() | F.col(next_column).isNull()
    return (
        df.withColumn("block", block)
        .withColumns({previous_column: lag, next_column: lead})
        .filter(wanted | is_boundary_row)
        .withColumn("block", F.when(~is_boundary_row, F.col("block")))
        .withColumns(
            {
                previous_column: F.coalesce(previous_column, lag),
                next_column: F.coalesce(next_column, lead),
            }
        )
        .filter(wanted)
        .drop("block")
    )


def with_trailing_sums(
    series: DataFrame,
    sums: dict[str, Column],
    *,
    by: Sequence[str],
    position: str,
    first: int,
    last: int,
) -> DataFrame:
    """Add rolling sums over the group's rows from `first` to `last` positions back, inclusive; 0 for an empty frame.

    Each series is split into blocks, and the tail of each block is replicated into the next. Each sum is the
    difference of two running totals, so its cost is independent of the frame length.
    """
    block_size = 16 * first
    current_position = F.col(position)
    block_start = current_position - F.pmod(current_position, F.lit(block_size))
    overlaps_next_block = current_position + first >= block_start + block_size
    target_blocks = F.when(
        overlaps_next_block, F.array(block_start, block_start + block_size)
    ).otherwise(F.array(block_start))
    block_window = Window.partitionBy(*by, "block").orderBy(position)

    def running_total(value: Column, lag: int) -> Column:
        return F.coalesce(
            F.sum(value).over(
                block_window.rangeBetween(Window.unboundedPreceding, -lag)
            ),
            F.lit(0),
        )

    return (
        series.withColumn("block", F.explode(target_blocks))
        .withColumns(
            {
                name: running_total(value, last) - running_total(value, first + 1)
                for name, value in sums.items()
            }
        )
        .filter(F.col("block") == block_start)
        .drop("block")
    )
