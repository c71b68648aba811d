"""Row ids that increase across written batches and are assigned without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
_PARTITION_ID_BITS = 22


def increasing_id(after: int) -> Column:
    """Generate a unique id greater than `after`.

    The partition id occupies the low bits, so a batch consumes ids in proportion to its largest partition. The id
    space allows about 2^41 rows per partition, summed over all batches.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return (
        F.lit(after + 1).cast("long")
        + F.shiftleft(row_index, _PARTITION_ID_BITS)
        + F.spark_partition_id()
    )
