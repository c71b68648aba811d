"""Arrow UDF helpers that process a column in size-bounded blocks, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from phrasewatch.llm.columns import sanitize_text

BLOCK_SIZE = 1 << 20


def map_blocks(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply `func` to a binary or array column in blocks of about `block_size` bytes or elements.

    Values are never split, so a block can exceed `block_size` by less than the size of one value.
    """

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_into_blocks(batch, block_size))

    return process_batches(values)


def map_texts(
    text: Column, func: Callable[[bytes], object], return_type: str
) -> Column:
    """Apply `func` to the full UTF-8 bytes of each text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_blocks(
        to_utf8_bytes(text),
        lambda block: pa.array(map(func, block.to_pylist()), arrow_type),
        return_type,
    )


def to_utf8_bytes(text: Column) -> Column:
    """Encode the full text as UTF-8 bytes, treating null as an empty string."""
    return sanitize_text(text).cast("binary")


def _split_into_blocks(batch: pa.Array, block_size: int) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    sizes = length_func(batch).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // block_size, return_index=True)
    for start, end in pairwise([*starts.tolist(), len(batch)]):
        yield batch[start:end]
