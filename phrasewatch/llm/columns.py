"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_REGEX)).cast("long")


def doc_sort_key(doc_id: Column, tie_breaker: Column) -> Column:
    """Return a non-null sort key that orders by `doc_id` ascending, nulls last."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        tie_breaker.alias("tie_break"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_columns` alongside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_columns(
    packed_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `pack_columns` and append `results`, replacing any column of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns.update(
        {name: column.alias(name) for name, column in (results or {}).items()}
    )
    return packed_df.select(*columns.values())
