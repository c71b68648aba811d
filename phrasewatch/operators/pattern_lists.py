"""Parse and validate manually maintained pattern lists: headerless CSV whose first field is the untrimmed pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.functions.text import first_csv_field


def parse_pattern_list(csv_rows: DataFrame) -> DataFrame:
    """Return the distinct non-empty patterns parsed from `csv_row`."""
    return (
        csv_rows.select(first_csv_field(F.col("csv_row")).alias("pattern"))
        .filter(F.col("pattern") != "")
        .distinct()
    )


def validate_pattern_lists(pattern_lists: DataFrame) -> DataFrame:
    """Return each row's `pattern` and `status`: `unclosed` (quote), `empty`, `repeat` (within its list) or `ok`."""
    first_field = first_csv_field(F.col("csv_row"))
    parsed_rows = pattern_lists.withColumns(
        {
            "pattern": F.nullif(first_field, F.lit("")),
            "unclosed": F.col("csv_row").isNotNull() & first_field.isNull(),
        }
    )
    first_occurrences = parsed_rows.groupBy("list_name", "pattern").agg(
        F.min("row_id").alias("first_row_id")
    )
    status = (
        F.when(F.col("unclosed"), "unclosed")
        .when(F.col("pattern").isNull(), "empty")
        .when(F.col("row_id") > F.col("first_row_id"), "repeat")
        .otherwise("ok")
    )
    return parsed_rows.join(first_occurrences, ["list_name", "pattern"], "left").select(
        "row_id", "list_name", "pattern", status.alias("status")
    )
