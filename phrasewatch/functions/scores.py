"""Pattern scoring and sort order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score(occurrence: Column, num_words: Column) -> Column:
    """Compute `occurrence * 2^num_words`. An extra word breaks even if the pattern retains half of its occurrences."""
    return occurrence * F.pow(F.lit(2.0), num_words)


def ranking_order() -> list[Column]:
    """Return the ranking sort keys. Tie-breakers make the result independent of arrival order."""
    return [
        F.desc_nulls_last("score"),
        F.desc_nulls_last("occurrence"),
        F.asc_nulls_last("pattern"),
    ]
