"""Join large DataFrames to lookup tables that are usually small, checking their size before broadcasting."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.session import materialize

MAX_BROADCAST_BYTES = 64 << 20
NUM_SALTS = 32
SUBSCRIBERS_PER_PAGE = 256


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left equi-join that tolerates heavily skewed join keys in `rows`.

    The lookup is broadcast if its measured size is within `MAX_BROADCAST_BYTES`. Otherwise `rows` is salted by a hash
    of the `spread_by` columns (all columns by default), and the lookup is replicated for each salt.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(on), how)
    salted = rows.withColumn(
        "salt", F.pmod(F.hash(*(spread_by or rows.columns)), F.lit(NUM_SALTS))
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def with_matching_subscribers(
    rows: DataFrame,
    subscribers: DataFrame,
    subscriber_count: int,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add `audience`, an array of the subscriber structs that satisfy `predicate`, so one scan serves all subscribers.

    Subscribers are hashed into pages, and each row is emitted once per page. Rows with the same audience can be
    aggregated before being fanned out to individual subscribers.
    """
    page_count = max(1, math.ceil(subscriber_count / SUBSCRIBERS_PER_PAGE))
    pages = subscribers.groupBy(
        F.pmod(F.hash(*subscribers.columns), F.lit(page_count)).alias("page")
    ).agg(F.collect_list(F.struct(*subscribers.columns)).alias("members"))
    paged = rows.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(page_count - 1)))
    )
    return join_lookup(paged, pages, ["page"]).select(
        *rows.columns, F.filter("members", predicate).alias("audience")
    )
