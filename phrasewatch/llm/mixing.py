"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. Any allocation above `max_epochs` times the source's size is
capped, and the excess is redistributed to the other sources by weight until none exceeds its cap. Each source is then
repeated for its whole epochs, and the fractional epoch is sampled in seeded random order, stopping at the document
boundary nearest to the target.

The sampling plan is computed from three values per document. It remains a DataFrame with one row per source, since
there may be as many sources as hosts, and it is the only table that the texts are joined with.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.llm.columns import pack_columns, unpack_columns, word_count
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import with_global_rank, with_preceding_aggregate
from phrasewatch.session import materialize

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 62


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None matches documents with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources, sorted in code point order with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("there must be a weight, and none may be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("place") - 1) % len(weights)
        ]
        return with_global_rank(sources, [F.col("source").asc_nulls_last()]).select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: `budget` is a multiple of the corpus word count, and `max_epochs` caps each source."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")


def with_repeat_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its `repeats` in the mix.

    The word count sampled from a source is within half a document of its target. If the caps prevent allocating the
    full budget, every source with a positive weight gets its cap. The result is deterministic for a given seed,
    regardless of row order or partitioning.

    Documents with a null source are grouped as one source. A null or empty text has size 0, and a source with only
    such texts gets zero repeats. Rows with the same `doc_id` (including null), text and source all count towards the
    size, but are sampled together as one document. The four new columns overwrite existing columns of the same name.
    Empty input returns an empty result.
    """
    packed_docs = pack_columns(
        docs,
        # Wrap the source in a struct for a null-safe join key: structs with matching null fields compare equal.
        origin=F.struct(F.col("source").cast("string").alias("source")),
        size=word_count(F.col("text")),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _RANDOM_BITS
        ),
    )
    draws = materialize(
        packed_docs.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    )
    sources = (
        draws.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    targets = allocate_budget(config.weights(sources), config.budget, config.max_epochs)
    docs_with_plan = join_lookup(
        packed_docs, _plan_epochs(draws, targets), ["origin"], spread_by=["draw"]
    )

    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_columns(
        docs_with_plan,
        {**output_columns, "repeats": F.col("whole_epochs") + is_sampled.cast("long")},
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` by its count from `with_repeat_counts`, keeping only the original columns."""
    packed_docs = pack_columns(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("repeats").cast("int")))
    return unpack_columns(with_repeat_counts(packed_docs, config).select("row", copies))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target` = min(level * weight, cap) to a DataFrame with `source_size` and `weight` columns.

    The water-filling level rises on each iteration, as the excess from capped sources is redistributed to the others.
    """
    sources = materialize(sources)
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = level * weight > cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(level * weight, cap))
        level = remaining_budget / uncapped_weight
        prev_capped_count = capped_count


def _plan_epochs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's `whole_epochs` and fractional-epoch cutoff `last_draw` (null if nothing is sampled)."""
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    epochs = targets.select(
        "origin", "source_size", "target", whole_epochs.alias("whole_epochs")
    )
    # Use about sqrt(n) blocks to keep both the rows per block and the blocks per source small.
    block_count = math.isqrt(draws.count()) + 1
    running_totals = with_preceding_aggregate(
        draws,
        "ahead",
        F.col("size"),
        aggregate=F.sum,
        merge=operator.add,
        position=F.col("draw"),
        block_size=(1 << _RANDOM_BITS) // block_count,
        by=["origin"],
    )
    midpoint = F.coalesce("ahead", F.lit(0)) + F.col("size") / 2
    cutoffs = (
        join_lookup(running_totals, epochs, ["origin"])
        .filter(
            midpoint < F.col("target") - F.col("whole_epochs") * F.col("source_size")
        )
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
    return epochs.join(cutoffs, "origin", "left")
