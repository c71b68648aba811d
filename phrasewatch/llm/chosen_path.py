"""Candidate generation for a similarity join, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is represented by
a MinHash signature of its shingles. A run starts with all sets in one bucket. Each bucket selects 1 / threshold
signature slots on average and assigns each of its sets to one child bucket per selected slot, keyed by the set's value
in that slot. Two sets at the threshold therefore share one child in expectation, while less similar sets tend to be
separated. The recursion stops at

- a small bucket, where signatures are compared pairwise;
- a dense bucket, whose sets are too similar to be separated by splitting and all become candidates;
- the maximum depth, where every remaining bucket is treated as dense. Without this limit, each extra level would
  require more runs, without bound.

Runs are repeated until a pair at the threshold is found with the target recall. Runs in the same batch share their
shuffles. Large buckets are only counted, sampled and filtered, so arbitrary bucket skew is safe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.llm.blocks import map_blocks
from phrasewatch.llm.shingles import BYTES_PER_SLOT, SIGNATURE_SIZE, label_components
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import top_per_group
from phrasewatch.session import materialize, materialize_as_parquet

_DENSITY_SAMPLE_SIZE = 32
_TYPICAL_DEPTH = 3
_SETS_PER_BLOCK = 1 << 16
_SKETCH_BATCH_SIZE = 64


class _SplitLevel(NamedTuple):
    """The result of splitting all active buckets once. The last two fields are None if there are no large buckets."""

    in_small_buckets: DataFrame
    dense_edges: DataFrame | None = None
    to_split: DataFrame | None = None


@dataclass(frozen=True)
class ChosenPathSearch:
    """A search for pairs with a Jaccard similarity of at least `threshold`.

    `recall` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs. Buckets
    of up to `small_bucket` sets are compared by brute force, and no bucket is split more than `max_depth` times.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 1024
    max_depth: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.small_bucket >= 2
            and self.max_depth >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1, small_bucket >= 2 and max_depth >= 1"
            )

    def candidate_edges(self, sets: DataFrame) -> DataFrame:
        """Return (`node`, `other`) edges that connect all candidate pairs, given rows of `set_id` and `sample`.

        Each bucket emits fewer edges than it has sets, regardless of how many of them are similar.
        """
        initial_runs = self._runs_needed([], min(_TYPICAL_DEPTH, self.max_depth))
        levels = list(self._recurse(sets, range(initial_runs)))
        if len(levels) > _TYPICAL_DEPTH:
            # Deeper runs have lower recall. Only sets still active beyond the typical depth need extra runs.
            remaining_sets = materialize(
                levels[_TYPICAL_DEPTH - 1]
                .to_split.select("set_id", "sample")
                .distinct()
            )
            extra_runs = self._runs_needed([len(levels)] * initial_runs, self.max_depth)
            levels += self._recurse(
                remaining_sets, range(initial_runs, initial_runs + extra_runs)
            )
        small_bucket_members = reduce(
            DataFrame.union, (level.in_small_buckets for level in levels)
        )
        dense_edges = [
            level.dense_edges for level in levels if level.dense_edges is not None
        ]
        return reduce(
            DataFrame.union, dense_edges, self._brute_force(small_bucket_members, sets)
        ).distinct()

    def miss_probability(self, depths: list[int]) -> float:
        """Return an upper bound on the probability that runs of the given depths all miss a pair at the threshold."""
        match_counts = np.arange(SIGNATURE_SIZE + 1)
        extra_prob, min_children = math.modf(1 / self.threshold)
        miss_by_depth = [np.zeros(len(match_counts))]
        for _ in range(max(depths, default=0)):
            child_miss = 1 - match_counts / SIGNATURE_SIZE * (1 - miss_by_depth[-1])
            miss_by_depth.append(
                child_miss**min_children * (1 - extra_prob + extra_prob * child_miss)
            )
        miss_probs = np.prod([miss_by_depth[depth] for depth in depths], axis=0)
        return float(
            np.dot(
                self._agreement_odds(),
                np.where(match_counts < self.least_agreement, 1, miss_probs),
            )
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching slots for a candidate pair. Uses half of the false-negative budget, 1 - `recall`."""
        return sum(
            cum_prob <= (1 - self.recall) / 2
            for cum_prob in accumulate(self._agreement_odds())
        )

    def _agreement_odds(self) -> list[float]:
        """Return the binomial probabilities that a pair at the threshold matches in exactly 0, 1, 2, ... slots."""
        p, q = self.threshold, 1 - self.threshold
        return [
            math.comb(SIGNATURE_SIZE, k) * p**k * q ** (SIGNATURE_SIZE - k)
            for k in range(SIGNATURE_SIZE + 1)
        ]

    def _runs_needed(self, completed_depths: list[int], depth: int) -> int:
        num_runs = 1
        while (
            self.miss_probability(completed_depths + [depth] * num_runs)
            > 1 - self.recall
        ):
            num_runs += 1
        return num_runs

    def _recurse(self, sets: DataFrame, runs: range) -> Iterator[_SplitLevel]:
        root_paths = F.array(
            *(F.xxhash64(F.lit(self.seed), F.lit(run)) for run in runs)
        )
        members = sets.select("set_id", "sample", F.explode(root_paths).alias("path"))
        for depth in range(1, self.max_depth + 1):
            children = members.select(
                "set_id", "sample", F.explode(self._child_paths()).alias("path")
            )
            large_buckets = materialize(
                children.groupBy("path")
                .count()
                .filter(F.col("count") > self.small_bucket)
            )
            if large_buckets.isEmpty():
                yield _SplitLevel(children.select("path", "set_id"))
                return
            with_counts = join_lookup(
                children, large_buckets, ["path"], "left", spread_by=["set_id"]
            )
            large_members = materialize_as_parquet(
                with_counts.filter(F.col("count").isNotNull()).drop("count")
            )
            hubs = large_members.groupBy("path").agg(F.min("set_id").alias("hub"))
            leaf_buckets = (
                hubs if depth == self.max_depth else self._dense_buckets(large_members)
            )
            with_hubs = join_lookup(
                large_members, leaf_buckets, ["path"], "left", spread_by=["set_id"]
            )
            members = with_hubs.filter(F.col("hub").isNull())
            yield _SplitLevel(
                in_small_buckets=with_counts.filter(F.col("count").isNull()).select(
                    "path", "set_id"
                ),
                dense_edges=with_hubs.filter(F.col("set_id") != F.col("hub")).select(
                    "set_id", "hub"
                ),
                to_split=members,
            )

    def _child_paths(self) -> Column:
        """Return a set's child paths. Slot selection depends only on the path, so it is consistent within a bucket."""
        path = F.col("path")

        def child_path(child_index: int) -> Column:
            slot = F.pmod(F.hash(path, F.lit(child_index)), F.lit(SIGNATURE_SIZE))
            slot_bytes = [
                F.substring("sample", slot + byte * SIGNATURE_SIZE + 1, 1)
                for byte in range(BYTES_PER_SLOT)
            ]
            return F.xxhash64(path, F.lit(child_index), *slot_bytes)

        extra_prob, min_children = math.modf(1 / self.threshold)
        has_extra = F.shiftrightunsigned(F.xxhash64(path), 11) < extra_prob * 2**53
        return F.slice(
            F.array(*map(child_path, range(int(min_children) + 1))),
            1,
            int(min_children) + has_extra.cast("int"),
        )

    def _dense_buckets(self, members: DataFrame) -> DataFrame:
        """Return buckets whose randomly sampled sets average at least `least_agreement` matching slots.

        Each bucket's `hub` is its smallest sampled `set_id`.
        """

        def count_matching_slots(left: Column, right: Column) -> Column:
            slots = F.sequence(F.lit(1), F.lit(SIGNATURE_SIZE))
            return F.size(
                F.filter(
                    slots,
                    lambda slot: F.substring(left, slot, 1)
                    == F.substring(right, slot, 1),
                )
            )

        with_sample_key = members.select(
            "path", F.xxhash64("path", "sample").alias("draw"), _sketch(), "set_id"
        )
        buckets = (
            top_per_group(
                with_sample_key,
                ["path"],
                [F.col("draw"), F.col("set_id")],
                _DENSITY_SAMPLE_SIZE,
            )
            .groupBy("path")
            .agg(
                F.min("set_id").alias("hub"),
                F.sort_array(F.collect_list(F.struct("draw", "sketch"))).alias("drawn"),
            )
        )
        sketches = F.col("drawn.sketch")
        num_pairs = F.size("drawn") - 1
        match_counts = F.zip_with(
            F.slice(sketches, 1, num_pairs),
            F.slice(sketches, 2, num_pairs),
            count_matching_slots,
        )
        total_matches = F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x)
        return buckets.filter(total_matches >= num_pairs * self.least_agreement).select(
            "path", "hub"
        )

    def _brute_force(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Compare sketches pairwise within each bucket.

        Most sets are in singleton buckets, which are dropped before joining the sketches.
        """
        buckets = (
            members.groupBy("path")
            .agg(F.collect_list("set_id").alias("ids"))
            .filter(F.size("ids") > 1)
            .select("path", F.explode("ids").alias("set_id"))
            .join(sets.select("set_id", _sketch()), "set_id")
            .groupBy("path")
            .agg(
                F.sort_array(F.collect_list(F.struct("set_id", "sketch"))).alias("sets")
            )
        )
        find_edges = partial(_find_bucket_edges, least_agreement=self.least_agreement)
        edges = map_blocks(
            F.col("sets"),
            find_edges,
            "array<struct<node: bigint, other: bigint>>",
            _SETS_PER_BLOCK,
        )
        return buckets.select(F.inline(edges))


def _sketch() -> Column:
    return F.substring("sample", 1, SIGNATURE_SIZE).alias("sketch")


def _find_bucket_edges(buckets: pa.Array, least_agreement: int) -> pa.Array:
    """Return, per bucket, an edge from each set to the smallest id in its connected component of candidate pairs."""
    sets = buckets.flatten()
    ids = sets.field("set_id").to_numpy()
    sketches = np.frombuffer(
        b"".join(sets.field("sketch").to_pylist()), np.uint8
    ).reshape(-1, SIGNATURE_SIZE)
    offsets = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
    roots = np.concatenate(
        [
            start + _cluster_sketches(sketches[start:end], least_agreement)
            for start, end in pairwise(offsets)
        ]
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    edges = pa.StructArray.from_arrays(
        [ids[non_roots], ids[roots[non_roots]]], ["node", "other"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(non_roots, offsets).astype(np.int32), edges
    )


def _cluster_sketches(sketches: np.ndarray, least_agreement: int) -> np.ndarray:
    adjacency = np.zeros((len(sketches), len(sketches)), bool)
    for start in range(0, len(sketches), _SKETCH_BATCH_SIZE):
        end = start + _SKETCH_BATCH_SIZE
        match_counts = (sketches[start:end, None] == sketches[:end]).sum(
            axis=2, dtype=np.uint8
        )
        adjacency[start:end, :end] = match_counts >= least_agreement
    return label_components(len(sketches), *np.nonzero(adjacency))
