"""Exact Jaccard similarities within clusters of candidate texts.

Each cluster is hash-partitioned into blocks of bounded size. A tile compares two blocks using a matrix product, so
each pair is evaluated in exactly one task. A tile can emit one row per text instead of one per pair, which avoids
quadratic output when there are thousands of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.llm.blocks import map_texts
from phrasewatch.llm.shingles import (
    distinct,
    label_components,
    intersection_sizes,
    shingle_hashes,
)
from phrasewatch.session import materialize

# Approximate upper limits on block size.
SHINGLES_PER_BLOCK = 1 << 20
TEXTS_PER_BLOCK = 1 << 10

_NUM_SALTS = 1 << 12


class _TilePairs(NamedTuple):
    """The similar pairs in one tile, as row indices."""

    first: np.ndarray
    second: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class TiledComparator:
    """Compares `members` (rows of `set_id`, `cluster`, `document`, `copies`, `size`), joining `text` from `texts`."""

    texts: DataFrame
    width: int
    threshold: float

    def summarize(
        self, members: DataFrame, is_probe: Column | bool = True
    ) -> DataFrame:
        """Return one row per tile and linked `set_id`, with its `linked_rows` count and `other`.

        `other` is the smallest id in the set's connected component within the tile. Two members are compared only if
        at least one of them is a probe.
        """
        schema = "set_id bigint, other bigint, linked_rows bigint"
        return materialize(
            self._per_tile(members, is_probe, _build_tile_summary, schema)
        )

    def pairs(self, members: DataFrame) -> DataFrame:
        """Return each similar pair once, as `doc_id`, `other_id` and `jaccard`."""
        return self._per_tile(
            members,
            True,
            _build_tile_pairs,
            "doc_id bigint, other_id bigint, jaccard double",
        )

    def loners(self, members: DataFrame) -> DataFrame:
        """Return the `set_id` of each member that shares too few shingles with its cluster to meet the threshold."""
        width = self.width
        hashes = map_texts(
            F.col("text"),
            lambda text: distinct(shingle_hashes(text, width)).view(int),
            "array<bigint>",
        )
        return (
            self.texts.join(members, "document")
            .select("cluster", "set_id", hashes.alias("hashes"))
            .withColumn("size", F.size("hashes"))
            .select("cluster", "set_id", "size", F.explode("hashes").alias("shingle"))
            .groupBy("cluster", "shingle")
            .agg(
                F.count("*").alias("holders"),
                F.max("set_id").alias("set_id"),
                F.max("size").alias("size"),
            )
            .filter(F.col("holders") == 1)
            .groupBy("set_id", "size")
            .agg(F.count("*").alias("own"))
            .filter((F.col("size") - F.col("own")) / F.col("size") < self.threshold)
            .select("set_id")
        )

    def _per_tile(
        self,
        members: DataFrame,
        is_probe: Column | bool,
        build_output: Callable[[pa.Table, _TilePairs], pa.Table],
        schema: str,
    ) -> DataFrame:
        width, threshold = self.width, self.threshold
        partner = F.explode(F.sequence(F.lit(0), F.col("partners") - 1)).alias(
            "partner"
        )
        return (
            self.texts.join(_in_blocks(members, is_probe), "document")
            .withColumn("doc_id", F.col("document.doc_id").cast("long"))
            .select("cluster", "block", partner, "set_id", "doc_id", "copies", "text")
            .groupBy(
                "cluster", F.least("block", "partner"), F.greatest("block", "partner")
            )
            .applyInArrow(
                lambda tile: build_output(tile, _compare_tile(tile, width, threshold)),
                schema,
            )
        )


def block_fraction() -> Column:
    """Return the fraction of a block that a set occupies, based on its `size`."""
    return F.least(
        F.greatest(F.col("size") / SHINGLES_PER_BLOCK, F.lit(1 / TEXTS_PER_BLOCK)),
        F.lit(1),
    )


def hash_salt(column: str) -> Column:
    """Return a deterministic salt in [0, `_NUM_SALTS`) for spreading a hot key's rows across partitions."""
    return F.pmod(F.hash(column), F.lit(_NUM_SALTS))


def with_group_aggregates(sets: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each set using a salted join. A group's row is replicated only for the salts it uses."""
    salted = sets.withColumn("salt", hash_salt("set_id"))
    groups = salted.groupBy(key).agg(*aggregates, F.collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def _in_blocks(members: DataFrame, is_probe: Column | bool) -> DataFrame:
    """Add each member's `block` and `partners`, the number of leading blocks in its cluster to compare it with.

    Probe blocks are numbered first.
    """
    probe = F.col("is_probe")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    with_block_counts = with_group_aggregates(
        members.withColumn("is_probe", F.lit(is_probe)),
        "cluster",
        F.ceil(F.sum(F.when(probe, block_fraction()).otherwise(0))).alias(
            "probe_blocks"
        ),
        F.ceil(F.sum(F.when(~probe, block_fraction()).otherwise(0))).alias(
            "other_blocks"
        ),
    )
    id_hash = F.xxhash64("set_id")
    block = F.when(probe, F.pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(id_hash, other_blocks)
    )
    num_partners = F.when(probe, probe_blocks + other_blocks).otherwise(probe_blocks)
    return with_block_counts.withColumns(
        {"block": block, "partners": num_partners}
    ).filter(probe_blocks > 0)


def _compare_tile(tile: pa.Table, width: int, threshold: float) -> _TilePairs:
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    if not len(left) or not len(right):
        return _TilePairs(left[:0], right[:0], np.empty(0))
    sets = [distinct(shingle_hashes(text.as_py(), width)) for text in tile["text"]]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersections = intersection_sizes(
        [sets[row] for row in left], [sets[row] for row in right]
    )
    jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
    is_similar = jaccard >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if block[0] == partner[0] else is_similar
    )
    return _TilePairs(left[rows], right[columns], jaccard[rows, columns])


def _build_tile_summary(tile: pa.Table, links: _TilePairs) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    linked_rows = np.zeros(len(ids), np.int64)
    np.add.at(linked_rows, links.first, copies[links.second])
    np.add.at(linked_rows, links.second, copies[links.first])
    order = np.argsort(ids)
    ranks = np.argsort(order)
    root_ids = ids[order][
        label_components(len(ids), ranks[links.first], ranks[links.second])
    ][ranks]
    return pa.table(
        {"set_id": ids, "other": root_ids, "linked_rows": linked_rows}
    ).filter(linked_rows > 0)


def _build_tile_pairs(tile: pa.Table, links: _TilePairs) -> pa.Table:
    ids = tile["doc_id"]
    return pa.table(
        {
            "doc_id": ids.take(links.first),
            "other_id": ids.take(links.second),
            "jaccard": links.jaccard,
        }
    )
