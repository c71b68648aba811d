"""Connected components by alternating star contractions.

The method is that of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs a number of
passes that is logarithmic in practice, however long the chains are, and never has more edges than it began with.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasewatch.session import materialize_as_parquet

_NUM_SALTS = 1 << 12


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges between `node` and `other`: every node but the least of its component, with that least as `root`."""
    forest = materialize_as_parquet(
        _contract_within_partitions(edges.select("node", "other").hint("rebalance"))
    )
    while not _is_star_forest(forest):
        forest = materialize_as_parquet(_small_star(_large_star(forest)))
    # A forest compresses so well that a large one could pass for small enough to broadcast.
    return forest.hint("merge")


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Point every node at the least node that the edges of its own task connect it to."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, schema = {}, None

        def root_of(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        for batch in batches:
            schema = batch.schema
            for ends in zip(*(column.to_pylist() for column in batch.columns)):
                least, greatest = sorted(map(root_of, ends))
                if least != greatest:
                    parents[greatest] = least
        if parents:
            yield pa.record_batch(
                [list(parents), [root_of(node) for node in parents]], schema=schema
            )

    return edges.mapInArrow(contract, edges.schema).withColumnRenamed("other", "root")


def _is_star_forest(forest: DataFrame) -> bool:
    """Whether every node has one root, and no root has a root itself."""
    roles = forest.select(
        "node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")
    ).union(forest.select("root", F.lit(0), F.lit(1)))
    return (
        roles.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Hand every node's greater neighbours to its least neighbour. Edges always point from greater to less."""
    # A root may have a third of all nodes. Its edges are salted, and its own least neighbour goes to each salt in use.
    salted = forest.withColumn("salt", F.pmod(F.hash("node"), F.lit(_NUM_SALTS)))
    above = (
        salted.select("root", "salt")
        .unionByName(forest.toDF("root", "least"), allowMissingColumns=True)
        .groupBy("root")
        .agg(F.min("least").alias("least"), F.collect_set("salt").alias("salt"))
        .filter(F.col("least").isNotNull())
        .withColumn("salt", F.explode("salt"))
    )
    moved = salted.join(above.hint("merge"), ["root", "salt"], "left")
    return moved.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(forest: DataFrame) -> DataFrame:
    """Hand every node and its lesser neighbours to the least of them."""
    moved = (
        F.when(F.col("root") == F.col("least"), F.col("node"))
        .otherwise(F.col("root"))
        .alias("node")
    )
    least_roots = forest.groupBy("node").agg(F.min("root").alias("least"))
    return (
        forest.join(least_roots.hint("merge"), "node")
        .select(moved, F.col("least").alias("root"))
        .distinct()
    )
