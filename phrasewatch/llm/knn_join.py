"""Exact top-k search by integer inner product, implemented as a Voronoi-partitioned kNN join.

Query and data rows are each assigned to their nearest pivot. `voronoi` uses per-cell statistics to bound the search
radius of each query group, so a data row is replicated only to the groups whose results it can affect. Each group is
split into tiles of bounded size to handle skew: a cell with a third of all rows just produces more tiles. Each tile is
scored with a matrix multiplication, and the per-tile top-k results are merged.

Pivots are chosen from a sample of about eight rows per pivot. They affect shuffle volume, but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasewatch.llm import voronoi
from phrasewatch.llm.blocks import map_blocks
from phrasewatch.operators.ordering import top_per_group
from phrasewatch.session import materialize

# Limits the size of the cell statistics and of the broadcast routing table, which is quadratic in the pivot count.
MAX_PIVOTS = 1024

_SAMPLES_PER_PIVOT = 8
_MAX_SCORES_PER_BATCH = 1 << 21
# An inner product fits in a long if both norms are below _LONG_NORM, and is exact as a double below _DOUBLE_NORM.
_LONG_NORM, _DOUBLE_NORM = 3e9, 9e7
_TILE_RESULT_SCHEMA = "row_id bigint, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class TileSize:
    """Approximate maximum number of query rows and data rows per tile."""

    queries: int
    data: int

    @classmethod
    def for_dimension(cls, dimension: int) -> TileSize:
        """Return a square tile size with 16 MB of vectors on each side."""
        num_rows = max(1, (1 << 21) // max(dimension, 64))
        return cls(num_rows, num_rows)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or would overflow a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, *, tile: TileSize | None = None
) -> DataFrame:
    """Return the top `k` rows of `data` for each query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by the smaller
    `vec_id`. Rows with the query's own id are excluded, and a query with fewer than `k` candidates returns them all.
    Inputs are not deduplicated: each duplicate query gets its own results, and each duplicate candidate its own rank.

    A row is dropped if its id, its vector or any component is null, or if its L2 norm is 3e9 or more, where a score
    could overflow. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    query_count, query_dimension, max_query_norm = _compute_vector_stats(queries)
    data_count, data_dimension, max_data_norm = _compute_vector_stats(data)
    if not query_count or not data_count:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    dimension = max(query_dimension, data_dimension)
    sphere = voronoi.SphereTransform(max_data_norm)
    tile = tile or TileSize.for_dimension(dimension)
    queries, query_cells = _partition_into_cells(
        queries, query_count, dimension, sphere.lift_queries
    )
    data, data_cells = _partition_into_cells(
        data, data_count, dimension, sphere.lift_data
    )
    groups = list(
        voronoi.group_queries(
            query_cells, data_cells, _collect_reference_points(data, k), k, tile.queries
        )
    )
    query_routes, data_routes = _build_routing_tables(
        spark, groups, query_cells, data_cells, tile
    )

    tiled_queries = _replicate_to_tiles(
        queries.join(F.broadcast(query_routes), "cell"), one_of="slice", all_of="shard"
    )
    candidates = data.join(F.broadcast(data_routes), "cell").filter(
        F.col("distance") >= F.col("needed_from")
    )
    tiled_data = _replicate_to_tiles(candidates, one_of="shard", all_of="slice")

    number_type = (
        np.float64 if max(max_query_norm, max_data_norm) < _DOUBLE_NORM else np.int64
    )
    score_tile = partial(
        _compute_tile_top_k, k=k, dimension=dimension, number_type=number_type
    )
    tile_top_k = (
        tiled_queries.groupBy("group", "slice", "shard")
        .cogroup(tiled_data.groupBy("group", "slice", "shard"))
        .applyInArrow(
            lambda query_table, data_table: score_tile(query_table, data_table),
            _TILE_RESULT_SCHEMA,
        )
    )
    ranked = top_per_group(
        tile_top_k, ["row_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.withColumn("norm", norm).filter(
        F.col("vec_id").isNotNull() & (F.col("norm") < _LONG_NORM)
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    return df.agg(F.count("*"), F.max(F.size("vector")), F.max("norm")).first()


def _partition_into_cells(
    df: DataFrame,
    row_count: int,
    dimension: int,
    lift: Callable[[np.ndarray], np.ndarray],
) -> tuple[DataFrame, voronoi.CellStats]:
    """Return the rows with a `row_id`, their `cell` and the `distance` to its pivot, plus per-cell statistics."""
    pivot_count = min(math.isqrt(row_count), MAX_PIVOTS)
    sample_size = pivot_count * _SAMPLES_PER_PIVOT
    sample = (
        df.select("vector")
        .sample(min(sample_size / row_count, 1.0), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    pivots = voronoi.choose_pivots(
        lift(_to_matrix(sample["vector"], dimension)), pivot_count
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        nearest = voronoi.nearest_pivots(lift(_to_matrix(batch, dimension)), pivots)
        return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

    assignment = map_blocks(
        F.col("vector"), assign_cells, "struct<cell: bigint, distance: double>"
    )
    assigned_df = df.select("vec_id", "vector", F.inline(F.array(assignment)))
    assigned_df = materialize(
        assigned_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    cell_stats = voronoi.CellStats(
        pivots, np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    )
    for cell, cell_size, radius in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        cell_stats.counts[cell], cell_stats.radii[cell] = cell_size, radius
    return assigned_df, cell_stats


def _collect_reference_points(data: DataFrame, k: int) -> voronoi.ReferencePoints:
    nearest = top_per_group(
        data.select("cell", "distance", "vec_id"), ["cell"], [F.col("distance")], k + 1
    ).toArrow()
    _, unique_idx = np.unique(nearest["vec_id"].to_numpy(), return_index=True)
    return voronoi.ReferencePoints(
        nearest["cell"].to_numpy()[unique_idx],
        nearest["distance"].to_numpy()[unique_idx],
    )


def _build_routing_tables(
    spark: SparkSession,
    groups: list[voronoi.QueryGroup],
    queries: voronoi.CellStats,
    data: voronoi.CellStats,
    tile: TileSize,
) -> tuple[DataFrame, DataFrame]:
    """Build query and data tables mapping `cell` to `group`, with its number of query `slices` and data `shards`."""
    query_routes, data_routes = [], []
    for group_id, group in enumerate(groups):
        candidate_cells = np.flatnonzero(data.radii >= group.needed_from)
        layout = {
            "group": group_id,
            "slices": math.ceil(queries.counts[group.cells].sum() / tile.queries),
            "shards": math.ceil(data.counts[candidate_cells].sum() / tile.data),
        }
        query_routes.append(_table(cell=group.cells, **layout))
        data_routes.append(
            _table(
                cell=candidate_cells,
                needed_from=group.needed_from[candidate_cells],
                **layout,
            )
        )
    return spark.createDataFrame(pa.concat_tables(query_routes)), spark.createDataFrame(
        pa.concat_tables(data_routes)
    )


def _table(**columns: np.ndarray | int) -> pa.Table:
    return pa.table(
        [column.copy() for column in np.broadcast_arrays(*columns.values())],
        list(columns),
    )


def _replicate_to_tiles(routed_df: DataFrame, one_of: str, all_of: str) -> DataFrame:
    """Hash-partition rows along the `one_of` axis of their group's tile grid and replicate them along `all_of`."""
    bucket = F.pmod(F.xxhash64("row_id"), F.col(f"{one_of}s"))
    replica = F.explode(F.sequence(F.lit(0), F.col(f"{all_of}s") - 1))
    return routed_df.select(
        "group",
        bucket.alias(one_of),
        replica.alias(all_of),
        "row_id",
        "vec_id",
        "vector",
    )


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, dimension: int, number_type: type
) -> pa.Table:
    data = data.sort_by("vec_id")
    row_ids = queries["row_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix, data_matrix = (
        _to_matrix(side["vector"], dimension).astype(number_type)
        for side in (queries, data)
    )
    results = [np.empty((4, 0), np.int64)]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(data_ids), 1))
    for start in range(0, len(query_matrix) if len(data_ids) else 0, batch_size):
        scores = (query_matrix[start : start + batch_size] @ data_matrix.T).astype(
            np.int64
        )
        is_self_match = query_ids[start : start + batch_size, None] == data_ids
        scores[is_self_match] = np.iinfo(np.int64).min
        rows, cols = np.nonzero(
            _top_k_mask(scores, min(k, len(data_ids))) & ~is_self_match
        )
        results.append(
            np.stack(
                [
                    row_ids[start + rows],
                    query_ids[start + rows],
                    data_ids[cols],
                    scores[rows, cols],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["row_id", "query_id", "vec_id", "score"])


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, breaking ties by the lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimension), np.int64)
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
