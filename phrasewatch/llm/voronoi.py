"""Voronoi partitioning around pivots, and the distance bounds used to prune data for each query group.

The bounds come from Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). They
require a metric, which the inner product is not. Vectors are therefore mapped onto a sphere with one extra dimension,
where a higher inner product corresponds to a shorter distance (Neyshabur and Srebro, 2015).

Memory use here scales with the pivots and their statistics, not with the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Well above the floating-point error of a distance on the unit sphere, so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 4
_ROWS_PER_BATCH = 1 << 10


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors onto the unit sphere, assuming no data vector has a norm above `max_norm`."""

    max_norm: float

    def lift_data(self, vectors: np.ndarray) -> np.ndarray:
        """Scale all vectors by the same factor and append a component that gives each one unit norm."""
        scaled = vectors / max(self.max_norm, 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise each vector to unit length. A zero vector stays at the origin, equidistant from all data."""
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        return np.column_stack([vectors / norms, np.zeros(len(vectors))])


class CellStats(NamedTuple):
    """Per-pivot statistics: the number of assigned points and the distance to the farthest one."""

    pivots: np.ndarray
    counts: np.ndarray
    radii: np.ndarray


class ReferencePoints(NamedTuple):
    """The cell and pivot distance of data points that have distinct ids and are among the nearest to their pivots."""

    cells: np.ndarray
    distances: np.ndarray


class QueryGroup(NamedTuple):
    """A group of query cells and, for each data cell, the pivot distance below which points can be pruned."""

    cells: np.ndarray
    needed_from: np.ndarray


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between points and pivots."""
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell and its distance to that cell's pivot."""
    starts = range(0, len(points), _ROWS_PER_BATCH)
    cells = np.concatenate(
        [
            distances(points[i : i + _ROWS_PER_BATCH], pivots).argmin(axis=1)
            for i in starts
        ]
    )
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to `max_pivots` pivots by running a few k-means iterations, starting from random sample points."""
    pivots = np.random.default_rng(0).permutation(sample)[:max_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        cells, _ = nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def group_queries(
    queries: CellStats,
    data: CellStats,
    reference_points: ReferencePoints,
    k: int,
    size: int,
) -> Iterator[QueryGroup]:
    """Yield groups of neighbouring cells with up to `size` queries (or one oversized cell) and their pruning bounds."""
    pivot_distances = distances(queries.pivots, data.pivots)
    knn_radii = queries.radii + [
        _knn_radius_bound(
            k + 1, row[reference_points.cells] + reference_points.distances
        )
        for row in pivot_distances
    ]
    lower_bounds = (
        pivot_distances - (queries.radii + knn_radii)[:, None] - _DISTANCE_TOLERANCE
    )

    query_pivot_distances = distances(queries.pivots, queries.pivots)
    unassigned = np.flatnonzero(queries.counts)
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(query_pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = max(
            1,
            np.searchsorted(np.cumsum(queries.counts[unassigned]), size, side="right"),
        )
        yield QueryGroup(
            unassigned[:num_cells], lower_bounds[unassigned[:num_cells]].min(axis=0)
        )
        unassigned = unassigned[num_cells:]


def _knn_radius_bound(count: int, upper_bounds: np.ndarray) -> float:
    """Return a radius guaranteed to contain `count` points. Callers pass k + 1, as one may be the query itself."""
    return (
        np.partition(upper_bounds, count - 1)[count - 1]
        if len(upper_bounds) >= count
        else np.inf
    )
