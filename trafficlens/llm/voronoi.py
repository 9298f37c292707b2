"""Geometry for a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012), adapted to inner products.

Data vectors are scaled into the unit ball and mapped onto the unit sphere with an extra component;
queries are normalized to unit length. Maximizing the inner product is then equivalent to minimizing
Euclidean distance, so the triangle inequality applies.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trafficlens.llm.arrays import flatten_lists

REFINEMENT_STEPS = 4
# Larger than the rounding error of any distance, so ties are never pruned.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Space:
    """A search space: the maximum vector ``dimension``, maximum data norm (``radius``) and pivots."""

    dimension: int
    radius: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a zero-padded matrix with one row per vector."""
        values, offsets = flatten_lists(vectors)
        rows = np.zeros((len(vectors), self.dimension), values.dtype)
        rows[np.arange(self.dimension) < np.diff(offsets)[:, None]] = values
        return rows

    def data_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = self.matrix(vectors) / (self.radius or 1.0)
        return np.column_stack((scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))))

    def query_points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        rows = self.matrix(vectors).astype(float)
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        return np.column_stack(
            (rows / np.where(norms > 0, norms, 1), np.zeros(len(rows)))
        )

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest pivot and the distance to it."""
        distances = pairwise_distances(points, self.pivots)
        return distances.argmin(axis=1), distances.min(axis=1)

    def with_pivots(self, sample: np.ndarray, num_pivots: int) -> "Space":
        """Return a copy with pivots fitted by k-means, initialized from the first sample points."""
        space = replace(self, pivots=np.unique(sample[:num_pivots], axis=0))
        for _ in range(REFINEMENT_STEPS):
            _, labels, sizes = np.unique(
                space.cells(sample)[0], return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(sizes), sample.shape[1]))
            np.add.at(sums, labels, sample)
            space = replace(self, pivots=sums / sizes[:, None])
        return space


class CellSummary(NamedTuple):
    """Per-cell point count and maximum distance from the pivot."""

    sizes: np.ndarray
    radii: np.ndarray


class QueryGroup(NamedTuple):
    """Neighbouring cells whose ``queries`` are scored together against at most ``rows`` data rows."""

    cells: list[int]
    queries: int
    rows: int


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the points in ``left`` and ``right``."""
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(0))


def compute_search_radii(
    space: Space, query_cells: CellSummary, nearest_per_cell: pa.Table, k: int
) -> np.ndarray:
    """Return a radius for each pivot that covers the nearest neighbours of all its queries.

    ``nearest_per_cell`` has the ``cell`` and ``distance`` of each cell's ``k`` innermost data points.
    These bound the distance from a pivot to its ``k`` nearest points. The query cell's radius is
    added twice: once to bound a query's distance to those points, and again to bound the distance
    from the pivot to that query's neighbours.
    """
    if len(nearest_per_cell) < k:
        return np.full(len(space.pivots), np.inf)
    cells = nearest_per_cell["cell"].to_numpy()
    distances = nearest_per_cell["distance"].to_numpy()
    pivot_distances = pairwise_distances(space.pivots, space.pivots)
    knn_bounds = [
        np.partition(row[cells] + distances, k - 1)[k - 1] for row in pivot_distances
    ]
    return np.array(knn_bounds) + 2 * query_cells.radii + DISTANCE_TOLERANCE


def build_query_groups(
    space: Space,
    query_cells: CellSummary,
    data_cells: CellSummary,
    search_radii: np.ndarray,
    max_queries: int,
) -> list[QueryGroup]:
    """Greedily group cells around the largest ones, up to ``max_queries``. An oversized cell is its own group."""
    pivot_distances = pairwise_distances(space.pivots, space.pivots)
    within_radius = pivot_distances - data_cells.radii <= search_radii[:, None]
    pending = np.flatnonzero(query_cells.sizes)
    groups = []
    while len(pending):
        pending = pending[
            np.argsort(
                pivot_distances[pending[query_cells.sizes[pending].argmax()], pending],
                kind="stable",
            )
        ]
        num_cells = max(
            np.searchsorted(
                query_cells.sizes[pending].cumsum(), max_queries, side="right"
            ),
            1,
        )
        cells = pending[:num_cells]
        pending = pending[num_cells:]
        num_rows = data_cells.sizes[within_radius[cells].any(axis=0)].sum()
        groups.append(
            QueryGroup(
                cells.tolist(), int(query_cells.sizes[cells].sum()), int(num_rows)
            )
        )
    return groups
