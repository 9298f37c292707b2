"""Exact top-k inner product search, implemented as a Voronoi kNN join.

1. Assign queries and data to the cells of their nearest pivots.
2. Use per-cell statistics to bound the search radius for each cell's queries.
3. Group neighbouring query cells, and replicate each data row only to groups it could match.
4. Score tiles of bounded size by matrix multiplication, and merge their top-k results.

Pruning is effective on clustered vectors and saves nothing on uniformly distributed ones. The
result is exact in either case.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from trafficlens.execution import materialize, run_concurrently
from trafficlens.functions.text import column_named
from trafficlens.llm.arrays import lengths_to_offsets
from trafficlens.llm.batches import with_computed_columns
from trafficlens.llm.sampling import bottom_k_sample
from trafficlens.llm.voronoi import (
    CellSummary,
    QueryGroup,
    Space,
    pairwise_distances,
    build_query_groups,
    compute_search_radii,
)
from trafficlens.operators.ordering import top_per_group

QUERIES_PER_PRODUCT = 128
VECTORS_PER_SLICE = 2048


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They do not affect the result.

    Pivots are fitted on ``sample_per_pivot`` rows each. A tile holds about ``tile_queries`` queries
    and ``tile_rows`` data rows, regardless of cell skew.
    """

    max_pivots: int = 1024
    sample_per_pivot: int = 8
    tile_queries: int = 4096
    tile_rows: int = 8192


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component; non-finite components become null."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_own: bool = True,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``key`` and ``score``.

    Ties go to the smaller integer key. With ``exclude_own``, rows with the query's key are
    excluded. Integer vectors get exact long scores that saturate on overflow; others get doubles.

    Rows with a null key, a null vector, or a null or non-finite component are dropped. Short and
    empty vectors are zero-padded. Queries are deduplicated by key, but duplicate data rows remain
    separate candidates. Extra columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    input_types = [df.schema[vector].dataType.elementType for df in (queries, data)]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    data = _select_valid_vectors(data, key, vector, element_type)
    queries = (
        _select_valid_vectors(queries, key, vector, element_type)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )

    schema = f"query_id bigint, id bigint, score {element_type}"
    space = _fit_space(queries, data, layout)
    if space is None:
        candidates = spark.createDataFrame([], schema)
    else:
        candidates = _search(queries, data, space, k, exclude_own, layout, schema)
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "id"], k)
    return top_k.select(
        "query_id", col("position").alias("rank"), col("id").alias(key), "score"
    )


def _is_finite(component: Column) -> Column:
    return F.abs(component.cast("double")) < math.inf


def _select_valid_vectors(
    rows: DataFrame, key: str, vector: str, element_type: str
) -> DataFrame:
    typed_vector = column_named(vector).cast(f"array<{element_type}>").alias("vector")
    rows = rows.select(column_named(key).cast("long").alias("id"), typed_vector)
    return rows.where(isnotnull("id") & forall("vector", _is_finite))


def _fit_space(
    queries: DataFrame, data: DataFrame, layout: SearchLayout
) -> Space | None:
    """Compute the dimension and radius, and fit pivots on a sample of the distinct data vectors."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    agg_exprs = (count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm)))
    (num_rows, dimension, radius), (num_queries, query_dimension, _) = run_concurrently(
        data.sparkSession, data.agg(*agg_exprs).first, queries.agg(*agg_exprs).first
    )
    if not num_rows or not num_queries:
        return None
    space = Space(max(dimension, query_dimension, 1), radius)
    num_pivots = min(math.isqrt(num_rows), layout.max_pivots)
    sample = bottom_k_sample(
        data.select("vector"), num_pivots * layout.sample_per_pivot
    )
    return space.with_pivots(space.data_points(sample["vector"]), num_pivots)


def _search(
    queries: DataFrame,
    data: DataFrame,
    space: Space,
    k: int,
    exclude_own: bool,
    layout: SearchLayout,
    schema: str,
) -> DataFrame:
    """Return the top ``k`` matches for each query within each tile."""
    (queries, query_cells), (data, data_cells) = run_concurrently(
        data.sparkSession,
        lambda: _assign_cells(queries, space, space.query_points),
        lambda: _assign_cells(data, space, space.data_points),
    )
    # After deduplicating by key, at most one row can be a query's self-match.
    num_neighbours = k + exclude_own
    deduplicated = (
        data.groupBy("id")
        .agg(F.min(struct("distance", "cell")).alias("at"))
        .select("at.*")
    )
    nearest_per_cell = top_per_group(
        deduplicated, ["cell"], ["distance"], num_neighbours
    ).toArrow()
    reach = compute_search_radii(space, query_cells, nearest_per_cell, num_neighbours)
    groups = build_query_groups(
        space, query_cells, data_cells, reach, layout.tile_queries
    )

    cell_to_group = np.zeros(len(space.pivots), int)
    for index, group in enumerate(groups):
        cell_to_group[group.cells] = index
    bucket_counts = {
        "block": [math.ceil(group.queries / layout.tile_queries) for group in groups],
        "slice": [math.ceil(group.rows / layout.tile_rows) for group in groups],
    }

    def group_by_tile(rows: DataFrame, hashed_axis: str, replicated_axis: str):
        num_buckets = {
            axis: lit(counts)[col("group")] for axis, counts in bucket_counts.items()
        }
        return rows.select(
            *("id", "vector", "cell", "group"),
            pmod(xxhash64("id"), num_buckets[hashed_axis])
            .cast("int")
            .alias(hashed_axis),
            explode(sequence(lit(0), num_buckets[replicated_axis] - 1)).alias(
                replicated_axis
            ),
        ).groupBy("group", "block", "slice")

    def search_tile(query_rows: pa.Table, rows: pa.Table) -> pa.Table:
        return _search_tile(
            query_rows, rows.sort_by("id"), space, reach, k, exclude_own
        )

    routed_queries = queries.withColumn(
        "group", lit(cell_to_group.tolist())[col("cell")]
    )
    replicas = replicate(data, space, groups, reach)
    tiles = group_by_tile(routed_queries, "block", "slice").cogroup(
        group_by_tile(replicas, "slice", "block")
    )
    return tiles.applyInArrow(search_tile, schema)


def _assign_cells(
    rows: DataFrame, space: Space, points: Callable[[pa.Array], np.ndarray]
) -> tuple[DataFrame, CellSummary]:
    """Return the materialized rows with ``cell`` and ``distance`` added, and per-cell statistics."""
    assigned = materialize(
        with_computed_columns(
            rows,
            col("vector"),
            lambda vectors: space.cells(points(vectors)),
            "cell int, distance double",
            VECTORS_PER_SLICE * space.dimension,
        )
    )
    summary = CellSummary(np.zeros(len(space.pivots), int), np.zeros(len(space.pivots)))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        summary.sizes[cell], summary.radii[cell] = size, radius
    return assigned, summary


def replicate(
    data: DataFrame, space: Space, groups: list[QueryGroup], reach: np.ndarray
) -> DataFrame:
    """Replicate each data row to every ``group`` with a pivot whose search radius (``reach``) covers it."""

    def find_target_groups(vectors: pa.Array) -> list[pa.Array]:
        within_radius = (
            pairwise_distances(space.data_points(vectors), space.pivots) <= reach
        )
        group_mask = np.column_stack(
            [within_radius[:, group.cells].any(axis=1) for group in groups]
        )
        offsets = lengths_to_offsets(group_mask.sum(axis=1)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, group_mask.nonzero()[1].astype(np.int32))
        ]

    slice_size = VECTORS_PER_SLICE * space.dimension
    routed = with_computed_columns(
        data, col("vector"), find_target_groups, "group array<int>", slice_size
    )
    return routed.withColumn("group", explode("group"))


def _search_tile(
    query_rows: pa.Table,
    rows: pa.Table,
    space: Space,
    reach: np.ndarray,
    k: int,
    exclude_own: bool,
) -> pa.Table:
    """Find each query's top ``k`` matches within its cell's search radius. ``rows`` must be sorted by key."""
    query_ids = query_rows["id"].to_numpy()
    cells = query_rows["cell"].to_numpy()
    ids = rows["id"].to_numpy()
    queries = space.matrix(query_rows["vector"])
    vectors = space.matrix(rows["vector"])
    points = space.data_points(rows["vector"])
    matches = [(query_ids[:0], ids[:0], queries[:0, 0])]
    for cell in np.unique(cells):
        pivot = space.pivots[cell]
        candidate_idx = np.flatnonzero(
            1 + pivot @ pivot - 2 * (points @ pivot) <= reach[cell] ** 2
        )
        if not len(candidate_idx):
            continue
        candidates = (
            vectors if len(candidate_idx) == len(ids) else vectors[candidate_idx]
        )
        cell_query_idx = np.flatnonzero(cells == cell)
        for batch in np.array_split(
            cell_query_idx, math.ceil(len(cell_query_idx) / QUERIES_PER_PRODUCT)
        ):
            scores = _inner_products(queries[batch], candidates)
            eligible = (query_ids[batch, None] != ids[candidate_idx]) | (
                not exclude_own
            )
            query_idx, row_idx = _top_k_mask(scores, eligible, k).nonzero()
            matches.append(
                (
                    query_ids[batch][query_idx],
                    ids[candidate_idx][row_idx],
                    scores[query_idx, row_idx],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "id", "score"]
    )


def _inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use doubles only if every partial sum stays exact."""
    if queries.dtype.kind == "f":
        return queries @ rows.T
    float_queries = queries.astype(float)
    float_rows = rows.astype(float)
    if (
        np.abs(float_queries).sum(axis=1).max()
        * max(float_rows.max(), -float_rows.min())
        < 2**52
    ):
        return (float_queries @ float_rows.T).astype(np.int64)
    limits = np.iinfo(np.int64)
    return (
        (queries.astype(object) @ rows.astype(object).T)
        .clip(limits.min, limits.max)
        .astype(np.int64)
    )


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest eligible scores, breaking ties by lowest index."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(np.where(eligible, scores, scores.min()), -k, axis=1)[
        :, -k, None
    ]
    above = eligible & (scores > cutoff)
    tied = eligible & (scores == cutoff)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
