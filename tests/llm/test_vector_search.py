"""Tests comparing top-k vector search with a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows, table
from trafficlens.llm import vector_search
from trafficlens.llm.vector_search import SearchLayout, quantize, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
SMALL_TILES = SearchLayout(tile_queries=12, tile_rows=90)


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in dict(queries).items():
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def test_handles_ties_duplicates_and_varying_norms_across_tiles(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (400, 4)) * rng.integers(0, 4, (400, 1))).tolist()
    data = list(enumerate(vectors + [[3, 3, -3, 3]] * 200))
    result_df = top_inner_products(
        table(spark, VECTORS_SCHEMA, data[::7]),
        table(spark, VECTORS_SCHEMA, data),
        5,
        SMALL_TILES,
    )
    assert rows(result_df) == brute_force_top_k(data[::7], data, 5)


def test_clustered_rows_are_replicated_only_to_nearby_query_groups(spark, monkeypatch):
    rng, replicas = np.random.default_rng(1), []
    data = list(
        enumerate(
            (
                np.tile(1000 * np.eye(8, dtype=int), (60, 1))
                + rng.integers(-9, 9, (480, 8))
            ).tolist()
        )
    )
    original_replicate = vector_search.replicate
    monkeypatch.setattr(
        vector_search,
        "replicate",
        lambda *args: replicas.append(original_replicate(*args)) or replicas[0],
    )

    result_df = top_inner_products(
        table(spark, VECTORS_SCHEMA, data[:96]),
        table(spark, VECTORS_SCHEMA, data),
        3,
        SMALL_TILES,
    )
    assert rows(result_df) == brute_force_top_k(data[:96], data, 3)
    replica_groups = rows(replicas[0], "group")
    assert len(set(replica_groups)) == 8 and len(replica_groups) <= len(data)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [2.0**20 + 1, 0.25]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    df = table(
        spark, "vec_id bigint, embedding array<float>", valid_rows + invalid_rows
    )
    df = with_conflicting_columns(
        df.withColumn("embedding", quantize(col("embedding"), 256))
    )
    data = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert rows(top_inner_products(df, df, 5)) == brute_force_top_k(data, data, 5)


def test_supports_double_embeddings_and_self_matches(spark):
    df = table(
        spark,
        "vec_id bigint, embedding array<double>",
        [(1, [0.5, 0.0]), (2, [0.25, 0.5])],
    )
    assert rows(top_inner_products(df, df, 1, exclude_own=False)) == [
        (1, 1, 1, 0.25),
        (2, 1, 2, 0.3125),
    ]


@pytest.mark.parametrize(
    ("queries", "data"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [0])], [(1, [0])])]
)
def test_returns_empty_result_without_candidate_pairs(spark, queries, data):
    result_df = top_inner_products(
        table(spark, VECTORS_SCHEMA, queries), table(spark, VECTORS_SCHEMA, data), 5
    )
    assert rows(result_df) == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
