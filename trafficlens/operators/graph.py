"""Graph algorithms on edge DataFrames."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from trafficlens.execution import (
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

EDGES_PER_SLICE = 1_000_000
STEPS_PER_CHECKPOINT = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (``a``, ``b``) into one (``node``, ``neighbour``) row per direction."""
    return edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges (``a``, ``b``).

    Each task finds the local components of its edge batches. Every node is then mapped to its root
    with the lowest hash, and the edges are contracted, repeating until none remain. Reseeding the
    hash removes a constant fraction of the nodes per iteration, so even a long chain converges in
    O(log n) iterations (randomised contraction; Boegeholz, Brand and Todor, 2020).
    The label is an arbitrary node of the component.
    """
    mappings = []
    for seed in count():
        min_root = min_by("root", "rank").alias("component")
        mappings.append(
            prepare_lookup_table(
                _roots_per_batch(edges, seed).groupBy("node").agg(min_root)
            )
        )
        contracted_edges = (
            edges.join(mappings[-1].toDF("a", "new_a"), "a")
            .join(mappings[-1].toDF("b", "new_b"), "b")
            .where(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
        )
        edges, metrics = materialize_with_metrics(
            contracted_edges.distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    labels = mappings[0]
    for mapping in mappings[1:]:
        remapped = labels.join(mapping.toDF("component", "later"), "component", "left")
        labels = remapped.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def _roots_per_batch(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the connected node of lowest ``rank`` within the batch."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            nodes = encoded.dictionary
            endpoints = encoded.indices.to_numpy().reshape(2, -1)
            ranks = np.empty(len(nodes), np.int64)
            ranks[endpoints] = batch["rank_a"].to_numpy(), batch["rank_b"].to_numpy()
            # Union-find: index nodes by rank, then attach each edge's higher root to its lower root.
            by_rank = np.argsort(ranks)
            endpoints = np.argsort(by_rank)[endpoints]
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            columns = [
                nodes.take(by_rank),
                nodes.take(by_rank[parent]),
                ranks[by_rank[parent]],
            ]
            yield pa.record_batch(columns, ["node", "root", "rank"])

    ranks = {
        f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.withColumns(ranks).mapInArrow(
        find_roots, f"node {node_type}, root {node_type}, rank bigint"
    )


def propagate_scores(edges: DataFrame, steps: int, retention: float) -> DataFrame:
    """Propagate each node's ``seed`` score over distinct, bipartite ``node``-``hub`` edges.

    In each step, every hub takes the mean value of its nodes. Every node then takes a weighted
    average of its seed (with weight ``retention``) and the mean of its hubs. Returns each node's
    ``degree``, ``seed`` and final ``value``.

    To mitigate skew, high-degree nodes and hubs are salted and their values replicated per salt.
    Several steps share one query plan, in which Spark shuffles the materialized edges once per
    endpoint. Values are checkpointed between plans, so losing an executor reruns only those steps.
    """
    salted_edges = materialize(_weight_and_salt_edges(materialize(edges)))
    weight, seed = col("weight"), col("seed")
    degree = F.sum(weight).alias("degree")

    def average_neighbours(
        values: DataFrame, source: str, *target_keys: str
    ) -> DataFrame:
        salts = explode(sequence(lit(0), _salt_count("degree") - 1))
        replicated = values.select(source, "value", salts.alias(f"{source}_slice"))
        return (
            salted_edges.join(replicated, [source, f"{source}_slice"])
            .groupBy(*target_keys)
            .agg(degree, (F.sum(weight * col("value")) / F.sum(weight)).alias("value"))
        )

    nodes = salted_edges.groupBy("node", seed).agg(degree).withColumn("value", seed)
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            nodes = materialize(nodes)
        nodes = average_neighbours(
            average_neighbours(nodes, "node", "hub"), "hub", "node", "seed"
        )
        nodes = nodes.withColumn(
            "value", retention * seed + (1 - retention) * col("value")
        )
    return nodes.select("node", "degree", "seed", "value")


def _weight_and_salt_edges(edges: DataFrame) -> DataFrame:
    """Add a ``weight`` to each edge and a salt for each of its endpoints.

    A node's degree-1 hubs all take its value, so they are collapsed into a single weighted edge.
    """

    def compute_degrees_above(endpoint: str, threshold: int) -> DataFrame:
        degrees = edges.groupBy(endpoint).agg(F.count("*").alias(f"{endpoint}_degree"))
        return prepare_lookup_table(
            degrees.where(col(f"{endpoint}_degree") > threshold)
        )

    def compute_salt(endpoint: str, other_endpoint: str) -> Column:
        return coalesce(
            pmod(xxhash64(other_endpoint), _salt_count(f"{endpoint}_degree")), lit(0)
        )

    skewed_nodes, shared_hubs = run_concurrently(
        edges.sparkSession,
        partial(compute_degrees_above, "node", EDGES_PER_SLICE),
        partial(compute_degrees_above, "hub", 1),
    )
    edges = edges.join(shared_hubs, "hub", "left")
    leaf_hubs_by_node = edges.where(isnull("hub_degree")).groupBy("node", "seed")
    collapsed_edges = leaf_hubs_by_node.agg(
        F.min("hub").alias("hub"), F.count("*").alias("weight")
    )
    return (
        edges.where(isnotnull("hub_degree"))
        .withColumn("weight", lit(1))
        .unionByName(collapsed_edges, allowMissingColumns=True)
        .join(skewed_nodes, "node", "left")
        .withColumns(
            {
                "node_slice": compute_salt("node", "hub"),
                "hub_slice": compute_salt("hub", "node"),
            }
        )
        .drop("node_degree", "hub_degree")
    )


def _salt_count(degree_column: str) -> Column:
    return ceil(col(degree_column) / EDGES_PER_SLICE)
