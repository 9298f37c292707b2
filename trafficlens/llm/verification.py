"""Exact verification of LSH candidates, without materializing candidate pairs as rows.

Shingle sets that share a subtree are grouped into blocks of bounded size. Each set is replicated to
one tile per block that holds any of its candidates, so each pair is compared exactly once. A tile
returns one row per linked set, with a link count and one edge that preserves connected components.

A large group of near-duplicates would need a quadratic number of tiles. However, sets close enough
to the group's consensus are provably all linked, so links within this core are counted without
pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from trafficlens.execution import prepare_lookup_table, materialize
from trafficlens.llm.arrays import flatten_lists
from trafficlens.llm.batches import bounded_slices
from trafficlens.llm.lsh_forest import LSHForest
from trafficlens.llm.shingles import intersection_sizes, shingle_sets
from trafficlens.operators.ordering import top_per_group

CONSENSUS_VOTERS = 7


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Shingles are ``width`` words long. The block sizes bound task memory and do not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    forest: LSHForest = LSHForest()
    block_documents: int = 1024
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.width > 0):
            raise ValueError(
                "the threshold must lie above 0 and up to 1, and the width above 0"
            )


def verify_candidates(
    texts: DataFrame, subtrees: DataFrame, rules: SimilarityJoinConfig
) -> DataFrame:
    """Return rows with a set's ``id``, a partial ``links`` count, and the ``root`` those links lead to.

    ``subtrees`` has one row per set and ``subtree``, with the set's ``id``, ``size`` and ``copies``.
    Each link is weighted by the number of copies of the other set.
    """
    sets = _group_candidates(subtrees).withColumn("in_core", lit(False))
    oversized_groups = _find_oversized_groups(sets, rules)
    if oversized_groups.isEmpty():
        return _compare_in_tiles(texts, _assign_blocks(sets, oversized_groups), rules)

    core_members = materialize(
        _find_core_members(
            texts, sets.join(oversized_groups, "leader", "left_semi"), rules
        )
    )
    core_totals = core_members.groupBy("leader").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    core_links = core_members.join(prepare_lookup_table(core_totals), "leader").select(
        "id", (col("total") - col("copies")).alias("links"), "root"
    )
    core_flags = prepare_lookup_table(
        core_members.select("id", lit(True).alias("in_core"))
    )
    sets = (
        sets.drop("in_core").join(core_flags, "id", "left").fillna({"in_core": False})
    )
    return _compare_in_tiles(
        texts, _assign_blocks(sets, _find_oversized_groups(sets, rules)), rules
    ).union(core_links)


def _group_candidates(subtrees: DataFrame) -> DataFrame:
    """Return the sets that have a candidate, with their shared ``subtrees`` and a ``leader``.

    The leader is the smallest set in any of those subtrees. This groups near-duplicates together,
    as well as texts that consist mostly of one common passage.
    """
    smallest_set = F.min(struct("size", "id")).alias("leader")
    leaders = subtrees.groupBy("subtree").agg(smallest_set, count("*").alias("leaves"))
    return materialize(
        subtrees.join(
            prepare_lookup_table(leaders.where("leaves > 1").drop("leaves")), "subtree"
        )
        .groupBy("id")
        .agg(
            F.max("size").alias("size"),
            F.max("copies").alias("copies"),
            F.min("leader")["id"].alias("leader"),
            collect_set("subtree").alias("subtrees"),
        )
    )


def _find_oversized_groups(sets: DataFrame, rules: SimilarityJoinConfig) -> DataFrame:
    """Return the groups that exceed one block, with the number of ``parts`` to split each into."""
    num_blocks = greatest(
        count("*") / rules.block_documents, F.sum("size") / rules.block_shingles
    )
    return prepare_lookup_table(
        sets.groupBy("leader", "in_core")
        .agg(ceil(num_blocks).alias("parts"))
        .where("parts > 1")
    )


def _find_core_members(
    texts: DataFrame, candidates: DataFrame, rules: SimilarityJoinConfig
) -> DataFrame:
    """Return the members of each oversized group that are guaranteed to be linked to one another.

    For any set C, two sets A and B share at least |A & C| + |B & C| - |C| items. So they reach the
    threshold t if each has (1 + t)(|A & C| - |C| / 2) > t |A|. C is chosen by majority vote over a
    small sample of members; a poor choice shrinks the core but does not affect correctness.
    """

    def compute_consensus(sample: pa.Table) -> pa.Table:
        sets = shingle_sets(sample["text"].combine_chunks(), rules.width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        consensus = shingles[2 * counts > len(sets)].tobytes()
        return pa.table({"leader": sample["leader"][:1], "consensus": [consensus]})

    def is_core_member(shingles: np.ndarray, consensus_bytes: pa.BinaryScalar) -> bool:
        consensus = np.frombuffer(consensus_bytes.as_buffer(), np.uint64)
        overlap = len(np.intersect1d(shingles, consensus, assume_unique=True))
        return (1 + rules.threshold) * (
            overlap - len(consensus) / 2
        ) > rules.threshold * len(shingles)

    def filter_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["text"])
        ):
            core_mask = list(
                map(
                    is_core_member,
                    shingle_sets(rows["text"], rules.width),
                    rows["consensus"],
                )
            )
            yield rows.select(["id", "leader", "copies"]).filter(core_mask)

    members = materialize(
        texts.join(
            prepare_lookup_table(candidates.select("id", "leader", "copies")), "id"
        )
    )
    samples = top_per_group(members, ["leader"], [xxhash64("id")], CONSENSUS_VOTERS)
    consensus_sets = prepare_lookup_table(
        samples.groupBy("leader").applyInArrow(
            compute_consensus, "leader bigint, consensus binary"
        )
    )
    core_members = members.join(consensus_sets, "leader").mapInArrow(
        filter_core, "id bigint, leader bigint, copies bigint"
    )
    return core_members.distinct()


def _assign_blocks(sets: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Return each set's ``subtrees``, its ``block``, and the blocks to compare it with (``meets``).

    A subtree stores its blocks as spans of part numbers within one group (``home``). All parts of a
    core form a single span, which the core's own members skip.
    """
    num_parts = coalesce("parts", lit(1))
    in_core = col("in_core")
    group_key = xxhash64("leader", in_core)
    part = pmod(xxhash64("id"), num_parts)
    span = struct(
        group_key.alias("home"),
        when(in_core, 0).otherwise(part).alias("first"),
        when(in_core, num_parts - 1).otherwise(part).alias("last"),
    )
    leaves = sets.join(oversized_groups, ["leader", "in_core"], "left").select(
        "id",
        "copies",
        xxhash64(group_key, part).alias("block"),
        when(in_core, group_key).alias("core"),
        span.alias("span"),
        "subtrees",
    )
    leaves = leaves.withColumn("subtree", explode("subtrees")).drop("subtrees")
    subtree_spans = leaves.groupBy("subtree").agg(collect_set("span").alias("spans"))

    def expand_span(span: Column) -> Column:
        return transform(
            sequence(span["first"], span["last"]),
            lambda part_id: xxhash64(span["home"], part_id),
        )

    candidate_spans = array_distinct(
        flatten(collect_set(coalesce("spans", array("span"))))
    )
    target_spans = F.filter("met", lambda span: ~span["home"].eqNullSafe(col("core")))
    return (
        leaves.join(
            prepare_lookup_table(subtree_spans.where(size("spans") > 1)),
            "subtree",
            "left",
        )
        .groupBy("id", "copies", "block", "core")
        .agg(collect_list("subtree").alias("subtrees"), candidate_spans.alias("met"))
        .select(
            "id",
            "copies",
            "block",
            "subtrees",
            flatten(transform(target_spans, expand_span)).alias("meets"),
        )
    )


def _compare_in_tiles(
    texts: DataFrame, routes: DataFrame, rules: SimilarityJoinConfig
) -> DataFrame:
    replicas = texts.join(prepare_lookup_table(routes), "id").withColumn(
        "meets", explode("meets")
    )
    tiles = replicas.select(
        least("block", "meets").alias("low"),
        greatest("block", "meets").alias("high"),
        *("block", "id", "copies", "subtrees", "text"),
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, rules)

    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "id bigint, links bigint, root bigint"
    )


def _verify_tile(tile: pa.Table, rules: SimilarityJoinConfig) -> pa.Table:
    """Verify candidate pairs between a tile's ``low`` and ``high`` blocks, which may be the same."""
    ids, first_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(first_indices)
    block_ids = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    if not len(left) or not len(right):
        return pa.table(dict.fromkeys(("id", "links", "root"), ids[:0]))

    def compute_overlaps(sets: list[np.ndarray]) -> np.ndarray:
        left_sets = [sets[row] for row in left]
        return intersection_sizes(
            left_sets,
            left_sets if left[0] == right[0] else [sets[row] for row in right],
        )

    subtrees, offsets = flatten_lists(tile["subtrees"])
    adjacency = (compute_overlaps(np.split(subtrees, offsets[1:-1])) > 0) & (
        left[:, None] != right
    )
    shingles = shingle_sets(tile["text"].combine_chunks(), rules.width)
    sizes = np.array(list(map(len, shingles)), np.int32)
    overlaps = compute_overlaps(shingles)
    adjacency &= (
        overlaps / (sizes[left, None] + sizes[right] - overlaps) >= rules.threshold
    )

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left] = np.einsum("ij,j->i", adjacency, copies[right])
    link_counts[right] = np.einsum("ij,i->j", adjacency, copies[left])
    roots = ids[_component_roots(adjacency, left, right, len(ids))]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, rows: int
) -> np.ndarray:
    """Return the lowest row index in each tile row's connected component."""
    neighbour_min = partial(np.min, where=adjacency, initial=rows)
    roots = np.arange(rows)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots,
            roots[left],
            neighbour_min(np.broadcast_to(roots[right], adjacency.shape), 1),
        )
        np.minimum.at(
            new_roots,
            roots[right],
            neighbour_min(np.broadcast_to(roots[left, None], adjacency.shape), 0),
        )
        if (new_roots == roots).all():
            return roots
        while (new_roots[new_roots] != new_roots).any():
            new_roots = new_roots[new_roots]
        roots = new_roots
