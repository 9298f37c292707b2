"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a single sorted table.

Each set has one leaf per tree, labelled with a few MinHash digits. The sorted labels form a prefix
trie: a subtree is a contiguous range of leaves, and a leaf's longest prefix match is with a neighbour.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, substring, xxhash64

from trafficlens.execution import materialize
from trafficlens.llm.arrays import flatten_bytes

DIGIT_BYTES = 2


@dataclass(frozen=True)
class LSHForest:
    """Parameters for a forest of ``trees`` tries, each ``depth`` digits deep, with a target ``recall``.

    ``recall`` is the expected fraction of sets for which all similar sets are found, assuming every
    similar pair is exactly at the similarity threshold.
    """

    trees: int = 32
    depth: int = 8
    recall: float = 0.99999

    def __post_init__(self):
        if not (0 < self.trees <= 256 and self.depth > 0 and 0 < self.recall < 1):
            raise ValueError(
                "a forest needs 1 to 256 trees, a depth, and a recall between 0 and 1"
            )

    def prefix_lengths(self, threshold: float, partners: float) -> list[int]:
        """Return per-tree prefix lengths that meet the target recall, given ``partners`` matches per set."""
        lengths = [self.depth] * self.trees
        while max(partners, 1) * miss_probability(threshold, lengths) > 1 - self.recall:
            if max(lengths) == 1:
                raise ValueError(
                    f"{self.trees} trees are too few for a threshold of {threshold}"
                )
            lengths[lengths.index(max(lengths))] -= 1
        return lengths


def miss_probability(similarity: float, prefix_lengths: Sequence[int]) -> float:
    """Return the probability that two sets do not share a prefix in any tree."""
    return math.prod(1 - similarity**length for length in prefix_lengths)


def find_candidate_subtrees(
    signatures_df: DataFrame, num_sets: int, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return one row per set and ``subtree`` that may contain a match, with the set's other columns.

    ``signatures_df`` is a materialized table of ``num_sets`` rows whose ``signature`` concatenates the
    digits of all trees. Two sets are a candidate pair if they share a subtree.

    The search first finds each leaf's longest prefix match. Full-depth collisions give an estimate of
    the number of matches per set; the higher it is, the shorter the prefixes needed to meet the recall.
    """
    min_prefix_length = min(forest.prefix_lengths(threshold, partners=num_sets))
    leaves_df = materialize(
        _match_leaf_prefixes(
            _sorted_leaves(signatures_df, forest), forest, min_prefix_length
        )
    )

    label_counts_df = (
        leaves_df.where(col("matched") == forest.depth).groupBy("label").count()
    )
    num_collisions = (
        label_counts_df.agg(F.sum(col("count") * (col("count") - 1.0))).first()[0] or 0
    )
    matches_per_set = num_collisions / (
        forest.trees * max(num_sets, 1) * threshold**forest.depth
    )
    prefix_lengths = forest.prefix_lengths(threshold, min(matches_per_set, num_sets))

    prefix_length = lit(prefix_lengths)[col("tree")]
    subtree = xxhash64(substring("label", 1, 1 + DIGIT_BYTES * prefix_length)).alias(
        "subtree"
    )
    return leaves_df.where(col("matched") >= prefix_length).select(
        *signatures_df.drop("signature").columns, subtree
    )


def _sorted_leaves(signatures_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Return leaves sorted by ``label`` (tree index first), evenly partitioned even if labels are skewed."""
    passthrough_cols = signatures_df.drop("signature").columns
    bytes_per_tree = DIGIT_BYTES * forest.depth
    labels = [
        concat(
            lit(bytes([tree])),
            substring("signature", 1 + tree * bytes_per_tree, bytes_per_tree),
        )
        for tree in range(forest.trees)
    ]
    leaves_df = signatures_df.select(
        *passthrough_cols, explode(array(*labels)).alias("label")
    )
    return leaves_df.repartitionByRange(
        "label", *passthrough_cols
    ).sortWithinPartitions("label")


def _match_leaf_prefixes(
    leaves_df: DataFrame, forest: LSHForest, min_prefix_length: int
) -> DataFrame:
    """Keep leaves whose longest common prefix, added as ``matched``, has at least ``min_prefix_length`` digits.

    The first and last leaf of a batch are each missing a neighbour, so they count as fully matched.
    """

    def match_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = flatten_bytes(batch["label"])[0].reshape(len(batch), -1)
            common_bytes = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            common_digits = np.pad(
                (common_bytes - 1) // DIGIT_BYTES, 1, constant_values=forest.depth
            )
            match_lengths = np.maximum(common_digits[:-1], common_digits[1:])
            batch = batch.append_column("tree", pa.array(labels[:, 0], pa.int32()))
            batch = batch.append_column("matched", pa.array(match_lengths, pa.int32()))
            yield batch.filter(match_lengths >= min_prefix_length)

    return leaves_df.mapInArrow(
        match_prefixes, f"{leaves_df.schema.toDDL()}, tree int, matched int"
    )
