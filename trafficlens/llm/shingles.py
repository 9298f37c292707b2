"""Word shingle sets, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from trafficlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    hash_words,
)
from trafficlens.llm.batches import bounded_slices

SHINGLES_PER_STEP = 512
COLUMNS_PER_STEP = 1024
MEETINGS_PER_STEP = 1 << 19
# Per-pair speedup of matrix multiplication over direct counting.
PRODUCT_ADVANTAGE = 256
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on whitespace and lowercased. A text with fewer than ``width`` words yields one
    shingle, and a text with no words yields none.
    """
    sets = []
    for batch in bounded_slices(texts):
        word_hashes, offsets = hash_words(texts[batch])
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            hashes = (hashes ^ hashes >> 29 ^ padded[shift : shift - width]) * _MIXER
        counts = np.maximum(lengths - width + 1, lengths > 0)
        for start, count in zip(padded_offsets.tolist(), counts.tolist()):
            sorted_hashes = np.sort(hashes[start : start + count])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return sets


def permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the odd 32-bit integers."""
    return np.random.default_rng(0).integers(1 << 32, size=count, dtype=np.uint32) | 1


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: a 16-bit hash of the set's minimum under each permutation."""
    values = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), SHINGLES_PER_STEP):
        permuted = values[start : start + SHINGLES_PER_STEP, None] * multipliers
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes * _MIXER >> 48).astype("<u2")


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets.

    Frequent items use matrix multiplication, while co-occurrences of rare items are counted
    directly. Both run in batches, so memory use is proportional to the input and output sizes.
    """
    left_postings = _Postings(left)
    right_postings = left_postings if right is left else _Postings(right)
    _, left_idx, right_idx = np.intersect1d(
        left_postings.items, right_postings.items, True, return_indices=True
    )
    pair_counts = left_postings.counts[left_idx] * right_postings.counts[right_idx]
    is_frequent = pair_counts * PRODUCT_ADVANTAGE >= len(left) * len(right)
    sizes = np.zeros((len(left), len(right)), np.int32)

    frequent_idx = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent_idx), COLUMNS_PER_STEP):
        batch = frequent_idx[start : start + COLUMNS_PER_STEP]
        sizes += (
            left_postings.matrix(left_idx[batch])
            @ right_postings.matrix(right_idx[batch]).T
        ).astype(np.int32)

    rare_idx = np.flatnonzero(~is_frequent)
    for batch in np.split(
        rare_idx, run_starts(pair_counts[rare_idx].cumsum() // MEETINGS_PER_STEP)
    )[1:]:
        right_items = np.repeat(right_idx[batch], left_postings.counts[left_idx[batch]])
        rows = np.repeat(
            left_postings.holders(left_idx[batch]), right_postings.counts[right_items]
        )
        np.add.at(
            sizes.reshape(-1),
            rows * len(right) + right_postings.holders(right_items),
            np.int32(1),
        )
    return sizes


class _Postings:
    """Inverted index from distinct ``items`` to the sets containing them, with per-item ``counts``."""

    def __init__(self, sets: Sequence[np.ndarray]):
        flat = np.concatenate(sets)
        order = np.argsort(flat)
        flat = flat[order]
        self._size = len(sets)
        self._holders = np.repeat(
            np.arange(len(sets), dtype=np.int32), list(map(len, sets))
        )[order]
        self._starts = run_starts(flat)
        self.items = flat[self._starts]
        self.counts = np.diff(self._starts, append=len(flat))

    def holders(self, item_idx: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._starts[item_idx], self.counts[item_idx])
        ]

    def matrix(self, item_idx: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self._size, len(item_idx)), np.float32)
        incidence[
            self.holders(item_idx),
            np.repeat(np.arange(len(item_idx)), self.counts[item_idx]),
        ] = 1
        return incidence
