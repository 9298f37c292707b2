"""Plan how to bin-pack pieces into sequences, using only a histogram of piece lengths.

Each pattern is repeated as often as the piece counts allow, so planning time and plan size depend on
the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """The piece lengths in one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    sequences: int


class PieceInventory:
    """Unassigned pieces, indexed by the subset sums of up to three pieces.

    ``_ways[k, total]`` counts the combinations of ``k`` pieces that sum to ``total``, so a single lookup
    shows whether a gap can be filled exactly. At most three pieces of each length are indexed, since
    no combination needs more.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of the given length, or remove them if ``count`` is negative."""
        indexed_count = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        self.counts[length] += count
        delta = min(self.counts[length], MAX_COMPLEMENT_PIECES) - indexed_count
        for _ in range(delta):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(-delta):
            for num_pieces in range(1, MAX_COMPLEMENT_PIECES + 1):
                self._ways[num_pieces, length:] -= self._ways[num_pieces - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove and return the fewest pieces (at most three) that sum to ``gap``, or None if none do."""
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        return self._take(gap, int(subset_sizes[0])) if len(subset_sizes) else None

    def _take(self, gap: int, size: int) -> list[int]:
        """Remove the most balanced ``size`` pieces that sum to ``gap``, saving short pieces for small gaps."""
        if not size:
            return []
        lengths = np.arange(gap // size, 0, -1)
        is_candidate = (self.counts[lengths] > 0) & (
            self._ways[size - 1, gap - lengths] > 0
        )
        for length in lengths[is_candidate].tolist():
            self.add(length, -1)
            if self._ways[size - 1, gap - length]:
                return [*self._take(gap - length, size - 1), length]
            self.add(length, 1)
        raise LookupError(f"no {size} pieces add up to {gap}")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece exactly once: exact fits first, then best-fit patterns."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    exact_patterns, residuals = find_exact_patterns(counts, capacity)
    return exact_patterns + find_best_fit_patterns(residuals, capacity)


def find_exact_patterns(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Return patterns that fill a sequence exactly, and the counts of the residual pieces.

    Each sequence starts with the longest piece, then greedily adds the longest piece that fits until a
    complement fills the gap. If none is found, all pieces of the starting length become residuals.
    """
    inventory = PieceInventory(counts, capacity)
    patterns = []
    residuals = Counter()
    while first_length := inventory.longest(capacity):
        selected, complement = [], None
        while complement is None and (
            length := inventory.longest(capacity - sum(selected))
        ):
            inventory.add(length, -1)
            selected.append(length)
            complement = inventory.take_complement(capacity - sum(selected))

        required_counts = Counter(selected + (complement or []))
        if complement is None:
            for length, count in required_counts.items():
                inventory.add(length, count)
            residuals[first_length] = int(inventory.counts[first_length])
            inventory.add(first_length, -residuals[first_length])
        else:
            repeats = min(
                int(inventory.counts[length]) // count
                for length, count in required_counts.items()
            )
            for length, count in required_counts.items():
                inventory.add(length, -count * repeats)
            patterns.append(PackingPattern((*selected, *complement), 1 + repeats))
    return patterns, residuals


def find_best_fit_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, updating sequences with identical contents in bulk."""
    by_gap = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern = by_gap.pop(bisect_left(by_gap, (length,)))
            per_sequence = min(gap // length, remaining)
            num_sequences = min(pattern.sequences, remaining // per_sequence)
            insort(
                by_gap,
                (
                    gap - per_sequence * length,
                    PackingPattern(
                        pattern.lengths + (length,) * per_sequence, num_sequences
                    ),
                ),
            )
            if num_sequences < pattern.sequences:
                insort(
                    by_gap,
                    (
                        gap,
                        PackingPattern(
                            pattern.lengths, pattern.sequences - num_sequences
                        ),
                    ),
                )
            remaining -= per_sequence * num_sequences
    return [pattern for _, pattern in by_gap if pattern.lengths]
