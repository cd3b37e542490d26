"""Plan how to pack pieces into sequences, using only a histogram of piece lengths.

Remaining space is filled exactly whenever one, two or three available pieces sum to it, and the leftover pieces are
packed with best-fit decreasing. Each step applies one pattern as many times as the counts allow, so time and memory
depend on the sequence capacity rather than the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A sequence layout: the count of `pieces` by length, and the number of `sequences` that use the layout."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover `counts`, a histogram of piece lengths from 1 to `capacity`."""
    inventory = _PieceInventory(capacity)
    for length, count in sorted(counts.items()):
        inventory.change(length, count)
    patterns, residual = [], {}
    while max_length := inventory.longest(capacity):
        pieces, gap = _fill_sequence(inventory, capacity)
        for length, count in pieces.items():
            inventory.change(length, count)
        if gap:
            residual[max_length] = int(inventory.counts[max_length])
            inventory.change(max_length, -residual[max_length])
            continue
        patterns.append(
            PackingPattern(
                pieces,
                min(
                    int(inventory.counts[length]) // count
                    for length, count in pieces.items()
                ),
            )
        )
        for length, count in pieces.items():
            inventory.change(length, -count * patterns[-1].sequences)
    return patterns + _best_fit_decreasing(residual, capacity)


class _PieceInventory:
    """Available piece counts, with a subset-sum index counting the singles, pairs and triples that reach each sum."""

    def __init__(self, capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        # Sums are small integers, so they index the table directly. At most three pieces of each length are indexed.
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1

    def change(self, length: int, delta: int) -> None:
        old_indexed = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        self.counts[length] += delta
        new_indexed = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        for _ in range(new_indexed - old_indexed):
            self._ways[1:, length:] += self._ways[:-1, :-length].copy()
        for _ in range(old_indexed - new_indexed):
            for size in range(MAX_COMPLEMENT_PIECES):
                self._ways[size + 1, length:] -= self._ways[size, :-length]

    def longest(self, gap: int) -> int:
        """Return the longest available length that fits in `gap`, or 0 if none does."""
        return int(np.flatnonzero(self.counts[: gap + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int]:
        """Remove and return the fewest pieces that fill `gap` exactly, or an empty list if up to three cannot."""
        sizes = np.flatnonzero(self._ways[:, gap])
        complement = []
        for size in range(sizes[0] if len(sizes) else 0, 0, -1):
            complement.append(self._take_shortest_of(size, gap - sum(complement)))
        return complement

    def _take_shortest_of(self, size: int, gap: int) -> int:
        """Remove the shortest of `size` pieces that sum to `gap`, and return its length.

        Prefers the most balanced combination, which saves short pieces for later gaps.
        """
        lengths = np.arange(gap // size, 0, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[size - 1, gap - lengths] > 0)
        ].tolist():
            self.change(length, -1)
            if self._ways[size - 1, gap - length]:
                return length
            self.change(length, 1)
        raise LookupError(
            f"The index lists {size} pieces that add up to {gap}, but there are none"
        )


def _fill_sequence(inventory: _PieceInventory, gap: int) -> tuple[Counter[int], int]:
    """Greedily take the longest pieces until a complement fills the gap. Return the pieces and the remaining gap."""
    pieces = Counter()
    while length := inventory.longest(gap):
        inventory.change(length, -1)
        selected = [length, *inventory.take_complement(gap - length)]
        pieces.update(selected)
        gap -= sum(selected)
    return pieces, gap


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place pieces, longest first, in the fullest sequence with room. Identical sequences are updated in bulk."""
    patterns_by_gap: defaultdict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (
                    gap
                    for gap, patterns in patterns_by_gap.items()
                    if gap >= length and patterns
                ),
                default=capacity,
            )
            pieces, available = (
                patterns_by_gap[gap].pop() if gap < capacity else (Counter(), remaining)
            )
            per_sequence = min(gap // length, remaining)
            filled = min(available, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                PackingPattern(pieces + Counter({length: per_sequence}), filled)
            )
            if filled < available and gap < capacity:
                patterns_by_gap[gap].append(PackingPattern(pieces, available - filled))
            remaining -= per_sequence * filled
    return [pattern for patterns in patterns_by_gap.values() for pattern in patterns]
