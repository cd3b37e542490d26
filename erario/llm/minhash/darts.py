"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle's hash seeds a Poisson process of points ("darts"), each with an arrival time and a random height, so all
documents see the same darts for that shingle. A dart is a hit if its height is below the shingle's weight in the
document. Each dart maps to one signature coordinate, which stores the time of its earliest hit. Two documents agree on
a coordinate with probability equal to their weighted Jaccard similarity, and k coordinates require about k ln k darts
regardless of document length.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import (
    GOLDEN_GAMMA,
    NON_WHITESPACE_TABLE,
    Words,
    expand_group_indices,
    flatten_text_bytes,
    mix64,
)


class WeightedSets(NamedTuple):
    """A batch of weighted sets. Set i is `elements[bounds[i]:bounds[i + 1]]`, which is sorted and never empty."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the set index of each element."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return an (elements, weights) tuple for each set."""
        return [
            (self.elements[start:stop], self.weights[start:stop])
            for start, stop in pairwise(self.bounds.tolist())
        ]


def weighted_shingles(texts: pa.Array, size: int) -> WeightedSets:
    """Return each text's hashed shingles of `size` lowercase words. A shorter or empty text yields one shingle.

    A shingle that occurs n times has weight 1 + ln n, so repetition counts without dominating the rest of the text.
    """
    words = Words.find(*flatten_text_bytes(pc.utf8_lower(texts)), NON_WHITESPACE_TABLE)
    lengths = np.diff(words.bounds)
    padded = np.zeros(len(words.starts) + size * len(texts), np.uint64)
    padded[
        np.arange(len(words.starts)) + size * np.repeat(np.arange(len(texts)), lengths)
    ] = words.hashes()
    ngram_hashes = padded
    for shift in range(1, size):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + padded[shift:]
    counts = np.maximum(lengths - size + 1, 1)
    text_idx, position = expand_group_indices(counts)
    shingles = mix64(ngram_hashes[words.bounds[text_idx] + size * text_idx + position])

    offsets = np.append(0, np.cumsum(counts))
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    first_idx = np.flatnonzero(
        np.append(True, shingles[1:] != shingles[:-1]) | (position == 0)
    )
    return WeightedSets(
        shingles[first_idx],
        1 + np.log(np.diff(first_idx, append=len(shingles))),
        first_idx.searchsorted(offsets),
    )


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity: the sum of element-wise minimum weights over the sum of maximums."""
    (left_elements, left_weights), (right_elements, right_weights) = left, right
    right_idx = np.minimum(
        right_elements.searchsorted(left_elements), len(right_elements) - 1
    )
    intersection = np.minimum(left_weights, right_weights[right_idx])[
        right_elements[right_idx] == left_elements
    ].sum()
    return intersection / (left_weights.sum() + right_weights.sum() - intersection)


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the earliest hit time for each set and signature coordinate. The time also uniquely identifies a dart."""
    # Split each weight into unit-height regions, each of which receives one dart per unit of time on average.
    element_idx, level = expand_group_indices(np.ceil(sets.weights).astype(np.int64))
    region_seeds = mix64(
        sets.elements[element_idx] + level.astype(np.uint64) * GOLDEN_GAMMA
    )
    heights = sets.weights[element_idx] - level
    set_idx = sets.owners()[element_idx]
    signatures = np.full((len(sets.bounds) - 1, num_hashes), np.inf)
    time_limits = num_hashes * (np.log(num_hashes) + 3) / sets.totals()
    while len(region_seeds):
        _throw_darts(region_seeds, heights, set_idx, time_limits[set_idx], signatures)
        is_incomplete = np.isinf(signatures).any(axis=1)[set_idx]
        region_seeds = region_seeds[is_incomplete]
        heights = heights[is_incomplete]
        set_idx = set_idx[is_incomplete]
        time_limits *= 2
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into `bands` equal-sized LSH bands and return one hash per band."""
    return (
        mix64(signatures.view(np.uint64))
        .reshape(len(signatures), bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _throw_darts(
    region_seeds: np.ndarray,
    heights: np.ndarray,
    set_idx: np.ndarray,
    time_limits: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Update `signatures` in place with the earliest hits before `time_limits`.

    Each unit time interval has its own dart sequence, with exponentially distributed inter-arrival times.
    """
    region_idx, interval = expand_group_indices(np.ceil(time_limits).astype(np.int64))
    states = region_seeds[region_idx] + interval.astype(np.uint64) * GOLDEN_GAMMA
    times = interval.astype(float)
    end_times = np.minimum(interval + 1, time_limits[region_idx])
    num_hashes = signatures.shape[1]
    while len(region_idx):
        states = mix64(states + 1)
        times -= np.log(((states >> 12).view(np.int64) + 0.5) / 2**52)
        active = np.flatnonzero(times < end_times)
        region_idx = region_idx[active]
        states = mix64(states[active])
        times = times[active]
        end_times = end_times[active]
        is_hit = (states & 0xFFFFFFFF).view(np.int64) < heights[region_idx] * 2**32
        flat_idx = set_idx[region_idx] * num_hashes + (
            (states >> 32) * num_hashes >> 32
        ).view(np.int64)
        np.minimum.at(signatures.ravel(), flat_idx, np.where(is_hit, times, np.inf))
