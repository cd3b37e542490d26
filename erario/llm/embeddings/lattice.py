"""Multi-probe locality-sensitive hashing (LSH) on the E8 lattice (Jégou, Amsaleg, Schmid and Gros, 2008).

Each hash table randomly projects a unit vector onto a few 8-dimensional blocks and quantizes each block to the nearest
lattice point. Together these points define the vector's primary cell. The nearest neighboring cells are also probed.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from erario.llm.arrays import mix64

# The 240 shortest vectors of E8. Two cells are neighbors if their lattice points differ by one of these.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)
SKETCH_WORDS = 2

# `_SPREAD` is the per-coordinate standard deviation of the projected difference between two vectors at the threshold.
# At this scale each block filters out 15 of 16 unrelated vectors, so two blocks suffice for a few thousand vectors.
_SPREAD = 0.155
_GAIN_PER_BLOCK = 16
_STRANGERS = 25
_NUM_TRIALS = 20_000


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integers = _nearest_d8_point(points)
    half_integers = _nearest_d8_point(points - 0.5) + 0.5
    use_integers = np.square(points - integers).sum(axis=-1) <= np.square(
        points - half_integers
    ).sum(axis=-1)
    return np.where(use_integers[..., None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHasher:
    """LSH table configuration. Projections are derived from `seed` and support vectors of any dimension."""

    tables: int
    blocks: int
    probes: int
    scale: float
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, probes: int, seed: int
    ) -> "LatticeHasher":
        """Choose enough blocks to limit random collisions among `num_vectors`, and enough tables to reach `recall`.

        With Gaussian projections the collision probability depends only on cosine similarity, so the Monte Carlo
        estimate is valid for any dataset.
        """
        blocks = max(
            2, math.ceil(math.log(max(num_vectors, 1) / _STRANGERS, _GAIN_PER_BLOCK))
        )
        hasher = cls(1, blocks, probes, _SPREAD / math.sqrt(2 - 2 * threshold), seed)
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_NUM_TRIALS, 1, blocks, 8))
        neighbors = points + rng.normal(0, _SPREAD, points.shape)
        hits = sum(
            (hasher._cells(point_batch) == hasher._cells(neighbor_batch)[:, :, :1])
            .any(axis=2)
            .sum()
            for point_batch, neighbor_batch in zip(
                np.split(points, 20), np.split(neighbors, 20)
            )
        )
        return replace(
            hasher,
            tables=math.ceil(
                math.log(1 - recall) / math.log(1 - max(hits, 1) / _NUM_TRIALS)
            ),
        )

    def hash(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell keys per table (primary cell first) and an independent SimHash sketch."""
        dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (self.tables, self.blocks, 8)
        projected = unit_vectors @ rng.normal(
            0, self.scale, (dimensions, math.prod(shape))
        )
        cells = (
            self._cells(projected.reshape(-1, *shape) + rng.uniform(0, 2, shape))
            + dimensions
        )
        sign_bits = unit_vectors @ rng.normal(size=(dimensions, 64 * SKETCH_WORDS)) > 0
        return cells, np.packbits(sign_bits, axis=1).view(np.int64)

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Return the keys of the primary and probed cells.

        Keys are linear in the lattice coordinates, so a neighbor's key is the primary key plus the key of an E8 root.
        """
        nearest = nearest_e8_point(points)
        weights = (
            mix64(np.arange(1, points[0].size + 1, dtype=np.uint64))
            .view(np.int64)
            .reshape(points.shape[1:])
        )
        primary_cells = (((2 * nearest).astype(np.int64) + 2**20) * weights).sum(
            axis=(2, 3)
        )[:, :, None]
        key_deltas = (weights @ (2 * E8_ROOTS).astype(np.int64).T).reshape(
            self.tables, -1
        )
        residuals = (points - nearest).astype(np.float32).reshape(-1, 8)
        probe_scores = (residuals @ E8_ROOTS.T.astype(np.float32)).reshape(
            len(points), self.tables, -1
        )
        cells = [primary_cells]
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(axis=2)[:, :, None]
            np.put_along_axis(probe_scores, best_probe, -np.inf, axis=2)
            cells.append(
                primary_cells + key_deltas[np.arange(self.tables)[:, None], best_probe]
            )
        return np.concatenate(cells, axis=2)


def max_hamming_distance(threshold: float) -> int:
    """Return the sketch Hamming distance cutoff: the mean at the cosine `threshold` plus 4.5 standard deviations."""
    num_bits = 64 * SKETCH_WORDS
    flip_prob = math.acos(threshold) / math.pi
    return math.ceil(
        num_bits * flip_prob + 4.5 * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
    )


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer vector with an even sum (the D8 lattice).

    If rounding gives an odd sum, the coordinate with the largest rounding error is rounded in the opposite direction.
    """
    rounded = np.rint(points)
    errors = points - rounded
    max_error_mask = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + np.copysign(
        max_error_mask * (rounded.sum(axis=-1, keepdims=True) % 2), errors
    )
