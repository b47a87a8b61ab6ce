"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for vectors.

The method is from Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). A vector
is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. Several such hashes are combined into its bucket key in each table.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tillbook.llm.words import mix64

ROTATION_ROUNDS = 3
# Zero-pad shorter vectors, since low dimensions allow too few distinct Hadamard rotations.
MIN_PADDED_WIDTH = 64
VECTORS_PER_BUCKET = 64
CALIBRATION_PAIRS = 2000
SKETCH_BITS = 128


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width that vectors are padded to before rotation."""
    return max(MIN_PADDED_WIDTH, 1 << (dimensions - 1).bit_length())


def apply_hadamard_transform(columns: np.ndarray) -> None:
    """Apply the unnormalized Walsh-Hadamard transform to every column, in place."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> (level + 1), 2, count << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference


def min_sketch_similarity(cosine: float) -> float:
    """Return a sketch cosine threshold with a false negative rate below 1e-6 at ``cosine``.

    Each bit differs with probability angle / pi. The margin comes from Bernstein's inequality.
    """
    mismatch_prob = math.acos(cosine) / math.pi
    log_inv_delta = math.log(1e6)
    variance = SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
    margin = log_inv_delta / 3 + math.sqrt(
        log_inv_delta**2 / 9 + 2 * log_inv_delta * variance
    )
    return 1 - 2 * (mismatch_prob + margin / SKETCH_BITS)


def find_first_collision(
    query_keys: np.ndarray, indexed_keys: np.ndarray
) -> np.ndarray:
    """Return, per pair, the first table where the query probes the indexed vector's primary bucket.

    Pairs that never collide get the number of tables.
    """
    collides = (query_keys == indexed_keys[:, :, :1]).any(axis=2)
    return np.where(collides.any(axis=1), collides.argmax(axis=1), collides.shape[1])


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables for vectors padded to ``width``."""

    width: int
    hashes: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        width: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeTables":
        """Choose enough hashes for small buckets and enough tables for ``recall`` at ``cosine``."""
        n_hashes = max(
            2, math.ceil(math.log(n_vectors / VECTORS_PER_BUCKET, 2 * width))
        )
        single_table = cls(width, n_hashes, probes, 1, seed)
        miss_prob = 1 - single_table._chance_to_meet(cosine)
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall) / math.log(miss_prob))
        )

    def _chance_to_meet(self, cosine: float) -> float:
        """Estimate the collision probability from random pairs with exactly this cosine.

        Sampling is needed because there is no closed form for multiprobe.
        """
        rng = np.random.default_rng(self.seed)
        n_collisions = 0
        batch_size = CALIBRATION_PAIRS // 10
        for _ in range(10):
            base, orthogonal = rng.standard_normal((2, batch_size, self.width))
            base /= np.linalg.norm(base, axis=1, keepdims=True)
            orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
            orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
            keys = self.keys(base), self.keys(
                cosine * base + math.sqrt(1 - cosine**2) * orthogonal
            )
            first_collision = np.minimum(
                find_first_collision(*keys), find_first_collision(*keys[::-1])
            )
            n_collisions += np.count_nonzero(first_collision < self.tables)
        return (n_collisions + 1) / (CALIBRATION_PAIRS + 2)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys by vector, table and probe. The first probe is the primary bucket."""
        count, dimensions = unit_vectors.shape
        rng = np.random.default_rng(self.seed)
        keys = np.empty((count, self.tables, self.probes), np.uint64)
        for table in range(self.tables):
            buckets = mix64(
                np.full((count, 1), dimensions * self.tables + table, np.uint64)
            )
            costs = np.zeros((count, 1), np.float32)
            for _ in range(self.hashes):
                axes, gaps = self._nearest_axes(self._rotated(unit_vectors, rng))
                buckets = mix64(buckets[:, :, None] + axes[:, None, :]).reshape(
                    count, -1
                )
                costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(count, -1)
                best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                buckets = np.take_along_axis(buckets, best_probes, axis=1)
                costs = np.take_along_axis(costs, best_probes, axis=1)
            keys[:, table] = buckets
        return keys.view(np.int64)

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return ``SKETCH_BITS`` packed sign bits per vector, using independent rotations."""
        rng = np.random.default_rng([self.seed, SKETCH_BITS])
        rotations = [
            self._rotated(unit_vectors, rng) for _ in range(0, SKETCH_BITS, self.width)
        ]
        return np.packbits(np.concatenate(rotations)[:SKETCH_BITS].T > 0, axis=1)

    def _rotated(
        self, unit_vectors: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Apply a new random rotation and return the vectors as columns."""
        rotated = np.zeros((self.width, len(unit_vectors)), np.float32)
        rotated[: unit_vectors.shape[1]] = unit_vectors.T
        for signs in rng.choice(np.float32([-1, 1]), (ROTATION_ROUNDS, self.width, 1)):
            rotated *= signs
            apply_hadamard_transform(rotated)
        return rotated

    def _nearest_axes(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's nearest signed axes and their magnitude gaps to the nearest one."""
        magnitudes = np.abs(rotated.T, order="C")
        rows = np.arange(rotated.shape[1])
        axes, top_magnitudes = [], []
        for _ in range(self.probes):
            axis = magnitudes.argmax(axis=1)
            axes.append(2 * axis + (rotated[axis, rows] < 0))
            top_magnitudes.append(magnitudes[rows, axis])
            magnitudes[rows, axis] = -1
        return (
            np.stack(axes, axis=1).astype(np.uint64),
            (top_magnitudes[0] - np.stack(top_magnitudes)).T,
        )
