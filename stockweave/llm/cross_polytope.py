"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash rotates a unit vector with three passes of sign flips and fast Hadamard transforms, then returns
the nearest signed axis. A table's bucket key combines several such hashes. With multi-probe, a vector also
probes the buckets in which one of its least certain hashes is replaced by the second nearest axis.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from stockweave.llm.arrays import mix64

_PASSES = 3
# Shorter vectors are padded so that a hash always has at least 128 possible values.
_MIN_WIDTH = 64
_BUCKETS_PER_VECTOR = 1024
_TRIAL_PAIRS = 4000
_TRIAL_VALUES = 2**23
_CHUNK_VALUES = 2**17


@dataclass(frozen=True)
class CrossPolytope:
    tables: int
    hashes: int
    probes: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys that each vector probes across all tables."""
        width = _padded_width(vectors.shape[1])
        chunk_size = max(1, _CHUNK_VALUES // (width * self.hashes))
        chunks = np.split(
            vectors.astype(np.float32), range(chunk_size, len(vectors), chunk_size)
        )
        return np.block(
            [
                [self._probe(chunk, width, table) for table in range(self.tables)]
                for chunk in chunks
            ]
        )

    def _probe(self, vectors: np.ndarray, width: int, table: int) -> np.ndarray:
        seeds = mix64(
            mix64(np.arange(self.hashes) + table * self.hashes)
            + np.uint64(vectors.shape[1])
        )
        rotated = _rotate(vectors, width, seeds)
        magnitudes = np.abs(rotated)
        nearest = []
        for _ in range(2):
            axis = magnitudes.argmax(axis=2, keepdims=True)
            value = np.take_along_axis(rotated, axis, axis=2)[..., 0]
            nearest.append(
                (
                    mix64(seeds + (2 * axis[..., 0] + (value < 0)).view(np.uint64)),
                    np.abs(value),
                )
            )
            np.put_along_axis(magnitudes, axis, -1, axis=2)
        (best_hash, best_value), (second_hash, second_value) = nearest
        primary_bucket = best_hash.sum(axis=1, keepdims=True)
        least_certain = np.argsort(best_value - second_value, axis=1, kind="stable")[
            :, : self.probes - 1
        ]
        probe_buckets = primary_bucket + np.take_along_axis(
            second_hash - best_hash, least_certain, axis=1
        )
        return np.hstack([primary_bucket, probe_buckets]).view(np.int64)


def tune_lsh(
    n_vectors: int, dimensions: int, threshold: float, miss_rate: float, probes: int
) -> CrossPolytope:
    """Choose enough hashes to limit false positives and enough tables to meet ``miss_rate`` at ``threshold``.

    The per-table collision probability is estimated from random pairs, as it doesn't depend on the data.
    """
    n_hashes = math.ceil(
        math.log(_BUCKETS_PER_VECTOR * max(n_vectors, 1), 2 * _padded_width(dimensions))
    )
    lsh = CrossPolytope(1, n_hashes, probes)
    n_pairs = min(_TRIAL_PAIRS, _TRIAL_VALUES // dimensions + 1)
    left, orthogonal = np.random.default_rng(0).standard_normal(
        (2, n_pairs, max(dimensions, 2)), np.float32
    )
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    orthogonal -= left * (orthogonal * left).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    n_collisions = (
        (lsh.buckets(left)[:, :, None] == lsh.buckets(right)[:, None, :])
        .any(axis=(1, 2))
        .sum()
    )
    table_miss_rate = 1 - (n_collisions + 1) / (n_pairs + 2)
    return replace(
        lsh, tables=math.ceil(math.log(miss_rate) / math.log(table_miss_rate))
    )


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    half = len(rows) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(rows)
        np.add(rows[:half], rows[half:], out=transformed[0::2])
        np.subtract(rows[:half], rows[half:], out=transformed[1::2])
        rows = transformed
    return rows


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 2 ** (dimensions - 1).bit_length())


def _rotate(vectors: np.ndarray, width: int, seeds: np.ndarray) -> np.ndarray:
    """Apply each seed's pseudo-random rotation to each vector. The result is indexed by vector, seed and axis."""
    rotated = np.zeros((width, len(seeds), len(vectors)), np.float32)
    rotated[: vectors.shape[1]] = vectors.T[:, None, :]
    random_bits = mix64(mix64(np.arange(_PASSES * width))[:, None] ^ seeds).reshape(
        _PASSES, width, -1, 1
    )
    for signs in np.where(random_bits & 1, np.float32(1), np.float32(-1)):
        rotated = hadamard_transform(rotated * signs)
    return np.ascontiguousarray(rotated.T)
