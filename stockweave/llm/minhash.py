"""Word shingling, MinHash LSH banding, and odd sketches of MinHash signatures.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash value. Values shared
by two sets cancel in the XOR of their sketches, so the Hamming distance reflects only their difference.
At high similarity, a 64-byte sketch is nearly as accurate as the full signature.
"""

import math
from dataclasses import dataclass

import numpy as np

from stockweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from stockweave.llm.texts import WHITE_SPACE, Words, lower_ascii

SKETCH_BITS = 512

_NUM_PERMUTATIONS = 256
# LSH false negative rate for a pair exactly at the threshold; it drops steeply at higher similarity.
_MISS_RATE = 1e-5
_SKETCH_DEVIATIONS = 5
_CHUNK_SHINGLES = 2**16


@dataclass(frozen=True)
class JaccardCriterion:
    """Match texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.05 <= self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold from 0.05 to 1"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size within the false negative limit, which minimizes false positives."""
        band_sizes = range(1, _NUM_PERMUTATIONS + 1)
        return max(
            n
            for n in band_sizes
            if (1 - self.threshold**n) ** (_NUM_PERMUTATIONS // n) <= _MISS_RATE
        )

    @property
    def max_sketch_distance(self) -> int:
        """The Hamming distance cutoff: five standard deviations above the mean at the threshold."""
        # Each differing MinHash value flips two bits, and flips of the same bit cancel out.
        expected_flips = 2 * _NUM_PERMUTATIONS * (1 - self.threshold)
        parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
        sampling_variance = 2 * expected_flips * self.threshold * parity_bias**2
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
        )
        stddev = math.sqrt(sampling_variance + max(collision_variance, 0))
        return math.ceil(
            SKETCH_BITS / 2 * (1 - parity_bias) + _SKETCH_DEVIATIONS * stddev
        )

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the threshold using integer arithmetic, so pairs exactly at the threshold match."""
        return overlap * 10**6 >= round(self.threshold * 10**6) * (size_sum - overlap)

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return sorted, distinct 64-bit shingle hashes per text; a short text forms a single shingle."""
        words = Words(lower_ascii(texts), WHITE_SPACE).hashes()
        pad_width = self.shingle_words - 1
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
        rolling_hashes = np.zeros(len(padded), np.uint64)
        for offset in range(self.shingle_words):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes[: len(padded) - offset] += padded[offset:]
        counts = np.maximum(words.lengths - pad_width, np.minimum(words.lengths, 1))
        starts = words.offsets[:-1] + pad_width * np.arange(len(words))
        shingles = Ragged(
            mix64(rolling_hashes[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts),
        )

        for row in np.split(shingles.values, shingles.offsets[1:-1]):
            row.sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        return Ragged(
            shingles.values[is_first[:-1]],
            lengths_to_offsets(shingles.sums(is_first[:-1])),
        )

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        rows = self.band_rows
        return (
            signatures[:, : _NUM_PERMUTATIONS // rows * rows]
            .reshape(len(signatures), -1, rows)
            .sum(axis=2)
        )


def compute_minhash_signatures(sets: Ragged) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed with that permutation's seed."""
    seeds = mix64(np.arange(_NUM_PERMUTATIONS))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    masks = seeds.astype(np.uint32)
    min_hashes = np.zeros((_NUM_PERMUTATIONS, len(sets)), np.uint32)
    offset = 0
    for chunk in sets.chunks(_CHUNK_SHINGLES):
        nonempty = np.flatnonzero(chunk.lengths)
        elements = chunk.values.astype(np.uint32)
        starts = chunk.offsets[nonempty]
        permuted = np.empty_like(elements)
        minima = np.empty((_NUM_PERMUTATIONS, len(nonempty)), np.uint32)
        for multiplier, mask, row in zip(multipliers, masks, minima):
            np.bitwise_xor(elements, mask, out=permuted)
            permuted *= multiplier
            np.minimum.reduceat(permuted, starts, out=row)
        min_hashes[:, offset + nonempty] = minima
        offset += len(chunk)
    return mix64(np.ascontiguousarray(min_hashes.T) ^ seeds)


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each signature into a parity bitmap of ``SKETCH_BITS`` bits, packed in 64-bit words."""
    sketches = np.zeros((len(signatures), SKETCH_BITS // 64), np.uint64)
    word_indices = signatures >> 6 & (SKETCH_BITS // 64 - 1)
    bit_masks = np.uint64(1) << (signatures & 63)
    for i in range(SKETCH_BITS // 64):
        sketches[:, i] = np.bitwise_xor.reduce(bit_masks * (word_indices == i), axis=1)
    return sketches


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1)


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from sketch distances; return 0 if at least half the bits differ."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(
        1 + SKETCH_BITS / (4 * _NUM_PERMUTATIONS) * np.log(parity_bias), 0
    )
