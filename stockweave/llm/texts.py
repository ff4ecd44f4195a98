"""Cutting batches of UTF-8 texts into words and segments without a Python object for each."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from stockweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
# In UTF-8, Unicode's further spaces start with C2 (two bytes long) or E1 to E3 (three bytes long).
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = 0xE1, 0xE3


def make_text_udf(
    compute: Callable[[Ragged], pa.Array], return_type: str, batch_bytes: int
):
    """An Arrow UDF that gives ``compute`` about ``batch_bytes`` of text at a time; null is empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, Ragged.of_bytes(batch).chunks(batch_bytes))

    # Left deterministic, the function would run once more for every filter on its result.
    return arrow_udf(run, return_type).asNondeterministic()


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position, and from the end, as one number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span."""
    eights = sliding_uint64(data)
    hashes = (
        mix64(eights[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    parts = (
        eights[starts[span] + skipped]
        & _LOW_BYTES[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(mix64(parts) + skipped.view(np.uint64)), lengths_to_offsets(further)[:-1]
    )
    return mix64(hashes)


class Words:
    """The runs of bytes between ``separators`` in each text; ``offsets`` tell whose they are."""

    def __init__(self, texts: Ragged, separators: bytes):
        self._data = texts.values
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(self._data.tobytes().translate(is_word_byte), bool)
        continues = np.zeros(len(self._data) + 1, bool)
        continues[1:-1] = self._inside[1:] & self._inside[:-1]
        continues[texts.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues[:-1])
        self.lengths = np.flatnonzero(self._inside & ~continues[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def hashes(self) -> Ragged:
        """The hashes of each text's words."""
        return Ragged(hash_spans(self._data, self.starts, self.lengths), self.offsets)

    def to_bytes(self) -> pa.Array:
        return Ragged(
            self._data[self._inside], lengths_to_offsets(self.lengths)
        ).to_bytes()


def find_safe_split_points(texts: Ragged, separators: bytes) -> np.ndarray:
    """The positions of ``separators`` that stand alone between two characters that are no spaces.

    Tokenizers that split at white space start a new token there, whatever lies further away.
    """
    data = texts.values
    is_cut = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_cut[:-1] |= data == separator
    is_solid = (data > 0x20) & (data != 0x7F)
    short = np.flatnonzero(data == _TWO_BYTE_SPACE_LEAD)
    long = np.flatnonzero(
        (data >= _THREE_BYTE_SPACE_LEADS[0]) & (data <= _THREE_BYTE_SPACE_LEADS[1])
    )
    is_solid[np.concatenate([short, short + 1, long, long + 2])] = False
    is_cut[1:-2] &= is_solid[:-2] & is_solid[2:]
    is_cut[texts.offsets] = is_cut[texts.offsets - 1] = False
    return np.flatnonzero(is_cut)


def split_distinct_segments(texts: Ragged, cuts: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Cut texts before the given positions: the distinct segments, and each text as their numbers."""
    is_edge = np.zeros(len(texts.values) + 1, bool)
    is_edge[cuts] = is_edge[texts.offsets] = True
    edges = np.flatnonzero(is_edge)
    segments = Ragged(texts.values, edges).to_bytes().dictionary_encode()
    return segments.dictionary, Ragged(
        segments.indices.to_numpy(), np.searchsorted(edges, texts.offsets)
    )
