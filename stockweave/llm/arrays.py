"""Vectorised building blocks that the operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_OVERLAP_PROBES = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that agree in all ``columns``."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def balanced_slices(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows that together are at most ``budget`` long; a longer row goes alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged:
    """Rows of different lengths in one flat array: texts as bytes, or lists of numbers."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @staticmethod
    def of_bytes(
        strings: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View strings or binaries as rows of ``dtype``. A null is an empty row."""
        strings = _combine_chunks(strings).cast(pa.large_binary())
        if strings.null_count:
            strings = strings.fill_null(b"")
        _, offset_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, strings.offset * 8
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def of_lists(lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """View lists of numbers as rows. A null list is an empty row."""
        lists = _combine_chunks(lists)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return Ragged(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @staticmethod
    def of_matrix(matrix: np.ndarray) -> "Ragged":
        return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @staticmethod
    def concatenate(parts: list["Ragged"]) -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def to_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def chunks(self, budget: int) -> Iterator["Ragged"]:
        """The rows in order, in parts of at most ``budget`` values or one longer row."""
        return (self[rows] for rows in balanced_slices(self.offsets, budget))

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value by the whole row of ``table`` that it numbers."""
        parts = table.take(self.values)
        return Ragged(parts.values, parts.offsets[self.offsets])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum per row of ``values``, which are laid out like the rows' own."""
        filled = np.flatnonzero(self.lengths)
        totals = np.zeros(len(self), np.int64 if values.dtype == bool else values.dtype)
        totals[filled] = np.add.reduceat(
            values, self.offsets[filled], dtype=totals.dtype
        )
        return totals


class KeyIndex:
    """A hash table with linear probing that finds whole arrays of integer keys at once."""

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64, copy=False)
        self._bits = (3 * len(keys) + 1).bit_length()
        # The spare key is what a free slot's -1 points at.
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(2**self._bits, -1, np.int32)
        waiting = np.arange(len(keys))
        slot = self._home(keys)
        while len(waiting):
            is_free = self._slots[slot] < 0
            self._slots[slot[is_free]] = waiting[is_free]
            lost = self._slots[slot] != waiting
            waiting = waiting[lost]
            slot = self._next(slot[lost])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key among the indexed ones, or -1."""
        keys = keys.astype(np.uint64, copy=False)
        slot = self._home(keys)
        found = self._slots[slot].astype(np.int64)
        clashing = np.flatnonzero((found >= 0) & (self._keys[found] != keys))
        slot = slot[clashing]
        while len(clashing):
            slot = self._next(slot)
            found[clashing] = entry = self._slots[slot]
            again = (entry >= 0) & (self._keys[entry] != keys[clashing])
            clashing, slot = clashing[again], slot[again]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        slot = keys ^ (keys >> 29)
        slot *= GOLDEN_RATIO_64
        slot >>= 64 - self._bits
        return slot.view(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & (len(self._slots) - 1)


class SetFamily:
    """Rows of distinct values, indexed to count what pairs of them have in common."""

    def __init__(self, sets: Ragged):
        self._sets = Ragged(
            np.unique(sets.values, return_inverse=True)[1], sets.offsets
        )
        self.sizes = sets.lengths
        self._members = KeyIndex(self._sets.owners() << 32 | self._sets.values)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The size of the intersection of each pair of rows."""
        counts = np.zeros(len(left), np.int64)
        for pairs in balanced_slices(
            lengths_to_offsets(self.sizes[right]), _OVERLAP_PROBES
        ):
            probes = self._sets.take(right[pairs])
            found = self._members.find(
                np.repeat(left[pairs] << 32, probes.lengths) | probes.values
            )
            counts[pairs] = probes.sums(found >= 0)
        return counts


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
