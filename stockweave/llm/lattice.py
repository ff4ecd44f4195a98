"""Subword segmentation lattices and the forward-backward algorithm."""

from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np

from stockweave.llm.arrays import KeyIndex, Ragged, run_offsets


class PieceTrie:
    """A trie for matching subword pieces within words. The vocabulary must include every single byte."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = list(pieces)
        self.size = len(pieces)
        nodes = {bytes([byte]): byte for byte in range(256)}
        for piece in pieces:
            for length in range(2, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        # Nodes are keyed by (parent id, last byte). The root's id is len(nodes).
        keys = [
            nodes.get(prefix[:-1], len(nodes)) << 8 | prefix[-1] for prefix in nodes
        ]
        self._nodes = KeyIndex(np.array(keys))
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, words: Ragged) -> list[np.ndarray]:
        """Return the start offset, end offset and id of every piece that occurs within a word."""
        remaining_bytes = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        start = np.arange(len(words.values))
        node = words.values.astype(np.int64)
        matches = []
        for length in count(1):
            piece = self._piece_at[node]
            terminal = np.flatnonzero(piece >= 0)
            matches.append((start[terminal], start[terminal] + length, piece[terminal]))
            node = self._nodes.find(
                node << 8 | words.values.take(start + length, mode="clip")
            )
            active = np.flatnonzero((node >= 0) & (remaining_bytes[start] > length))
            if not len(active):
                return [np.concatenate(column) for column in zip(*matches)]
            start, node = start[active], node[active]


class Lattice:
    """A lattice of all segmentations of a batch of non-empty words.

    Positions that no piece spans are cut points shared by every segmentation. The spans between cut
    points are independent, so they are vectorised together, advancing one byte per step.
    """

    def __init__(self, trie: PieceTrie, words: Ragged):
        self._words = words
        self._start, self._end, self._piece = trie.occurrences(words)
        max_end = np.zeros(len(words.values) + 1, np.int64)
        np.maximum.at(max_end, self._start + 1, self._end)
        self._cuts = np.flatnonzero(
            np.maximum.accumulate(max_end) == np.arange(len(max_end))
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, per row of ``log_probs``."""
        span_scores = _forward_log_probs(
            self._start, self._end, self._piece, self._cuts, log_probs
        )[:, self._cuts[1:]]
        return np.add.reduceat(
            span_scores, np.searchsorted(self._cuts, self._words.offsets[:-1]), axis=1
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting segmentations by posterior probability."""
        start = self._start
        end = self._end
        piece = self._piece
        cuts = self._cuts
        size = cuts[-1]
        forward = _forward_log_probs(start, end, piece, cuts, log_probs[None])[0]
        backward = _forward_log_probs(
            size - end, size - start, piece, size - cuts[::-1], log_probs[None]
        )[0, ::-1]
        log_marginal = np.repeat(forward[cuts[1:]], np.diff(cuts))
        forward[cuts] = backward[cuts] = 0
        posterior = np.exp(
            forward[start] + log_probs[piece] + backward[end] - log_marginal[start]
        )
        return np.bincount(
            piece, posterior * word_counts[self._words.owners()[start]], len(log_probs)
        )


def _forward_log_probs(
    start: np.ndarray,
    end: np.ndarray,
    piece: np.ndarray,
    cuts: np.ndarray,
    log_probs: np.ndarray,
) -> np.ndarray:
    """Return the log of the total probability of all paths from the previous cut point, per model and position."""
    span_start = np.repeat(cuts[:-1], np.diff(cuts))[start]
    step = end - span_start
    order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
    # Position 0 stores log(1), the initial value for every span.
    start = np.where(start == span_start, 0, start)[order]
    end = end[order]
    piece = piece[order]

    model_ids = np.arange(len(log_probs))[:, None]
    forward = np.zeros((len(log_probs), cuts[-1] + 1))
    slot_by_position = np.zeros(cuts[-1] + 1, np.int64)
    positions, span_ends = cuts[:-1] + 1, cuts[1:]
    for low, high in pairwise(run_offsets(step[order]).tolist()):
        slot_by_position[positions] = np.arange(len(positions))
        slots = (slot_by_position[end[low:high]] + model_ids * len(positions)).ravel()
        terms = (
            forward.take(start[low:high], axis=1)
            + log_probs.take(piece[low:high], axis=1)
        ).ravel()
        log_sum_exp = np.full(len(model_ids) * len(positions), -np.inf)
        np.maximum.at(log_sum_exp, slots, terms)
        log_sum_exp += np.log(np.bincount(slots, np.exp(terms - log_sum_exp[slots])))
        forward[:, positions] = log_sum_exp.reshape(len(model_ids), -1)
        is_active = positions < span_ends
        positions = positions[is_active] + 1
        span_ends = span_ends[is_active]
    return forward
