"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, IEEE Trans. Inf. Theory 1995).

A byte is modelled as eight binary decisions, each identified by the preceding bits. Every decision has
a tree of byte contexts. A node stores the Krichevsky-Trofimov (KT) probability of the bits seen in its
context. Its weighted probability is the mean of that value and the product over its children. A bit is
predicted by mixing the KT estimates of all depths by their posterior weights.

The model depends only on counts, so it can be computed from counts of n-grams (a context and the next
byte). An n-gram key packs the context, most recent byte first, followed by the next byte. A branch is
the set of subtrees below a two-byte context, so its keys share a 16-bit prefix. Branches are processed
independently. Only the trunk above them, with at most 256 * 255 nodes, is shared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stockweave.llm.arrays import Ragged

BRANCH_DEPTH = 2
MAX_DEPTH = 4
GRAM_BITS = 8 * (MAX_DEPTH + 1)
TRUNK_SCHEMA = "address bigint, zeros double, ones double, log_children double"

# This byte never occurs in valid UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY_MARKER = 0xFF
_SLICE_BYTES = 2**20
_EXACT_COUNTS = 1024
_LOG_GAMMA_OF_HALVES = np.array(
    [math.lgamma(n / 2) for n in range(1, 2 * _EXACT_COUNTS + 1)]
)


def iter_ngram_keys(texts: Ragged, depth: int) -> Iterator[np.ndarray]:
    """Yield chunks of keys for the n-grams ending at each byte and at each end-of-text marker."""
    padded = np.insert(
        texts.values, np.repeat(texts.offsets, MAX_DEPTH), _BOUNDARY_MARKER
    )
    is_predicted = np.ones(len(padded) - MAX_DEPTH, bool)
    end_positions = texts.offsets[1:] + MAX_DEPTH * np.arange(len(texts))
    is_predicted[end_positions[:, None] + np.arange(1, MAX_DEPTH)] = False
    contexts = np.ndarray(len(is_predicted), "<u4", padded, strides=(1,))
    symbols = padded[MAX_DEPTH:]
    for start in range(0, len(symbols), _SLICE_BYTES):
        chunk = slice(start, start + _SLICE_BYTES)
        keys = (contexts[chunk] & np.uint32(_context_mask(depth))).astype(np.uint64)
        keys <<= 8
        keys |= symbols[chunk]
        yield keys[is_predicted[chunk]]


def summarize_branch(
    keys: np.ndarray, counts: np.ndarray, depth: int
) -> dict[str, np.ndarray]:
    """Return one branch's partial aggregates for the trunk as ``TRUNK_SCHEMA`` rows, to be summed by address."""
    roots = [
        _merge_nodes_upward(leaves, depth, BRANCH_DEPTH)[0]
        for leaves, _ in _iter_bit_decisions(keys, counts)
    ]
    columns = {
        name: np.concatenate([getattr(root, name) for root in roots])
        for name in vars(roots[0])
    }
    return columns | {
        "address": _truncate_address(columns["address"], BRANCH_DEPTH - 1)
    }


class Trunk:
    """The shared tree levels above the branches, reduced to per-node mixing coefficients."""

    def __init__(self, branch_totals: dict[str, np.ndarray]):
        nodes = _Nodes(**branch_totals)
        _, mixture, residual_weight = _merge_nodes_upward(nodes, BRANCH_DEPTH - 1, 0)
        order = np.argsort(nodes.address)
        self._address = nodes.address[order]
        self._mixed = mixture[order]
        self._rest = residual_weight[order]

    def log_probabilities(
        self, keys: np.ndarray, counts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the natural log probability of each n-gram's last byte. Requires one complete branch."""
        log_probs = np.zeros(len(keys))
        for leaves, is_one in _iter_bit_decisions(keys, counts):
            ancestor = np.searchsorted(
                self._address, _truncate_address(leaves.address, BRANCH_DEPTH - 1)
            )
            p_one = (
                self._mixed[ancestor]
                + self._rest[ancestor]
                * _merge_nodes_upward(leaves, depth, BRANCH_DEPTH)[1]
            )
            log_probs += (
                np.log(np.where(is_one, p_one, 1 - p_one))
                .reshape(-1, len(keys))
                .sum(axis=0)
            )
        return log_probs


@dataclass
class _Nodes:
    """Tree nodes. An address packs a 32-bit context and a decision id: a 1 followed by the byte's earlier bits."""

    address: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None


def _iter_bit_decisions(
    keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[_Nodes, np.ndarray]]:
    """Yield the leaves and outcomes of each n-gram's eight bit decisions, in chunks for large branches."""
    context = (keys >> 8).astype(np.int64)
    symbol = (keys & 0xFF).astype(np.int64) | 0x100
    for bit_positions in np.array_split(
        np.arange(8)[:, None], min(8, 1 + len(keys) // 2**16)
    ):
        is_one = (symbol >> bit_positions & 1).astype(bool)
        address = context << 8 | symbol >> (bit_positions + 1)
        leaves = _Nodes(
            address.ravel(), (counts * ~is_one).ravel(), (counts * is_one).ravel(), None
        )
        yield leaves, is_one.ravel()


def _merge_nodes_upward(
    nodes: _Nodes, max_depth: int, min_depth: int
) -> tuple[_Nodes, np.ndarray, np.ndarray]:
    """Merge nodes bottom-up from ``max_depth`` to ``min_depth``.

    Returns the nodes at ``min_depth`` and, for each input node, the probability of a 1 in the form
    ``mixture + residual_weight * p``, where p is the prediction from levels deeper than ``max_depth``.
    """
    mixture = np.zeros(len(nodes.address))
    residual_weight = np.ones(len(nodes.address))
    ancestor = np.arange(len(nodes.address))
    for depth in range(max_depth, min_depth - 1, -1):
        address, parent = np.unique(
            _truncate_address(nodes.address, depth), return_inverse=True
        )
        zeros = np.bincount(parent, nodes.zeros)
        ones = np.bincount(parent, nodes.ones)
        log_weighted = _log_kt_probability(zeros, ones)
        kt_weight = np.ones(len(address))
        if nodes.log_children is not None:
            log_sum = np.logaddexp(
                log_weighted, np.bincount(parent, nodes.log_children)
            )
            log_weighted, kt_weight = log_sum - math.log(2), np.exp(
                log_weighted - log_sum
            )
        ancestor = parent[ancestor]
        child_weight = (1 - kt_weight)[ancestor]
        mixture = (kt_weight * (ones + 0.5) / (zeros + ones + 1))[
            ancestor
        ] + child_weight * mixture
        residual_weight *= child_weight
        nodes = _Nodes(address, zeros, ones, log_weighted)
    return nodes, mixture, residual_weight


def _context_mask(depth: int) -> int:
    return 2**32 - 2 ** (32 - 8 * depth)


def _truncate_address(address: np.ndarray, depth: int) -> np.ndarray:
    return address & (_context_mask(depth) << 8 | 0xFF)


def _log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log KT probability of a bit sequence with the given counts."""
    x = np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    stirling = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x)
    exact = _LOG_GAMMA_OF_HALVES.take((2 * x).astype(np.int64) - 1, mode="clip")
    log_gamma = np.where(x <= _EXACT_COUNTS, exact, stirling)
    return log_gamma[0] + log_gamma[1] - log_gamma[2] - math.log(math.pi)
