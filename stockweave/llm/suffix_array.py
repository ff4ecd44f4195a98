"""NumPy routines for suffix arrays, longest common prefix (LCP) arrays and merging sorted suffixes."""

import numpy as np

from stockweave.llm.texts import sliding_uint64

# Each sort key packs two ranks and a position, so a plain integer sort is sufficient.
POSITION_BITS = 21
MAX_TEXT_BYTES = 2**POSITION_BITS - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 61


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of ``text``, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes with the
    same prefix so far form a group, ranked by its position in the array. Sorting a group by the ranks
    of the suffixes that follow the prefix doubles the sorted length. Singleton groups are skipped in
    later passes.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a text may have at most {MAX_TEXT_BYTES} bytes")
    indices = np.arange(size, dtype=np.int32)
    # Include the length in the key to distinguish end-of-text padding from actual zero bytes.
    keys = sliding_uint64(text, ">")[:size].astype(np.uint64)
    keys &= 2**64 - 2 ** (64 - 8 * _INITIAL_PREFIX_BYTES)
    keys |= (
        np.minimum(size - indices, _INITIAL_PREFIX_BYTES) << POSITION_BITS | indices
    ).view(np.uint32)

    order = np.zeros(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    sorted_bytes = _INITIAL_PREFIX_BYTES
    while len(keys):
        keys.sort()
        order[indices] = suffixes = (keys & MAX_TEXT_BYTES).view(np.int64)
        if sorted_bytes >= depth:
            break
        keys >>= POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            (indices + 1) * is_group_start[:-1]
        )

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        indices = indices[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied].astype(np.int64)
        for key_part in (rank.take(suffixes + sorted_bytes, mode="clip"), suffixes):
            keys <<= POSITION_BITS
            keys |= key_part
        sorted_bytes *= 2
    return order


def compute_lcp_array(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``limit`` bytes.

    Following Kasai et al. (CPM 2001), the LCP decreases by at most one from one text position to the
    next, so comparison resumes from that lower bound. The scan is vectorized across lanes of the text.
    """
    size = len(text)
    text_u64 = sliding_uint64(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.min_scalar_type(limit))
    matched = np.zeros(len(range(0, size, _LANE_BYTES)), np.int64)
    for step in range(min(_LANE_BYTES, size)):
        curr = np.arange(step, size, _LANE_BYTES)
        prev = predecessors[step::_LANE_BYTES].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(curr, prev), limit)
        matched = matched[: len(curr)]
        num_equal = _common_prefix_bytes(
            text_u64[curr + matched], text_u64[prev + matched]
        )
        matched += num_equal
        lanes = np.flatnonzero(num_equal == 8)
        while len(lanes := lanes[matched[lanes] < max_lcp[lanes]]):
            num_equal = _common_prefix_bytes(
                text_u64[curr[lanes] + matched[lanes]],
                text_u64[prev[lanes] + matched[lanes]],
            )
            matched[lanes] += num_equal
            lanes = lanes[num_equal == 8]
        lcp[step::_LANE_BYTES] = matched = np.minimum(matched, max_lcp)
        # Suffixes that match up to the limit may be in any order, so reset their lower bound to zero.
        matched = np.maximum(matched - 1, 0) * (matched < limit)
    return lcp[order]


def merge_runs(rows: np.ndarray) -> np.ndarray:
    """Return the row indices that sort a byte matrix made up of consecutive sorted runs.

    Adjacent runs are merged pairwise until one remains. A row's merged position is its index in its
    own run plus its insertion point in the other. Rows are prefixed with the ID of their pair of runs,
    so a single vectorized binary search handles all pairs.
    """
    tagged = np.zeros((len(rows), 4 + rows.shape[1]), np.uint8)
    tagged[:, 4:] = rows
    tags = tagged[:, :4].view(">u4")[:, 0]
    sort_keys = tagged.view(f"S{tagged.shape[1]}")[:, 0]
    run_ids = np.zeros(len(rows), np.int64)
    np.cumsum(sort_keys[1:] < sort_keys[:-1], out=run_ids[1:])
    order = np.arange(len(rows))
    while run_ids.any():
        is_right = (run_ids & 1).astype(bool)
        tags[order] = run_ids = run_ids >> 1
        left, right = order[~is_right], order[is_right]
        order = np.insert(
            left, np.searchsorted(sort_keys[left], sort_keys[right], "right"), right
        )
    return order


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of little-endian 64-bit integers."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - 1)) >> 3
