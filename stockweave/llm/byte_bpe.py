"""Vectorised byte-level BPE encoding and decoding.

The distinct pieces of a batch are bucketed by length and padded into matrices. Each iteration merges
the leftmost lowest-rank pair in every row, shifts the following tokens left, and looks up each row's
two new pairs in a hash table. Finished rows are removed from the matrix. No shuffle is required.
"""

import heapq
from array import array
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from stockweave.llm.arrays import KeyIndex, Ragged, lengths_to_offsets, concat_ranges
from stockweave.llm.texts import (
    split_distinct_segments,
    find_safe_split_points,
    make_text_udf,
)
from stockweave.llm.vocabulary import read_ranks

# The split pattern that was published with the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BUCKET_WIDTHS = 0, 4, 8, 12, 16, 24, 32, 64, 128, 256, 512
_BATCH_BYTES = 2**23
_CHUNK_VALUES = 2**17


def encode_documents(
    documents: DataFrame, bpe: "ByteBpe", decode: bool = False
) -> DataFrame:
    """Add or replace ``ids``, the token ids of each full text, without special tokens.

    If ``decode`` is set, the same task also decodes the ids into the binary column ``decoded``. Null
    or empty text produces no ids, and invalid UTF-8 is encoded as U+FFFD. Every row is encoded
    independently, including duplicates.
    """

    def encode(texts: Ragged) -> pa.Array:
        ids = bpe.encode(texts)
        decoded = (
            bpe.decode(ids).to_bytes() if decode else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids.to_lists(), decoded], ["ids", "decoded"])

    encode_udf = make_text_udf(
        encode, "struct<ids: array<int>, decoded: binary>", _BATCH_BYTES
    )
    encoded = documents.withColumn("ids", encode_udf(make_valid_utf8("text")))
    fields = ["ids", "decoded"] if decode else ["ids"]
    return encoded.withColumns({field: col("ids")[field] for field in fields})


def decode_documents(encoded: DataFrame, bpe: "ByteBpe") -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``ids``.

    A null list decodes to empty bytes, and a null or unknown id decodes to U+FFFD.
    """

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return bpe.decode(Ragged.of_lists(ids)).to_bytes()

    return encoded.withColumn("decoded", decode("ids"))


class ByteBpe:
    """A tokenizer loaded from a ``.tiktoken`` rank file. A token's id is its rank.

    Which characters the pattern matches as letters and digits depends on the Unicode version of the
    installed ``regex`` module.
    """

    def __init__(self, rank_file: str | Path, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(rank_file)
        self._pattern = pattern
        # Sentinel id, used for matrix padding and as the rank of pairs that can't be merged.
        self._none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._none + 1)), pa.binary()
        )
        self._spellings = Ragged.of_bytes(self._tokens.fill_null("�".encode()))
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = KeyIndex(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), self._none], np.int32)

    def encode(self, texts: Ragged) -> Ragged:
        # Safe split points are unknown for custom patterns, so apply those to whole texts.
        separators = b" \n" if self._pattern == SPLIT_PATTERN else b""
        segments, segment_ids = split_distinct_segments(
            texts, find_safe_split_points(texts, separators)
        )
        pieces, piece_ids = self._split(segments)
        return _expand_in_chunks(
            segment_ids, piece_ids.expand(self._encode_pieces(pieces))
        )

    def decode(self, ids: Ragged) -> Ragged:
        safe_ids = np.where(
            (ids.values >= 0) & (ids.values < self._none), ids.values, self._none
        )
        return _expand_in_chunks(
            Ragged(safe_ids.astype(np.int32, copy=False), ids.offsets), self._spellings
        )

    def _split(self, segments: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pattern matches and each segment as a row of indices into them."""
        matches = list(
            map(
                regex.compile(self._pattern).findall,
                segments.cast(pa.string()).to_numpy(False),
            )
        )
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        return pieces.dictionary, Ragged(
            pieces.indices.to_numpy(), lengths_to_offsets(list(map(len, matches)))
        )

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        piece_bytes = Ragged.of_bytes(pieces)
        unmerged = Ragged(self._byte_ids[piece_bytes.values], piece_bytes.offsets)
        # A piece in the vocabulary maps directly to its token, even if no merges would produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        lengths = np.where(vocab_ids < 0, piece_bytes.lengths, 0)

        rows = [np.flatnonzero(vocab_ids >= 0)]
        parts = [Ragged(vocab_ids[rows[0]], np.arange(len(rows[0]) + 1))]
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            rows.append(np.flatnonzero((lengths > prev_width) & (lengths <= width)))
            parts += map(
                self._merge_matrix, unmerged.take(rows[-1]).chunks(_CHUNK_VALUES)
            )
        rows.append(np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]))
        if len(rows[-1]):
            ranks = {
                token: rank for rank, token in enumerate(self._tokens.to_numpy(False))
            }
            merged = [
                _merge_long_piece(piece, ranks)
                for piece in pieces.take(rows[-1]).to_pylist()
            ]
            parts.append(Ragged.of_lists(pa.array(merged, pa.list_(pa.int32()))))
        return Ragged.concatenate(parts).take(np.argsort(np.concatenate(rows)))

    def _merge_matrix(self, pieces: Ragged) -> Ragged:
        # A column of padding on either side gives every token two neighbours.
        tokens = np.full((len(pieces), pieces.lengths.max() + 2), self._none, np.int32)
        tokens[pieces.owners(), concat_ranges(1, pieces.lengths)] = pieces.values
        ranks = self._rank(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(
            len(tokens), -1
        )
        result = np.full_like(tokens, self._none)
        rows = np.arange(len(tokens))
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            done = merged == self._none
            if done.any():
                result[rows[done], : tokens.shape[1]] = tokens[done]
                rows, tokens, ranks, merge_pos, merged = (
                    x[~done] for x in (rows, tokens, ranks, merge_pos, merged)
                )

            shift_mask = np.arange(tokens.shape[1] - 1) > merge_pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._rank(
                tokens[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._rank(
                merged, tokens[row_idx, merge_pos + 1]
            )
        is_token = result != self._none
        return Ragged(result[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.find(left.astype(np.int64) << 32 | right)]


def _expand_in_chunks(indices: Ragged, lookup: Ragged) -> Ragged:
    """Compute ``indices.expand(lookup)`` in chunks to keep intermediate index arrays small."""
    return Ragged.concatenate(
        [
            lookup[0:0],
            *(chunk.expand(lookup) for chunk in indices.chunks(_CHUNK_VALUES)),
        ]
    )


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap, since the matrix approach is quadratic in the piece length."""
    size = len(piece)
    # Doubly linked list of tokens: end offset by start (0 if no token starts there), and start offset by end.
    end_by_start = array("q", range(1, size + 1))
    start_by_end = array("q", range(-1, size))

    def get_merge_key(start: int) -> int | None:
        """Pack the rank and offset of the pair at ``start`` into a heap key, or return None if it can't merge."""
        if start < 0 or not 0 < end_by_start[start] < size:
            return None
        rank = ranks.get(piece[start : end_by_start[end_by_start[start]]])
        return None if rank is None else rank * size + start

    heap = sorted(key for key in map(get_merge_key, range(size)) if key is not None)
    while heap:
        min_key = heapq.heappop(heap)
        if min_key == get_merge_key(start := min_key % size):
            middle = end_by_start[start]
            end_by_start[start], end_by_start[middle] = end_by_start[middle], 0
            start_by_end[end_by_start[start]] = start
            for key in (get_merge_key(start_by_end[start]), get_merge_key(start)):
                if key is not None:
                    heapq.heappush(heap, key)
    return [ranks[piece[start:end]] for start, end in enumerate(end_by_start) if end]
