"""Exact substring deduplication using sharded suffix arrays.

A window is a substring of ``min_length`` bytes within one document. It is a repeat if it also starts
earlier in the corpus (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

1. Each window has an anchor (its minimizer, the substring with the smallest hash), so equal windows
   have the same anchor at the same offset. The corpus is split into shards small enough to sort in the
   CPU cache. Suffix and longest common prefix (LCP) arrays over the text around a shard's recurring
   anchors identify all repeats within the shard, leaving one occurrence of each distinct window.
2. Each shard stores a sparse suffix array containing only the suffixes that start at anchors. Global
   anchor counts determine which of those anchors also occur in other shards.
3. These suffixes and their contexts (the bytes their windows cover on either side) are bucketed by
   anchor. Each bucket merges the sorted runs from all shards by binary search, then finds equal windows
   from the LCPs of adjacent rows. Hashes are used only for partitioning; matches are verified on bytes.
4. Hot anchors, which are too frequent for one bucket, skip the merge. Their contexts, and then the
   windows of the distinct contexts, are grouped by content, which lets Spark partially aggregate them
   before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
)

from stockweave.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from stockweave.llm.frames import (
    broadcast_if_small,
    identity,
    join_by_identity,
    settle,
    unique_column_name,
)
from stockweave.llm.suffix_array import (
    MAX_TEXT_BYTES,
    compute_lcp_array,
    merge_runs,
    suffix_array,
)
from stockweave.llm.tally import (
    COUNTS_TYPE,
    GlobalCounts,
    compress,
    serialize_counts,
    decompress,
    read_answers,
    save_blocks,
)
from stockweave.llm.texts import hash_spans, sliding_uint64
from stockweave.operators.joins import join_summary
from stockweave.session import get_shuffle_partitions
from stockweave.sources.scratch import temporary_folder

_BUCKET_SUFFIXES = 2**16
_REMOVAL_BATCH_BYTES = 2**22
# Windows hashed per chunk, sized so the hashes stay in the CPU cache across all passes.
_HASHED_WINDOWS = 2**14
# A location is a document identity plus a byte offset. Locations sort from earliest to latest.
_LOCATION_COLUMNS = "id", "variant", "start"
_SPAN_TYPE = "struct<id: bigint, variant: bigint, start: bigint, end: bigint>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SHARD_SCHEMA = f"""
    text binary, pieces binary, suffixes binary, anchors {COUNTS_TYPE}, repeats array<{_SPAN_TYPE}>
"""
_CONTEXT_SCHEMA = """
    id bigint, variant bigint, start bigint, lead int, bytes binary,
    anchor int, is_hot boolean, block bigint, rank int
"""
_PIECE_DTYPE = np.dtype(
    [("id", "i8"), ("variant", "i8"), ("start", "i8"), ("offset", "i8")]
)
# The anchor's position, its offset within its first window, and the number of bytes its windows cover.
_SUFFIX_DTYPE = np.dtype([("position", "i4"), ("lead", "i2"), ("length", "i2")])


def find_repeats(
    documents: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 2**19,
    hot_anchor: int = 2**16,
) -> DataFrame:
    """Return the ``identity`` and repeated ``spans`` of each document that contains repeats.

    Spans are the maximal ``[start, end)`` ranges of UTF-8 bytes covered by windows that also start in
    a document with a smaller id or earlier in the same document. Null texts are treated as empty. Ties
    on id are broken by ``frames.identity``, so rows with the same id and text are not repeats of each
    other. ``shard_bytes`` and ``hot_anchor`` (the maximum number of suffixes merged per anchor) are
    tuning parameters and do not affect the result.
    """
    if not (
        8 <= min_length <= 2**10 and 2 * min_length <= shard_bytes <= MAX_TEXT_BYTES
    ):
        raise ValueError(
            f"min_length must be 8 to 1024, and shard_bytes twice that to {MAX_TEXT_BYTES}"
        )
    spark = documents.sparkSession
    search = _Search(min_length, shard_bytes, hot_anchor)
    texts = documents.filter(octet_length("text") >= min_length).select(
        identity().alias("identity"), "text"
    )
    with temporary_folder(spark, "repeats") as temp_dir:
        shard_repeats, contexts = _search_shards(
            texts.select("identity.*", "text"), search, temp_dir
        )
        num_buckets = max(
            contexts.count() // _BUCKET_SUFFIXES, 4 * get_shuffle_partitions(spark)
        )
        bucketed = contexts.filter(~col("is_hot")).withColumn(
            "anchor", pmod("anchor", lit(num_buckets))
        )
        merged = bucketed.groupBy("anchor").applyInArrow(
            lambda bucket: search.merge(bucket), _SPAN_TYPE
        )
        repeats = shard_repeats.union(merged).union(
            _find_repeats_by_bytes(contexts.filter("is_hot"), min_length)
        )
        grouped = repeats.groupBy("id", "variant").agg(
            collect_set(struct("start", "end")).alias("all")
        )
        spans = arrow_udf(_merge_spans, _SPANS_TYPE)("all")
        return settle(
            grouped.select(
                struct("id", "variant").alias("identity"), spans.alias("spans")
            )
        )


def with_spans(
    documents: DataFrame, repeats: DataFrame, column: str = "spans"
) -> DataFrame:
    """Add or replace ``column`` with each row's spans from ``find_repeats``, or an empty array."""
    spans_df = broadcast_if_small(repeats, 64 + 32 * size("spans")).withColumnRenamed(
        "spans", column
    )
    return join_by_identity(documents, spans_df, "left").withColumn(
        column, coalesce(column, array())
    )


def remaining_bytes(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` that fall outside ``spans``.

    If ``whole_characters`` is true, partially covered characters are removed entirely.
    """

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, spans_batch in batches:
            texts = Ragged.of_bytes(text_batch)
            for rows in balanced_slices(texts.offsets, _REMOVAL_BATCH_BYTES):
                yield _remove_spans(
                    texts[rows], spans_batch[rows], whole_characters
                ).to_bytes()

    return remove_spans_udf.asNondeterministic()(text, spans)


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, expanded to character boundaries.

    Rows whose text is removed entirely are dropped. Null and empty input texts are left unchanged.
    """
    spans_col = unique_column_name(documents, "spans")
    remaining = remaining_bytes("text", spans_col, whole_characters=True).cast("string")
    deduped = with_spans(documents, repeats, spans_col).withColumn(
        "text", when(col("text").isNotNull(), remaining)
    )
    return deduped.filter((size(spans_col) == 0) | (col("text") != "")).drop(spans_col)


def _search_shards(
    texts: DataFrame, search: "_Search", output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize within-shard repeats and shared-anchor contexts, then delete the temporary shards."""
    with temporary_folder(texts.sparkSession, "shards") as temp_dir:
        shards = save_blocks(texts.mapInArrow(search.index, _SHARD_SCHEMA), temp_dir)
        totals = settle(GlobalCounts(shards, "anchors").answers(), temp_dir)
        cogrouped = (
            shards.drop("repeats", "anchors")
            .groupBy("block")
            .cogroup(totals.groupBy("block"))
        )
        contexts = cogrouped.applyInArrow(
            lambda shard, counts: search.contexts(shard, counts), _CONTEXT_SCHEMA
        )
        return settle(shards.select(inline("repeats")), output_dir), settle(
            contexts, output_dir
        )


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of the repeated substring search."""

    window: int
    shard_bytes: int
    hot_anchor: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length, about a third of a window.

        Shorter anchors recur by chance, while longer ones are more densely spaced.
        """
        return 8 * max(1, self.window // 24)

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, pieces in self._shards(batch):
                is_window = np.ones(len(text), bool)
                piece_ends = np.append(pieces["offset"][1:], len(text))
                is_window[piece_ends[:, None] - np.arange(1, self.window)] = False
                window_anchors = self._anchors(text)
                repeats = self._repeats_within(
                    text, self._anchored_suffixes(window_anchors, is_window)
                )
                is_window[repeats] = False
                suffixes = self._in_suffix_order(
                    text, self._anchored_suffixes(window_anchors, is_window)
                )
                anchor_counts = np.unique(
                    self._fingerprints(text, suffixes), return_counts=True
                )

                runs = run_offsets(repeats - np.arange(len(repeats)))
                spans = _resolve_locations(pieces, repeats[runs[:-1]])
                spans = pa.record_batch(
                    spans | {"end": spans["start"] + np.diff(runs) + self.window - 1}
                )
                yield pa.record_batch(
                    {
                        "text": [compress(text)],
                        "pieces": [compress(pieces)],
                        "suffixes": [compress(suffixes)],
                        "anchors": serialize_counts(*anchor_counts),
                        "repeats": pa.ListArray.from_arrays(
                            [0, len(spans)], spans.to_struct_array()
                        ),
                    }
                )

    def contexts(self, shard: pa.Table, answers: pa.Table) -> pa.Table:
        """Return the surrounding bytes and suffix ``rank`` of each anchor shared with another shard."""
        text = decompress(shard["text"][0])
        suffixes = decompress(shard["suffixes"][0], _SUFFIX_DTYPE)
        fingerprints = self._fingerprints(text, suffixes)
        _, anchor_ids, local_counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        global_counts = read_answers(answers, "anchors")
        rank = np.flatnonzero((global_counts > local_counts)[anchor_ids])
        # Sort by text position so adjacent contexts overlap and compress much better.
        rank = rank[np.argsort(suffixes["position"][rank])]
        lead = suffixes["lead"][rank]
        length = suffixes["length"][rank]
        start = suffixes["position"][rank] - lead
        return pa.table(
            {
                **_resolve_locations(
                    decompress(shard["pieces"][0], _PIECE_DTYPE), start
                ),
                "lead": lead.astype(np.int32),
                "bytes": Ragged(
                    text[concat_ranges(start, length)], lengths_to_offsets(length)
                ).to_bytes(),
                "anchor": fingerprints[rank].astype(np.int32),
                "is_hot": global_counts[anchor_ids[rank]] > self.hot_anchor,
                "block": pa.repeat(shard["block"][0], len(rank)),
                "rank": rank.astype(np.int32),
            }
        )

    def merge(self, bucket: pa.Table) -> pa.Table:
        """For each context in a bucket, return the span of windows that also occur in an earlier one."""
        bucket = bucket.sort_by([("block", "ascending"), ("rank", "ascending")])
        locations = {name: bucket[name].to_numpy() for name in _LOCATION_COLUMNS}
        contexts = Ragged.of_bytes(bucket["bytes"])
        lead = bucket["lead"].to_numpy().astype(np.int64)
        anchor_offsets = contexts.offsets[:-1] + lead
        suffix_lengths = contexts.lengths - lead
        lead_limit = self.window - self.anchor_bytes

        forward = _build_padded_matrix(
            contexts.values, anchor_offsets, suffix_lengths, self.window
        )
        forward = _SortedRows(forward, merge_runs(forward), suffix_lengths)
        backward = _build_padded_matrix(
            contexts.values[::-1],
            len(contexts.values) - anchor_offsets,
            lead,
            lead_limit + 1,
        )
        backward = _SortedRows(
            backward, np.argsort(backward.view(f"S{lead_limit + 1}")[:, 0]), lead
        )

        anchor_starts = locations["start"] + lead
        sort_keys = anchor_starts, locations["variant"], locations["id"]
        corpus_order = np.lexsort(sort_keys)
        # Duplicate rows in different shards produce the same location more than once.
        location_ranks = Ragged(
            corpus_order, run_offsets(*(key[corpus_order] for key in sort_keys))
        ).owners()
        lower_bound = self.window - forward.reach[corpus_order]
        upper_bound = backward.reach[corpus_order]
        min_lead = np.full(len(lead), lead_limit)
        max_lead = np.full(len(lead), -1)
        for window_lead in range(lead_limit + 1):
            is_candidate = (lower_bound <= window_lead) & (window_lead <= upper_bound)
            rows = corpus_order[is_candidate]
            window_keys = backward.classes(window_lead, rows) << 32 | forward.classes(
                self.window - window_lead, rows
            )
            repeat_rows = rows[
                _occurs_earlier(window_keys, location_ranks[is_candidate])
            ]
            min_lead[repeat_rows], max_lead[repeat_rows] = (
                np.minimum(min_lead[repeat_rows], window_lead),
                window_lead,
            )
        spans = locations | {
            "start": anchor_starts - max_lead,
            "end": anchor_starts - min_lead + self.window,
        }
        return pa.table(spans).filter(max_lead >= 0)

    def _shards(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each shard's text and pieces in corpus order. Pieces of a long document overlap."""
        texts = Ragged.of_bytes(batch["text"])
        ids = batch["id"].to_numpy()
        variants = batch["variant"].to_numpy()
        rows = np.lexsort((variants, ids))
        rows = rows[run_offsets(ids[rows], variants[rows])[:-1]]
        stride = self.shard_bytes - self.window + 1
        piece_counts = (texts.lengths[rows] - self.window) // stride + 1
        rows = np.repeat(rows, piece_counts)
        starts = stride * concat_ranges(0, piece_counts)
        source_offsets = texts.offsets[rows] + starts
        lengths = np.minimum(texts.lengths[rows] - starts, self.shard_bytes)
        for part in balanced_slices(lengths_to_offsets(lengths), self.shard_bytes):
            columns = (
                ids[rows[part]],
                variants[rows[part]],
                starts[part],
                lengths_to_offsets(lengths[part])[:-1],
            )
            text = np.concatenate(
                [
                    texts.values[pos : pos + n]
                    for pos, n in zip(source_offsets[part], lengths[part])
                ]
            )
            yield text, np.rec.fromarrays(columns, _PIECE_DTYPE)

    def _repeats_within(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of windows that also occur earlier in the shard.

        A window whose anchor is unique in the shard has no duplicate there, so it is not sorted.
        """
        _, anchor_ids, counts = np.unique(
            self._fingerprints(text, suffixes), return_inverse=True, return_counts=True
        )
        recurring = suffixes[counts[anchor_ids] > 1]
        start = (recurring["position"] - recurring["lead"]).astype(np.int64)
        end = start + recurring["length"]
        is_window = np.zeros(len(text), bool)
        is_window[concat_ranges(start, end - start - self.window + 1)] = True
        start[1:] = np.maximum(start[1:], end[:-1])
        covered = concat_ranges(start, end - start)
        return covered[self._later_windows(text[covered], is_window[covered])]

    def _later_windows(self, text: np.ndarray, is_window: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of the selected windows that duplicate an earlier one."""
        order = suffix_array(text, self.window)
        matches_previous = compute_lcp_array(text, order, self.window) >= self.window
        indices = np.flatnonzero(
            matches_previous | np.append(matches_previous[1:], False)
        )
        starts = order[indices].astype(np.int64)
        group_ids = np.cumsum(~matches_previous[indices])
        group_offsets = run_offsets(group_ids[is_window[starts]])
        starts = starts[is_window[starts]]
        return np.sort(
            starts[
                starts
                != np.repeat(
                    np.minimum.reduceat(starts, group_offsets[:-1]),
                    np.diff(group_offsets),
                )
            ]
        )

    def _anchored_suffixes(
        self, window_anchors: np.ndarray, is_window: np.ndarray
    ) -> np.ndarray:
        """Return a suffix record for each anchor of the selected windows, in text order."""
        segment_offsets = run_offsets(window_anchors, is_window[: len(window_anchors)])
        is_selected = is_window[segment_offsets[:-1]]
        starts = segment_offsets[:-1][is_selected]
        ends = segment_offsets[1:][is_selected]
        runs = run_offsets(window_anchors[starts])
        first = starts[runs[:-1]]
        last = ends[runs[1:] - 1] - 1
        position = window_anchors[first]
        return np.rec.fromarrays(
            [position, position - first, last + self.window - first], _SUFFIX_DTYPE
        )

    def _in_suffix_order(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([text, np.zeros(self.window, np.uint8)])
        prefixes = sliding_window_view(padded, self.window)[suffixes["position"]]
        return suffixes[np.argsort(prefixes.view(f"S{self.window}")[:, 0])]

    def _anchors(self, text: np.ndarray) -> np.ndarray:
        """Return the start offset of each window's minimizer, taking the leftmost on ties."""
        anchors = np.empty(len(text) - self.window + 1, np.int32)
        for start in range(0, len(anchors), _HASHED_WINDOWS):
            stop = start + _HASHED_WINDOWS
            anchors[start:stop] = start + self._least_hashes(
                text[start : stop + self.window - 1]
            )
        return anchors

    def _least_hashes(self, text: np.ndarray) -> np.ndarray:
        text_u64 = sliding_uint64(text).copy()
        hashes = np.ones(len(text) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += text_u64[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        hashes &= 2**64 - 1 - MAX_TEXT_BYTES
        hashes |= np.arange(len(hashes), dtype=np.uint32)
        width = 1
        num_candidates = self.window - self.anchor_bytes + 1
        while step := min(width, num_candidates - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return (hashes & MAX_TEXT_BYTES).view(np.int64)

    def _fingerprints(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        starts = suffixes["position"].astype(np.int64)
        return hash_spans(text, starts, np.full(len(starts), self.anchor_bytes))


class _SortedRows:
    """LCP index over the sorted rows of a byte matrix, where rows are padded beyond ``lengths``."""

    def __init__(self, rows: np.ndarray, order: np.ndarray, lengths: np.ndarray):
        is_mismatch = np.ones((len(rows) + 1, rows.shape[1] + 1), bool)
        is_mismatch[1:-1, :-1] = rows[order[1:]] != rows[order[:-1]]
        self._shared = is_mismatch.argmax(axis=1)
        self._slot = np.argsort(order)
        # Length of the longest prefix each row shares with any other row.
        self.reach = np.minimum(
            np.maximum(self._shared[:-1], self._shared[1:])[self._slot], lengths
        )

    def classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class IDs that group ``rows`` by their first ``length`` bytes."""
        return np.cumsum(self._shared < length)[self._slot[rows]]


def _resolve_locations(
    pieces: np.ndarray, positions: np.ndarray
) -> dict[str, np.ndarray]:
    piece = pieces[np.searchsorted(pieces["offset"], positions, "right") - 1]
    start = piece["start"] + positions - piece["offset"]
    return {"id": piece["id"], "variant": piece["variant"], "start": start}


def _build_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    return rows * (np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None])


def _occurs_earlier(values: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """Return a mask of values that also occur at an earlier location. ``locations`` must be sorted."""
    # Arrow assigns dictionary codes in order of first appearance.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return locations > locations[is_first][codes]


def _find_repeats_by_bytes(contexts: DataFrame, window_size: int) -> DataFrame:
    distinct_contexts, context_repeats = _split_first_and_repeats(contexts)
    offset = explode(sequence(lit(0), F.length("bytes") - window_size)).alias("skipped")
    windows = distinct_contexts.select("*", offset).withColumns(
        {
            "start": col("start") + col("skipped"),
            "bytes": substring("bytes", col("skipped") + 1, lit(window_size)),
        }
    )
    return context_repeats.union(_split_first_and_repeats(windows)[1])


def _split_first_and_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct ``bytes`` value and the spans of all later ones."""
    occurrences = df.select("bytes", struct(*_LOCATION_COLUMNS).alias("place"))
    first_locations = occurrences.groupBy("bytes").agg(F.min("place").alias("first"))
    repeats = join_summary(occurrences, first_locations, ["bytes"], "inner").filter(
        col("place") != col("first")
    )
    spans = repeats.select(
        "place.*", (col("place.start") + F.length("bytes")).alias("end")
    )
    return first_locations.select("bytes", "first.*"), spans


def _flatten_spans(
    spans: pa.ListArray, base_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten spans into start and end arrays, shifted by each row's base offset."""
    base = np.repeat(base_offsets, spans.value_lengths().fill_null(0).to_numpy())
    start, end = spans.flatten().flatten()
    return base + start.to_numpy(), base + end.to_numpy()


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Sort each row's spans and merge overlapping or adjacent ones."""
    start, end = map(np.sort, _flatten_spans(spans, np.arange(len(spans)) << 32))
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] > end[:-1]
    start = start[is_boundary[:-1]]
    end = end[is_boundary[1:]]
    merged = pa.StructArray.from_arrays(
        [start & 0xFFFFFFFF, end & 0xFFFFFFFF], ["start", "end"]
    )
    offsets = lengths_to_offsets(np.bincount(start >> 32, minlength=len(spans)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merged)


def _remove_spans(texts: Ragged, spans: pa.ListArray, whole_characters: bool) -> Ragged:
    start, end = _flatten_spans(spans, texts.offsets[:-1])
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]
    boundaries = np.maximum.accumulate(
        np.r_[0, np.column_stack([start, end]).ravel(), len(texts.values)]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return Ragged(texts.values[keep_mask], lengths_to_offsets(texts.sums(keep_mask)))
