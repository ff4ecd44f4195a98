"""Compute corpus-wide key counts and join them back to text blocks without a broadcast.

Text is grouped into blocks of up to a few megabytes, and each block lists its distinct 64-bit keys
with their counts. These lists are range-partitioned into buckets and summed, and each block receives
results for only its own keys. A key is shuffled once per block regardless of its frequency, and a
task holds only the distinct keys of one bucket in memory.

Spark shuffles list slices rather than one row per key. The numbers of blocks and buckets both grow
with the corpus, so adjacent blocks are batched into a pack, which has a single slice per bucket.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, monotonically_increasing_id

from stockweave.llm.arrays import Ragged, run_offsets
from stockweave.llm.frames import WRITE_SETTINGS
from stockweave.session import session_settings, get_shuffle_partitions

COUNTS_TYPE = "struct<size: bigint, keys: binary, counts: binary>"

_BUCKET_KEYS = 2**19
_PACK_KEYS = 2**20
# A pack is identified by its first block ID. Each key stores its block as a one-byte offset from that ID.
_PACK_BLOCKS = 2**8
_ANSWERS_PER_ROW = 2**10
_SLICE_SCHEMA = (
    "pack bigint, bucket bigint, keys binary, amounts binary, members binary"
)
_REPLY_SCHEMA = "pack bigint, bucket bigint, members binary, answers binary"
_ANSWER_SCHEMA = "block bigint, start bigint, answers binary"
# Rows are megabytes in size, so Parquet must check the row group size after every row.
_BLOCK_FORMAT = {
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

KeyCounts = tuple[np.ndarray, np.ndarray]


def save_blocks(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Assign unique ``block`` IDs and write to Parquet so the IDs stay stable if tasks rerun."""
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    path = f"{output_dir}/blocks-{uuid.uuid4().hex}"
    with session_settings(blocks.sparkSession, WRITE_SETTINGS):
        blocks_with_ids.write.options(**_BLOCK_FORMAT).parquet(path)
    return blocks.sparkSession.read.schema(blocks_with_ids.schema).parquet(path)


def compress(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def decompress(compressed: pa.Scalar, dtype: np.dtype | type = np.uint8) -> np.ndarray:
    data = compressed.as_buffer()
    return np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), dtype
    )


def merge_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Merge partial counts into sorted distinct keys and their totals."""
    buffer = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    num_pending = 0
    for keys, counts in partial_counts:
        buffer.append((keys, counts))
        num_pending += len(keys)
        if num_pending > max(_BUCKET_KEYS, len(buffer[0][0])):
            buffer, num_pending = [_merged(buffer)], 0
    return _merged(buffer)


def serialize_counts(keys: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    """Serialize a block's sorted distinct keys and their counts as one ``COUNTS_TYPE`` row."""
    fields = {
        "size": [len(keys)],
        "keys": [keys.tobytes()],
        "counts": [counts.astype(np.uint32).tobytes()],
    }
    return pa.record_batch(fields).to_struct_array()


def read_answers(results: pa.Table, column: str) -> np.ndarray:
    """Return one block's lookup results for ``column``, in the block's key order."""
    column_results = results.filter(results["column"].to_numpy() == column)
    return Ragged.of_bytes(
        column_results.sort_by("start")["answers"], np.float64
    ).values


class GlobalCounts:
    """Corpus-wide aggregation of one ``COUNTS_TYPE`` column of saved blocks.

    Keys must be uniformly distributed, e.g. hashes. They are bucketed by their high-order bits, and
    the number of buckets scales with the data to keep bucket size bounded.
    """

    def __init__(self, blocks: DataFrame, column: str):
        self._column = column
        num_keys = blocks.agg(F.sum(f"{column}.size")).first()[0] or 0
        self._shift = (
            64
            - max(
                num_keys // _BUCKET_KEYS,
                4 * get_shuffle_partitions(blocks.sparkSession),
            ).bit_length()
        )
        block_counts = blocks.select("block", f"{column}.keys", f"{column}.counts")
        self._slices = block_counts.mapInArrow(
            partial(_partition_counts, self._shift), _SLICE_SCHEMA
        )

    def totals(self) -> DataFrame:
        """Return each distinct ``key`` with its ``total``."""
        sorted_slices = self._slices.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        return sorted_slices.mapInArrow(_sum_buckets, "key bigint, total bigint")

    def answers(self, values: DataFrame | None = None) -> DataFrame:
        """Look up the total for each block's keys, in the format ``read_answers`` expects.

        If ``values`` is given, look up each key's ``value`` there instead. It must contain every key.
        """
        if values is None:
            # Duplicate rows after the shuffle to stream each bucket twice: once to sum, once for lookups.
            rows = self._slices.repartition("bucket").withColumn(
                "asks", explode(lit([False, True]))
            )
        else:
            value_slices = values.mapInArrow(
                partial(_partition_values, self._shift), _SLICE_SCHEMA
            )
            rows = (
                value_slices.union(self._slices)
                .withColumn("asks", isnotnull("pack"))
                .repartition("bucket")
            )
        lookup = partial(
            _lookup_bucket_totals, np.uint32 if values is None else np.float64
        )
        pack_results = rows.sortWithinPartitions("bucket", "asks").mapInArrow(
            lookup, _REPLY_SCHEMA
        )
        block_results = pack_results.groupBy("pack").applyInArrow(
            _split_results_by_block, _ANSWER_SCHEMA
        )
        return block_results.withColumn("column", lit(self._column))


def _partition_counts(
    shift: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pack in _iter_block_packs(batches):
        block_ids, keys, counts = zip(*pack)
        block_offsets = np.repeat(
            (np.array(block_ids) - block_ids[0]).astype(np.uint8), list(map(len, keys))
        )
        yield _sliced(
            block_ids[0],
            np.concatenate(keys),
            np.concatenate(counts),
            block_offsets,
            shift,
        )


def _iter_block_packs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Yield packs of adjacent blocks with their keys and counts. An oversized block gets its own pack."""
    pack, num_keys = [], 0
    for batch in batches:
        for row in batch.to_struct_array():
            block_id = row["block"].as_py()
            keys = np.frombuffer(row["keys"].as_buffer(), np.uint64)
            if pack and (
                num_keys + len(keys) > _PACK_KEYS
                or not 0 < block_id - pack[0][0] < _PACK_BLOCKS
            ):
                yield pack
                pack, num_keys = [], 0
            pack.append(
                (block_id, keys, np.frombuffer(row["counts"].as_buffer(), np.uint32))
            )
            num_keys += len(keys)
    if pack:
        yield pack


def _partition_values(
    shift: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        yield _sliced(
            None, keys, batch["value"].to_numpy(), np.zeros(len(keys), np.uint8), shift
        )


def _sliced(
    pack_id: int | None,
    keys: np.ndarray,
    amounts: np.ndarray,
    block_offsets: np.ndarray,
    shift: int,
) -> pa.RecordBatch:
    """Partition keys into one row per bucket, preserving their order within each bucket."""
    buckets = (keys >> shift).astype(np.min_scalar_type(2 ** (64 - shift) - 1))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    return pa.record_batch(
        {
            "pack": pa.repeat(pa.scalar(pack_id, pa.int64()), len(offsets) - 1),
            "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
            "keys": Ragged(keys[order], offsets).to_bytes(),
            "amounts": Ragged(amounts[order], offsets).to_bytes(),
            "members": Ragged(block_offsets[order], offsets).to_bytes(),
        }
    )


def _sum_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in _iter_sorted_groups(batches, "bucket"):
        keys, totals = _sum_by_key(bucket_batches, np.uint32)
        yield pa.record_batch({"key": keys.view(np.int64), "total": totals})


def _lookup_bucket_totals(
    amount_type: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, is_lookup), bucket_batches in _iter_sorted_groups(
        batches, "bucket", "asks"
    ):
        if not is_lookup:
            keys, totals = _sum_by_key(bucket_batches, amount_type)
            continue
        for batch in bucket_batches:
            lookup_keys = Ragged.of_bytes(batch["keys"], np.uint64)
            results = Ragged(
                totals[np.searchsorted(keys, lookup_keys.values)].astype(np.float64),
                lookup_keys.offsets,
            )
            yield batch.select(["pack", "bucket", "members"]).append_column(
                "answers", results.to_bytes()
            )


def _split_results_by_block(replies: pa.Table) -> pa.Table:
    """Split one pack's lookup results by block, in each block's key order."""
    replies = replies.sort_by("bucket")
    block_offsets = Ragged.of_bytes(replies["members"]).values
    order = np.argsort(block_offsets, kind="stable")
    row_offsets = run_offsets(
        block_offsets[order], np.arange(len(order), dtype=np.int32) // _ANSWERS_PER_ROW
    )
    results = Ragged(
        Ragged.of_bytes(replies["answers"], np.float64).values[order], row_offsets
    )
    block_ids = replies["pack"][0].as_py() + block_offsets[
        order[row_offsets[:-1]]
    ].astype(np.int64)
    return pa.table(
        {"block": block_ids, "start": row_offsets[:-1], "answers": results.to_bytes()}
    )


def _merged(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _sum_by_key(batches: Iterable[pa.RecordBatch], amount_type: type) -> KeyCounts:
    columns = ("keys", np.uint64), ("amounts", amount_type)
    return merge_counts(
        [Ragged.of_bytes(batch[name], dtype).values for name, dtype in columns]
        for batch in batches
    )


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, Iterator]]:
    """Group sorted batches by key, streaming each group's rows without collecting them in memory."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in key_columns
            ]
            for start, stop in pairwise(run_offsets(*columns).tolist()):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_slices(), itemgetter(0))
    )
