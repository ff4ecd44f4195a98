"""Compare items that share a hash bucket without materialising a row per pair.

Both near-duplicate searches hash every item (a ``node``) into several ``buckets``. Then:

1. Each node is compared with one leader, the most central node in its buckets, and takes the leader as
   its ``label`` if they are similar. Nodes with the same label need no further comparison, so a cluster
   of near-duplicates costs one comparison per member, regardless of its size.
2. Buckets that still contain several labels are split into tiles of bounded weight. A task compares a
   tile's pairs in memory. To avoid duplicates, a pair is emitted only in the lowest bucket its nodes share.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockweave.llm.arrays import (
    Ragged,
    SetFamily,
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from stockweave.llm.frames import settle
from stockweave.operators.components import connected_components
from stockweave.operators.joins import join_summary

# A tile pairs two slices of a bucket, or one slice with itself.
TILE_KEYS = "bucket", "low_slice", "high_slice"
TILE_ASSIGNMENT_SCHEMA = "bucket bigint, low_slice bigint, high_slice bigint, slice bigint, node bigint, label bigint"
TILE_ASSIGNMENT_COLUMNS = tuple(
    field.split()[0] for field in TILE_ASSIGNMENT_SCHEMA.split(", ")
)

_CHUNK_PAIRS = 2**15
_CHUNK_BYTES = 2**22


def find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, keeping only their shared ``buckets`` and adding ``centrality``."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    collisions = join_summary(members, bucket_sizes, ["bucket"], "inner").groupBy(
        "node"
    )
    collisions = collisions.agg(
        collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return nodes.drop("buckets").join(collisions, "node")


def assign_leaders(colliding_nodes: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the most central node in its buckets, excluding self-matches."""
    members = colliding_nodes.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    bucket_leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("best")
    )
    candidates = join_summary(members, bucket_leaders, ["bucket"], "inner")
    node_leaders = candidates.groupBy("node").agg(F.max("best")["node"].alias("leader"))
    return node_leaders.filter(col("node") != col("leader"))


def assign_tiles(
    colliding_nodes: DataFrame,
    leader_matches: DataFrame,
    tile_weight: int,
    temp_dir: str,
) -> DataFrame:
    """Assign each node to every tile where it may be compared with a node that has a different label.

    Returns ``TILE_ASSIGNMENT_COLUMNS``. Each slice has a total node ``weight`` of about ``tile_weight``.
    If a bucket exceeds that, its heaviest label gets dedicated slices, which are not paired with each other.
    """
    labelled = colliding_nodes.join(leader_matches, "node", "left")
    labelled = labelled.select(
        "node", coalesce("leader", "node").alias("label"), "weight", "buckets"
    )
    members = (
        settle(labelled, temp_dir)
        .withColumn("bucket", explode("buckets"))
        .drop("buckets")
    )
    label_load = struct(
        F.sum("weight").alias("weight"), count("*").alias("nodes"), "label"
    )
    label_stats = members.groupBy("bucket", "label").agg(label_load.alias("load"))
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.sum("load.weight").alias("total"),
        F.sum("load.nodes").alias("nodes"),
        F.max("load").alias("main"),
    )
    total_weight, main = col("total"), col("main")
    candidates = join_summary(
        members, bucket_stats.filter(total_weight > main.weight), ["bucket"], "inner"
    )

    def count_slices(weight: Column, n_nodes: Column, default: int) -> Column:
        return when(
            total_weight > tile_weight, least(ceil(weight / tile_weight), n_nodes)
        ).otherwise(default)

    main_slices = count_slices(main.weight, main.nodes, default=0)
    other_slices = count_slices(
        total_weight - main.weight, col("nodes") - main.nodes, default=1
    )
    is_hot_label = (main_slices > 0) & (col("label") == main.label)
    salt = xxhash64("node")
    slice_id = when(is_hot_label, other_slices + pmod(salt, main_slices)).otherwise(
        pmod(salt, other_slices)
    )
    n_partners = when(is_hot_label, other_slices).otherwise(other_slices + main_slices)
    partner_slice = explode(sequence(lit(0), n_partners - 1))
    paired = candidates.select(
        "*", slice_id.alias("slice"), partner_slice.alias("partner")
    )
    tile_columns = {
        "low_slice": least("slice", "partner"),
        "high_slice": greatest("slice", "partner"),
    }
    return paired.withColumns(tile_columns).select(*TILE_ASSIGNMENT_COLUMNS)


def map_tiles(
    assignments: DataFrame,
    payload: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Join tile assignments to ``payload`` on ``node`` and apply ``compare`` to batches of complete tiles."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, _rebatch_by_tile(batches))

    lower_buckets = F.filter("buckets", lambda bucket: bucket < col("bucket"))
    joined = (
        assignments.join(payload, "node")
        .withColumn("lower_buckets", lower_buckets)
        .drop("buckets")
    )
    return (
        joined.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "slice")
        .mapInArrow(compare_batches, schema)
    )


def iter_tile_pairs(
    tiles: pa.RecordBatch, is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices for similar pairs that have different labels and share no lower bucket."""
    bucket, low, high, slice_id, label = (
        tiles[name].to_numpy() for name in (*TILE_KEYS, "slice", "label")
    )
    rows = np.arange(len(tiles))
    first_partner = np.where(
        low == high, rows + 1, _run_ends(bucket, low, high, slice_id)
    )
    n_pairs = _run_ends(bucket, low, high) - first_partner
    lower_buckets = SetFamily(Ragged.of_lists(tiles["lower_buckets"]))
    for chunk in balanced_slices(lengths_to_offsets(n_pairs), _CHUNK_PAIRS):
        pairs = np.stack(
            [
                np.repeat(rows[chunk], n_pairs[chunk]),
                concat_ranges(first_partner[chunk], n_pairs[chunk]),
            ]
        )
        pairs = pairs[:, label[pairs[0]] != label[pairs[1]]]
        pairs = pairs[:, is_similar(*pairs)]
        yield pairs[:, lower_buckets.overlaps(*pairs) == 0]


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, temp_dir: str
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    labelled = nodes.join(
        connected_components(edges).select("node", "component"), "node", "left"
    )
    labelled = settle(
        labelled.withColumn("component", coalesce("component", "node")), temp_dir
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_summary(labelled, component_ids, ["component"]).drop("component")


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*columns)
    return np.repeat(offsets[1:], np.diff(offsets))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = run_offsets(*(rows[name].to_numpy() for name in TILE_KEYS))[:-1]
        for tiles in balanced_slices(starts, _CHUNK_BYTES * len(rows) // rows.nbytes):
            yield rows[starts[tiles.start] : starts[tiles.stop]]
        pending = [rows[starts[-1] :]]
    yield from pending
