"""Cluster near-duplicate embeddings using cross-polytope LSH and exact cosine similarity.

Identical vectors are first deduplicated into one node. Nodes that probe the same bucket are candidate
pairs (see ``buckets``). By the triangle inequality, all nodes within half the threshold angle of the
same leader are linked, so links in a dense cluster are counted without enumerating the pairs. All
other candidate pairs are verified.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stockweave.llm.arrays import Ragged, balanced_slices, lengths_to_offsets
from stockweave.llm.buckets import (
    find_colliding_nodes,
    assign_leaders,
    map_tiles,
    assign_component_ids,
    iter_tile_pairs,
    assign_tiles,
)
from stockweave.llm.cross_polytope import CrossPolytope, tune_lsh
from stockweave.llm.frames import settle
from stockweave.operators.components import label_local_components
from stockweave.operators.joins import join_summary
from stockweave.session import get_shuffle_partitions
from stockweave.sources.scratch import temporary_folder

# Prevents rounding error in the triangle inequality check from linking a pair just below the threshold.
_MARGIN = 1e-9
_CHUNK_VALUES = 2**18


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    probes: int = 3,
    tile_nodes: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. There are
    no false positives. For vectors of the most common dimension, a pair at the threshold is missed with
    probability of about ``miss_rate``. ``component_id`` is the minimum id in the row's connected
    component, and ``kept`` is true if it equals the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other, while duplicate rows are. Rows with
    null ids are included, but ``component_id`` is null only if the component has no other id.
    ``tile_nodes`` does not affect the result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and probes >= 1):
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and probes be positive"
        )
    spark = embeddings.sparkSession
    with temporary_folder(spark, "embeddings") as temp_dir:
        df = embeddings.select(
            "vec_id", col("embedding").cast("array<double>").alias("vector")
        )
        df = df.withColumn("fingerprint", _fingerprint(col("vector")))
        nodes = settle(_deduplicate_vectors(df), temp_dir)
        n_nodes, dimensions = nodes.agg(
            count("*"), mode(size("vector"), deterministic=True)
        ).first()
        hasher = tune_lsh(n_nodes, dimensions or 1, threshold, miss_rate, probes)
        buckets_udf = arrow_udf(
            lambda vectors: _compute_lsh_buckets(hasher, vectors), "array<bigint>"
        )
        # Hashing is far more expensive than reading, so it needs more partitions than the scan provides.
        repartitioned = nodes.select("node", "copies", "vector").repartition(
            get_shuffle_partitions(spark), "node"
        )
        hashed = settle(
            repartitioned.withColumn("buckets", buckets_udf("vector")), temp_dir
        )
        candidates = settle(
            find_colliding_nodes(hashed).withColumn("weight", lit(1)), temp_dir
        )

        followers = settle(_find_close_followers(candidates, threshold), temp_dir)
        assignments = assign_tiles(candidates, followers, tile_nodes, temp_dir)
        payload = candidates.select("node", "buckets", "copies", "vector")
        schema = "node bigint, links bigint, root bigint"
        verified = settle(
            map_tiles(
                assignments, payload, partial(_verify_tile_pairs, threshold), schema
            ),
            temp_dir,
        )

        links = followers.toDF("left", "right").union(verified.select("node", "root"))
        components = assign_component_ids(
            _with_link_counts(nodes.drop("vector"), followers, verified),
            links,
            temp_dir,
        )
        component_id = coalesce("component_id", "vec_id")
        return settle(
            df.join(components, "fingerprint", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is not valid for linking."""
    magnitudes = transform(vector, F.abs)
    is_valid = forall(magnitudes, lambda value: value < math.inf) & (
        array_max(magnitudes) > 0
    )
    return when(
        is_valid,
        struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b")),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    vectors = df.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    vectors = vectors.agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    return vectors.withColumn("node", monotonically_increasing_id())


class _ScaledVectors:
    """Vectors scaled by powers of two to avoid overflow when squared, preserving cosine similarity."""

    def __init__(self, list_array: pa.Array):
        unscaled = Ragged.of_lists(list_array)
        _, exponents = np.frexp(
            np.maximum.reduceat(np.abs(unscaled.values), unscaled.offsets[:-1])
        )
        self.rows = Ragged(
            np.ldexp(unscaled.values, np.repeat(-exponents, unscaled.lengths)),
            unscaled.offsets,
        )
        self._lengths = unscaled.lengths
        self._norms = np.sqrt(self.rows.sums(self.rows.values**2))

    def by_length(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Group vectors by length and yield (positions in ``indices``, length) in bounded chunks."""
        for length in np.unique(self._lengths[indices]):
            positions = np.flatnonzero(self._lengths[indices] == length)
            for chunk in balanced_slices(
                lengths_to_offsets(self._lengths[indices[positions]]), _CHUNK_VALUES
            ):
                yield positions[chunk], length

    def matrix(self, indices: np.ndarray, length: int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.rows.values, length)[
            self.rows.offsets[indices]
        ]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.zeros(len(left))
        for pairs, length in self.by_length(left):
            pairs = pairs[self._lengths[right[pairs]] == length]
            dot_products[pairs] = np.vecdot(
                self.matrix(left[pairs], length), self.matrix(right[pairs], length)
            )
        return dot_products / (self._norms[left] * self._norms[right])


def _compute_lsh_buckets(hasher: CrossPolytope, list_array: pa.Array) -> pa.Array:
    vectors = _ScaledVectors(list_array)
    keys = np.zeros(
        (len(list_array), hasher.tables * min(hasher.probes, hasher.hashes + 1)),
        np.int64,
    )
    for indices, length in vectors.by_length(np.arange(len(list_array))):
        keys[indices] = hasher.buckets(vectors.matrix(indices, length))
    return Ragged.of_matrix(keys).to_lists()


def _find_close_followers(candidates: DataFrame, threshold: float) -> DataFrame:
    @arrow_udf("double")
    def cosine(node_vectors: pa.Array, leader_vectors: pa.Array) -> pa.Array:
        left = np.arange(len(node_vectors))
        return pa.array(
            _ScaledVectors(pa.concat_arrays([node_vectors, leader_vectors])).cosines(
                left, left + len(left)
            )
        )

    vectors = candidates.select("node", "vector")
    pairs = (
        assign_leaders(candidates)
        .join(vectors, "node")
        .join(vectors.toDF("leader", "other"), "leader")
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
    return pairs.filter(
        cosine.asNondeterministic()("vector", "other") >= half_angle_cosine
    ).select("node", "leader")


def _verify_tile_pairs(threshold: float, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Return the linked row count and local component ``root`` for each node with links in its tile."""
    vectors = _ScaledVectors(tiles["vector"])
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for pairs in iter_tile_pairs(
        tiles, lambda left, right: vectors.cosines(left, right) >= threshold
    ):
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        roots = label_local_components(len(tiles), roots[pairs])[roots]
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _with_link_counts(
    nodes: DataFrame, followers: DataFrame, verified: DataFrame
) -> DataFrame:
    """Compute ``n_links`` as the number of other rows with the same label plus the node's verified links."""
    labelled = nodes.join(followers, "node", "left").withColumn(
        "label", coalesce("leader", "node")
    )
    label_counts = labelled.groupBy("label").agg(F.sum("copies").alias("alike"))
    verified_counts = verified.groupBy("node").agg(F.sum("links").alias("further"))
    joined = join_summary(
        labelled.join(verified_counts, "node", "left"), label_counts, ["label"]
    )
    n_links = (col("alike") - 1 + coalesce("further", lit(0))).alias("n_links")
    return joined.select("node", "fingerprint", "first_id", n_links)
