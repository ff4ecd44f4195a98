"""Find the connected components of a graph of any diameter by iterative contraction.

In each iteration, every task finds the local components of its edge batch, each node selects its
lowest-ranked candidate representative, and the edges are relabelled with those representatives.
Nodes are ranked by a newly seeded hash in every iteration, so even a long chain spread across all
tasks shrinks by a constant fraction, and the number of iterations is logarithmic (Boegeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020). Adjacency lists are never
collected, so high-degree nodes are not a bottleneck.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from stockweave.operators.joins import join_summary
from stockweave.sources.scratch import materialize, temporary_folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of the bigint edges (``left``, ``right``) with its ``component`` and ``size``.

    A component is identified by its lowest node id. Self-loops are ignored.
    """
    with temporary_folder(edges_df.sparkSession, "components") as scratch_dir:
        roots_df = materialize(_find_roots(_normalize_edges(edges_df), scratch_dir))
    components_df = roots_df.groupBy("representative").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(roots_df, components_df, ["representative"]).drop(
        "representative"
    )


def _find_roots(edges_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Contract the graph until no edges remain and return each ``node`` with its final ``representative``."""
    mappings = []
    for seed in count():
        edges_df = materialize(edges_df, scratch_dir)
        if edges_df.isEmpty():
            break
        mappings.append(
            materialize(_choose_representatives(edges_df, seed), scratch_dir)
        )
        edges_df = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "left", mappings[-1]), "right", mappings[-1]
            )
        )

    # Compose the mappings in reverse, starting with the smallest, so each is joined only once.
    roots_df = mappings.pop() if mappings else edges_df.toDF("node", "representative")
    for mapping_df in reversed(mappings):
        roots_df = _relabel_nodes(mapping_df, "representative", roots_df)
    return roots_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges_df.filter(col("left") != col("right")).select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives, leaving unmapped nodes unchanged."""
    joined_df = df.join(
        mapping_df.select("node", "representative").toDF(node_col, "moved"),
        node_col,
        "left",
    )
    return joined_df.withColumn(node_col, coalesce("moved", node_col)).drop("moved")


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(node_col, lit(seed))

    ranked_df = edges_df.select(
        "left", "right", hash_node("left").alias("a"), hash_node("right").alias("b")
    )
    candidates_df = ranked_df.mapInArrow(
        _propose_representatives, "node bigint, representative bigint"
    )
    representative = min_by("representative", hash_node("representative"))
    return candidates_df.groupBy("node").agg(representative.alias("representative"))


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component within the batch."""
    for batch in batches:
        left, right, left_rank, right_rank = (
            column.to_numpy() for column in batch.columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[left, right], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.r_[left_rank, right_rank][first_indices], kind="stable"
        )
        nodes = nodes[rank_order]
        roots = label_local_components(
            len(nodes), np.argsort(rank_order)[endpoints].reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "representative": nodes[roots]})


def label_local_components(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the lowest node in its component."""
    roots = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots
