"""Near-duplicate document detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a band become
candidate pairs (see ``buckets``). Odd sketches filter out most false positives without reading any text,
and the remaining pairs are verified on their full shingle sets. Sets are recomputed on demand because
they are larger than the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    zip_with,
)

from stockweave.llm.arrays import Ragged, SetFamily, balanced_slices, mix64
from stockweave.llm.buckets import (
    TILE_ASSIGNMENT_COLUMNS,
    TILE_ASSIGNMENT_SCHEMA,
    find_colliding_nodes,
    assign_leaders,
    map_tiles,
    assign_component_ids,
    iter_tile_pairs,
    assign_tiles,
)
from stockweave.llm.frames import (
    broadcast_if_small,
    identity,
    join_by_identity,
    settle,
    unique_column_name,
)
from stockweave.llm.minhash import (
    JaccardCriterion,
    compute_minhash_signatures,
    compute_odd_sketches,
    sketch_distances,
)
from stockweave.llm.texts import make_text_udf
from stockweave.operators.components import label_local_components
from stockweave.sources.scratch import temporary_folder

_BATCH_BYTES = 2**20
# Per-node overhead added to the text size when sizing tiles; bounds the pair count for short texts.
_NODE_BYTES = 4096
_PROFILE_TYPE = """struct<
    n_shingles: bigint, fingerprint: binary, buckets: array<bigint>, sketch: array<bigint>
>"""


def find_near_duplicate_groups(
    documents: DataFrame,
    resemblance: JaccardCriterion = JaccardCriterion(),
    tile_bytes: int = 2**22,
) -> DataFrame:
    """Return ``identity``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the minimum id in the
    row's connected component, and ``kept`` is true if it equals the row's id. Every edge is verified on
    full shingle sets; the false negative rate at the threshold is below 1 in 100,000. Texts that are null
    or have no words never match. Rows with null ids are included, but ``component_id`` is null only if
    all ids in the component are null. Duplicate rows get identical results. ``tile_bytes`` does not
    affect the output.
    """
    profile_udf = make_text_udf(
        partial(_compute_text_profiles, resemblance), _PROFILE_TYPE, _BATCH_BYTES
    )
    texts = documents.select(identity().alias("identity"), "doc_id", "text")
    with temporary_folder(documents.sparkSession, "near-duplicates") as scratch_dir:
        profiled = texts.withColumns(
            {"bytes": octet_length("text"), "profile": profile_udf("text")}
        )
        profiles = settle(
            profiled.select("identity", "doc_id", "bytes", "profile.*"), scratch_dir
        )
        nodes = settle(_deduplicate_shingle_sets(profiles), scratch_dir)
        colliding_nodes = settle(
            find_colliding_nodes(nodes.drop("fingerprint", "first_id")), scratch_dir
        )
        edges = _find_duplicate_edges(
            texts, colliding_nodes, resemblance, tile_bytes, scratch_dir
        )
        components = assign_component_ids(
            nodes.select("node", "fingerprint", "first_id"), edges, scratch_dir
        )

        joined = profiles.join(
            components.select("fingerprint", "component_id"), "fingerprint", "left"
        )
        component_id = coalesce("component_id", "doc_id")
        is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
        groups = joined.select(
            "identity",
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept,
        )
        return settle(groups)


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the original rows kept by ``find_near_duplicate_groups``, deduplicated on id and text."""
    identity_stats = groups.groupBy("identity").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected = settle(identity_stats.filter(~col("kept") | (col("rows") > 1)))
    unaffected_rows = join_by_identity(
        documents, broadcast_if_small(affected.select("identity")), "left_anti"
    )
    # Run dropDuplicates only on exact duplicates to avoid shuffling the other texts.
    duplicate_keys = broadcast_if_small(affected.filter("kept").select("identity"))
    key_column = unique_column_name(documents, "identity")
    duplicates = join_by_identity(documents, duplicate_keys, "left_semi").withColumn(
        key_column, identity()
    )
    return unaffected_rows.union(
        duplicates.dropDuplicates([key_column]).drop(key_column)
    )


def _compute_text_profiles(resemblance: JaccardCriterion, texts: Ragged) -> pa.Array:
    sets = resemblance.shingle_sets(texts)
    signatures = compute_minhash_signatures(sets)
    fingerprints = np.column_stack(
        [sets.sums(sets.values), sets.sums(mix64(sets.values))]
    )
    columns = {
        "n_shingles": sets.lengths,
        "fingerprint": _rows(fingerprints).to_bytes(),
        "buckets": _rows(resemblance.bands(signatures)).to_lists(),
        "sketch": _rows(compute_odd_sketches(signatures)).to_lists(),
    }
    return pa.record_batch(columns).to_struct_array()


def _rows(matrix: np.ndarray) -> Ragged:
    return Ragged.of_matrix(matrix.view(np.int64))


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    """Return one ``node`` per 128-bit shingle set fingerprint, with a representative document."""
    sets = profiles.filter(col("n_shingles") > 0).groupBy("fingerprint")
    sets = sets.agg(
        F.min("doc_id").alias("first_id"),
        F.min("identity").alias("identity"),
        (F.max("bytes").cast("bigint") + _NODE_BYTES).alias("weight"),
        first("buckets").alias("buckets"),
        first("sketch").alias("sketch"),
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _find_duplicate_edges(
    texts: DataFrame,
    colliding_nodes: DataFrame,
    resemblance: JaccardCriterion,
    tile_bytes: int,
    scratch_dir: str,
) -> DataFrame:
    """Return enough verified edges to preserve the connected components of the full similarity graph."""
    node_lookup = broadcast_if_small(colliding_nodes.select("identity", "node"))
    matched_texts = texts.join(node_lookup, "identity").select("node", "text")
    node_texts = settle(matched_texts.dropDuplicates(["node"]), scratch_dir)
    sketches = colliding_nodes.select("node", "buckets", "sketch")

    leader_edges = settle(
        _find_close_followers(
            assign_leaders(colliding_nodes), sketches, node_texts, resemblance
        ),
        scratch_dir,
    )
    assignments = assign_tiles(colliding_nodes, leader_edges, tile_bytes, scratch_dir)
    candidates = map_tiles(
        assignments,
        sketches,
        partial(_prefilter_by_sketch, resemblance),
        TILE_ASSIGNMENT_SCHEMA,
    )
    payload = sketches.join(node_texts, "node")
    tile_edges = map_tiles(
        candidates,
        payload,
        partial(_verify_tile_pairs, resemblance),
        "left bigint, right bigint",
    )
    return leader_edges.toDF("left", "right").union(settle(tile_edges, scratch_dir))


def _find_close_followers(
    pairs: DataFrame,
    sketches: DataFrame,
    node_texts: DataFrame,
    resemblance: JaccardCriterion,
) -> DataFrame:
    def join_pair_values(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        values = lookup.select("node", column)
        return df.join(values.toDF("node", "own"), "node").join(
            values.toDF("leader", "other"), "leader"
        )

    @arrow_udf("boolean")
    def is_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for followers, leaders in (map(Ragged.of_bytes, batch) for batch in batches):
            for rows in balanced_slices(
                followers.offsets + leaders.offsets, _BATCH_BYTES
            ):
                sets = SetFamily(
                    resemblance.shingle_sets(
                        Ragged.concatenate([followers[rows], leaders[rows]])
                    )
                )
                left = np.arange(rows.stop - rows.start)
                yield pa.array(
                    _meets_jaccard_threshold(resemblance, sets, left, left + len(left))
                )

    differing_bits = zip_with(
        "own", "other", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    distance = aggregate(differing_bits, lit(0), lambda total, bits: total + bits)
    candidates = join_pair_values(pairs, sketches, "sketch").filter(
        distance <= resemblance.max_sketch_distance
    )
    with_texts = join_pair_values(
        candidates.select("node", "leader"), node_texts, "text"
    )
    return with_texts.filter(is_similar.asNondeterministic()("own", "other")).select(
        "node", "leader"
    )


def _meets_jaccard_threshold(
    resemblance: JaccardCriterion, sets: SetFamily, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return resemblance.is_reached(
        sets.overlaps(left, right), sets.sizes[left] + sets.sizes[right]
    )


def _iter_candidate_pairs(
    resemblance: JaccardCriterion, tiles: pa.RecordBatch
) -> Iterator[np.ndarray]:
    sketches = (
        Ragged.of_lists(tiles["sketch"]).values.view(np.uint64).reshape(len(tiles), -1)
    )
    max_distance = resemblance.max_sketch_distance
    return iter_tile_pairs(
        tiles,
        lambda left, right: sketch_distances(sketches[left], sketches[right])
        <= max_distance,
    )


def _prefilter_by_sketch(
    resemblance: JaccardCriterion, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the tile assignments that have a sketch match and need their text for verification."""
    has_candidate = np.zeros(len(tiles), bool)
    for pairs in _iter_candidate_pairs(resemblance, tiles):
        has_candidate[pairs] = True
    return tiles.select(TILE_ASSIGNMENT_COLUMNS).filter(has_candidate)


def _verify_tile_pairs(
    resemblance: JaccardCriterion, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return a spanning forest of verified matches between labels, skipping already connected pairs."""
    sets = SetFamily(resemblance.shingle_sets(Ragged.of_bytes(tiles["text"])))
    labels, label_indices = np.unique(tiles["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    for pairs in _iter_candidate_pairs(resemblance, tiles):
        pairs = pairs[:, np.not_equal(*roots[label_indices[pairs]])]
        verified_pairs = pairs[:, _meets_jaccard_threshold(resemblance, sets, *pairs)]
        roots = label_local_components(
            len(labels), roots[label_indices[verified_pairs]]
        )[roots]
    return pa.record_batch({"left": labels, "right": labels[roots]}).filter(
        labels != labels[roots]
    )
