import math

import numpy as np
import pyarrow as pa
import pytest

from stockweave.llm.cross_polytope import hadamard_transform, tune_lsh
from stockweave.llm.embedding_dedup import cluster_embeddings
from stockweave.llm.queries import embedding_duplicates
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    index_by_id,
    reference_components,
    read_rows,
    add_conflicting_columns,
)


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction so its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(ids), dtype=bool)
    roots = reference_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return {
        vec_id: {
            "n_links": degree,
            "component_id": roots[vec_id],
            "kept": roots[vec_id] == vec_id,
        }
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }


def test_fast_transform_matches_hadamard_matrix():
    expected = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert (hadamard_transform(np.eye(16)) == expected).all()


@pytest.mark.parametrize("vectors, dimensions", [(10**4, 64), (10**10, 100)])
def test_tuned_lsh_finds_pairs_at_threshold_and_separates_unrelated_vectors(
    vectors, dimensions
):
    rng = np.random.default_rng(1)
    hasher = tune_lsh(vectors, dimensions, threshold=0.95, miss_rate=1e-3, probes=3)
    base_vectors = normalize_vectors(rng.standard_normal((1500, dimensions)))
    base_buckets = hasher.buckets(base_vectors)
    rotated_buckets = hasher.buckets(rotate_vectors(base_vectors, 0.95, rng))
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(base_buckets, rotated_buckets)])
        > 0.995
    )
    assert len(np.unique(base_buckets)) > 0.999 * base_buckets.size


@pytest.mark.parametrize("tile_nodes", [512, 16])
def test_edges_and_components_match_brute_force_regardless_of_tile_size(
    spark, tile_nodes
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((120, 48)))
    cluster = rotate_vectors(
        base_vectors[[0] * 250], rng.uniform(0.955, 0.9999, (250, 1)), rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    above_threshold = rotate_vectors(base_vectors[10:40], 0.950001, rng)
    below_threshold = rotate_vectors(base_vectors[40:70], 0.949999, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:9],
            7 * cluster[:5],
            *chain,
            above_threshold,
            below_threshold,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = add_conflicting_columns(
        make_embeddings_df(spark, vectors.tolist(), ids), "label", "vector", "kept"
    )
    clusters_df = cluster_embeddings(
        embeddings_df, miss_rate=1e-7, tile_nodes=tile_nodes
    )
    assert index_by_id(clusters_df, "vec_id") == brute_force_dedup(ids, vectors)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [2.0],
        [3.0],
        [-1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        invalid_vectors + valid_vectors,
        [*range(12), 20, 20, None, 21, 22, 23, 24, 25],
    )
    assert collect_tuples(cluster_embeddings(embeddings_df)) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (25, 0, 25, True),
    ]


def test_empty_table(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert index_by_id(embedding_duplicates(spark, sample_dir), "vec_id") == expected
