from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.samples import reference_components
from tremorwatch.llm.embedding_dedup import SignHashing, near_duplicate_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def clustered_vectors():
    """Generate shuffled vectors with a mix of cluster shapes.

    Includes singletons, a large near-duplicate cluster with borderline neighbors, a sparse
    cluster, exact duplicates and a chain of transitively linked vectors.
    """
    rng = np.random.default_rng(1)

    def sample_cluster(centroid, spread, count):
        return centroid / np.linalg.norm(centroid) + rng.normal(
            0, spread / 4, (count, 16)
        )

    dense, sparse, duplicate = rng.normal(size=(3, 16))
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    clusters = (
        sample_cluster(dense, 0.05, 200),
        sample_cluster(dense, 0.3, 60),
        sample_cluster(sparse, 0.25, 90),
    )
    return rng.permutation(
        np.vstack([rng.normal(size=(200, 16)), *clusters, [duplicate] * 40, chain])
    )


@pytest.mark.parametrize(("session", "block_rows"), [("spark", 1024), ("strained", 25)])
def test_neighbor_counts_and_components_match_brute_force(request, session, block_rows):
    vectors = clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    vectors_df = create_df(
        request.getfixturevalue(session), enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    assert row_multiset(
        near_duplicate_vectors(vectors_df, block_rows=block_rows)
    ) == Counter(
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    )


def test_handles_edge_case_vectors_ids_and_column_name_collisions(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS kept"
    )
    assert row_multiset(near_duplicate_vectors(vectors_df)) == Counter(
        [(n, 0, n, True) for n in (4, 5, *range(100, 112))]
        + [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (3, 3, 1, False)]
        + [(None, 0, None, True)]
    )


def test_empty_input_returns_empty_result(spark):
    assert not row_multiset(
        near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA))
    )


@pytest.mark.parametrize("table_size", [100, 10**9])
def test_pairs_at_threshold_collide_regardless_of_table_size(table_size):
    hashing = SignHashing.for_recall(table_size, 0.95, 0.99, seed=0)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(0).normal(size=(2000, 64, 2))
    ).Q.T
    rotated = 0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal
    assert (hashing.keys(base.T) == hashing.keys(rotated.T)).any(axis=1).mean() > 0.98
