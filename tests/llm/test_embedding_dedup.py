"""Test cover trees and dual-tree traversal against brute-force pairwise comparison."""

import math
from itertools import pairwise

import numpy as np
import pytest

from airwarden.llm.cover_tree import (
    CoverTree,
    count_links,
    compute_level_radii,
    find_linked_nodes,
    l2_normalize,
)
from airwarden.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import index_by_id, components, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(n_dims, n_rows=900):
    """Generate clusters of varying spread and outliers; a third are near duplicates of one vector."""
    rng = np.random.default_rng(n_dims)
    centres = rng.normal(size=(30, n_dims))[rng.integers(1, 30, n_rows)]
    noise_scales = rng.choice([0, 0.05, 0.3, 0.4, 3], (n_rows, 1))
    centres[::3], noise_scales[::3] = centres[0], 0.01
    return centres + noise_scales * rng.normal(size=(n_rows, n_dims))


def brute_force_deduplicate(vectors, threshold):
    unit_vectors = l2_normalize(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        vec_id: (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }


def test_levels_satisfy_nesting_covering_and_separation_invariants():
    vectors = generate_clustered_vectors(8)
    tree = CoverTree.build(np.arange(len(vectors)), vectors, 0.9)
    unit_vectors = l2_normalize(tree.vectors)
    for (parent_level, level), radius in zip(
        pairwise(tree.levels), compute_level_radii(0.9)
    ):
        assert set(parent_level.centres) <= set(level.centres) and set(
            parent_level.bounds
        ) <= set(level.bounds)
        assert level.radii.max() <= radius
        parents = np.searchsorted(parent_level.bounds, level.centres, "right")
        distances = np.linalg.norm(
            unit_vectors[level.centres, None] - unit_vectors[level.centres], axis=2
        )
        assert (distances[np.triu(parents[:, None] == parents, 1)] > radius).all()


def test_near_duplicate_cluster_is_linked_as_single_node_pair():
    vectors = 1 + 0.01 * np.random.default_rng(0).normal(size=(3000, 16))
    tree = CoverTree.build(np.arange(3000), vectors, 0.9)
    assert sum(len(nodes) for _, nodes, _ in find_linked_nodes(tree, tree, 0.9)) == 1
    _, n_links, min_ids = count_links(tree, tree, 0.9)
    assert set(n_links) == {2999} and set(min_ids) == {0}


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(64, 0.9, 4096), (16, 0.9, 50), (3, 0.99, 3), (4, 0.2, 40)],
)
def test_links_and_components_match_brute_force(spark, width, threshold, block_rows):
    vectors = generate_clustered_vectors(width)
    embeddings = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    actual = find_near_duplicate_vectors(
        embeddings, threshold, block_rows, n_landmarks=100
    )
    assert index_by_id(actual) == brute_force_deduplicate(vectors, threshold)


def test_handles_edge_case_vectors(spark, either_join):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [3.0, None, 0.0],
        [3.0, None, 0.0],
    ]
    invalid_vectors += [
        [3.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
        [math.inf, 1.0, 0.0],
    ]
    valid_vectors = {
        -1: [3.0, 1.0, 0.0],
        20: [3.0, 0.0, 1.0],
        21: [-1e300, 0.0, 0.0],
        22: [-1e-300, 0.0, 0.0],
        23: [3.0, 1.0],
        24: [6.0, 2.0],
        25: [3.0, -1e-7, -1.0],
    }
    rows = [
        *enumerate(invalid_vectors),
        *valid_vectors.items(),
        (24, [6.0, 2.0]),
        (None, [3.0, 1.0]),
    ]
    embeddings = table(
        spark,
        [(*row, 1, 2) for row in rows],
        f"{EMBEDDING_SCHEMA}, node int, n_links int",
    )
    expected = {vec_id: (0, vec_id) for vec_id in [*range(10), 25]}
    # Cosine similarity is exactly 0.9 for ids -1 and 20, and just below 0.9 for ids -1 and 25.
    expected |= {
        -1: (1, -1),
        20: (1, -1),
        21: (1, 21),
        22: (1, 21),
        23: (1, 23),
        24: (1, 23),
    }
    actual = index_by_id(find_near_duplicate_vectors(embeddings))
    assert {vec_id: row[1:3] for vec_id, row in actual.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDING_SCHEMA)).collect() == []
    )
