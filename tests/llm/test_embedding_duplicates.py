"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpora import (
    select_columns,
    sort_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.traffic import measure_shuffle_bytes
from touchline.llm import cover_tree, duckdb_sql, queries
from touchline.llm.cover_tree import CoverTree, chord, normalize_vectors, link_trees
from touchline.llm.embedding_duplicates import find_near_duplicate_vectors

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [math.inf] * 3,
]


def generate_clustered_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(12, dimensions))
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(count, dimensions)) * rng.choice(
        [0.01, 0.2, 0.5], (count, 1)
    )
    return centroids[rng.integers(12, size=count)] + noise


def build_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(
        np.arange(len(vectors)), np.arange(len(vectors)) % 3 + 1, vectors, 0.05
    )


def test_sample_matches_duckdb(spark, sample_dir, sample_tables):
    expected = sample_tables.sql(duckdb_sql.NEAR_DUPLICATE_EMBEDDINGS).fetchall()
    assert_rows_equal(queries.near_duplicate_embeddings(spark, sample_dir), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_matches_brute_force_with_many_cells_and_invalid_vectors(spark):
    vectors = [
        *generate_clustered_vectors(150, 3, 1).tolist(),
        *generate_clustered_vectors(200, 24, 2).tolist(),
    ]
    # The next four vectors have cosine similarities of exactly 0.9, exactly 1, or just under 0.9.
    vectors += [[1.0, 0.0, 0.0, 0.0], [2.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0]]
    vectors += [
        [9.0, -3.0, -3.0, -1.000001],
        *[vectors[200]] * 40,
        [1.0, 0.0],
        [0.0, 1.0],
    ]
    ids = [*range(len(vectors) - 5), 7, 7, None, None, 5]
    similarities = [
        (src, dst, np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))
        for src, a in enumerate(vectors)
        for dst, b in enumerate(vectors[:src])
        if len(a) == len(b)
    ]
    edges = [(src, dst) for src, dst, similarity in similarities if similarity >= 0.9]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids)).tolist()
    min_ids = [
        plain.smallest_id(ids[i] for i in group)
        for group in plain.find_connected_components(len(ids), edges)
    ]
    expected = [
        (vec_id, n, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, degrees, min_ids)
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, start=1000))
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]

    df = spark.createDataFrame(
        [*zip(ids, vectors), *invalid_rows], "vec_id long, embedding array<double>"
    )
    actual = check_and_drop_conflicting_columns(
        find_near_duplicate_vectors(with_conflicting_columns(df), 0.9, 24)
    )
    assert select_columns(
        actual, "vec_id", "n_links", "component_id", "kept"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(2, 0.999), (5, 0.9), (64, 0.9), (64, 0.3)]
)
def test_traversal_finds_each_pair_exactly_once(dimensions, threshold):
    left = build_tree(generate_clustered_vectors(400, dimensions, 1))
    right = build_tree(generate_clustered_vectors(300, dimensions, 2))
    adjacency = (
        normalize_vectors(left.vectors) @ normalize_vectors(right.vectors).T
        >= threshold
    )
    weights, labels = link_trees(left, right, threshold)

    assert weights.tolist() == [
        *(adjacency @ right.weights),
        *(left.weights @ adjacency),
    ]
    components = plain.find_connected_components(
        700, (np.argwhere(adjacency) + [0, 400]).tolist()
    )
    assert labels.tolist() == [min(component) for component in components]


def test_tree_levels_are_nested_with_halving_radii():
    tree = build_tree(generate_clustered_vectors(500, 4, 1))
    for level, (parent_bounds, child_bounds) in enumerate(
        zip(tree.bounds, tree.bounds[1:])
    ):
        assert set(parent_bounds) <= set(child_bounds)
        assert tree.radii[level].max() <= 2 / 2**level + 1e-4


def test_pruning_skips_most_comparisons_in_low_dimensions(monkeypatch):
    tree = build_tree(np.random.default_rng(1).normal(size=(3000, 2)))
    comparison_counts = []
    monkeypatch.setattr(
        cover_tree, "chord", lambda c: comparison_counts.append(np.size(c)) or chord(c)
    )
    link_trees(tree, tree, 0.999)
    assert sum(comparison_counts) < 0.15 * 3000**2


def test_normalization_avoids_overflow_and_underflow():
    assert normalize_vectors(
        np.array([[3e300, 4e300], [3e-300, 4e-300]])
    ) == pytest.approx(np.array([[0.6, 0.8]] * 2))


def test_trees_are_not_reshuffled_for_each_pair(spark):
    vectors = np.random.default_rng(3).normal(size=(1200, 64))
    df = spark.createDataFrame(enumerate(vectors.tolist()), ["vec_id", "embedding"])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_near_duplicate_vectors(df, block_vectors=50)
    )
    assert shuffle_bytes < 3 * vectors.nbytes


def test_tree_serialization_is_lossless():
    vectors = generate_clustered_vectors(200, 64, 1)
    trees = build_tree(vectors), build_tree(
        vectors.astype(np.float32).astype(np.float64)
    )
    for tree in trees:
        assert np.array_equal(
            CoverTree.from_bytes(tree.to_bytes()).vectors, tree.vectors
        )
    assert len(trees[1].to_bytes()) < 0.6 * len(trees[0].to_bytes())
