"""Tests for embedding pairs and clusters against the full cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.embedding_dedup import (
    cluster_by_cosine,
    principal_axes,
    find_similar_pairs,
)
from tallyhouse.llm.queries import embedding_classes
from tests.llm.samples import (
    brute_force_components,
    make_df,
    stored,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def expected_components(rows, threshold=0.95):
    valid = [
        vec and None not in vec and all(map(math.isfinite, vec)) and any(vec)
        for _, vec in rows
    ]
    unit_vecs = [
        np.array(vec) / math.hypot(*vec) if is_valid else None
        for (_, vec), is_valid in zip(rows, valid)
    ]

    def is_linked(i, j):
        return (
            valid[i]
            and valid[j]
            and len(unit_vecs[i]) == len(unit_vecs[j])
            and unit_vecs[i] @ unit_vecs[j] >= threshold
        )

    return [
        (*node, node[0] == node[2])
        for node in brute_force_components([row[0] for row in rows], is_linked)
    ]


def make_clustered_vectors(count, dim, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 8, dim)) * np.linspace(2, 0.3, dim)
    return (
        centroids[rng.integers(0, len(centroids), count)]
        + rng.normal(size=(count, dim)) * 0.28
    )


@pytest.mark.parametrize(
    ("length", "threshold"), [(1, 0.95), (3, 0.99), (37, 0.95), (64, 0.5)]
)
def test_pruned_pair_search_matches_brute_force(length, threshold):
    vectors = make_clustered_vectors(1100, length, length)
    unit_vecs = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tile = pa.table({"vector": vectors.tolist()})
    axes = np.linalg.svd(unit_vecs, full_matrices=False).Vh.T
    similar = unit_vecs @ unit_vecs.T >= threshold
    for left, right, expected in (
        (tile, tile, np.triu(similar, 1)),
        (tile[:600], tile[600:], similar[:600, 600:]),
    ):
        actual = np.zeros(expected.shape, int)
        for pairs in find_similar_pairs(left, right, axes, threshold):
            np.add.at(actual, pairs, 1)
        assert expected.any() and (actual == expected).all()


def test_clusters_across_tiles_with_skew_and_edge_case_vectors(spark):
    vectors = make_clustered_vectors(240, 12, 0).tolist()
    near_duplicates = (
        np.array(vectors[0]) + np.random.default_rng(1).normal(size=(60, 12)) * 0.05
    ).tolist()
    arc = [[math.cos(step / 4), math.sin(step / 4), *[0.0] * 10] for step in range(14)]
    invalid = [
        None,
        [],
        [0.0] * 12,
        [None] + [1.0] * 11,
        [math.nan] * 12,
        [math.inf] * 12,
        [-math.inf] * 12,
    ] * 2
    scaled = [
        [1.0, 2.0],
        [1e200, 2e200],
        [1e-200, 2e-200],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
    ]
    all_vectors = [
        *vectors,
        *near_duplicates,
        *arc,
        *invalid,
        *scaled,
        *[vectors[1]] * 120,
    ]
    rows = list(
        zip(
            np.random.default_rng(2).permutation(len(all_vectors)).tolist(), all_vectors
        )
    )
    rows.append(rows[5])
    clusters_df = cluster_by_cosine(
        with_conflicting_columns(
            make_df(spark, rows, EMBEDDING_SCHEMA), "vector", "n_links", "kept"
        ),
        tile_rows=16,
    )
    assert sorted(map(tuple, clusters_df.collect())) == expected_components(rows)


def test_principal_axes_are_orthonormal_and_ordered_by_energy(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 4)) * [1, 1, 6, 3]
    axes = principal_axes(
        make_df(spark, [(vec,) for vec in vectors.tolist()], "vector array<double>")
    )
    assert np.abs(axes).argmax(axis=0)[:2].tolist() == [2, 3] and np.allclose(
        axes.T @ axes, np.eye(4)
    )


def test_handles_empty_input_null_vectors_and_null_ids(spark):
    assert cluster_by_cosine(make_df(spark, [], EMBEDDING_SCHEMA)).collect() == []
    assert list(
        map(
            tuple,
            cluster_by_cosine(make_df(spark, [(1, None)], EMBEDDING_SCHEMA)).collect(),
        )
    ) == [(1, 0, 1, True)]
    clusters_df = cluster_by_cosine(
        make_df(spark, [(None, [1.0, 0.0]), (4, [1.0, 0.1])], EMBEDDING_SCHEMA)
    )
    assert set(map(tuple, clusters_df.collect())) == {
        (None, 1, 4, False),
        (4, 1, 4, True),
    }


def test_sample_embedding_clusters_match_brute_force(spark, small_data):
    rows = [
        (row["vec_id"], row["embedding"]) for row in stored(small_data, "embeddings")
    ]
    assert sorted(
        map(tuple, embedding_classes(spark, small_data).collect())
    ) == expected_components(rows)
