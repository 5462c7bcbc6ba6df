"""Tests for simplex distance bounds and k-means clustering against brute-force references."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.jobs import get_reference_sql
from registrum.llm.clustering import cluster_vectors, with_clusters
from registrum.llm.queries import embedding_clusters
from registrum.llm.simplex import (
    Centroids,
    Simplex,
    distance_bounds,
    nearest_candidate_mask,
)
from tests.llm.support import frame, sql_result
from tests.llm.vector_support import (
    EDGE_CASE_KINDS,
    VECTOR_SCHEMA,
    squared_distances,
    make_blobs,
    make_edge_case_points,
    reference_kmeans,
    invalid_embeddings,
    write_embeddings,
)
from tests.support import assert_tables_equal, rows


@pytest.mark.parametrize("pivots", [1, 2, 9, 100])
@pytest.mark.parametrize("kind", EDGE_CASE_KINDS)
def test_bounds_contain_exact_distances_and_preserve_ties(kind, pivots):
    for size, dimensions in [(1, 1), (3, 5), (400, 2), (400, 64)]:
        points = make_edge_case_points(kind, size, dimensions)
        centroids = points[::17]
        simplex = Simplex.through(points[:90], pivots)
        apexes = simplex.apexes(points)
        distances = squared_distances(points, centroids)
        lower, upper = distance_bounds(apexes, simplex.apexes(centroids))
        assert (lower <= distances).all() and (distances <= upper).all()
        nearest = Centroids(centroids, simplex).nearest(points, apexes)
        assert nearest.tolist() == distances.argmin(axis=1).tolist()


def test_apex_projection_preserves_pivot_distances():
    points = make_edge_case_points("even", 50, 12)
    simplex = Simplex(points[:5])
    vertices = simplex.apexes(simplex.pivots) * [1, 1, 1, 1, 0]
    projected_distances = squared_distances(simplex.apexes(points), vertices)
    assert projected_distances == pytest.approx(
        squared_distances(points, simplex.pivots), abs=1e-3
    )


def test_bounds_prune_most_centroids_for_clustered_points():
    points = (1024 * make_blobs(5, 3000, 64, 24, 0.2)).astype(np.int64)
    centroids = reference_kmeans(points, points[:24], 3)[0]
    simplex = Simplex.through(points[:500], 16)
    assert (
        nearest_candidate_mask(simplex.apexes(points), simplex.apexes(centroids)).mean()
        < 0.15
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    synthetic = [
        *invalid_embeddings(64),
        [],
        [0.5] * 63,
        *np.round(make_blobs(6, 300, 64, 3, 0.0002), 2),
    ]
    for data_dir in (sample_dir, write_embeddings(tmp_path, synthetic)):
        expected = sql_result(
            data_dir, "embeddings", get_reference_sql(embedding_clusters)
        )
        assert_tables_equal(embedding_clusters(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("pivots", [1, 6])
def test_clusters_match_reference_kmeans_for_any_pivot_count(splitting, pivots):
    embeddings = make_blobs(7, 600, 10, 15, 0.4)
    points = np.floor(embeddings * 1024).astype(np.int64)
    shuffled_ids = sorted(
        range(500), key=lambda i: hashlib.sha256(f"5:{i}".encode()).hexdigest()
    )
    centroids, labels, distances = reference_kmeans(
        points[:500], points[shuffled_ids[:20]], 4
    )

    vectors = frame(splitting, enumerate(embeddings.tolist()), VECTOR_SCHEMA)
    clustering = cluster_vectors(
        vectors.filter("vec_id < 500"), 20, 4, seed=5, pivots=pivots
    )
    assert rows(clustering.members) == list(zip(range(500), labels, distances))
    assert rows(clustering.clusters(), "cluster", "centroid", "size", "inertia") == [
        (i, centroid.tolist(), sum(labels == i), distances[labels == i].sum())
        for i, centroid in enumerate(centroids)
    ]
    assignments = rows(
        with_clusters(vectors, clustering), "vec_id", "cluster", "distance"
    )
    assert assignments == list(
        zip(range(600), *reference_kmeans(points, centroids, 0)[1:])
    )


def test_edge_case_rows(spark):
    valid_rows = [(None, [-9.0, 0.5]), (1, [4.0, 0.0]), *[(1, [0.0, 0.0])] * 2]
    invalid_rows = list(enumerate([*invalid_embeddings(2), [], [1.0] * 3], 10))
    conflicting_cols = dict.fromkeys(
        ("cluster", "distance", "lot", "point", "x", "a.b"), F.lit("clash")
    )
    vectors = frame(spark, valid_rows + invalid_rows, VECTOR_SCHEMA).withColumns(
        conflicting_cols
    )
    # The first two centroids start out identical. The second gets no points, so it does not
    # move, and both zero vectors are reassigned to it after the update.
    clustering = cluster_vectors(vectors, clusters=3, rounds=1, scale=1)
    members = [(None, 0, 36), (1, 1, 0), (1, 1, 0), (1, 2, 0)]
    assert clustering.centroids.points.tolist() == [[-3, 0], [0, 0], [4, 0]]
    assert rows(clustering.members) == members
    assignments = rows(
        with_clusters(vectors, clustering), "vec_id", "cluster", "distance"
    )
    assert assignments == members + [(vec_id, None, None) for vec_id, _ in invalid_rows]
    assert rows(cluster_vectors(vectors, 9, scale=1).clusters(), "size") == [
        (0,),
        (1,),
        (1,),
        (2,),
    ]

    empty = cluster_vectors(frame(spark, [], VECTOR_SCHEMA), dimensions=2)
    assert rows(empty.members) == rows(empty.clusters()) == []
    assert set(rows(with_clusters(vectors, empty), "cluster")) == {(None,)}
