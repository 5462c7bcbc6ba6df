"""Tests for ball trees and product quantization against brute-force nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.jobs import get_reference_sql
from registrum.llm.anchors import BallTree, Candidates
from registrum.llm.queries import embedding_codes
from registrum.llm.vector_codes import train_codebooks, encode_vectors, decode_vectors
from registrum.session import overridden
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


@pytest.mark.parametrize("leaf_points", [1, 7, 1000])
@pytest.mark.parametrize("kind", EDGE_CASE_KINDS)
def test_ball_tree_assignments_and_totals_match_brute_force(kind, leaf_points):
    for size, dimensions in [(1, 1), (2, 3), (500, 2), (500, 16)]:
        points = make_edge_case_points(kind, size, dimensions)
        centroids = points[::13]
        tree = BallTree.from_bytes(BallTree.over(points, leaf_points).to_bytes())
        assignments = squared_distances(points, centroids).argmin(axis=1)
        assert tree.assign(Candidates(centroids)).tolist() == assignments.tolist()

        totals = np.zeros((len(centroids), dimensions + 1), np.int64)
        tree.add_to(totals, Candidates(centroids))
        clusters = (
            points[assignments == cluster_id] for cluster_id in range(len(centroids))
        )
        assert totals.tolist() == [
            [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
        ]


def test_nodes_bound_their_points_and_match_child_totals():
    tree = BallTree.over(make_edge_case_points("even", 900, 5), 10)
    for node, (start, right_child, totals) in enumerate(
        zip(tree.starts, tree.seconds, tree.totals)
    ):
        points = tree.points[start : start + totals[-1]]
        assert totals[:-1].tolist() == points.sum(axis=0).tolist()
        assert (
            np.linalg.norm(points - points.mean(axis=0), axis=1).max()
            <= tree.radii[node]
        )
        if right_child:
            assert (tree.totals[node + 1] + tree.totals[right_child] == totals).all()
        else:
            assert len(points) <= 10


def test_clustered_points_are_assigned_at_node_level():
    points = (1024 * make_blobs(2, 8000, 16, 40, 0.02)).astype(np.int64)
    centroids = (1024 * make_blobs(2, 8000, 16, 40, 0)).astype(np.int64)[:256]
    tree = BallTree.over(points, 16)
    cover = list(tree.cover(Candidates(centroids)))
    assigned_count = sum(
        span.stop - span.start for _, span, candidates in cover if len(candidates) == 1
    )
    assert assigned_count == len(points) and len(cover) < len(tree.radii) / 10


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    synthetic = np.round(make_blobs(3, 700, 8, 5, 0.002) / 20, 3)
    for data_dir in (
        sample_dir,
        write_embeddings(tmp_path, [*invalid_embeddings(8), *synthetic]),
    ):
        expected = sql_result(
            data_dir, "embeddings", get_reference_sql(embedding_codes)
        )
        assert_tables_equal(embedding_codes(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("batch_rows", ["17", "10000"])
def test_codes_decode_to_reference_kmeans_centroids(splitting, batch_rows):
    points = make_blobs(4, 400, 6, 12, 0.1)
    subspaces = np.hsplit(np.floor(points * 50).astype(np.int64), 3)
    centroids, assignments, errors = zip(
        *(reference_kmeans(sub, sub[:10], 5) for sub in subspaces)
    )

    vectors = frame(splitting, enumerate(points.tolist()), VECTOR_SCHEMA)
    with overridden(
        splitting, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        codebooks = train_codebooks(vectors, 3, 10, 5, scale=50, leaf_points=4)
        decoded_df = decode_vectors(encode_vectors(vectors, codebooks), codebooks)
        _, codes, actual_errors, decoded = zip(
            *rows(decoded_df, "vec_id", "code", "error", "decoded")
        )
    assert codebooks.entries.tolist() == np.stack(centroids).tolist()
    assert (
        list(map(tuple, codes)) == list(zip(*assignments))
        and list(actual_errors) == sum(errors).tolist()
    )
    assert (
        list(decoded)
        == (np.hstack([c[a] for c, a in zip(centroids, assignments)]) / 50).tolist()
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (None, [9.0, 9.0]),
        (1, [4.0, 0.0]),
        (1, [0.0, 0.0]),
        *[(2, [2.0, -0.5])] * 2,
    ]
    invalid_rows = list(enumerate([*invalid_embeddings(2), [], [1.0], [1.0] * 4], 10))
    conflicting_columns = dict.fromkeys(
        ("code", "error", "size", "x", "part", "a.b"), F.lit("clash")
    )
    vectors = frame(spark, valid_rows + invalid_rows, VECTOR_SCHEMA).withColumns(
        conflicting_columns
    )
    codebooks = train_codebooks(vectors, parts=2, entries=2, rounds=1, scale=1)
    # Ties use the lowest index: 2 is midway between 0 and 4; the second codebook starts as [0, 0].
    assert codebooks.entries.tolist() == [[[1], [6]], [[1], [0]]]
    assert rows(encode_vectors(vectors, codebooks), "vec_id", "hex(code)", "error") == [
        (None, "0100", 73),
        (1, "0001", 1),
        (1, "0101", 4),
        *[(2, "0001", 2)] * 2,
        *((vec_id, None, None) for vec_id, _ in invalid_rows),
    ]

    empty = train_codebooks(frame(spark, [], VECTOR_SCHEMA))
    assert (
        empty.entries.size == 0
        and rows(encode_vectors(vectors.limit(0), codebooks)) == []
    )
    assert set(
        rows(decode_vectors(encode_vectors(vectors, empty), empty), "code", "decoded")
    ) == {(None, None)}


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        train_codebooks(frame(spark, [(1, [1e9] * 4)], VECTOR_SCHEMA))
