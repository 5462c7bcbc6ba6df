"""Tests for the pivot-permutation index against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from registrum.jobs import get_reference_sql
from registrum.llm import embedding_dedup
from registrum.llm.embedding_dedup import similar_embeddings
from registrum.llm.permutations import (
    SHARED_IN_ALL,
    SHARED_IN_HEAD,
    scheme_for,
    count_shared_values,
)
from registrum.llm.queries import embedding_clusters, embedding_codes, embedding_copies
from registrum.llm.tiles import assign_tiles, label_connected_components, map_tiles
from registrum.scratch import materialize
from registrum.session import overridden
from tests.llm.support import frame, sql_result
from tests.llm.vector_support import (
    VECTOR_SCHEMA,
    make_blobs,
    invalid_embeddings,
    write_embeddings,
)
from tests.support import assert_tables_equal, measured, rows


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels


def brute_force(vectors: np.ndarray, threshold: float) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= threshold
    degrees = adjacency.sum(axis=1) - 1
    labels = component_labels(adjacency)
    return [(i, degrees[i], label, i == label) for i, label in enumerate(labels)]


@pytest.mark.parametrize(
    ("threshold", "dimensions"), [(0.98, 64), (0.98, 8), (0.9, 300)]
)
def test_candidates_include_pairs_at_threshold_and_exclude_unrelated_pairs(
    threshold, dimensions
):
    base, other = map(
        unit, np.random.default_rng(9).standard_normal((2, 2000, dimensions))
    )
    orthogonal = unit(other - base * (base * other).sum(axis=1, keepdims=True))
    scheme = scheme_for(threshold, 1024, 1e-3, 0)
    left = scheme.permutations(base)
    right = scheme.permutations(
        threshold * base + math.sqrt(1 - threshold**2) * orthogonal
    )
    head_overlap, total_overlap = (
        count_shared_values(left[:, :n], right[:, :n]) for n in (scheme.head, None)
    )
    assert total_overlap[5].tolist() == [len({*left[5]} & {*row}) for row in right]
    candidates = (head_overlap >= SHARED_IN_HEAD) & (total_overlap >= SHARED_IN_ALL)
    assert candidates.diagonal().mean() > 0.995 and candidates.mean() < 0.002


def test_tile_components_are_labelled_with_lowest_row_index():
    rng = np.random.default_rng(3)
    for density in (0, 0.005, 0.02, 0.5):
        adjacency = np.triu(rng.random((150, 150)) < density)
        indices = np.arange(150)
        assert (
            label_connected_components(150, indices, indices, adjacency)
            == component_labels(adjacency | adjacency.T)
        ).all()


def test_tiling_emits_cross_group_pairs_once_and_limits_largest_group_replication(
    spark,
):
    def emit_pairs(runs):
        for members, left, right, pair_mask in runs:
            ids = members["id"].to_numpy()
            endpoints = (
                ids[left[np.nonzero(pair_mask)[0]]],
                ids[right[np.nonzero(pair_mask)[1]]],
            )
            yield pa.record_batch(
                [np.minimum(*endpoints), np.maximum(*endpoints)], names=["a", "b"]
            )

    groups = [0] * 300 + [1, 1, 1, *range(2, 14)]
    input_rows = (
        [(0, group) for group in groups] + [(1, 7)] * 40 + [(2, 1), (2, 1), (2, 3)]
    )
    members = frame(
        spark,
        [(i, *row) for i, row in enumerate(input_rows)],
        "id long, k int, group long",
    )
    tiled = assign_tiles(
        members, members.filter("k < 2").select("k").distinct(), "id", 10
    )
    assert rows(map_tiles(tiled, ["k"], emit_pairs, "a long, b long")) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(input_rows), 2)
        if a[0] == b[0] and a != b
    ]
    assert tiled.count() == 300 * 2 + 15 * (2 + 30) + 3


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    blobs = make_blobs(1, 300, 64, 30, 0.13)
    synthetic = [
        *blobs,
        *blobs[:40],
        *invalid_embeddings(64),
        *[[0.0] * 64] * 3,
        *[[1.0, 2.0]] * 3,
    ]
    for data_dir in (sample_dir, write_embeddings(tmp_path, synthetic)):
        expected = sql_result(
            data_dir, "embeddings", get_reference_sql(embedding_copies)
        )
        assert_tables_equal(embedding_copies(spark, data_dir).toArrow(), expected)
    assert sum(expected["n_links"].to_pylist()) > 500


@pytest.mark.parametrize(("depth", "tile_rows"), [(1, 1500), (1, 7), (2, 7), (3, 20)])
def test_result_is_independent_of_depth_and_tile_size(
    splitting, monkeypatch, depth, tile_rows
):
    def fake_list_depth(vectors, scheme, tile_rows):
        posting_lists = embedding_dedup._build_postings(vectors, scheme, depth).groupBy(
            "pivot_key", "scope"
        )
        return depth, materialize(posting_lists.count().filter(f"count > {tile_rows}"))

    monkeypatch.setattr(embedding_dedup, "_list_depth", fake_list_depth)
    arc = np.pad(
        [(math.cos(i / 6), math.sin(i / 6)) for i in range(25)], ((0, 0), (0, 62))
    )
    loose = make_blobs(2, 100, 64, 5, 0.13)
    tight = make_blobs(2, 80, 64, 5, 0.04)
    embeddings = np.vstack(
        [loose, tight, loose[:10], tight[:10], loose[:5] * 3, tight[:2] * 1e150, arc]
    )
    with overridden(splitting, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        vectors = frame(splitting, enumerate(embeddings.tolist()), VECTOR_SCHEMA)
        assert rows(similar_embeddings(vectors, tile_rows=tile_rows)) == brute_force(
            embeddings, 0.98
        )


def test_long_posting_lists_are_keyed_by_more_pivots(spark):
    scheme = scheme_for(0.999, 16, 0.01, 0)

    def get_depth(size: int) -> int:
        vectors = frame(
            spark, enumerate(make_blobs(4, size, 64, size, 1).tolist()), VECTOR_SCHEMA
        )
        grouped = embedding_dedup._group_identical_vectors(
            vectors.withColumn("scope", F.lit("")), scheme
        )
        return embedding_dedup._list_depth(grouped, scheme, 1500)[0]

    assert get_depth(100) == 1 < get_depth(6000)


def test_high_recall_on_skewed_data_without_materializing_pairs(spark):
    embeddings = np.vstack(
        [make_blobs(5, 1500, 64, 1, 0.135), make_blobs(6, 3000, 64, 700, 0.14)]
    )
    vectors = frame(spark, enumerate(embeddings.tolist()), VECTOR_SCHEMA)
    with measured(spark) as metrics:
        actual = np.array(rows(similar_embeddings(vectors, tile_rows=500)))
    expected = np.array(brute_force(embeddings, 0.98))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        actual[:, 2] >= expected[:, 2]
    ).all()
    for subset in (slice(1500), slice(1500, None)):
        assert actual[subset, 1].sum() > 0.99 * expected[subset, 1].sum()
    assert metrics["shuffled"] < expected[:, 1].sum() / 5


def test_shuffle_scales_linearly_with_dense_cluster_size(spark):
    def measure_shuffle(size: int) -> int:
        embeddings = np.vstack(
            [make_blobs(7, size, 64, 1, 0.05), make_blobs(7, 20, 64, 1, 0.2)]
        )
        vectors = frame(spark, enumerate(embeddings.tolist()), VECTOR_SCHEMA)
        with measured(spark) as metrics:
            assert rows(similar_embeddings(vectors, tile_rows=50)) == brute_force(
                embeddings, 0.98
            )
        return metrics["shuffled"]

    assert measure_shuffle(3000) < 5 * measure_shuffle(750)


def test_edge_case_rows(spark):
    singletons = [
        *invalid_embeddings(2),
        *invalid_embeddings(2),
        [],
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [3.0, 4.0, 0.0],
    ]
    input_rows = [
        (None, [3.0, 4.0], 1),
        *[(1, [3.0, 4.0], 1)] * 2,
        (1, None, 1),
        (2, [3e200, 4e200], 1),
        (3, [3e-200, 4.1e-200], 1),
        (4, [3.0, 4.0], 2),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0], None),
        (7, [-3.0, -4.0], 1),
        *((vec_id, vector, 1) for vec_id, vector in enumerate(singletons, 8)),
    ]
    conflicting_cols = dict.fromkeys(
        ("scope", "first", "copies", "kept", "tile", "a.b"), F.lit("clash")
    )
    vectors = frame(spark, input_rows, VECTOR_SCHEMA).withColumns(conflicting_cols)
    for within, group_size in (("label", 3), (None, 6)):
        assert rows(similar_embeddings(vectors, within=within)) == [
            (i, group_size - 1, 1, i == 1) if i <= group_size else (i, 0, i, True)
            for i in range(1, 8 + len(singletons))
        ]


def test_cosine_threshold_is_inclusive(spark):
    vectors = frame(
        spark, [(1, [1.0, 0.0]), (2, [24.0, 7.0]), (3, [24.0, -7.001])], VECTOR_SCHEMA
    )
    assert rows(similar_embeddings(vectors, 0.96), "vec_id", "n_links") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


@pytest.mark.parametrize(
    "query", [embedding_codes, embedding_clusters, embedding_copies]
)
def test_empty_table_returns_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_embeddings(tmp_path, []))) == []
