"""Compare the graph algorithms with pure Python searches on one graph covering the edge cases."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from registrum.operators import graphs
from registrum.operators.frames import create_literal_df
from registrum.scratch import materialize
from tests.support import measured, rows


def _edges() -> list[tuple[int, int]]:
    rng = random.Random(4)
    chain = rng.sample(range(100, 140), 40)
    cycle = rng.sample(range(200, 221), 21)
    random_edges = {(rng.randrange(25), rng.randrange(25)) for _ in range(32)}
    diamond = [(300, 301), (300, 302), (302, 303), (301, 304), (303, 304)]
    figure_eight = [(400, 401), (401, 400), (401, 402), (402, 403), (403, 401)]
    bridges = [(403, -5), (-5, cycle[0]), (cycle[3], 300)]
    subgraph_edges = [
        *pairwise(chain),
        *pairwise(cycle + cycle[:1]),
        *diamond,
        *figure_eight,
    ]
    return [
        *subgraph_edges,
        *bridges,
        *sorted(edge for edge in random_edges if edge[0] != edge[1]),
    ]


EDGES = _edges()
NODES = sorted({node for edge in EDGES for node in edge})


def shortest_distances(start: int, edges=EDGES) -> dict[int, int]:
    """Return the BFS distance to each node reachable from `start` by at least one edge."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


DISTANCES_BY_NODE = defaultdict(
    dict, {node: shortest_distances(node) for node in NODES}
)


@pytest.fixture
def edges(spark):
    return create_literal_df(spark, EDGES, "src bigint, dst bigint")


def test_shortest_paths(edges):
    expected = [
        (a, b, distance)
        for a in NODES
        for b, distance in DISTANCES_BY_NODE[a].items()
        if a != b
    ]
    assert rows(graphs.shortest_paths(edges)) == sorted(expected)


def test_strongly_connected_components(edges):
    components = {
        a: [b for b in DISTANCES_BY_NODE[a] if a in DISTANCES_BY_NODE[b]] for a in NODES
    }
    expected = [(node, min(members)) for node, members in components.items() if members]
    assert rows(graphs.strongly_connected_components(edges)) == expected


def test_connected_components(edges):
    undirected_edges = EDGES + [(dst, src) for src, dst in EDGES]
    expected = [
        (node, min(shortest_distances(node, undirected_edges))) for node in NODES
    ]
    assert rows(graphs.connected_components(edges)) == expected


def test_longest_paths(spark, edges):
    weights = {node: node % 7 for node in (*NODES, 999)} | {301: 50}

    @cache
    def get_max_length_and_weight(node: int) -> tuple[int, int]:
        subpaths = [
            get_max_length_and_weight(dst) for src, dst in EDGES if src == node
        ] or [(0, 0)]
        return 1 + max(n for n, _ in subpaths), weights[node] + max(
            w for _, w in subpaths
        )

    expected = [
        (
            (node, True, None, None)
            if any(
                other in DISTANCES_BY_NODE[other] for other in DISTANCES_BY_NODE[node]
            )
            else (node, False, *get_max_length_and_weight(node))
        )
        for node in weights
    ]
    nodes_df = create_literal_df(spark, weights.items(), "node bigint, weight int")
    assert rows(graphs.longest_paths(nodes_df, edges)) == sorted(expected)


def test_long_chain_needs_few_materializations(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    nodes_df = spark.range(1000).selectExpr("id AS node", "2 AS weight")
    paths_df = graphs.longest_paths(
        nodes_df, spark.range(999).selectExpr("id + 1 AS src", "id AS dst")
    )
    assert rows(paths_df.filter("node = 999")) == [(999, False, 1000, 2000)]
    assert len(materialized_dfs) <= 12


def test_layered_dag_has_bounded_write_amplification(spark):
    depth, width = 20, 50
    nodes_df = spark.range(depth * width).selectExpr(
        "id AS node", "1 + id % 2 AS weight"
    )
    dst_sql = f"explode(array(id - {width}, (id ^ 1) - {width})) AS dst"
    edges_df = spark.range(width, depth * width).selectExpr("id AS src", dst_sql)
    with measured(spark) as metrics:
        paths_df = graphs.longest_paths(nodes_df, edges_df)
    assert rows(paths_df) == [
        (node, False, node // width + 1, node // width * 2 + 1 + node % 2)
        for node in range(depth * width)
    ]
    assert metrics["written"] < 4 * (nodes_df.count() + edges_df.count())
