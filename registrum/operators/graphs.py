"""Graph algorithms implemented as iterative joins over an edge table with columns `src` and `dst`.

Each algorithm runs to convergence, so there is no depth limit, and uses shortcutting to traverse
a linear chain in a logarithmic number of iterations. Each iteration's result is materialized, then
released once the next one replaces it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join, semi_join, tiled_join
from registrum.scratch import materialize, release, replace_materialized

_TOTALS = ("nodes", "weight")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` for every pair of distinct nodes connected by a path.

    Uses path doubling: once all distances up to d are known, any longer shortest path of up to 2d
    is a path of length d followed by a known path. Each iteration therefore extends only the paths
    of length d, then doubles d.
    """
    paths = materialize(
        edges.filter("src != dst").distinct().withColumn("distance", F.lit(1))
    )
    max_distance = 1
    while not (frontier := paths.filter(f"distance = {max_distance}")).isEmpty():
        suffixes = paths.selectExpr(
            "src AS via", "dst", f"distance + {max_distance} AS distance"
        )
        extended_paths = tiled_join(
            frontier.selectExpr("src", "dst AS via"), suffixes, ["via"]
        )
        candidates = paths.unionByName(
            extended_paths.drop("via").filter("src != dst")
        ).groupBy("src", "dst")
        paths = replace_materialized(
            paths, candidates.agg(F.expr("min(distance) AS distance"))
        )
        max_distance *= 2
    return paths


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum node count (`nodes`) and total `weight` over all paths from each `node`.

    The `nodes` input has a non-negative `weight` per `node`. If a node can reach a cycle, both
    results are null and `endless` is true.

    A path is stored as an edge with running totals, and has a null `dst` once complete. While many
    nodes have an out-degree of at most one, each iteration contracts them, halving every chain.
    Otherwise nodes are resolved one topological layer at a time, writing only the frontier.
    Resolved nodes leave the working set, so the remaining paths are rewritten only when it shrinks.
    """
    initial_paths = nodes.selectExpr(
        "node AS src", "1L AS nodes", "bigint(weight) AS weight"
    )
    paths = materialize(union_all([initial_paths.join(edges, "src"), initial_paths]))
    resolved_batches = []
    while True:
        summary = paths.groupBy("src").agg(
            F.expr("count(dst) AS ways"),
            F.expr("max(IF(dst IS NULL, struct(dst, nodes, weight), NULL)) AS ending"),
            F.expr("max(IF(dst IS NULL, NULL, struct(dst, nodes, weight))) AS onward"),
        )
        counts = summary.selectExpr(
            "count(*)", "count_if(ways <= 1)", "count_if(ways = 0)"
        )
        remaining_count, contractible_count, resolved_count = counts.first()
        # Every iteration resolves at least one node as long as any can still be resolved.
        if resolved_count in (0, remaining_count):
            return union_all([summary, *resolved_batches]).selectExpr(
                "src AS node",
                "ways > 0 AS endless",
                "IF(ways = 0, ending.nodes, NULL) AS nodes",
                "IF(ways = 0, ending.weight, NULL) AS weight",
            )
        if 4 * contractible_count >= remaining_count:
            resolved = materialize(summary.filter("ways = 0"))
        else:
            resolved = _resolve_topological_layers(paths, summary, remaining_count // 2)
        resolved_batches.append(resolved)
        unresolved_paths = paths.join(resolved, "src", "left_anti")
        contracted_paths = _extend_paths(
            unresolved_paths, summary.filter("ways = 1"), "array(ending, onward)"
        )
        candidates = _extend_paths(contracted_paths, resolved, "array(ending)").groupBy(
            "src", "dst"
        )
        paths = replace_materialized(
            paths, candidates.agg(*(F.max(c).alias(c) for c in _TOTALS))
        )


def _extend_paths(paths: DataFrame, via_nodes: DataFrame, hops_expr: str) -> DataFrame:
    """Extend paths that end at a node in `via_nodes` by each hop in that node's `hops_expr`."""
    identity_hop = "array(struct(dst, 0L AS nodes, 0L AS weight))"
    # Totals on a cycle double in every iteration. They are never used, so overflow is harmless.
    total_exprs = (f"try_add({c}, hop.{c}) AS {c}" for c in _TOTALS)
    return (
        lookup_join(
            paths, via_nodes.selectExpr("src AS dst", f"{hops_expr} AS hops"), ["dst"]
        )
        .selectExpr("*", f"explode(coalesce(hops, {identity_hop})) AS hop")
        .selectExpr("src", "hop.dst", *total_exprs)
    )


def _resolve_topological_layers(
    paths: DataFrame, summary: DataFrame, target_count: int
) -> DataFrame:
    """Resolve at least `target_count` nodes, or as many as possible, in reverse topological order.

    The frontier holds newly resolved nodes and partially resolved nodes, for which `ways` counts
    the successors still pending.
    """
    outgoing_paths = materialize(
        lookup_join(paths.filter("dst IS NOT NULL"), summary.drop("onward"), ["src"])
    )
    frontiers = [materialize(summary.filter("ways = 0").drop("onward"))]
    while (
        layer_size := (layer := frontiers[-1].filter("ways = 0")).count()
    ) and layer_size < target_count:
        target_count -= layer_size
        messages = outgoing_paths.join(
            layer.selectExpr("src AS dst", "ending AS reached"), "dst"
        )
        total_exprs = (
            f"max(greatest({c} + reached.{c}, ending.{c})) AS {c}" for c in _TOTALS
        )
        messages_by_node = union_all(
            [messages, frontiers[-1].filter("ways > 0")]
        ).groupBy("src")
        ending = F.expr(
            f"struct(max(ending.dst) AS dst, {', '.join(total_exprs)}) AS ending"
        )
        frontiers.append(
            materialize(
                messages_by_node.agg(F.expr("min(ways) - count(dst) AS ways"), ending)
            )
        )
    resolved = materialize(union_all(frontiers).filter("ways = 0"))
    release(outgoing_paths, *frontiers)
    return resolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with the minimum node id in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node.
    """
    oriented_edges = edges.selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    current_edges = materialize(oriented_edges.filter("src != dst").distinct())
    while not _is_star_forest(current_edges):
        symmetric_edges = current_edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        large_star = _with_least_neighbour(symmetric_edges).filter("dst > src")
        small_star = _with_least_neighbour(
            large_star.selectExpr("dst AS src", "least AS dst")
        )
        next_edges = small_star.selectExpr(
            "explode(array(src, dst)) AS src", "least AS dst"
        )
        current_edges = replace_materialized(
            current_edges, next_edges.filter("src != dst").distinct()
        )
    return current_edges.selectExpr(
        "explode(array(src, dst)) AS node", "dst AS component"
    ).distinct()


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("src").agg(F.expr("least(src, min(dst)) AS least"))
    return lookup_join(edges, min_neighbours, ["src"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_leaf)")
    violation_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle with the minimum node id in its strongly connected `component`.

    Edges that cannot be on a cycle are trimmed while this shrinks the graph significantly. Each
    node is then coloured with the minimum node reachable forward and backward. If the two are
    equal they identify its component, and an edge whose endpoints differ in colour is on no cycle.
    Memory use stays linear because the transitive closure is never built.
    """
    components = [edges.selectExpr("src AS node", "src AS component").limit(0)]
    edges = materialize(edges.filter("src != dst").select("src", "dst"))
    edge_count = edges.count()
    while edge_count:
        edges = replace_materialized(
            edges, _trim_acyclic_edges(_trim_acyclic_edges(edges))
        )
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count < 0.8 * previous_count:
            continue
        colours = _colour_by_min_reachable(edges)
        trimmed_edges = edges
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, colours.toDF(endpoint, f"{endpoint}_colour"), [endpoint], "inner"
            )
        same_colour_edges = materialize(
            edges.filter("src_colour = dst_colour").select("src", "dst", "src_colour.*")
        )
        release(colours, trimmed_edges)
        components.append(
            same_colour_edges.filter("ahead = behind").selectExpr(
                "src AS node", "ahead AS component"
            )
        )
        edges = same_colour_edges.filter("ahead != behind").select("src", "dst")
        edge_count = edges.count()
    return union_all(components).distinct()


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    with_predecessor = semi_join(edges, edges.selectExpr("dst AS src"), ["src"])
    return semi_join(with_predecessor, edges.selectExpr("src AS dst"), ["dst"]).select(
        "src", "dst"
    )


def _colour_by_min_reachable(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `colour`: the minimum node it reaches and the minimum that reaches it.

    Labels propagate in both directions at once. Each node reads from its neighbours and from a
    `far` pointer whose distance doubles in every iteration (pointer jumping).
    """
    aliases = "(forward, node, peer)"
    neighbours = edges.selectExpr(
        f"stack(2, true, src, dst, false, dst, src) AS {aliases}"
    )
    target_nodes = neighbours.selectExpr("forward", "peer AS node")
    state = materialize(
        union_all([neighbours, target_nodes])
        .groupBy("forward", "node")
        .agg(
            F.expr("least(node, min(peer)) AS least"),
            F.expr("coalesce(min(peer), node) AS far"),
        )
    )
    while True:
        jump_edges = state.selectExpr(
            "forward", "node", "far AS peer", "true AS is_jump"
        )
        messages = union_all([neighbours, jump_edges]).join(
            state.selectExpr("forward", "node AS peer", "least", "far"),
            ["forward", "peer"],
        )
        previous_labels = state.selectExpr("forward", "node", "least", "least AS known")
        state = replace_materialized(
            state,
            union_all([messages, previous_labels])
            .groupBy("forward", "node")
            .agg(
                F.expr("min(least) AS least"),
                F.expr("min(IF(is_jump, far, NULL)) AS far"),
                F.expr("min(known) AS known"),
            ),
        )
        if state.filter("least < known").isEmpty():
            forward_min = "min(IF(forward, least, NULL))"
            backward_min = "min(IF(forward, NULL, least))"
            colour = F.expr(
                f"struct({forward_min} AS ahead, {backward_min} AS behind) AS colour"
            )
            return replace_materialized(state, state.groupBy("node").agg(colour))
