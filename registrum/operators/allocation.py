"""Distributed first-come, first-served allocation of limited capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.operators.frames import union_all
from registrum.operators.graphs import connected_components
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import top_per_key
from registrum.operators.skew import build_hot_key_predicate
from registrum.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    WindowAggregate,
    windowed,
)
from registrum.scratch import materialize, release, replace_materialized

_REQUEST = ["turn", "claimant", "resource"]
_WALKED_PER_PASS = 1000
# Approximate cost of computing connected components, measured in allocation passes.
_PASSES_PER_UNTANGLING = 8


def allocate_first_come_first_served(
    requests: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Return the requests that are granted when processed in `turn` order.

    A request is granted if its `claimant` has no allocation yet and its `resource` has capacity
    left. `turn` is a unique sequence number, and `capacities` has one row per `resource` with its
    capacity in `places`.

    Each pass resolves all requests whose outcome is independent of other pending requests. This
    covers most of them unless rejections cascade. When progress stalls, every second pass processes
    a bounded batch of the earliest requests sequentially, with connected components in parallel.
    """
    # Deduplicate by claimant and resource: if the first request is rejected, so are the repeats.
    first_requests = requests.groupBy("claimant", "resource").agg(
        F.min("turn").alias("turn")
    )
    waiting = lookup_join(
        first_requests, capacities.filter("places > 0"), ["resource"], "inner"
    )
    waiting = materialize(waiting.withColumn("tangle", F.lit(0)))
    granted_batches = [requests.select(*_REQUEST).limit(0)]
    waiting_count = waiting.count()
    stalled = has_component_ids = False
    while waiting_count:
        if (
            stalled
            and not has_component_ids
            and waiting_count > _PASSES_PER_UNTANGLING * _WALKED_PER_PASS
        ):
            waiting = replace_materialized(
                waiting, _with_component_ids(waiting.drop("tangle"))
            )
            has_component_ids = True
        resolve = (
            _allocate_sequentially
            if stalled or waiting_count <= _WALKED_PER_PASS
            else _resolve_independent_requests
        )
        settled = materialize(resolve(waiting).select(*_REQUEST, "granted"))
        granted_batches.append(settled.filter("granted").drop("granted"))
        waiting = replace_materialized(waiting, _still_waiting(waiting, settled))
        previous_count = waiting_count
        waiting_count = waiting.count()
        stalled = not stalled and 4 * waiting_count > 3 * previous_count
    release(waiting)
    return union_all(granted_batches)


def _resolve_independent_requests(waiting: DataFrame) -> DataFrame:
    """Resolve the requests whose outcome does not depend on how the others are resolved.

    A claimant's earliest request always takes a place if one is available, so it is granted if
    capacity covers all requests up to and including it. Any request is rejected if enough of these
    earliest requests precede it to fill the resource.
    """
    earliest_turns = waiting.groupBy("claimant").agg(F.min("turn").alias("earliest"))
    aggregates = {
        "place": ROW_NUMBER,
        "taken": WindowAggregate("sum", "int(turn = earliest)", WindowFrame.BEFORE),
    }
    hot_key_predicate = build_hot_key_predicate(waiting, ["resource"])
    ranked = windowed(
        lookup_join(waiting, earliest_turns, ["claimant"]),
        ["resource"],
        ["turn"],
        aggregates,
        hot=hot_key_predicate,
    )
    flagged = ranked.withColumn(
        "granted", F.expr("turn = earliest AND place <= places")
    )
    return flagged.filter("granted OR taken >= places")


def _allocate_sequentially(waiting: DataFrame) -> DataFrame:
    """Resolve each component's earliest requests in order. Later requests cannot affect them."""
    is_full = (
        "size(won) - size(array_remove(won.resource, next.resource)) >= next.places"
    )
    granted_expr = f"""aggregate(
        queue,
        slice(queue, 1, 0),
        (won, next) ->
            IF(array_contains(won.claimant, next.claimant) OR {is_full}, won, won || array(next))
    )"""
    return (
        top_per_key(waiting, ["tangle"], ["turn"], _WALKED_PER_PASS, "place")
        .groupBy("tangle")
        .agg(F.sort_array(F.collect_list(F.struct(*_REQUEST, "places"))).alias("queue"))
        .selectExpr("queue", f"{granted_expr} AS won")
        .selectExpr(
            "stack(2, true, won, false, array_except(queue, won)) AS (granted, requests)"
        )
        .selectExpr("granted", "inline(requests)")
    )


def _still_waiting(waiting: DataFrame, settled: DataFrame) -> DataFrame:
    """Update `places` and drop settled requests, allocated claimants and full resources."""
    granted = settled.filter("granted")
    unresolved = waiting.join(settled, "turn", "left_anti").join(
        granted, "claimant", "left_anti"
    )
    with_grant_counts = lookup_join(
        unresolved, granted.groupBy("resource").count(), ["resource"]
    )
    remaining = with_grant_counts.withColumn(
        "places", F.expr("places - coalesce(count, 0)")
    )
    return remaining.filter("places > 0").select(*waiting.columns)


def _with_component_ids(waiting: DataFrame) -> DataFrame:
    """Add `tangle`, the minimum `turn` in each request's connected component.

    Requests are connected if they share a claimant or a resource.
    """
    edges = union_all(
        lookup_join(
            waiting, waiting.groupBy(key).agg(F.min("turn").alias("dst")), [key]
        )
        for key in ("claimant", "resource")
    )
    components = connected_components(edges.selectExpr("turn AS src", "dst")).toDF(
        "turn", "tangle"
    )
    return waiting.join(components, "turn", "left").withColumn(
        "tangle", F.coalesce("tangle", "turn")
    )
