"""Find near-duplicate embeddings with a pivot-permutation index.

Each vector is represented by its nearest pivots and added to the posting lists of the first few.
Within a list, candidate pairs are selected by counting shared pivots, using only the permutations.
Embeddings are then fetched only for vectors with a candidate and verified by cosine similarity.

Exact duplicates are collapsed to one representative. Posting lists are never truncated: an
oversized list is split into tiles, each of which emits a link count and at most one edge per
vector, regardless of how many links it contains. Vectors within half the threshold angle of an
oversized list's centroid form a core. By the triangle inequality a core is a clique, so its links
are counted without pairwise comparison.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm.batches import Batches, map_batches
from registrum.llm.permutations import SHARED_IN_HEAD, PivotScheme, scheme_for
from registrum.llm.tables import deduplicate_by_id, settle
from registrum.llm.tiles import (
    TileBatch,
    assign_tiles,
    label_connected_components,
    map_tiles,
)
from registrum.llm.vectors import IS_FINITE, squared_norms
from registrum.operators.frames import evaluate_once, create_literal_df
from registrum.operators.graphs import connected_components
from registrum.operators.joins import lookup_join
from registrum.scratch import release, replace_materialized

# A posting list is keyed by its pivots (`pivot_key`) and the vector dimension and label (`scope`).
_LIST = ["pivot_key", "scope"]
_DESCRIBED = "vec_id long, scope string, content binary, permutation array<smallint>"
# A vector `src`, a partial count of its `links`, and one edge that preserves connectivity to them.
_LINKED = "src long, dst long, links long"
# Shuffling one posting costs about as much as counting shared pivots for this many pairs.
_PAIRS_PER_POSTING = 200
# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    *,
    pivots: int = 1024,
    miss_rate: float = 1e-3,
    seed: int = 0,
    tile_rows: int = 1500,
) -> DataFrame:
    """Group vectors (`vec_id`, `embedding`) into connected components by cosine similarity.

    Two vectors are linked if their similarity is at least `threshold`. Returns one row per vector
    with `vec_id`, `n_links` (links to other vectors), `component_id` (the smallest id in its
    component) and `kept` (true for that id). If `within` is set, only vectors with the same value
    in that column are compared. Every link is verified in double precision. A pair exactly at the
    threshold is missed with probability about `miss_rate`, regardless of table size. More `pivots`
    give shorter posting lists. Lists with more than `tile_rows` rows are treated as oversized,
    which does not affect recall.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null in `within`. Vectors of different dimensions are never linked. Rows with a null id are
    dropped, rows with the same id are deduplicated by keeping the greatest vector, and other
    columns are ignored. An empty input returns no rows.
    """
    scheme = scheme_for(threshold, pivots, miss_rate, seed)
    label = F.col(within).cast("string") if within else F.lit("")
    scope = F.concat(F.size("embedding"), F.lit(":"), label).alias("scope")
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", scope)
    vectors = deduplicate_by_id(vectors, "vec_id")
    exact_groups = _group_identical_vectors(vectors, scheme)

    distinct = exact_groups.filter("vec_id = first").drop("first")
    depth, oversized = _list_depth(distinct, scheme, tile_rows)
    core_edges = _link_cores(
        _build_postings(distinct, scheme, depth), oversized, vectors, threshold
    )
    grouped = distinct.join(
        core_edges.selectExpr("src AS vec_id", "dst"), "vec_id", "left"
    )
    grouped = grouped.selectExpr(*distinct.columns, "coalesce(dst, vec_id) AS group")
    tiled = assign_tiles(
        _build_postings(grouped, scheme, depth),
        oversized.select(*_LIST),
        "vec_id",
        tile_rows,
    )

    filter_candidates = partial(_filter_candidate_postings, scheme=scheme, depth=depth)
    candidates = settle(map_tiles(tiled, _LIST, filter_candidates, tiled.schema))
    verify = partial(
        _verify_candidates, scheme=scheme, depth=depth, threshold=threshold
    )
    candidate_vectors = candidates.join(vectors.drop("scope"), "vec_id")
    edges = settle(map_tiles(candidate_vectors, _LIST, verify, _LINKED)).unionByName(
        core_edges
    )
    release(oversized, candidates)

    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    groups = degrees.join(connected_components(edges), "node").withColumnRenamed(
        "node", "first"
    )
    labelled = lookup_join(
        exact_groups.select("vec_id", "first", "copies"), groups, ["first"]
    )
    return (
        vectors.select("vec_id")
        .join(labelled, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component, first, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _group_identical_vectors(vectors: DataFrame, scheme: PivotScheme) -> DataFrame:
    """Return each valid vector's `permutation`, number of `copies` and their min id, `first`."""
    valid = vectors.filter(
        f"scope IS NOT NULL AND {IS_FINITE} AND exists(embedding, x -> x != 0)"
    )
    encoded = settle(
        map_batches(valid, partial(_compute_permutations, scheme=scheme), _DESCRIBED)
    )
    groups = encoded.groupBy("content", "scope").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = settle(groups.filter("copies > 1"))
    exact_groups = settle(
        encoded.join(duplicate_groups, ["content", "scope"], "left").selectExpr(
            "vec_id",
            "scope",
            "permutation",
            "coalesce(first, vec_id) AS first",
            "coalesce(copies, 1) AS copies",
        )
    )
    release(encoded, duplicate_groups)
    return exact_groups


def _compute_permutations(batches: Batches, scheme: PivotScheme) -> Batches:
    for batch in batches:
        for indices, vectors in _group_by_dimension(batch["embedding"]):
            columns = {
                "vec_id": batch["vec_id"].take(indices),
                "scope": batch["scope"].take(indices),
                "content": [hashlib.sha256(vector).digest() for vector in vectors],
                "permutation": list(scheme.permutations(vectors)),
            }
            yield pa.record_batch(columns)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each embedding dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its
    squared elements within floating-point range.
    """
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        vectors = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield indices, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _list_depth(
    vectors: DataFrame, scheme: PivotScheme, tile_rows: int
) -> tuple[int, DataFrame]:
    """Return the number of pivots per posting list key and the oversized lists with their `count`.

    Keys of two or three pivots give much shorter lists than one pivot, but need more postings. The
    candidate pairs are the same at every depth, so the depth is increased while the cost decreases.
    Near-duplicate clusters skew a few lists at any depth, so the cost is estimated from the median
    list length, weighted by postings.
    """
    best = None
    min_cost = math.inf
    n_vectors = vectors.count()
    for depth in range(1, SHARED_IN_HEAD + 1):
        n_postings = n_vectors * math.comb(scheme.head - SHARED_IN_HEAD + depth, depth)
        if n_postings * _PAIRS_PER_POSTING >= min_cost:
            break
        list_sizes = settle(
            _build_postings(vectors, scheme, depth).groupBy(*_LIST).count()
        )
        median_size = list_sizes.selectExpr(
            "coalesce(percentile(count, 0.5, count), 0)"
        ).first()[0]
        if (cost := n_postings * (median_size / 2 + _PAIRS_PER_POSTING)) < min_cost:
            best = (depth, settle(list_sizes.filter(f"count > {tile_rows}")))
            min_cost = cost
        release(list_sizes)
        if cost > min_cost:
            break
    return best


def _link_cores(
    postings: DataFrame, oversized: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return each core member's link count within the core and an edge to the core's smallest id.

    A vector is only considered for the core of its longest posting list.
    """
    if oversized.isEmpty():
        return create_literal_df(vectors.sparkSession, [], _LINKED).limit(0)
    longest_list = F.max(F.struct("count", *_LIST)).alias("home")
    assigned = (
        postings.join(oversized, _LIST).groupBy("vec_id", "copies").agg(longest_list)
    )
    normalised = settle(
        _with_unit_vectors(
            assigned.join(vectors, "vec_id"), ["vec_id", "copies", "home"]
        )
    )

    sums = (
        normalised.select("home", F.posexplode("direction"))
        .groupBy("home", "pos")
        .sum("col")
    )
    sum_vector = F.expr(
        "sort_array(collect_list(struct(pos, `sum(col)` AS sum))).sum AS embedding"
    )
    centroids = _with_unit_vectors(sums.groupBy("home").agg(sum_vector), ["home"]).toDF(
        "home", "mean"
    )
    cosine = (
        "aggregate(zip_with(direction, mean, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN
    cores = normalised.join(settle(centroids), "home").filter(
        f"{cosine} >= {min_cosine}D"
    )
    cores = replace_materialized(normalised, cores.select("vec_id", "copies", "home"))

    totals = cores.groupBy("home").agg(
        F.min("vec_id").alias("dst"), F.sum("copies").alias("size")
    )
    members = lookup_join(cores, totals, ["home"], "inner").filter("size > copies")
    return replace_materialized(
        cores, members.selectExpr("vec_id AS src", "dst", "size - copies AS links")
    )


def _with_unit_vectors(rows: DataFrame, keep: list[str]) -> DataFrame:
    """L2-normalise `embedding` as `direction`, dropping rows that risk overflow or underflow."""
    norm = "sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))"
    with_norm = evaluate_once(rows, [*keep, "embedding"], {"norm": norm})
    direction = "transform(embedding, x -> x / norm) AS direction"
    return with_norm.filter("norm BETWEEN 1e-100 AND 1e100").selectExpr(
        *keep, direction
    )


def _build_postings(vectors: DataFrame, scheme: PivotScheme, depth: int) -> DataFrame:
    """Explode each vector into one posting per combination of `depth` head pivots.

    Only combinations that could be the smallest pivots shared with a candidate are included.
    """
    head = f"sort_array(slice(permutation, 1, {scheme.head})) AS head"
    postings = vectors.selectExpr("*", head, "0L AS pivot_key", "-1 AS place")
    for level in range(depth):
        last = scheme.head - SHARED_IN_HEAD + level
        postings = postings.withColumn(
            "place", F.expr(f"explode(sequence(place + 1, {last}))")
        )
        key = f"pivot_key * {scheme.pivots} + head[place]"
        postings = postings.withColumn("pivot_key", F.expr(key))
    return postings.drop("head", "place")


def _candidates(tiles: TileBatch, scheme: PivotScheme, depth: int) -> np.ndarray:
    permutations = (
        tiles.rows["permutation"].flatten().to_numpy().reshape(-1, scheme.length)
    )
    last_pivots = tiles.rows["pivot_key"].to_numpy()[tiles.left] % scheme.pivots
    sides = permutations[tiles.left], permutations[tiles.right]
    return scheme.candidates(*sides, tiles.pairs, last_pivots, depth)


def _filter_candidate_postings(
    runs: Iterator[TileBatch], scheme: PivotScheme, depth: int
) -> Batches:
    """Keep the postings that have a candidate in their tile."""
    for tiles in runs:
        if (candidates := _candidates(tiles, scheme, depth)).any():
            indices = (
                tiles.left[candidates.any(axis=1)],
                tiles.right[candidates.any(axis=0)],
            )
            yield tiles.rows.take(np.union1d(*indices))


def _verify_candidates(
    runs: Iterator[TileBatch], scheme: PivotScheme, depth: int, threshold: float
) -> Batches:
    """Verify candidate pairs by cosine similarity.

    For each linked vector, yields its `links` count in the tile and one edge that preserves
    connectivity.
    """
    for tiles in runs:
        rows, left, right, _ = tiles
        vectors = np.zeros(
            (len(rows), rows["embedding"].value_lengths().to_numpy().max())
        )
        for indices, values in _group_by_dimension(rows["embedding"]):
            vectors[indices, : values.shape[1]] = values
        norms = np.sqrt(squared_norms(vectors))
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        links = _candidates(tiles, scheme, depth) & (cosines >= threshold)

        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        link_counts[left] += np.einsum("ij,j->i", links, copies[right])
        link_counts[right] += np.einsum("ij,i->j", links, copies[left])
        ids = rows["vec_id"].to_numpy()
        roots = label_connected_components(len(rows), left, right, links)
        edges = pa.record_batch(
            [ids, ids[roots], link_counts], names=["src", "dst", "links"]
        )
        yield edges.filter(link_counts > 0)
