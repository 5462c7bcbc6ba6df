"""K-means clustering of embeddings in exact integer arithmetic, with n-simplex pruning.

Each vector's distances to a few pivots are computed once, and the resulting apex is stored with
it. Each iteration also projects the centroids and uses bounds from the apexes to prune candidates
before computing any full distance. The vectors are never shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm.batches import Batches, as_matrix, map_batches, packed_rows
from registrum.llm.simplex import Centroids, Simplex
from registrum.llm.tables import settle
from registrum.llm.vectors import (
    Grid,
    accumulate_points,
    run_lloyd_iterations,
    squared_norms,
)
from registrum.scratch import release

_PROJECTED_SCHEMA = "vec_id long, point binary, apex binary"
_ASSIGNMENT_SCHEMA = "cluster int, distance long"


@dataclass(frozen=True)
class Clustering:
    """Fitted `centroids` on a `grid`, with `members`: `vec_id`, `cluster`, squared `distance`."""

    grid: Grid
    centroids: Centroids
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Summarise each `cluster`, even if empty: `centroid`, `centroid_sha256`, `size`, `inertia`."""
        points = self.centroids.points
        digests = [
            hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points
        ]
        centroid_columns = {
            "cluster": np.arange(len(points), dtype=np.int32),
            "centroid": pa.array(list(points), pa.list_(pa.int64())),
            "centroid_sha256": pa.array(digests, pa.string()),
        }
        stats_df = self.members.groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum("distance").alias("inertia")
        )
        centroids_df = self.members.sparkSession.createDataFrame(
            pa.table(centroid_columns)
        )
        return centroids_df.join(stats_df, "cluster", "left").fillna(0)


def cluster_vectors(
    vectors_df: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 0,
    *,
    scale: int = 1024,
    dimensions: int | None = None,
    pivots: int = 16,
    pivot_sample: int = 512,
) -> Clustering:
    """Cluster vectors (`vec_id`, `embedding`) with k-means. Cluster IDs start at 0.

    The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<vec_id>`. There are
    fewer than `clusters` only if there are too few vectors. Each iteration assigns every vector to
    its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to
    the floor of its mean. The `pivots` are derived from the first `pivot_sample` vectors in hash
    order and do not affect the result.

    Vectors are dropped if they are null, contain a null or non-finite component, or do not match
    `dimensions` (by default the most common length). All other rows are assigned, including
    duplicates. Duplicate IDs are ordered by vector, and null IDs sort last. Other columns are
    ignored, and empty input returns no rows. The job fails if components are too large for exact
    64-bit distances.
    """
    if clusters < 1 or pivots < 1:
        raise ValueError("clusters and pivots must be positive")
    grid = Grid.of(vectors_df, scale, dimensions)
    valid_df = vectors_df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        grid.holds
    )
    sample_df = (
        valid_df.withColumn("lot", F.expr(f"sha2('{seed}:' || vec_id, 256)"))
        .orderBy(F.asc_nulls_last("lot"), "embedding")
        .limit(max(clusters, pivot_sample))
    )
    sample = grid.points(sample_df.toArrow()["embedding"].combine_chunks())
    simplex = Simplex.through(sample[:pivot_sample], pivots)

    project = partial(_project_vectors, grid=grid, simplex=simplex)
    projected_df = settle(map_batches(valid_df, project, _PROJECTED_SCHEMA))
    accumulate = partial(_accumulate_cluster_totals, simplex=simplex)
    centres = run_lloyd_iterations(
        projected_df.drop("vec_id"), sample[:clusters], rounds, accumulate
    )
    centroids = Centroids(centres, simplex)
    assign = partial(
        _assign_clusters,
        centroids=vectors_df.sparkSession.sparkContext.broadcast(centroids),
    )
    members_df = settle(
        map_batches(projected_df, assign, f"vec_id long, {_ASSIGNMENT_SCHEMA}")
    )
    release(projected_df)
    return Clustering(grid, centroids, members_df)


def with_clusters(vectors_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Add the nearest `cluster` and squared `distance` for each `embedding`, without a shuffle.

    Both are null if the vector is invalid for clustering or there are no centroids. All rows are
    preserved, including duplicates, and existing columns with these names are overwritten.
    """
    centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(clustering.centroids)

    def assign_points(points: np.ndarray) -> list:
        if not len(centroids_bc.value.points):
            return [[None] * len(points)] * 2
        return _places(
            centroids_bc.value, points, centroids_bc.value.simplex.apexes(points)
        )

    assignment = clustering.grid.column(
        vectors_df.sparkSession, assign_points, _ASSIGNMENT_SCHEMA
    )
    return vectors_df.withColumns(
        {"cluster": assignment["cluster"], "distance": assignment["distance"]}
    )


def _project_vectors(batches: Batches, grid: Grid, simplex: Simplex) -> Batches:
    for batch in filter(len, batches):
        points = grid.points(batch["embedding"])
        packed = map(packed_rows, (points.astype(np.int32), simplex.apexes(points)))
        yield pa.record_batch(
            [batch["vec_id"], *packed], names=["vec_id", "point", "apex"]
        )


def _unpack_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        points = as_matrix(batch["point"], np.int32).astype(np.int64)
        yield batch, points, as_matrix(batch["apex"], np.float64)


def _accumulate_cluster_totals(
    batches: Batches, centres: np.ndarray, simplex: Simplex
) -> np.ndarray:
    centroids = Centroids(centres, simplex)
    totals = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
    for _, points, apexes in _unpack_batches(batches):
        accumulate_points(totals, centroids.nearest(points, apexes), points)
    return totals


def _assign_clusters(batches: Batches, centroids: Broadcast) -> Batches:
    for batch, points, apexes in _unpack_batches(batches):
        columns = [batch["vec_id"], *_places(centroids.value, points, apexes)]
        yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])


def _places(
    centroids: Centroids, points: np.ndarray, apexes: np.ndarray
) -> list[np.ndarray]:
    nearest = centroids.nearest(points, apexes)
    return [nearest.astype(np.int32), squared_norms(points - centroids.points[nearest])]
