"""Integer quantization of embeddings and Lloyd's algorithm (k-means) on the quantized vectors.

Integer addition is order-independent, so results are deterministic regardless of partitioning
or task retries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from registrum.llm.batches import Batches, map_batches, ship_library

# NaN sorts above infinity, and a null component makes the condition null.
IS_FINITE = "forall(embedding, x -> abs(x) < double('inf'))"
# Maximum number of components across all centroids; each takes eight bytes in every task.
MAX_CENTROID_CELLS = 1 << 24

# Maps a partition and the centroids to one row per centroid: component sums, then point count.
CentroidAggregator = Callable[[Batches, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Grid:
    """Quantizes vectors of length `dimensions`, mapping each component x to floor(`scale` * x)."""

    dimensions: int
    scale: int

    @classmethod
    def of(
        cls, vectors: DataFrame, scale: int, dimensions: int | None, parts: int = 1
    ) -> "Grid":
        """Build a grid. If `dimensions` is None, use the most common size divisible by `parts`."""
        if dimensions is None:
            sizes = (
                vectors.where(IS_FINITE)
                .groupBy(F.size("embedding").alias("size"))
                .count()
            )
            valid_sizes = sizes.where(f"size > 0 AND size % {parts} = 0")
            dimensions, *_ = valid_sizes.orderBy(F.desc("count"), "size").first() or [
                parts
            ]
        if scale < 1 or dimensions < 1 or dimensions % parts:
            raise ValueError(
                f"expected a positive scale, and dimensions divisible by {parts}"
            )
        return cls(dimensions, scale)

    @property
    def holds(self) -> str:
        """SQL predicate that `embedding` has the expected length and only finite components."""
        return f"size(embedding) = {self.dimensions} AND {IS_FINITE}"

    def points(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize the non-null embeddings into an integer matrix, one row per embedding."""
        scaled = np.floor(
            embeddings.flatten().to_numpy().astype(np.float64) * self.scale
        )
        if _max_abs(scaled) > math.isqrt((1 << 60) // self.dimensions):
            raise ValueError(
                "squared distances would not fit in 64 bits; use a smaller scale"
            )
        return scaled.astype(np.int64).reshape(-1, self.dimensions)

    def column(
        self,
        spark: SparkSession,
        func: Callable[[np.ndarray], Sequence],
        return_type: str,
    ) -> Column:
        """Apply `func` to quantized embeddings, returning a struct column (null if invalid)."""
        ship_library(spark)
        fields = list(to_arrow_type(DataType.fromDDL(return_type)))

        def transform_batch(embeddings: pa.Array) -> pa.Array:
            is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
            if not is_valid.any():
                return pa.nulls(len(embeddings), pa.struct(fields))
            columns = [
                pa.array(c, f.type)
                for c, f in zip(func(self.points(embeddings)), fields)
            ]
            results = pa.StructArray.from_arrays(columns, fields=fields)
            return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return F.arrow_udf(transform_batch, return_type)(
            F.expr(f"IF({self.holds}, embedding, NULL)")
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact pairwise squared Euclidean distances between two sets of integer points."""
    # float64 multiplication is much faster, and exact as long as no dot product exceeds 2^53.
    fits_float64 = (
        int(_max_abs(points)) * int(_max_abs(others)) * points.shape[1] < 1 << 53
    )
    dtype = np.float64 if fits_float64 else np.int64
    dot_products = (points.astype(dtype) @ others.astype(dtype).T).astype(np.int64)
    return squared_norms(points)[:, None] - 2 * dot_products + squared_norms(others)


def run_lloyd_iterations(
    df: DataFrame, centres: np.ndarray, max_iterations: int, tally: CentroidAggregator
) -> np.ndarray:
    """Update each centroid to the floor of its cluster mean, up to `max_iterations` times.

    Centroids of empty clusters are unchanged. Each iteration scans `df` once and shuffles only
    one row of partial aggregates per centroid and task. Stops early on convergence.
    """
    if centres.size > MAX_CENTROID_CELLS:
        raise ValueError(
            f"centres with over {MAX_CENTROID_CELLS} components cannot be broadcast"
        )
    width = centres.shape[1] + 1
    sum_expr = F.expr(
        f"array({', '.join(f'sum(totals[{i}])' for i in range(width))}) AS totals"
    )
    for _ in range(max_iterations if len(centres) else 0):
        broadcast_centres = df.sparkSession.sparkContext.broadcast(centres)
        aggregate = partial(
            _nonempty_cluster_totals, tally=tally, centres=broadcast_centres
        )
        partial_totals = map_batches(df, aggregate, "centre long, totals array<long>")
        cluster_totals = partial_totals.groupBy("centre").agg(sum_expr).toArrow()
        broadcast_centres.unpersist()

        totals = (
            cluster_totals["totals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, width)
        )
        new_centres = centres.copy()
        new_centres[cluster_totals["centre"].to_numpy()] = (
            totals[:, :-1] // totals[:, -1:]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def accumulate_points(
    totals: np.ndarray, cluster_ids: np.ndarray, points: np.ndarray
) -> None:
    """Add each point to its assigned cluster's sums and count, updating `totals` in place."""
    np.add.at(
        totals, cluster_ids, np.column_stack([points, np.ones(len(points), np.int64)])
    )


def _nonempty_cluster_totals(
    batches: Batches, tally: CentroidAggregator, centres: Broadcast
) -> Batches:
    totals = tally(batches, centres.value)
    if len(cluster_ids := np.flatnonzero(totals[:, -1])):
        yield pa.record_batch(
            [cluster_ids, list(totals[cluster_ids])], names=["centre", "totals"]
        )


def _max_abs(values: np.ndarray) -> float:
    return np.abs(values).max(initial=0)
