"""Synthetic test embeddings and a reference implementation of k-means (Lloyd's algorithm)."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_blobs(
    seed: int, size: int, dimensions: int, n_clusters: int, std: float
) -> np.ndarray:
    """Generate Gaussian clusters around random centres."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n_clusters, dimensions))
    return centres[rng.integers(n_clusters, size=size)] + rng.normal(
        0, std, (size, dimensions)
    )


def invalid_embeddings(dimensions: int) -> list:
    """Return a null embedding and embeddings with a null, NaN or infinite component."""
    padding = [0.5] * (dimensions - 1)
    return [
        None,
        *([invalid, *padding] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]


def write_embeddings(data_dir: Path, vectors: Iterable[Sequence | None]) -> str:
    """Write vectors to Parquet with shuffled IDs and labels 0, 1 or null; return the directory."""
    vectors = [None if vector is None else list(vector) for vector in vectors]
    columns = {
        "vec_id": np.random.default_rng(0).permutation(len(vectors)) - 7,
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(
            [(0, 1, 0, None)[i % 4] for i in range(len(vectors))], pa.int32()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "embeddings.parquet")
    return str(data_dir)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> tuple[np.ndarray, ...]:
    """Return the final centres, plus each point's cluster assignment and squared distance."""
    centres = centres.copy()
    for _ in range(iterations):
        assignments = squared_distances(points, centres).argmin(axis=1)
        for cluster in set(assignments):
            centres[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    distances = squared_distances(points, centres)
    return centres, distances.argmin(axis=1), distances.min(axis=1)


def make_edge_case_points(kind: str, size: int, dimensions: int) -> np.ndarray:
    """Generate integer points that are uniform, clustered, tie-heavy, identical or very large."""
    rng = np.random.default_rng(size)
    small_values = rng.integers(-1, 2, (size, dimensions))
    return {
        "even": rng.integers(-500, 500, (size, dimensions)),
        "clustered": (1024 * make_blobs(1, size, dimensions, 9, 0.03)).astype(np.int64),
        "tied": small_values,
        "equal": np.full((size, dimensions), -3),
        "huge": small_values + 10**8 * rng.integers(-1, 2, (size, 1)),
    }[kind]


EDGE_CASE_KINDS = ("even", "clustered", "tied", "equal", "huge")
