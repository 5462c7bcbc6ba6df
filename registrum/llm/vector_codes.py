"""Embedding compression to one byte per subvector, with codebooks trained using ball trees.

Implements product quantization (Jégou, Douze and Schmid, 2011) in exact integer arithmetic. Each
batch of vectors is indexed once, with one ball tree per subspace, and the trees are materialized as
a table. Each training iteration traverses every tree with the current codebooks, using a node's
cached totals when all of its points are assigned to the same centroid.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm.anchors import BallTree, Candidates
from registrum.llm.batches import Batches, map_batches, ship_library
from registrum.llm.tables import settle
from registrum.llm.vectors import Grid, run_lloyd_iterations, squared_norms
from registrum.scratch import release
from registrum.session import overridden

MAX_ENTRIES = 256
DEFAULT_LEAF_SIZE = 64

# Keep row groups small: each tree is one large row, and readers buffer an entire row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 25),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Codebooks:
    """Centroids quantized to a `grid`. `entries` is indexed by subspace, centroid and component."""

    grid: Grid
    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """Digest of all centroid components, used to match stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(
        self, points: np.ndarray, leaf_points: int = DEFAULT_LEAF_SIZE
    ) -> np.ndarray:
        """Return the index of the nearest centroid for each subvector of each point."""
        subspaces = zip(
            np.hsplit(points, len(self.entries)), map(Candidates, self.entries)
        )
        codes = [
            BallTree.over(vecs, leaf_points).assign(codebook)
            for vecs, codebook in subspaces
        ]
        return np.column_stack(codes).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct a grid point from each code."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(
            -1, self.grid.dimensions
        )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    *,
    scale: int = 1024,
    dimensions: int | None = None,
    leaf_points: int = DEFAULT_LEAF_SIZE,
) -> Codebooks:
    """Train a codebook for each of `parts` equal-sized subspaces of (`vec_id`, `embedding`).

    Codebooks are initialized from the vectors with the smallest ids, and have fewer than `entries`
    centroids only if there are fewer vectors. Each iteration assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the
    floor of its mean. Each tree covers one Arrow batch; neither the batch size nor `leaf_points`
    affects the result.

    Vectors are skipped if they are null, contain a null or non-finite component, or do not match
    `dimensions`, which defaults to the most common length. All other rows are used, including
    duplicates. Rows with equal ids are ordered by vector, and null ids sort last. Other columns are
    ignored. Empty input produces empty codebooks. The job fails if components are too large for
    exact 64-bit distances.
    """
    if parts < 1 or leaf_points < 1 or not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"expected positive parts and leaves, and 1 to {MAX_ENTRIES} entries"
        )
    grid = Grid.of(vectors, scale, dimensions, parts)
    valid_df = vectors.select("vec_id", "embedding").filter(grid.holds)
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    seeds = np.stack(
        np.hsplit(grid.points(seed_rows["embedding"].combine_chunks()), parts)
    )

    build_trees = partial(
        _build_ball_trees, grid=grid, parts=parts, leaf_points=leaf_points
    )
    with overridden(vectors.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        trees = settle(
            map_batches(
                valid_df.select("embedding"), build_trees, "part long, tree binary"
            )
        )
    centroids = run_lloyd_iterations(
        trees, np.vstack(seeds), rounds, partial(_accumulate_tree_totals, parts=parts)
    )
    release(trees)
    return Codebooks(grid, centroids.reshape(seeds.shape))


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, leaf_points: int = DEFAULT_LEAF_SIZE
) -> DataFrame:
    """Add each `embedding`'s `code` (one byte per subvector) and squared `error` in grid units.

    Both columns are null if training would skip the vector or the codebooks are empty. Requires no
    shuffle and keeps all rows, including duplicates. Existing columns with these names are replaced.
    """
    spark = vectors.sparkSession
    broadcast = spark.sparkContext.broadcast(codebooks)

    def encode(points: np.ndarray) -> list:
        if not broadcast.value.entries.size:
            return [[None] * len(points)] * 2
        codes = broadcast.value.encode(points, leaf_points)
        return [
            list(map(bytes, codes)),
            squared_norms(points - broadcast.value.decode(codes)),
        ]

    encoded = codebooks.grid.column(spark, encode, "code binary, error long")
    return vectors.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the vector reconstructed from each `code` as `decoded`, or null if the code is null."""
    ship_library(encoded_df.sparkSession)
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(codebooks)

    def decode(codes: pa.Array) -> pa.Array:
        model, values = broadcast.value, codes.to_pylist()
        non_null = np.frombuffer(b"".join(filter(None, values)), np.uint8)
        vectors = iter(
            model.decode(non_null.reshape(-1, len(model.entries))) / model.grid.scale
        )
        return pa.array(
            [next(vectors) if code else None for code in values], pa.list_(pa.float64())
        )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode, "array<double>")("code")
    )


def _build_ball_trees(
    batches: Batches, grid: Grid, parts: int, leaf_points: int
) -> Batches:
    for batch in filter(len, batches):
        subspaces = np.hsplit(grid.points(batch["embedding"]), parts)
        trees = [BallTree.over(vecs, leaf_points).to_bytes() for vecs in subspaces]
        yield pa.record_batch([np.arange(parts), trees], names=["part", "tree"])


def _accumulate_tree_totals(
    batches: Batches, entries: np.ndarray, parts: int
) -> np.ndarray:
    totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    codebooks = list(
        zip(np.vsplit(totals, parts), map(Candidates, np.vsplit(entries, parts)))
    )
    for batch in batches:
        for subspace, tree in zip(batch["part"].to_pylist(), batch["tree"]):
            BallTree.from_bytes(tree.as_py()).add_to(*codebooks[subspace])
    return totals
