"""Pairwise comparison within buckets, split into tiles of bounded size.

A normal-sized bucket is a single tile. An oversized bucket is hash-partitioned into blocks, with
one tile per pair of blocks, so a task holds at most two blocks at a time and no pair is missed.
Pairs exist only as cells in a tile's matrix and are never materialized as rows.

Members of the same `group` are already known to match and are not compared. A bucket's largest
group gets dedicated blocks that are paired only with blocks of other groups, so its cost is linear
in its size rather than quadratic.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registrum.llm.batches import Batches, map_batches
from registrum.llm.tables import settle
from registrum.session import shuffle_partitions

# Small tiles are batched together until the batch reaches this many rows.
_ROWS_PER_BATCH = 96


class TileBatch(NamedTuple):
    """The `rows` of complete tiles. `pairs` masks which `left` and `right` rows to compare."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray


def assign_tiles(
    members: DataFrame, hot_buckets: DataFrame, id_col: str, block_size: int
) -> DataFrame:
    """Explode each member into one row per `tile` it belongs to, with its `side` in that tile.

    `hot_buckets` holds the keys of the buckets to split into blocks of about `block_size` rows.
    `side` is -1 for a tile's lower block, 1 for its higher block, and 0 for a self-paired block.
    """
    keys = hot_buckets.columns
    group_counts = (
        members.join(hot_buckets, keys, "left_semi").groupBy(*keys, "group").count()
    )
    layouts = group_counts.groupBy(*keys).agg(
        F.expr("max(struct(count, group)).group AS largest"),
        F.expr(f"ceil((sum(count) - max(count)) / {block_size}) AS mixed_blocks"),
        F.expr(f"ceil(max(count) / {block_size}) AS pure_blocks"),
    )
    id_hash = f"xxhash64({id_col})"
    block_expr = f"IF(group = largest, mixed_blocks + pmod({id_hash}, pure_blocks), pmod({id_hash}, mixed_blocks))"
    return (
        members.join(settle(layouts), keys, "left")
        .fillna({"mixed_blocks": 1, "pure_blocks": 0})
        .selectExpr("*", "mixed_blocks + IF(group = largest, 0, pure_blocks) AS met")
        .filter("met > 0")
        .selectExpr(
            "*", f"{block_expr} AS own", "explode(sequence(0L, met - 1)) AS other"
        )
        .selectExpr(
            *members.columns,
            "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
            "tinyint(sign(own - other)) AS side",
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[TileBatch]], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Repartition by tile and stream each partition's tiles through `func`."""
    keys = [*keys, "tile"]
    # Tile cost is quadratic in row count, so small partitions must not be coalesced by byte size.
    partitioned_df = tiled_df.repartition(
        shuffle_partitions(tiled_df.sparkSession), *keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, "side")
    return map_batches(
        sorted_df, lambda batches: func(_iter_complete_tiles(batches, keys)), schema
    )


def label_connected_components(
    size: int, left: np.ndarray, right: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Label each of `size` rows with the smallest row index in its connected component.

    `edges` is the boolean adjacency matrix between the `left` and `right` rows.
    """
    labels = np.arange(size)
    while (edges := edges & (labels[left, None] != labels[right])).any():
        rows = np.flatnonzero(edges.any(axis=1))
        columns = np.flatnonzero(edges.any(axis=0))
        endpoint_labels = (
            labels[left[np.append(rows, edges.argmax(axis=0)[columns])]],
            labels[right[np.append(edges.argmax(axis=1)[rows], columns)]],
        )
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _iter_complete_tiles(batches: Batches, keys: Sequence[str]) -> Iterator[TileBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(_tile_start_mask(rows, keys))
        offset = 0
        while (next_tile := np.searchsorted(starts, offset + _ROWS_PER_BATCH)) < len(
            starts
        ):
            yield _build_tile_batch(rows[offset : starts[next_tile]], keys)
            offset = starts[next_tile]
        pending = [rows[offset:]]
    yield from (_build_tile_batch(rows, keys) for rows in pending)


def _tile_start_mask(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
    return np.append(
        True, np.any([c.to_numpy(zero_copy_only=False) for c in key_changes], axis=0)
    )


def _build_tile_batch(rows: pa.RecordBatch, keys: Sequence[str]) -> TileBatch:
    tiles = np.cumsum(_tile_start_mask(rows, keys), dtype=np.int32)
    sides = rows["side"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    groups = rows["group"].to_numpy()
    pair_mask = (tiles[left, None] == tiles[right]) & (left[:, None] < right)
    return TileBatch(
        rows, left, right, pair_mask & (groups[left, None] != groups[right])
    )
