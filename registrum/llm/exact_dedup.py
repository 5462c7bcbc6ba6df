"""Exact deduplication using the block naming algorithm of Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
id (`name`). Adjacent ids are then paired and assigned new ids in the same way, halving each
document until one id remains. Ids come from byte comparison, so different texts never collide.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrum.llm.batches import Batches, map_batches, map_rows
from registrum.llm.tables import encode_documents, settle
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join

# `place` is a piece's index within its document, and `width` is the document's piece count.
_PLACE = ("doc_id", "place", "width")
_PIECES = "doc_id long, place long, width long, content binary"
_NAMED = "doc_id long, place long, width long, name long, seam binary"
# A piece id is the partition id followed by this many bits for the rank within the partition.
_RANK_BITS = 38


def exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = 1024
) -> DataFrame:
    """Group documents (`doc_id`, `text`) with identical text, keeping the largest id per group.

    Returns `doc_id`, `keep_id`, `group_size` and `kept` for every document. With `fold_case`, ASCII
    case is ignored; nothing else is normalised. Null text is treated as empty, and texts of any
    length are compared in full. Rows with a null id are dropped, rows with the same id are
    deduplicated by keeping the greatest text, and other columns are ignored. An empty input returns
    no rows.
    """
    content_ids = assign_content_ids(docs, fold_case, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(content_ids, groups, ["level", "name"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def assign_content_ids(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = 1024
) -> DataFrame:
    """Assign each `doc_id` a (`level`, `name`) key that uniquely identifies its text in `docs`."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    split_blocks = partial(_split_into_blocks, fold_case=fold_case, size=block_bytes)
    pieces = map_rows(encode_documents(docs), "content", split_blocks, _PIECES)
    level_dfs = []
    while True:
        piece_ids = _assign_piece_ids(pieces)
        level = f"{len(level_dfs)} AS level"
        level_dfs.append(
            piece_ids.filter("width = 1").selectExpr("doc_id", level, "name")
        )
        remaining = piece_ids.filter("width > 1")
        if remaining.isEmpty():
            return union_all(level_dfs)
        pieces = _pair_adjacent_pieces(remaining)


def _split_into_blocks(
    doc_id: int, content: bytes, fold_case: bool, size: int
) -> Iterator[tuple]:
    content = content.lower() if fold_case else content
    starts = range(0, max(len(content), 1), size)
    for index, start in enumerate(starts):
        yield doc_id, index, len(starts), content[start : start + size]


def _pair_adjacent_pieces(piece_ids: DataFrame) -> DataFrame:
    """Merge each pair of adjacent ids into one piece. An unpaired last id forms its own piece."""
    left, right = (f"max(IF(place % 2 = {parity}, name, NULL))" for parity in (0, 1))
    return (
        piece_ids.groupBy("doc_id", F.expr("place DIV 2 AS pair"), "width")
        .agg(F.expr(f"binary(concat_ws(' ', {left}, {right})) AS content"))
        .selectExpr("doc_id", "pair AS place", "(width + 1) DIV 2 AS width", "content")
    )


def _route() -> Column:
    """Return the leading sort key: a hash that keeps range bounds small, not an equality test."""
    return F.xxhash64("content")


def _assign_piece_ids(pieces: DataFrame) -> DataFrame:
    """Replace each piece's `content` with an integer id (`name`), shuffling the contents once.

    The range partitioning key includes the piece's position, so very frequent content is spread
    across partitions. Each partition emits the contents at its two boundaries (`seam`), and content
    that spans partitions is assigned the smallest of its ids.
    """
    sorted_pieces = (
        pieces.withColumn("route", _route())
        .repartitionByRange("route", "doc_id", "place")
        .sortWithinPartitions("route", "content")
    )
    piece_ids = settle(map_batches(sorted_pieces, _assign_ids_in_partition, _NAMED))
    canonical_id = F.min("name").over(Window.partitionBy("seam")).alias("shared")
    # Safe to broadcast: two integers per partition boundary, regardless of corpus size.
    boundary_ids = F.broadcast(
        piece_ids.filter("seam IS NOT NULL").select("name", canonical_id)
    )
    joined = piece_ids.filter("doc_id IS NOT NULL").join(boundary_ids, "name", "left")
    return joined.selectExpr(*_PLACE, "coalesce(shared, name) AS name")


def _assign_ids_in_partition(batches: Batches) -> Batches:
    schema = pa.schema(
        [*((c, pa.int64()) for c in (*_PLACE, "name")), ("seam", pa.binary())]
    )
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    last_content = first_hash = None
    boundary_rows = []
    for batch in filter(len, batches):
        contents = batch["content"]
        hashes = batch["route"].to_numpy()
        differs = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.concatenate([[contents[0].as_py() != last_content], differs])
        ids = last_id + np.cumsum(is_new)
        last_id = ids[-1]
        last_content = contents[-1].as_py()

        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_rows = [
            row for row in boundary_rows if row["route"] in boundary_hashes
        ]
        for i in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes)):
            boundary_rows.append(
                {"route": hashes[i], "name": ids[i], "seam": contents[i].as_py()}
            )
        columns = [*(batch[c] for c in _PLACE), ids, pa.nulls(len(batch), pa.binary())]
        yield pa.record_batch(columns, schema=schema)
    yield pa.RecordBatch.from_pylist(boundary_rows, schema=schema)
