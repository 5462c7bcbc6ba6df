"""Exact substring deduplication using suffix arrays over corpus shards.

A *window* is a substring of the minimum match length. Spark shards the corpus so that identical
windows are co-located, and each shard's suffixes are ordered by external-memory induced sorting.
Adjacent suffixes whose common prefix covers a full window mark duplicates, and only the first
occurrence is kept.

Sharding is based on *anchors* (minimizers): the substring of a window with the smallest hash, which
is the same for identical windows. All windows with a given anchor share a partition key, the
*owner*, which identifies a document region containing that anchor. This keeps a duplicated passage
together during the shuffle. Windows whose anchor occurs only once cannot be duplicates and are not
routed to a shard, and passages whose window hashes are all unique in their shard are not sorted.
Hashes are used only for partitioning and pruning: every removal is based on a byte comparison.
"""

import logging
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.files import HadoopFileSystem
from registrum.llm.arrays import changes, concat_ranges, rolling_hashes
from registrum.llm.batches import (
    Batches,
    as_bytes,
    iter_chunks,
    map_batches,
    map_chunks,
    map_rows,
)
from registrum.llm.induced_sort import iter_sorted_suffixes
from registrum.llm.spill import SpillWorkspace
from registrum.llm.tables import encode_documents, settle
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.scratch import release, new_scratch_dir
from registrum.session import shuffle_partitions

log = logging.getLogger(__name__)

# A piece is a document's `content` at `offset`. A segment is a run of windows within a piece.
_PIECE = ["doc_id", "offset"]
_SEGMENTS = (
    "anchor long, doc_id long, offset int, first int, windows int, recurs boolean"
)
_PASSAGES = "doc_id long, offset int, content binary, owner long, hot boolean"
_CLEANED = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

_WINDOWS_AT_ONCE = 1 << 16
_PLACE_MASK = np.uint64((1 << 24) - 1)
_OWNED_BYTES = 4096
# Peak sort memory per byte of shard data when nothing is spilled.
_MEMORY_PER_BYTE = 128
# Maximum windows per passage. Hot passages are shorter, which makes most of them exact duplicates.
_PASSAGE_WINDOWS, _HOT_PASSAGE_WINDOWS = 2048, 120


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    *,
    shard_bytes: int = 1 << 21,
    memory_bytes: int = 1 << 28,
    spill_dir: str | None = None,
    hot_anchor: int = 128,
) -> DataFrame:
    """Remove every `window`-byte substring of (`doc_id`, `text`) that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Texts are processed in full as
    UTF-8, matches never cross document boundaries, and all matching is against the original input.
    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans` (`start`,
    `stop`), and the remaining bytes as `kept`, which may begin or end mid-character.

    The keyword-only arguments tune performance and never affect the result. A shard that needs more
    than about `memory_bytes` spills to `spill_dir`, which must be mounted on the executors and
    defaults to the shared scratch directory. If that is accessible only through Spark, a warning is
    logged and shards are sized to fit in `memory_bytes` without spilling. To limit skew, anchors
    that occur more than `hot_anchor` times are repartitioned by their full windows.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are
    ignored. Empty input produces empty output.
    """
    if not 0 < window <= _WINDOWS_AT_ONCE:
        raise ValueError(f"window must be between 1 and {_WINDOWS_AT_ONCE}")
    docs = encode_documents(docs)
    workspace = SpillWorkspace(
        spill_dir or _mounted_scratch(docs.sparkSession), memory_bytes
    )
    if not workspace.folder:
        shard_bytes = min(shard_bytes, max(memory_bytes // _MEMORY_PER_BYTE, 1))
        log.warning(
            "no spill_dir is mounted, so shards of %d bytes stay in memory", shard_bytes
        )

    pieces = docs.selectExpr("doc_id", "0 AS offset", "content")
    passages, passage_dups = _route(pieces, window, max(window // 3 - 1, 1), hot_anchor)
    rerouted, hot_dups = _route(
        passages.filter("hot").select(*pieces.columns), window, window, None
    )
    routed = passages.filter("NOT hot").unionByName(rerouted)
    shard_dups = _sort_shards(routed, window, shard_bytes, workspace)
    duplicate_spans = union_all([passage_dups, hot_dups, shard_dups])

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "repeats"
    )
    joined = docs.join(
        duplicate_spans.groupBy("doc_id").agg(sorted_spans), "doc_id", "left"
    )
    docs_with_spans = joined.select(
        "doc_id", "content", "repeats.start", "repeats.stop"
    )
    return map_rows(docs_with_spans, "content", _remove_spans, _CLEANED)


def _mounted_scratch(spark: SparkSession) -> str | None:
    scratch_dir = new_scratch_dir(spark, "spill")
    uri = urlsplit(HadoopFileSystem(spark, scratch_dir).absolute(scratch_dir))
    return uri.path if uri.scheme == "file" else None


def _route(
    pieces: DataFrame, window: int, anchor_bytes: int, hot_threshold: int | None
) -> tuple[DataFrame, DataFrame]:
    """Group candidate duplicate windows into passages, each with a single `owner` partition key.

    Identical passages are deduplicated before being shuffled to shards. Returns the first
    occurrence of each passage and the spans of all later ones, which are complete duplicates.
    """
    find_segments = partial(_anchor_segments, window=window, anchor_bytes=anchor_bytes)
    segments = settle(map_chunks(pieces, "content", find_segments, _SEGMENTS))
    anchor_stats = segments.groupBy("anchor").agg(
        F.expr("sum(IF(recurs, 2, 1)) AS times"),
        F.expr(f"min(xxhash64(doc_id, (offset + first) DIV {_OWNED_BYTES})) AS owner"),
    )
    hot_expr = "false" if hot_threshold is None else f"times > {hot_threshold}"
    owners = anchor_stats.filter("times > 1").selectExpr(
        "anchor", f"IF({hot_expr}, anchor, owner) AS owner", f"{hot_expr} AS hot"
    )
    runs = F.sort_array(
        F.collect_list(F.struct("first", "windows", "owner", "hot"))
    ).alias("runs")
    candidates = settle(
        lookup_join(segments, owners, ["anchor"], "inner").groupBy(*_PIECE).agg(runs)
    )
    release(segments)

    joined = pieces.join(candidates, _PIECE).select(
        *_PIECE, "content", "runs.first", "runs.windows", "runs.owner", "runs.hot"
    )
    passages = settle(
        map_rows(
            joined, "content", partial(_extract_passages, window=window), _PASSAGES
        )
    )
    earliest = passages.groupBy("owner", "hot", "content").agg(
        F.min(F.struct(*_PIECE)).alias("at")
    )
    earliest = settle(earliest.select("at.*", "content", "owner", "hot"))
    duplicates = passages.selectExpr(*_PIECE, "offset + length(content) AS stop").join(
        earliest, _PIECE, "left_anti"
    )
    duplicates = settle(duplicates.withColumnRenamed("offset", "start"))
    release(candidates, passages)
    return earliest, duplicates


def _anchor_segments(
    chunk: pa.RecordBatch, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Split each piece into segments of consecutive windows that share an anchor."""
    contents = as_bytes(chunk["content"])
    data = np.frombuffer(b"".join(contents), np.uint8)
    ends = np.cumsum([len(content) for content in contents])
    starts = np.append(0, ends[:-1])
    bounds = np.concatenate([starts, np.maximum(ends - window + 1, starts)])
    doc_ids, offsets = (chunk[column].to_numpy() for column in _PIECE)
    segments = []
    for base in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        hashes = rolling_hashes(
            data[base : base + _WINDOWS_AT_ONCE + window - 1], anchor_bytes
        )
        packed_keys = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed_keys, window - anchor_bytes + 1)
        is_start = changes(minimizers)
        is_start[bounds[(bounds >= base) & (bounds < base + len(is_start))] - base] = (
            True
        )
        pos = np.flatnonzero(is_start)
        piece = np.searchsorted(ends, base + pos, "right")
        valid = base + pos + window <= ends[piece]
        sizes = np.diff(pos, append=len(is_start))[valid]
        pos = pos[valid]
        piece = piece[valid]
        anchors = hashes[minimizers[pos] & _PLACE_MASK].view(np.int64)

        # In periodic text, consecutive segments share an anchor. Merge and flag them as recurring.
        run_starts = np.flatnonzero(changes(anchors) | changes(piece))
        sizes = np.add.reduceat(sizes, run_starts)
        recurs = np.diff(run_starts, append=len(piece)) > 1
        piece = piece[run_starts]
        pos = base + pos[run_starts] - starts[piece]
        segments.append(
            (anchors[run_starts], doc_ids[piece], offsets[piece], pos, sizes, recurs)
        )
    return [np.concatenate(column) for column in zip(*segments)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(
    doc_id: int, offset: int, content: bytes, *runs: list, window: int
) -> Iterator[tuple]:
    """Merge adjacent segments with the same owner and yield them as size-limited passages."""
    merged = []
    for run_start, n_windows, *routing_key in zip(*runs):
        if merged and merged[-1][1:] == [run_start, routing_key]:
            merged[-1][1] += n_windows
        else:
            merged.append([run_start, run_start + n_windows, routing_key])
    for run_start, run_stop, (owner, is_hot) in merged:
        max_windows = _HOT_PASSAGE_WINDOWS if is_hot else _PASSAGE_WINDOWS
        for start in range(run_start, run_stop, max_windows):
            passage = content[start : min(start + max_windows, run_stop) + window - 1]
            yield doc_id, offset + start, passage, owner, is_hot


def _sort_shards(
    passages: DataFrame, window: int, shard_bytes: int, workspace: SpillWorkspace
) -> DataFrame:
    """Return the spans (`doc_id`, `start`, `stop`) of duplicate windows within each shard."""
    total_bytes = passages.agg(F.sum(F.length("content"))).first()[0] or 0
    n_partitions = shuffle_partitions(passages.sparkSession)
    shards_per_task = total_bytes // (n_partitions * shard_bytes) + 1
    sharded = (
        passages.repartition(n_partitions, "owner")
        .selectExpr(
            f"pmod(xxhash64(owner), {shards_per_task}) AS shard", *_PIECE, "content"
        )
        .sortWithinPartitions("shard", *_PIECE)
    )

    def find_duplicates(batches: Batches) -> Batches:
        rows = (
            row
            for chunk in iter_chunks(batches, "content")
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        for _, shard in groupby(rows, itemgetter(0)):
            candidates = _filter_candidate_passages(shard, window, workspace)
            for columns in _find_duplicates_in_shard(candidates, window, workspace):
                yield pa.record_batch(columns, names=["doc_id", "start", "stop"])

    return map_batches(sharded, find_duplicates, "doc_id long, start long, stop long")


def _concat_passages(
    passages: Iterable[tuple], workspace: SpillWorkspace
) -> tuple[np.ndarray, ...]:
    """Return the concatenated bytes and each passage's document id, offset, length and start."""
    metadata = array("q")

    def iter_contents() -> Iterator[np.ndarray]:
        for _, doc_id, offset, content in passages:
            metadata.extend((doc_id, offset, len(content)))
            yield np.frombuffer(content, np.uint8)

    text = workspace.tape(iter_contents())
    doc_ids, offsets, lengths = np.frombuffer(metadata, np.int64).reshape(-1, 3).T
    return text, doc_ids, offsets, lengths, np.cumsum(lengths) - lengths


def _filter_candidate_passages(
    passages: Iterable[tuple], window: int, workspace: SpillWorkspace
) -> Iterator[tuple]:
    """Yield passages that contain a repeated window hash.

    No other passage can contain a duplicate window or its first occurrence.
    """
    text, doc_ids, offsets, lengths, starts = _concat_passages(passages, workspace)
    stops = starts + lengths - window + 1
    # Each key is a window hash with its low bits replaced by the passage index.
    index_mask = np.uint64((1 << len(starts).bit_length()) - 1)
    keys = workspace.zeros(int((stops - starts).sum()), np.uint64)
    n_keys = 0
    step = min(workspace.block, _WINDOWS_AT_ONCE)
    for base in range(0, len(text), step):
        hashes = rolling_hashes(text[base : base + step + window - 1], window)
        indices = np.arange(
            stops.searchsorted(base, "right"), starts.searchsorted(base + step)
        )
        local_starts = np.maximum(starts[indices] - base, 0)
        counts = np.minimum(stops[indices] - base, step) - local_starts
        masked = hashes[concat_ranges(local_starts, counts)] & ~index_mask
        keys[n_keys : n_keys + len(masked)] = masked | np.repeat(
            indices.astype(np.uint64), counts
        )
        n_keys += len(masked)

    keys.sort()
    is_candidate = np.zeros(len(starts), bool)
    for span in workspace.spans(len(keys) - 1):
        same_hash = (keys[span] ^ keys[span.start + 1 : span.stop + 1]) <= index_mask
        matches = span.start + np.flatnonzero(same_hash)
        is_candidate[keys[np.concatenate([matches, matches + 1])] & index_mask] = True
    for i in np.flatnonzero(is_candidate):
        yield None, doc_ids[i], offsets[i], text[starts[i] : starts[i] + lengths[i]]


def _find_duplicates_in_shard(
    passages: Iterable[tuple], window: int, workspace: SpillWorkspace
) -> Iterator[list[np.ndarray]]:
    """Sort suffixes and yield the spans of duplicate windows, excluding first occurrences.

    `passages` must be in corpus order.
    """
    text, doc_ids, offsets, lengths, starts = _concat_passages(passages, workspace)
    is_duplicate = workspace.zeros(len(text), bool)
    for start, length in zip(starts, lengths):
        is_duplicate[start : start + length - window + 1] = True

    # A block's last group may continue in the next block, so carry over its earliest position.
    sentinel = carry = len(text)
    for positions, lcp in iter_sorted_suffixes(text, window, workspace):
        window_starts = np.append(
            carry, np.where(is_duplicate[positions], positions, sentinel)
        )
        group_starts = np.flatnonzero(np.append(True, lcp < window))
        earliest = np.minimum.reduceat(window_starts, group_starts)
        earliest, carry = earliest[:-1], earliest[-1]
        is_duplicate[earliest[earliest != sentinel]] = False
    is_duplicate[carry : carry + 1] = False

    for span in workspace.spans(len(text)):
        if len(positions := span.start + np.flatnonzero(is_duplicate[span])):
            passage_idx = np.searchsorted(starts, positions, "right") - 1
            after_gap = changes(positions - np.arange(len(positions)))
            run_starts = np.flatnonzero(after_gap | changes(passage_idx))
            counts = np.diff(run_starts, append=len(positions))
            passage_idx = passage_idx[run_starts]
            span_starts = (
                offsets[passage_idx] + positions[run_starts] - starts[passage_idx]
            )
            yield [doc_ids[passage_idx], span_starts, span_starts + counts + window - 1]


def _remove_spans(
    doc_id: int, content: bytes, starts: list | None, stops: list | None
) -> list[tuple]:
    spans, retained_chunks, cursor = [], [], 0
    for start, stop in zip(starts or (), stops or ()):
        if not spans or start > cursor:
            retained_chunks.append(content[cursor:start])
            spans.append({"start": start})
        spans[-1]["stop"] = cursor = max(cursor, stop)
    return [
        (doc_id, len(content), spans, b"".join([*retained_chunks, content[cursor:]]))
    ]
