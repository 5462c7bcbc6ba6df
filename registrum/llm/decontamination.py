"""Detect exact and approximate benchmark contamination in documents with a q-gram filter.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - (k + 1) q of its q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams are
counted in overlapping diagonal bands, and only bands that reach this bound are aligned. The filter
has no false negatives. Based on Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding
All epsilon-Matches over a Given Length" (2006).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.llm.arrays import (
    SPACE,
    to_code_points,
    folding_table,
    concat_ranges,
    rolling_hashes,
)
from registrum.llm.batches import as_texts, map_chunks
from registrum.operators.frames import create_literal_df, union_all
from registrum.scratch import materialize

_MATCHES = (
    "doc_id long, item_id long, edits long, start long, stop long, matched_chars long"
)
_CHARS_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 12
# The index stores each character, the hash and position of its q-gram, and a few filter slots.
_SLOTS_PER_GRAM = 4
_LEAST_SLOTS = 1 << 21
_INDEX_BYTES_PER_CHAR = 24


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for benchmark contamination.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Each item is split into passages of `passage_chars`, one every `stride` characters plus one at
    the end. A shorter item is a single passage, with no minimum length. A passage of m characters
    allows `error_rate * m` edits; one too short to allow any must match on word boundaries.
    Shorter q-grams are used when the lemma guarantees no shared q-gram of length `q`.
    """

    passage_chars: int = 100
    stride: int = 25
    error_rate: float = 0.08
    q: int = 10

    def __post_init__(self):
        if (
            min(self.q, self.passage_chars, self.stride) < 1
            or not 0 <= self.error_rate < 1
        ):
            raise ValueError("expected positive lengths, and an error rate in [0, 1)")

    def edit_budget(self, length: int) -> int:
        return int(self.error_rate * length + 1e-9)

    def gram_length(self, item_chars: int) -> int:
        """Return `q`, halved until at least one q-gram per passage must survive the edits."""
        q = self.q
        length = min(item_chars, self.passage_chars)
        while q * (self.edit_budget(length) + 1) > length:
            q //= 2
        return q

    def compared_form(self, text: str) -> np.ndarray:
        """Return an item's normalised code points; empty if it has no letters or digits."""
        folded, keep_mask = _normalise_code_points(to_code_points([f" {text} "])[0])
        padded = folded[keep_mask]
        if (
            len(padded) < 3
            or self.edit_budget(len(padded))
            or len(padded) > self.passage_chars
        ):
            return padded[1:-1]
        # Only digits and cased scripts reliably use spaces as word boundaries.
        pad_left, pad_right = (
            c.isdigit() or c != c.upper() for c in map(chr, padded[[1, -2]])
        )
        return padded[1 - pad_left : len(padded) - 1 + pad_right]

    def passage_starts(self, item_chars: int) -> list[int]:
        last_start = max(item_chars - self.passage_chars, 0)
        return [*range(0, last_start, self.stride), last_start]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 1 << 27,
) -> DataFrame:
    """Return one row per matching pair of document (`doc_id`, `text`) and item (`item_id`, `text`).

    `edits` is the minimum edit distance over the item's matching passages, and `matched_chars` is
    the maximum of passage length minus edits. `start` and `stop` are character offsets spanning all
    of those matches in the document, accurate to within the edits. Every item is searched for, so
    filter out matches with low `matched_chars` if some benchmark items are common phrases.

    The documents are never shuffled. The benchmark is indexed and broadcast in blocks of about
    `block_bytes` (five million characters by default), and each text is scanned in full per block.

    On either side, texts that are null or have no letters or digits never match. Rows with a null
    id are dropped, and rows with the same id are aggregated. Other columns are ignored, and an
    empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    items = benchmark.select("item_id", "text").dropna().distinct().toLocalIterator()
    normalised_items = ((item_id, rule.compared_form(text)) for item_id, text in items)
    match_dfs = [create_literal_df(spark, [], _MATCHES)]
    for block in _iter_item_blocks(
        normalised_items, block_bytes // _INDEX_BYTES_PER_CHAR
    ):
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, rule))
        matches = map_chunks(
            texts, "text", partial(_match_chunk, index=index), _MATCHES
        )
        match_dfs.append(materialize(_aggregate_matches_per_item(matches)))
        index.unpersist()
    return _aggregate_matches_per_item(union_all(match_dfs))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag and matching item count, `n_items`.

    `closest_item_id` is the item with the fewest `edits`, with ties broken by the smallest id, and
    `matched_chars` comes from the longest match; all three are null for a clean document. Nulls and
    duplicate ids are handled as in `find_benchmark_matches`.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("items"),
            F.min(F.struct("edits", "item_id")).alias("closest"),
            F.max("matched_chars").alias("matched_chars"),
        )
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "closest.item_id AS closest_item_id",
            "closest.edits",
            "matched_chars",
        )
    )


class BenchmarkIndex:
    """Index of (id, normalised text) items, with one `PassageIndex` per required q-gram length."""

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], rule: MatchRule):
        items_by_q = defaultdict(list)
        for item_id, text in items:
            items_by_q[rule.gram_length(len(text))].append((item_id, text))
        self._indexes = [
            PassageIndex(group, rule, q) for q, group in items_by_q.items()
        ]

    def search(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return match columns (text index, item id, edits, start, stop, matched chars), if any."""
        results = filter(None, (index.search(texts) for index in self._indexes))
        return [np.concatenate(column) for column in zip(*results)]


class PassageIndex:
    """Q-gram index that stores each occurrence once, even where an item's passages overlap."""

    def __init__(
        self, items: Sequence[tuple[int, np.ndarray]], rule: MatchRule, q: int
    ):
        item_ids, texts = zip(*items)
        sizes = np.array([len(text) for text in texts])
        item_offsets = np.cumsum(sizes) - sizes
        starts = list(map(rule.passage_starts, sizes))
        item_indices = np.repeat(np.arange(len(texts)), list(map(len, starts)))
        self.rule = rule
        self.q = q
        self.symbols = np.concatenate(texts)
        self.item_ids = np.array(item_ids)[item_indices]
        self.starts = item_offsets[item_indices] + np.concatenate(starts)
        self.lengths = np.minimum(sizes, rule.passage_chars)[item_indices]
        self.last_grams = self.starts + self.lengths - q
        self.budgets = np.array(list(map(rule.edit_budget, self.lengths)))
        self.bounds = self.lengths + 1 - (self.budgets + 1) * q
        # A band is two steps wide, so any `step` adjacent diagonals fall within a single band.
        self.step = int(self.budgets.max()) + 1

        positions = concat_ranges(item_offsets, sizes - q + 1)
        hashes = rolling_hashes(self.symbols, q)[positions]
        order = np.argsort(hashes)
        self.grams = hashes[order]
        self.places = positions[order].astype(np.int32)
        self.filter_bits = max(_SLOTS_PER_GRAM * len(hashes), _LEAST_SLOTS).bit_length()
        self.maybe = np.zeros(1 << self.filter_bits, bool)
        self.maybe[self._slot(self.grams)] = True

    def search(self, texts: Sequence[str]) -> list[np.ndarray]:
        # Separate the texts with padding longer than any passage's edit budget.
        code_points, lengths = to_code_points(
            [f" {text} {'a' * self.step}" for text in texts]
        )
        ends = np.cumsum(lengths)
        folded, keep_mask = _normalise_code_points(code_points)
        folded[concat_ranges(ends - self.step, np.full(len(texts), self.step))] = 0
        symbols = folded[keep_mask]

        results = []
        for passages, diagonals in _rebatch_columns(
            self._candidates(symbols), _ALIGNMENTS_AT_ONCE
        ):
            edits, stops = self._align(symbols, passages, diagonals)
            results.append(
                np.stack([passages, edits, stops])[:, edits <= self.budgets[passages]]
            )
        if not any(matches.size for matches in results):
            return []
        passages, edits, stops = np.concatenate(results, axis=1)
        sizes = self.lengths[passages]
        original_positions = np.flatnonzero(keep_mask)
        positions = [stops - sizes, stops - sizes // 2, stops - 1]
        first, middle, last = original_positions.take(positions, mode="clip")
        text_idx = np.searchsorted(ends, middle, "right")
        text_start = (ends - lengths + 1)[text_idx]
        text_len = (lengths - self.step - 2)[text_idx]
        span = np.clip([first - text_start, last + 1 - text_start], 0, text_len)
        return [text_idx, self.item_ids[passages], edits, *span, sizes - edits]

    def _candidates(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (passage, first diagonal) columns for bands that reach the q-gram count bound."""
        overlap = self.rule.passage_chars + 2 * self.step
        for offset in range(0, len(symbols), _CHARS_AT_ONCE):
            hashes = rolling_hashes(
                symbols[offset : offset + _CHARS_AT_ONCE + overlap], self.q
            )
            positions = np.flatnonzero(self.maybe[self._slot(hashes)])
            hit_starts = np.searchsorted(self.grams, hashes[positions])
            is_hit = self.grams.take(hit_starts, mode="clip") == hashes[positions]
            positions = positions[is_hit]
            hit_starts = hit_starts[is_hit]
            counts = (
                np.searchsorted(self.grams, hashes[positions], "right") - hit_starts
            )

            # Repetitive text has many hits per position, so count it in smaller chunks.
            splits = np.searchsorted(
                np.cumsum(counts), np.arange(0, counts.sum(), _HITS_AT_ONCE)
            )
            for start, stop in pairwise([*np.unique(splits), len(positions)]):
                part = slice(
                    start, np.searchsorted(positions, positions[stop - 1] + overlap)
                )
                item_pos = self.places[concat_ranges(hit_starts[part], counts[part])]
                yield self._full_bands(
                    item_pos, offset + np.repeat(positions[part], counts[part])
                )

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.filter_bits)).view(np.int64)

    def _full_bands(self, item_pos: np.ndarray, text_pos: np.ndarray) -> np.ndarray:
        """Count shared q-grams per passage and band, and return the bands that reach the bound."""
        first = np.searchsorted(self.last_grams, item_pos)
        passage_counts = np.maximum(
            np.searchsorted(self.starts, item_pos, "right") - first, 0
        )
        passages = concat_ranges(first, passage_counts)
        diagonals = (
            np.repeat(text_pos - item_pos, passage_counts) + self.starts[passages]
        )
        n_passages = len(self.lengths)
        bins = diagonals // self.step * n_passages + passages
        bins, hits = np.unique(
            np.concatenate([bins, bins - n_passages]), return_counts=True
        )
        bands, passages = np.divmod(
            bins[hits >= self.bounds[bins % n_passages]], n_passages
        )
        return np.stack([passages, bands * self.step])

    def _align(
        self, symbols: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Align each passage in its widened band; return the edit distances and end positions."""
        width = 4 * self.step
        min_diagonals = diagonals - self.step
        lengths = self.lengths[passages]
        starts = self.starts[passages]
        patterns = self.symbols.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        positions = min_diagonals + np.arange(len(patterns) + width)[:, None]
        text = np.where(positions >= 0, symbols.take(positions, mode="clip"), 0)
        gaps = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(passages)), np.int32)
        for row, pattern in enumerate(patterns):
            next_costs = costs + (text[row : row + width] != pattern)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths, np.minimum.accumulate(next_costs - gaps) + gaps, costs
            )
        return costs.min(axis=0), min_diagonals + costs.argmin(axis=0) + lengths


def _normalise_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and a mask that drops repeated spaces."""
    folded = folding_table(True).take(code_points)
    non_space = folded != SPACE
    return folded, non_space | np.append(True, non_space[:-1])


def _iter_item_blocks(
    items: Iterable[tuple[int, np.ndarray]], chars: int
) -> Iterator[list]:
    """Yield blocks of non-empty items, flushing each block once it reaches `chars` characters."""
    block, block_chars = [], 0
    for item_id, text in items:
        if len(text):
            block.append((item_id, text))
            if (block_chars := block_chars + len(text)) >= chars:
                yield block
                block, block_chars = [], 0
    if block:
        yield block


def _rebatch_columns(blocks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Yield the columns of all blocks in batches of up to `size`."""
    buffer = np.empty((2, 0), np.int64)
    for block in blocks:
        buffer = np.concatenate([buffer, block], axis=1)
        while buffer.shape[1] >= size:
            yield buffer[:, :size]
            buffer = buffer[:, size:]
    if buffer.size:
        yield buffer


def _match_chunk(chunk: pa.RecordBatch, index: Broadcast) -> list:
    if not (columns := index.value.search(as_texts(chunk["text"]))):
        return []
    return [chunk["doc_id"].take(columns[0]), *columns[1:]]


def _aggregate_matches_per_item(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id", "item_id").agg(
        *(F.min(column).alias(column) for column in ("edits", "start")),
        *(F.max(column).alias(column) for column in ("stop", "matched_chars")),
    )
