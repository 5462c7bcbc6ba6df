"""External-memory induced suffix sorting (SA-IS) with longest common prefix (LCP) values.

The recursion follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). As in Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory" (2013), the suffix array is not built in place: (position, rank, LCP) tuples are
held in disk-backed priority queues, and each dequeued suffix enqueues its predecessor. A level's
text and suffix types are memory-mapped once they exceed the memory budget.

A suffix is *S-type* (rising) if it is smaller than the next one, and *L-type* (falling) otherwise.
A leftmost S-type, or *LMS*, suffix (valley) is an S-type suffix preceded by an L-type one. Sorted
LMS suffixes induce the order of all L-type suffixes, which induce the order of all S-type ones.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from registrum.llm.arrays import changes, concat_ranges
from registrum.llm.spill import BucketQueue, SpillWorkspace

# Tuple column indices. A queued tuple carries the rank of the suffix that induced it.
_POSITION, _RANK, _PREFIX = range(3)
# Two-bit suffix type codes: the high bit is set if the preceding suffix is S-type, and the low bit
# if the suffix itself is.
_FALLING, _VALLEY, _PEAK, _RISING = range(4)
_UNKNOWN = -1
# Moving tuples dominates the runtime, so texts shorter than this use 32-bit columns.
_NARROW_TEXT = (1 << 31) - 1

Blocks = Iterator[np.ndarray]


def iter_sorted_suffixes(
    text: np.ndarray, depth: int, workspace: SpillWorkspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte array in descending order, in blocks.

    Each block holds the suffix positions and each suffix's LCP with the previous one in the
    stream, capped at `depth` bytes.
    """
    if len(text):
        for tuples in _RecursionLevel(
            text, np.arange(257), workspace, depth
        ).descending():
            yield tuples[:, _POSITION], tuples[:, _PREFIX]


def _get_positions(tuples: np.ndarray) -> np.ndarray:
    return tuples[:, _POSITION].astype(np.intp)


class _RecursionLevel:
    """One level of the SA-IS recursion. `edges` partitions its alphabet into queue buckets.

    A bucket holds either one symbol, which is streamed, or several that together fit in a block.
    """

    def __init__(
        self,
        text: np.ndarray,
        edges: np.ndarray,
        workspace: SpillWorkspace,
        depth: int = 0,
    ):
        self.text = text
        self.edges = edges
        self.space = workspace
        self.depth = depth
        self.column_type = (
            np.int32 if max(len(text), depth) < _NARROW_TEXT else np.int64
        )
        symbol_to_bucket = workspace.zeros(
            int(edges[-1]), np.min_scalar_type(len(edges) - 2)
        )
        for bucket in range(len(edges) - 1):
            symbol_to_bucket[edges[bucket] : edges[bucket + 1]] = bucket
        has_shared_buckets = len(edges) - 1 < len(symbol_to_bucket)
        self.buckets = (
            workspace.tape(map(symbol_to_bucket.take, workspace.read(text)))
            if has_shared_buckets
            else text
        )
        self.rises = workspace.zeros(len(text), bool)
        for span in reversed(workspace.spans(len(text) - 1)):
            current = text[span]
            shifted = text[span.start + 1 : span.stop + 1]
            run_ends = np.flatnonzero(current != shifted)
            run_types = np.append(
                current[run_ends] < shifted[run_ends], self.rises[span.stop]
            )
            self.rises[span] = np.repeat(
                run_types, np.diff(run_ends, prepend=-1, append=len(current) - 1)
            )
        self.shapes = workspace.zeros(len(text), np.uint8)
        self.shapes[0] = _RISING if self.rises[0] else _FALLING
        for span in workspace.spans(len(text) - 1):
            shifted = slice(span.start + 1, span.stop + 1)
            self.shapes[shifted] = (
                2 * self.rises[span].view(np.uint8) + self.rises[shifted]
            )
        if depth:
            padded = workspace.tape(
                chain(workspace.read(text), [np.zeros(depth, text.dtype)])
            )
            self.prefixes = sliding_window_view(padded, depth)

    def descending(self) -> Blocks:
        """Stream the tuples of all suffixes in descending order."""
        lms_positions = self._sorted_valleys()
        seeds = (
            self._tuples(lms_positions[span], np.arange(span.start, span.stop))
            for span in self.space.spans(len(lms_positions))
        )
        return self._induce(seeds, naming=False)

    def _tuples(self, positions: np.ndarray, ranks, lcps=_UNKNOWN) -> np.ndarray:
        tuples = np.empty((len(positions), 3), self.column_type)
        tuples[:, _POSITION], tuples[:, _RANK], tuples[:, _PREFIX] = (
            positions,
            ranks,
            lcps,
        )
        return tuples

    def _sorted_valleys(self) -> np.ndarray:
        """Sort the LMS suffixes by naming the LMS substrings, recursing if names are not unique."""
        workspace = self.space
        lms_positions = workspace.tape(
            span.start + np.flatnonzero(self.shapes[span] == _VALLEY)
            for span in workspace.spans(len(self.text))
        )
        if len(lms_positions) < 2:
            return lms_positions
        named_lms = workspace.tape(self._name_valleys(lms_positions))[::-1]
        num_names = int(named_lms[0, 1])
        if num_names == len(lms_positions):
            return named_lms[:, 0]

        # LMS positions are never adjacent, so position // 2 is a unique index.
        names = workspace.zeros(len(self.text) // 2 + 1, np.min_scalar_type(num_names))
        for block in workspace.read(named_lms):
            names[block[:, 0] >> 1] = num_names - block[:, 1]
        reduced_text = workspace.tape(
            names[block >> 1] for block in workspace.read(lms_positions)
        )
        # A name frequent enough to span two consecutive pivots gets its own bucket.
        pivots = (
            num_names
            - named_lms[
                :: min(max(len(named_lms) // 32, 8192), workspace.block // 3), 1
            ]
        )
        edges = np.unique(
            np.concatenate([pivots, pivots[~changes(pivots)] + 1, [num_names]])
        )
        del named_lms, names
        sorted_blocks = _RecursionLevel(reduced_text, edges, workspace).descending()
        return workspace.tape(
            lms_positions[tuples[:, _POSITION]] for tuples in sorted_blocks
        )[::-1]

    def _name_valleys(self, lms_positions: np.ndarray) -> Blocks:
        """Yield blocks of (LMS position, 1-based descending dense rank of its LMS substring)."""
        seeds = (self._tuples(block, 0) for block in self.space.read(lms_positions))
        last_name, last_rank = 0, None
        for tuples in self._induce(seeds, naming=True):
            tuples = tuples.compress(
                self.shapes.take(_get_positions(tuples)) == _VALLEY, axis=0
            )
            if len(tuples):
                is_new_rank = changes(tuples[:, _RANK])
                is_new_rank[0] = tuples[0, _RANK] != last_rank
                names = last_name + np.cumsum(is_new_rank)
                last_name = names[-1]
                last_rank = tuples[-1, _RANK]
                yield np.column_stack([tuples[:, _POSITION], names])

    def _induce(self, lms_seeds: Blocks, naming: bool) -> Blocks:
        """Induce L-type suffixes from the LMS seeds (ascending), then S-type ones (descending)."""
        compute_lcp = bool(self.depth) and not naming

        def filter_l_type(tuples: np.ndarray) -> np.ndarray:
            type_codes = self.shapes.take(_get_positions(tuples))
            return tuples.compress(
                type_codes == _PEAK if naming else type_codes != _VALLEY, axis=0
            )

        def to_descending_seeds(tuples: np.ndarray) -> np.ndarray:
            seeds = self._tuples(tuples[:, _POSITION], -tuples[:, _RANK])
            seeds[1:, _PREFIX] = tuples[:-1, _PREFIX]
            return seeds

        l_suffixes = self.space.tape(
            map(filter_l_type, self._sweep(lms_seeds, False, compute_lcp))
        )
        return self._sweep(
            map(to_descending_seeds, self.space.read(l_suffixes[::-1])),
            True,
            compute_lcp,
        )

    def _sweep(
        self, seeds: Iterable[np.ndarray], is_s_pass: bool, compute_lcp: bool
    ) -> Blocks:
        """Merge the seeds with the L-type or S-type suffixes they induce, and rank the result."""
        with (
            closing(BucketQueue(self.space, 3, self.column_type)) as seed_queue,
            closing(BucketQueue(self.space, 3, self.column_type)) as induced_queue,
        ):
            for tuples in seeds:
                buckets = self.buckets.take(_get_positions(tuples))
                # The S-type pass is seeded from the L-type pass, so its seeds are already sorted.
                if not is_s_pass:
                    order = np.argsort(buckets, kind="stable")
                    buckets, tuples = buckets.take(order), tuples.take(order, axis=0)
                seed_queue.push(buckets, tuples)
            if not is_s_pass:
                last_position = np.array([len(self.text) - 1])
                induced_queue.push(
                    self.buckets[last_position], self._tuples(last_position, 0)
                )

            rank, previous = 0, len(self.text)
            for bucket in range(len(self.edges) - 1)[:: -1 if is_s_pass else 1]:
                if self.edges[bucket + 1] - self.edges[bucket] == 1:
                    blocks, skip_bucket = (
                        chain(
                            _drain_bucket(induced_queue, bucket),
                            _drain_bucket(seed_queue, bucket),
                        ),
                        None,
                    )
                else:
                    pending = induced_queue.pop(bucket), seed_queue.pop(bucket)
                    blocks, skip_bucket = (
                        self._sort_bucket(*pending, bucket, is_s_pass),
                        bucket,
                    )
                for tuples, is_new_rank in blocks:
                    tuples[:, _RANK] = rank + np.cumsum(
                        is_new_rank, dtype=self.column_type
                    )
                    if compute_lcp:
                        self._measure_unknown(tuples, previous)
                    previous, rank = tuples[-1, _POSITION], tuples[-1, _RANK]
                    induced_queue.push(
                        *self._predecessors(tuples, is_s_pass, skip_bucket, compute_lcp)
                    )
                    yield tuples

    def _predecessors(
        self,
        tuples: np.ndarray,
        is_s_pass: bool,
        skip_bucket: int | None,
        compute_lcp: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (buckets, tuples) induced by a sorted block, grouped by bucket.

        The LCP of two suffixes with the same first byte is one plus the minimum LCP over the
        range between their successors.
        """
        predecessors = _get_positions(tuples) - 1
        buckets = self.buckets.take(predecessors)
        can_induce = (self.rises.take(predecessors) == is_s_pass) & (predecessors >= 0)
        source_rows = np.flatnonzero(
            can_induce if skip_bucket is None else can_induce & (buckets != skip_bucket)
        )
        source_rows = source_rows.take(
            np.argsort(buckets.take(source_rows), kind="stable")
        )
        buckets = buckets.take(source_rows)
        lcps = _UNKNOWN
        if compute_lcp and len(source_rows):
            block_lcps = np.append(tuples[:, _PREFIX], 0).astype(
                np.min_scalar_type(self.depth + 1)
            )
            uncapped_lcps = (
                np.roll(np.minimum.reduceat(block_lcps, source_rows + 1), 1) + 1
            )
            lcps = np.minimum(uncapped_lcps, self.depth).astype(self.column_type)
            lcps[changes(buckets)] = _UNKNOWN
        return buckets, self._tuples(
            predecessors.take(source_rows), tuples[:, _RANK][source_rows], lcps
        )

    def _measure_unknown(self, tuples: np.ndarray, previous: int) -> None:
        """Compare bytes to fill in the LCPs not induced: at LMS suffixes and block boundaries."""
        tuples[0, _PREFIX] = _UNKNOWN
        unknown_rows = np.flatnonzero(tuples[:, _PREFIX] == _UNKNOWN)
        positions = np.append(previous, tuples[:, _POSITION])
        batch_size = self.space.block // self.depth + 1
        for start in range(0, len(unknown_rows), batch_size):
            rows = unknown_rows[start : start + batch_size]
            left, right = positions[rows], positions[rows + 1]
            mismatches = self.prefixes[left] != self.prefixes[right]
            lcps = mismatches.argmax(axis=1)
            lcps[(lcps == 0) & ~mismatches[:, 0]] = self.depth
            tuples[rows, _PREFIX] = np.minimum(
                lcps, len(self.text) - np.maximum(left, right)
            )

    def _sort_bucket(
        self, queued: np.ndarray, seeds: np.ndarray, bucket: int, is_s_pass: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sort a multi-symbol bucket, including the chains of suffixes induced within it.

        For equal symbols, queued suffixes sort first and seeds last. Chained suffixes sort between
        them in the order of their successors, which is resolved by prefix doubling.
        """
        roots = np.concatenate(
            [queued[:, _POSITION], seeds[:, _POSITION]], dtype=np.intp
        )
        if not len(roots):
            return
        lengths = self._chain_lengths(roots, bucket, is_s_pass)
        chain_heads = np.flatnonzero(lengths)
        root_indices = np.repeat(chain_heads, lengths[chain_heads])
        offsets = concat_ranges(1, lengths[chain_heads])
        positions = np.concatenate([roots, roots[root_indices] - offsets])
        successor = np.arange(len(positions))
        successor[len(roots) :] = np.where(
            offsets == 1, root_indices, successor[len(roots) :] - 1
        )

        chain_tiebreaker = len(queued) + 1
        tiebreakers = [np.cumsum(changes(part[:, _RANK])) for part in (queued, seeds)]
        keys = self.text.take(positions).astype(np.int64)
        keys *= (len(roots) + 2) * (-1 if is_s_pass else 1)
        keys += np.concatenate(
            [
                tiebreakers[0],
                chain_tiebreaker + tiebreakers[1],
                np.full(len(offsets), chain_tiebreaker),
            ]
        )
        order = np.argsort(keys)
        is_new_rank = changes(keys[order])
        for _ in range(int(lengths.max()).bit_length()):
            if is_new_rank.all():
                break
            keys[order] = np.cumsum(is_new_rank)
            pair_keys = (keys * (len(keys) + 1) + keys[successor])[order]
            pair_order = np.argsort(pair_keys, kind="stable")
            order = order[pair_order]
            is_new_rank = changes(pair_keys[pair_order])
            successor = successor[successor]
        yield self._tuples(positions[order], 0), is_new_rank

    def _chain_lengths(
        self, roots: np.ndarray, bucket: int, is_s_pass: bool
    ) -> np.ndarray:
        """Count each root's consecutive predecessors that match the pass's type and `bucket`."""
        lengths = np.zeros(len(roots), np.int64)
        active = np.arange(len(roots))
        stride = 1
        while len(active):
            candidates = (roots[active] - lengths[active]) - np.arange(1, stride + 1)[
                :, None
            ]
            in_chain = candidates >= 0
            candidates = np.maximum(candidates, 0)
            in_chain &= (self.rises.take(candidates) == is_s_pass) & (
                self.buckets.take(candidates) == bucket
            )
            if stride > 1:
                in_chain = np.logical_and.accumulate(in_chain)
            lengths[active] += in_chain.sum(axis=0)
            active, stride = active[in_chain[-1]], stride * 2
        return lengths


def _drain_bucket(
    queue: BucketQueue, bucket: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tuples of a single-symbol bucket in blocks, with a mask marking rank changes."""
    last_rank = None
    while len(tuples := queue.pop(bucket)):
        is_new_rank = changes(tuples[:, _RANK])
        is_new_rank[0], last_rank = tuples[0, _RANK] != last_rank, tuples[-1, _RANK]
        yield tuples, is_new_rank
