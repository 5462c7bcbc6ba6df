"""Task-local arrays and a priority queue that spill to disk when they exceed a memory budget."""

import os
import struct
import sys
import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from registrum.llm.arrays import changes

# Memory overhead per array, excluding its data.
_ARRAY_BYTES = 128
# The header of a spilled run holds the offset of the bucket's next run, then this run's size.
_LINK = struct.Struct("q")
_RUN_HEADER = struct.Struct("qq")


@dataclass(frozen=True)
class SpillWorkspace:
    """A memory budget and a mounted `folder` to spill to when the budget is exceeded.

    Spill files are anonymous, so they are cleaned up even if the task fails. Without a folder,
    everything stays in memory.
    """

    folder: str | None
    memory_bytes: int

    @property
    def share(self) -> int:
        """Spill threshold in bytes for a single array or queue."""
        return self.memory_bytes // 8 if self.folder else sys.maxsize

    @property
    def block(self) -> int:
        """Number of items to process per block."""
        return max(self.memory_bytes // 1024, 6)

    def file(self) -> BinaryIO:
        os.makedirs(self.folder, exist_ok=True)
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the spill threshold."""
        if size * np.dtype(dtype).itemsize <= self.share:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def tape(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate blocks of one dtype, memory-mapping results above the spill threshold."""
        blocks, buffered, total_bytes = iter(blocks), [], 0
        for block in blocks:
            buffered.append(block)
            if (total_bytes := total_bytes + block.nbytes) > self.share:
                break
        else:
            return np.concatenate(buffered) if buffered else np.empty(0, np.int64)
        with self.file() as file:
            file.writelines(chunk.tobytes() for chunk in buffered)
            buffered.clear()
            file.writelines(chunk.tobytes() for chunk in blocks)
            file.flush()
            return np.asarray(np.memmap(file, block.dtype, "r")).reshape(
                -1, *block.shape[1:]
            )

    def spans(self, size: int) -> list[slice]:
        """Split `range(size)` into block-sized slices."""
        return [slice(i, min(i + self.block, size)) for i in range(0, size, self.block)]

    def read(self, array: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over an array in blocks."""
        return (array[span] for span in self.spans(len(array)))


class BucketQueue:
    """A monotone priority queue of integer tuples, ordered by bucket and FIFO within a bucket.

    When the queue exceeds the spill threshold, each bucket's buffered tuples are written to disk as
    one run. Every tuple is written at most once. A bucket's runs form an on-disk linked list, so
    only the head and tail offsets are kept in memory.
    """

    def __init__(self, workspace: SpillWorkspace, width: int, dtype: DTypeLike):
        self._workspace = workspace
        self._width = width
        self._dtype = dtype
        self._waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        self._runs: dict[int, tuple[int, int]] = {}
        self._held = 0
        self._file: BinaryIO | None = None

    def push(self, buckets: np.ndarray, tuples: np.ndarray) -> None:
        """Enqueue tuples, which must already be grouped by bucket."""
        for start, stop in pairwise(
            [*np.flatnonzero(changes(buckets)).tolist(), len(tuples)]
        ):
            chunk = tuples[start:stop].copy()
            self._waiting[int(buckets[start])].append(chunk)
            self._held += chunk.nbytes + _ARRAY_BYTES
        if self._held > self._workspace.share:
            self._spill()

    def pop(self, bucket: int) -> np.ndarray:
        """Dequeue at least one block of a bucket's oldest tuples, or all if fewer remain."""
        chunks = [np.empty((0, self._width), self._dtype)]
        remaining = self._workspace.block
        while remaining > 0 and bucket in self._runs:
            chunks.append(self._read_run(bucket))
            remaining -= len(chunks[-1])
        for chunk in self._waiting.pop(bucket, ()):
            if remaining > 0:
                chunks.append(chunk)
                remaining -= len(chunk)
                self._held -= chunk.nbytes + _ARRAY_BYTES
            else:
                self._waiting[bucket].append(chunk)
        return chunks[1] if len(chunks) == 2 else np.concatenate(chunks)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _read_run(self, bucket: int) -> np.ndarray:
        head, tail = self._runs.pop(bucket)
        self._file.seek(head)
        next_offset, size = _RUN_HEADER.unpack(self._file.read(_RUN_HEADER.size))
        if head != tail:
            self._runs[bucket] = next_offset, tail
        self._file.readinto(run := bytearray(size))
        return np.frombuffer(run, self._dtype).reshape(-1, self._width)

    def _spill(self) -> None:
        file = self._file = self._file or self._workspace.file()
        for bucket, chunks in self._waiting.items():
            offset = file.seek(0, os.SEEK_END)
            run = np.concatenate(chunks).tobytes()
            file.writelines([_RUN_HEADER.pack(0, len(run)), run])
            head, tail = self._runs.get(bucket, (offset, offset))
            if tail != offset:
                file.seek(tail)
                file.write(_LINK.pack(offset))
            self._runs[bucket] = head, offset
        self._waiting.clear()
        self._held = 0
