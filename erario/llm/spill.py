"""Spill files and external sorting for data that does not fit in a task's memory.

Spill files are anonymous, private to one task, and created in the local directory that Spark uses for its own spills.
They are deleted when the task ends and a retried task creates new ones, so nothing depends on a particular executor.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# When a queue reaches this many sorted runs, it merges the shorter half of them into one.
MAX_RUNS = 64
_SAMPLES_PER_RUN = 256


def create_spill_file() -> BinaryIO:
    """Create an empty temporary file that is deleted on close."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    )


def memory_map(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    """Memory-map the file's contents as a read-only array that remains valid after `file.close()`."""
    file.flush()
    return np.frombuffer(
        mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) if file.tell() else b"",
        dtype,
    )


def spill_to_disk(chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
    """Write the chunks to a spill file and return them as one read-only, memory-mapped array."""
    with create_spill_file() as file:
        for chunk in chunks:
            file.write(np.ascontiguousarray(chunk, dtype).view(np.uint8))
        return memory_map(file, dtype)


def make_records(dtype: DTypeLike, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array with the length of the first of `fields`. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays of the same dtype as raw bytes, which is much faster than field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


class ExternalPriorityQueue:
    """A priority queue that pops batches by ascending `key`. Above `memory` records, it spills sorted runs to disk."""

    def __init__(self, memory: int):
        self._memory = memory
        self._fresh: list[np.ndarray] = []
        self._runs: list[np.ndarray] = []

    def __bool__(self) -> bool:
        return bool(self._fresh or self._runs)

    def push(self, chunk: np.ndarray) -> None:
        """Add records in any order."""
        if len(chunk):
            self._fresh.append(chunk)
        if sum(map(len, self._fresh)) > self._memory:
            self._runs.append(
                spill_to_disk([_concat_and_sort(self._fresh)], chunk.dtype)
            )
            self._fresh = []
        if len(self._runs) >= MAX_RUNS:
            self._runs.sort(key=len)
            merge_queue = ExternalPriorityQueue(self._memory)
            merge_queue._runs = self._runs[: MAX_RUNS // 2]
            self._runs[: MAX_RUNS // 2] = [
                spill_to_disk(merge_queue.drain(), chunk.dtype)
            ]

    def pop(self) -> np.ndarray:
        """Remove about `memory` of the smallest records, and return them in order. The queue must not be empty."""
        in_memory_runs = [_concat_and_sort(self._fresh)] if self._fresh else []
        runs = in_memory_runs + self._runs
        stride = max(1, self._memory // _SAMPLES_PER_RUN)
        samples = np.sort(
            np.concatenate(
                [run["key"][stride - 1 : self._memory : stride] for run in runs]
            )
        )
        pivot = samples[self._memory // stride - 1 :][:1]
        splits = [
            (
                run["key"][: self._memory].searchsorted(pivot, "right")[0]
                if len(pivot)
                else len(run)
            )
            for run in runs
        ]
        remainders = [run[split:] for run, split in zip(runs, splits)]
        self._fresh = [
            remainder
            for remainder in remainders[: len(in_memory_runs)]
            if len(remainder)
        ]
        self._runs = [
            remainder
            for remainder in remainders[len(in_memory_runs) :]
            if len(remainder)
        ]
        return _concat_and_sort([run[:split] for run, split in zip(runs, splits)])

    def drain(self) -> Iterator[np.ndarray]:
        """Pop batches until the queue is empty. Records may be pushed during iteration."""
        while self:
            yield self.pop()


def external_sort(chunks: Iterable[np.ndarray], memory: int) -> Iterator[np.ndarray]:
    """Sort records by ascending `key` and return them in chunks, keeping about `memory` records in memory at a time."""
    queue = ExternalPriorityQueue(memory)
    for chunk in chunks:
        queue.push(chunk)
    return queue.drain()


def _concat_and_sort(chunks: list[np.ndarray]) -> np.ndarray:
    records = concat_records(chunks)
    return records.take(np.argsort(records["key"], kind="stable"))
