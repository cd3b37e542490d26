"""Find the repeated windows among the fragments of one shard.

Fragments are concatenated into fixed-size cells, padded so that each anchor is aligned to a cell boundary. Equal
windows have their anchor at the same offset, so they split into cells identically. The suffix array therefore only
needs the cell-aligned suffixes, with each cell as one symbol. The few bytes of a window that precede its first full
cell are compared last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from erario.llm.arrays import split_batches
from erario.llm.repeats.induced_sort import build_suffix_array, build_reduced_text
from erario.llm.runtime import Batches
from erario.llm.spill import memory_map, make_records, external_sort, create_spill_file

KEY_BYTES = 16
CELLS_PER_WINDOW = 12


def search_shard(batches: Batches, width: int, memory: int) -> Batches:
    """Yield spans (`key`, `start`, `end`) that cover exactly the bytes of repeated windows in the given fragments."""
    shard = _Shard(batches, width)
    for positions, lcp_bytes in shard.similar_suffixes(memory):
        yield shard.repeated_spans(positions, lcp_bytes)


class _Shard:
    """Disk-backed arrays holding the cells of all fragments, and each fragment's key and start and end offsets."""

    def __init__(self, batches: Batches, width: int):
        self.width = width
        self.cell = max(1, width // CELLS_PER_WINDOW)
        with create_spill_file() as cells_file, create_spill_file() as keys_file, create_spill_file() as offsets_file:
            for batch in split_batches(batches, "content"):
                columns = (
                    batch[name].to_pylist()
                    for name in ("key", "content", "anchor_at", "copies")
                )
                for key, content, anchor_offset, copies in zip(*columns):
                    padding = -anchor_offset % self.cell
                    # Two copies are enough to give each suffix of a duplicated fragment an equal neighbour.
                    for _ in range(min(copies, 2)):
                        start = cells_file.tell() + padding
                        cells_file.write(
                            bytes(padding)
                            + content
                            + bytes(-(padding + len(content)) % self.cell)
                        )
                        keys_file.write(key)
                        offsets_file.write(
                            np.array([start, start + len(content)], np.int64)
                        )
            cells_file.write(bytes(self.cell))
            self.cells = memory_map(cells_file, np.uint8).reshape(-1, self.cell)
            self.keys = memory_map(keys_file, f"V{KEY_BYTES}")
            self.begins, self.ends = memory_map(offsets_file, np.int64).reshape(-1, 2).T

    def similar_suffixes(self, memory: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield complete runs of the suffix array whose common prefix has enough cells for a window.

        Each item holds the suffix positions and the longest common prefix (LCP) of adjacent suffixes, in bytes.
        """
        min_lcp_cells = (self.width - self.cell + 1) // self.cell
        pending = np.empty((3, 0), np.int64)
        for chunk in build_suffix_array(
            build_reduced_text(self._name_cells(memory), memory), memory
        ):
            pending = np.concatenate([pending, np.stack(chunk)], axis=1)
            last_run_end = (
                np.flatnonzero(pending[2] < min_lcp_cells).max(initial=-1) + 1
            )
            runs = pending[:, :last_run_end]
            pending = pending[:, last_run_end:]
            is_candidate = runs[2] >= min_lcp_cells
            if is_candidate.any():
                positions, neighbours, lcp_cells = runs[
                    :, is_candidate | np.roll(is_candidate, 1)
                ]
                extra_bytes = _common_prefix_lengths(
                    self.cells[positions + lcp_cells],
                    self.cells[neighbours + lcp_cells],
                )
                yield positions, lcp_cells * self.cell + extra_bytes

    def repeated_spans(
        self, positions: np.ndarray, lcp_bytes: np.ndarray
    ) -> pa.RecordBatch:
        """Return, per fragment, the span of the repeated windows that start within one cell before these suffixes."""
        num_suffixes = len(positions)
        starts = positions * self.cell
        fragment_ids = self.ends.searchsorted(starts, "right")
        bytes_before = starts - self.begins[fragment_ids]
        bytes_after = self.ends[fragment_ids] - starts

        reversed_cells = np.ascontiguousarray(self.cells[positions - 1, ::-1])
        order = np.argsort(reversed_cells.view(f"S{self.cell}").ravel())
        backward_lcp = _common_prefix_lengths(
            reversed_cells[order], reversed_cells[np.roll(order, 1)]
        )
        ranks = np.argsort(order)
        forward_lcp = np.roll(lcp_bytes, 1)

        first_start = np.full(num_suffixes, np.iinfo(np.int64).max)
        last_start = np.full(num_suffixes, -1)
        for shift in range(self.cell):
            in_bounds = np.flatnonzero(
                (bytes_before >= shift) & (bytes_after >= self.width - shift)
            )
            head_ids = np.cumsum(backward_lcp < shift)[ranks[in_bounds]]
            tail_ids = np.cumsum(forward_lcp < self.width - shift)[in_bounds]
            _, window_ids, counts = np.unique(
                tail_ids * (num_suffixes + 1) + head_ids,
                return_inverse=True,
                return_counts=True,
            )
            repeated = in_bounds[counts[window_ids] > 1]
            first_start[repeated] = bytes_before[repeated] - shift
            last_start[repeated] = np.maximum(
                last_start[repeated], first_start[repeated]
            )

        # Every window of a fragment contains its anchor, so the repeated windows form one contiguous span.
        matches = np.flatnonzero(last_start >= 0)
        matches = matches[np.argsort(fragment_ids[matches])]
        matched_fragment_ids, group_starts = np.unique(
            fragment_ids[matches], return_index=True
        )
        return pa.record_batch(
            {
                "key": pa.array(self.keys[matched_fragment_ids].tolist(), pa.binary()),
                "start": np.minimum.reduceat(first_start[matches], group_starts),
                "end": np.maximum.reduceat(last_start[matches], group_starts)
                + self.width,
            }
        )

    def _name_cells(self, memory: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cell positions and their dense ranks in lexicographic byte order, starting at 1."""
        contents = self.cells[:-1].view(f"S{self.cell}").ravel()
        record_dtype = np.dtype([("key", contents.dtype), ("position", np.int32)])
        ranges = (
            np.arange(start, min(start + memory, len(contents)))
            for start in range(0, len(contents), memory)
        )
        chunks = (
            make_records(record_dtype, key=contents[positions], position=positions)
            for positions in ranges
        )
        last_key, last_rank = None, 0
        for chunk in external_sort(chunks, memory):
            keys = chunk["key"]
            ranks = last_rank + np.cumsum(
                np.append(bytes(keys[0]) != last_key, keys[1:] != keys[:-1])
            )
            yield chunk["position"], ranks
            last_key, last_rank = bytes(keys[-1]), ranks[-1]


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each pair of rows."""
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
