"""Split texts into fragments so that identical windows can be partitioned to the same shard.

A window's *anchor* is its minimizer: the substring with the lowest hash among those `slack` bytes shorter than the
window. It depends only on the window's bytes. Consecutive windows usually share an anchor, and those that do form a
*fragment*. Every window of a text therefore belongs to exactly one fragment.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from erario.llm.arrays import flatten_text_bytes, mix64, split_batches
from erario.llm.runtime import Batches

FRAGMENT_LOCATION_SCHEMA = "key binary, copies long, start int, length int, anchor_at int, anchor long, fragment binary"
FRAGMENT_SCHEMA = "key binary, copies long, anchor_at int, anchor long, crowded boolean, content binary"

_WINDOWS_PER_CHUNK = 1 << 15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def locate_fragments(batches: Batches, width: int, slack: int) -> Batches:
    """Yield the location, hash and anchor hash of every fragment in `content`, as `FRAGMENT_LOCATION_SCHEMA` rows."""
    for batch in split_batches(batches, "content"):
        data, offsets = flatten_text_bytes(batch["content"])
        if len(data) < width:
            continue
        change_points, anchors = _find_anchor_changes(data, width, slack)
        boundaries = np.union1d(
            change_points, np.concatenate([offsets, np.maximum(offsets - width + 1, 0)])
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        within_text = boundaries[1:] + width - 1 <= offsets[rows + 1]
        starts, stops, rows = (
            boundaries[:-1][within_text],
            boundaries[1:][within_text] + width - 1,
            rows[within_text],
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        view = memoryview(data)
        anchor_hashes = [
            xxh3_64_intdigest(view[start : start + width - slack]) >> 1
            for start in anchors.tolist()
        ]
        fragment_hashes = [
            xxh3_128_digest(view[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "copies": batch["copies"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (stops - starts).astype(np.int32),
                "anchor_at": (anchors - starts).astype(np.int32),
                "anchor": pa.array(anchor_hashes, pa.int64()),
                "fragment": pa.array(fragment_hashes, pa.binary()),
            }
        )


def cut_fragments(batches: Batches) -> Batches:
    """Extract the fragments listed in each row's `wanted` column from its `content`, as `FRAGMENT_SCHEMA` rows."""
    for batch in split_batches(batches, "content"):
        contents, locations = batch["content"].to_pylist(), batch["wanted"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        ).tolist()
        spans = zip(
            rows,
            locations.field("start").to_pylist(),
            locations.field("length").to_pylist(),
        )
        yield pa.record_batch(
            {
                "key": locations.field("fragment"),
                **{
                    name: locations.field(name)
                    for name in ("copies", "anchor_at", "anchor", "crowded")
                },
                "content": pa.array(
                    [
                        contents[row][start : start + length]
                        for row, start, length in spans
                    ],
                    pa.binary(),
                ),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, width: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor differs from the previous window's, and of those anchors."""
    windows, anchors, prev_minimizer = [], [], -1
    for start in range(0, len(data) - width + 1, _WINDOWS_PER_CHUNK):
        hashes = _BYTE_HASHES.take(data[start : start + _WINDOWS_PER_CHUNK + width - 1])
        for shift in _doubling_shifts(width - slack):
            hashes = hashes[:-shift] * 0x9E3779B1 + hashes[shift:]
            hashes ^= hashes >> 15
        # Pack the position into the low bits, so the minimum also gives the argmin and ties resolve to the leftmost.
        minimizers = hashes.astype(np.int64) << 31 | np.arange(
            start, start + len(hashes)
        )
        for shift in _doubling_shifts(slack + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        changed = np.flatnonzero(
            np.append(
                minimizers[0] != prev_minimizer, minimizers[1:] != minimizers[:-1]
            )
        )
        windows.append(start + changed)
        anchors.append(minimizers[changed] % 2**31)
        prev_minimizer = minimizers[-1]
    return np.concatenate(windows), np.concatenate(anchors)


def _doubling_shifts(length: int) -> list[int]:
    """Return the shifts that grow a span from 1 to `length`, when each step merges it with the span at that shift."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]
