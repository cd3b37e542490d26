"""Texts, words and hashes as flat NumPy arrays, for the work inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.runtime import Batches

# 2^64 divided by the golden ratio: the usual odd step between the inputs of a 64-bit mixer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# For each byte, whether it belongs to a word: anything but ASCII white space, or only letters and digits.
# Bytes beyond ASCII count as letters.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the finaliser of SplitMix64)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end: the group of each element, and its index within the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def split_batches(
    batches: Batches, column: str, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Batches:
    """Cut batches so that each holds at most `max_bytes` of `column`, or else a single row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(batch):
            fitting = (
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_bytes, "right"
                )
                - start
            )
            count = min(max(int(fitting), 1), max_rows)
            yield batch.slice(start, count)
            start += count


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets between which each text lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """The words of several texts. Those of text i are numbered from `bounds[i]` to before `bounds[i + 1]`."""

    # The eight bytes from each position of the texts on, as one number.
    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(cls, data: np.ndarray, offsets: np.ndarray, alphabet: bytes) -> "Words":
        """The longest runs of bytes of the `alphabet` within each text of `flat_bytes`."""
        raw = data.tobytes()
        inside = np.frombuffer(raw.translate(alphabet), bool)
        continued = np.zeros(len(data) + 1, bool)
        continued[1:-1] = inside[:-1] & inside[1:]
        continued[offsets] = False
        starts = np.flatnonzero(inside & ~continued[:-1])
        lengths = np.flatnonzero(inside & ~continued[1:]) + 1 - starts
        octets = np.ndarray(len(data), "<u8", raw + bytes(8), strides=(1,))
        return cls(octets, starts, lengths, np.searchsorted(starts, offsets))

    def prefixes(self, size: int) -> np.ndarray:
        """The first `size` bytes of each word, eight at most, as a number."""
        return (
            self.octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self.prefixes(8) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long = np.flatnonzero(self.lengths > 8)
        which, index = expand_group_indices((self.lengths[long] - 1) // 8)
        word, skipped = long[which], 8 * (index + 1)
        rest = (
            self.octets[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - skipped, 8)]
        )
        np.add.at(hashes, word, mix64(rest - skipped.astype(np.uint64) * GOLDEN_GAMMA))
        return mix64(hashes)
