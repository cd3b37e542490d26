"""Documents as pieces of token ids."""

import json
import os
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from erario.llm.arrays import flatten_text_bytes, split_batches
from erario.llm.documents import document_id, valid_utf8_text
from erario.llm.packing.plain_words import TOKEN_ID_DTYPE, FastWordEncoder
from erario.llm.runtime import Batches, map_batches

# What a Python worker spends at most on remembering the ids of words, and about what an entry costs beside its bytes.
_CACHE_BYTES, _ENTRY_BYTES = 128 << 20, 130
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's  a\tmade-up\nprobe ,\x0bno. 12 Über\r\n"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenise every whole text, close it with `end_id`, and cut it into pieces only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before it), `length`, and `ids` as little-endian
    unsigned 32-bit numbers. A null or empty text is the end id alone, and a repeated row gives its pieces again.
    `tokenizer_file` is a definition for the `tokenizers` library, and need exist only where this is called.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return map_batches(
        docs.select(document_id(), valid_utf8_text()),
        partial(
            _tokenize_and_chunk, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _CachingEncoder:
    """A tokenizer that looks up each word only once, if it is of the kind that treats every word on its own."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        self._held = 0
        parts = json.loads(definition)
        self._plain = (
            FastWordEncoder(self._tokenizer) if FastWordEncoder.suits(parts) else None
        )
        special = [token for token in parts["added_tokens"] if token["special"]]
        by_word = parts["model"].get("end_of_word_suffix") and special
        if by_word and self._ids(_PROBE_TEXT.encode()) == b"".join(
            map(self._ids, _PROBE_TEXT.encode().split())
        ):
            self._separator = f" {special[0]['content']} ".encode()
            self._separator_id = special[0]["id"]
        else:
            self._separator = self._separator_id = None

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._separator is None:
            return [self._ids(text) for text in texts.cast(pa.binary()).to_pylist()]
        # Arrow finds the distinct words and puts the ids in order, so Python sees each word once per batch.
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        by_word = (
            self._plain.encode(words)
            if self._plain
            else pa.nulls(len(words), pa.binary())
        )
        by_word = pc.replace_with_mask(
            by_word, by_word.is_null(), self._look_up(words.filter(by_word.is_null()))
        )
        ids, ends = flatten_text_bytes(
            by_word.cast(pa.large_binary()).take(coded.indices)
        )
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(ends[split.offsets.to_numpy()].tolist())
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words of any kind, by all steps of the tokenizer."""
        if self._held > _CACHE_BYTES:
            self._known, self._held = {}, 0
        distinct = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        for new in batched(
            filterfalse(self._known.__contains__, distinct), _WORDS_PER_CALL
        ):
            self._learn(new)
        return pa.array(list(map(self._known.get, distinct)), pa.binary())

    def _learn(self, words: Sequence[bytes]) -> None:
        """A call costs more than a word, so many words go in one call, kept apart by a special token."""
        together = self._ids(self._separator.join(words))
        cuts = (
            np.flatnonzero(
                np.frombuffer(together, TOKEN_ID_DTYPE) == self._separator_id
            )
            * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        if len(cuts) == len(words) - 1:
            starts = [0, *(cut + TOKEN_ID_DTYPE.itemsize for cut in cuts)]
            self._known.update(
                zip(
                    words,
                    (
                        together[start:stop]
                        for start, stop in zip(starts, [*cuts, None])
                    ),
                )
            )
        else:
            self._known.update(zip(words, map(self._ids, words)))
        self._held += len(together) + sum(map(len, words)) + _ENTRY_BYTES * len(words)

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # A task has one core, so the tokenizer's own threads would only wait for one another.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _tokenize_and_chunk(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    encoder = _get_encoder(definition.value)
    end = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    size = capacity * TOKEN_ID_DTYPE.itemsize
    for batch in split_batches(batches, "text", max_bytes=1 << 23):
        documents = [ids + end for ids in encoder.encode(batch["text"])]
        places = [
            (row, start)
            for row, ids in enumerate(documents)
            for start in range(0, len(ids), size)
        ]
        pieces = [documents[row][start : start + size] for row, start in places]
        rows, starts = np.array(places).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": pa.array(starts // size, pa.int32()),
                "start": starts // TOKEN_ID_DTYPE.itemsize,
                "length": [len(piece) // TOKEN_ID_DTYPE.itemsize for piece in pieces],
                "ids": pa.array(pieces, pa.binary()),
            }
        )
