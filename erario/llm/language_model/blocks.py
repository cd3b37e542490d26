"""Encode texts as symbols, in blocks that each need only a bounded number of emission matrix rows.

Each block is dictionary-encoded, so only its distinct words are joined to the vocabulary rather than every occurrence.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import flatten_text_bytes, split_batches
from erario.llm.language_model.vocabulary import END_TOKEN, Vocabulary
from erario.llm.runtime import (
    Batches,
    map_batches,
    map_cogroups,
    store,
    materialize_bucketed,
)
from erario.sources.scratch import create_scratch_folder, scratch_scope

PLACE_TYPE = np.dtype("<u4")

# Block size at which a new block starts, and the overhead counted per word or text on top of its content.
_BLOCK_BYTES, _ROW_BYTES = 1 << 26, 32
# Target average number of rows requested from one vocabulary partition, summed over all blocks.
_REQUESTS_PER_PART = 1 << 17


@dataclass(frozen=True)
class EncodedCorpus:
    """A materialized corpus, with texts grouped into blocks and the vocabulary range-partitioned by symbol.

    `texts` has `block`, `doc_id`, `held_out`, `n_known`, `log_counts` and `places` (each token's index into the
    block's symbols). `requests` lists those symbols, ordered by `held_out` and `part`, with `places` holding their
    offsets within the partition. Its `held_out` flag marks symbols that occur in no training text of the `block`.
    `parts` has the `unigram` probabilities for each `part`.

    `texts` is bucketed by `block` and the other two by `part`, so training iterations do not have to shuffle them.
    """

    texts: DataFrame
    requests: DataFrame
    parts: DataFrame
    part_size: int
    part_count: int
    # See the fields of the same name in `Vocabulary`.
    tokens: int
    mass: int
    symbol_mass: int


def encode_texts(texts: DataFrame, words: int | None = None) -> EncodedCorpus:
    """Build a vocabulary from each `text` that is not `held_out`, optionally capped at `words`, and encode all texts."""
    blocks_folder, requests_folder, parts_folder = (
        create_scratch_folder(texts.sparkSession) for _ in range(3)
    )
    with scratch_scope():
        schema = "block long, doc_id long, held_out boolean, codes binary, token binary, code int, count long"
        encoded = store(
            map_batches(texts, partial(_encode_blocks, max_bytes=_BLOCK_BYTES), schema)
        )
        entries = encoded.filter(F.col("token").isNotNull())
        token_counts = (
            entries.filter(F.col("count") > 0)
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary.most_frequent(store(token_counts), words)
        entries = store(vocabulary.look_up(entries.select("block", "code", "token")))
        entry_count, block_count = entries.agg(
            F.count("*"), F.count_if(F.col("code") == 0)
        ).first()
        part_size = math.ceil(vocabulary.size / (entry_count // _REQUESTS_PER_PART + 1))
        part_count = math.ceil(vocabulary.size / part_size)

        blocks = map_cogroups(
            encoded.filter(F.col("codes").isNotNull()).select(
                "block", "doc_id", "held_out", "codes"
            ),
            entries,
            "block",
            partial(_build_block_symbols, part_size=part_size),
            "block long, held_out boolean, places binary, doc_id long, n_known long, log_counts double, part long",
        )
        blocks = materialize_bucketed(blocks, "block", block_count, blocks_folder)
        requests = blocks.filter(F.col("part").isNotNull()).select(
            "block", "held_out", "part", "places"
        )
        probabilities = F.sort_array(F.collect_list(F.struct("symbol", "probability")))[
            "probability"
        ]
        parts = vocabulary.unigram().groupBy(
            F.floor(F.col("symbol") / part_size).alias("part")
        )
        return EncodedCorpus(
            blocks.filter(F.col("part").isNull()).drop("part"),
            materialize_bucketed(
                requests.repartition("part"), "part", part_count, requests_folder
            ),
            materialize_bucketed(
                parts.agg(probabilities.alias("unigram")),
                "part",
                part_count,
                parts_folder,
            ),
            part_size,
            part_count,
            vocabulary.tokens,
            vocabulary.mass,
            vocabulary.symbol_mass,
        )


def pack_rows(rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `rows` into consecutive groups of the given `lengths` and pack each group into one binary value."""
    offsets = np.append(0, np.cumsum(lengths)) * rows[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_rows(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values, returning their concatenated rows and the number of rows in each value."""
    data, offsets = flatten_text_bytes(
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    )
    return np.frombuffer(data, dtype), np.diff(offsets) // dtype.itemsize


class _TokenizedBatch(NamedTuple):
    """A batch of tokenized texts: their metadata columns, concatenated `words`, and per-text word counts."""

    rows: pa.RecordBatch
    words: pa.DictionaryArray
    lengths: np.ndarray


def _tokenize_batch(batch: pa.RecordBatch) -> _TokenizedBatch:
    """Lowercase A-Z and split each text into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    words = word_lists.flatten().cast(pa.binary())
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    lengths = np.bincount(
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
        minlength=len(batch),
    )
    # Copy the columns, since a view would prevent the text buffers from being freed.
    metadata = batch.select(["doc_id", "held_out"]).take(np.arange(len(batch)))
    return _TokenizedBatch(
        metadata, words.filter(is_nonempty).dictionary_encode(), lengths
    )


def _iter_blocks(batches: Batches, max_bytes: int) -> Iterator[list[_TokenizedBatch]]:
    chunks, block_bytes = [], 0
    for chunk in map(
        _tokenize_batch, split_batches(batches, "text", max_bytes=max_bytes // 16)
    ):
        chunks.append(chunk)
        block_bytes += chunk.words.nbytes + _ROW_BYTES * (
            len(chunk.words.dictionary) + len(chunk.rows)
        )
        if block_bytes >= max_bytes:
            yield chunks
            chunks, block_bytes = [], 0
    if chunks:
        yield chunks


def _encode_blocks(batches: Batches, max_bytes: int) -> Batches:
    for block_id, chunks in enumerate(
        _iter_blocks(batches, max_bytes), TaskContext.get().partitionId() << 32
    ):
        yield from _concat_block_tables(
            block_id, *_dictionary_encode(chunks)
        ).to_batches(1 << 16)


def _dictionary_encode(chunks: Sequence[_TokenizedBatch]) -> tuple[pa.Table, pa.Table]:
    """Return the texts with their `codes`, and a dictionary of each `token` with its `code` and training `count`.

    Code 0 is the end-of-text token.
    """
    words = pa.chunked_array([chunk.words for chunk in chunks]).unify_dictionaries()
    texts = pa.Table.from_batches([chunk.rows for chunk in chunks])
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    codes = np.concatenate(
        [word_chunk.indices.to_numpy() + 1 for word_chunk in words.chunks]
    ).astype(PLACE_TYPE)
    codes = np.insert(codes, np.cumsum(lengths), 0)
    tokens = pa.concat_arrays([pa.array([END_TOKEN]), words.chunk(0).dictionary])
    counts = np.bincount(
        codes[np.repeat(~texts["held_out"].to_numpy(), lengths + 1)],
        minlength=len(tokens),
    )
    entries = pa.table(
        {
            "token": tokens,
            "code": np.arange(len(tokens), dtype=np.int32),
            "count": counts,
        }
    )
    return texts.append_column("codes", pack_rows(codes, lengths + 1)), entries


def _build_block_symbols(
    texts: pa.Table, entries: pa.Table, part_size: int
) -> pa.Table:
    """Build one block's rows of `EncodedCorpus.texts` and `EncodedCorpus.requests`."""
    entries = entries.drop_columns("block").sort_by("code")
    symbols = entries["symbol"].to_numpy()
    counts = entries["count"].to_numpy()
    codes, lengths = unpack_rows(texts["codes"], PLACE_TYPE)
    starts = np.cumsum(lengths) - lengths
    held_out_only = np.ones(len(symbols), bool)
    held_out_only[codes[np.repeat(~texts["held_out"].to_numpy(), lengths)]] = False

    part_count = symbols.max() // part_size + 1
    symbol_keys, symbol_indices = np.unique(
        symbols + held_out_only * part_count * part_size, return_inverse=True
    )
    part_keys, request_sizes = np.unique(symbol_keys // part_size, return_counts=True)
    text_columns = {
        "held_out": texts["held_out"],
        "places": pack_rows(symbol_indices.astype(PLACE_TYPE)[codes], lengths),
        "doc_id": texts["doc_id"],
        "n_known": np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64),
        "log_counts": np.add.reduceat(np.log10(counts + 1)[codes], starts),
    }
    part_offsets = pack_rows(
        (symbol_keys % part_size).astype(PLACE_TYPE), request_sizes
    )
    request_columns = {
        "held_out": part_keys >= part_count,
        "places": part_offsets,
        "part": part_keys % part_count,
    }
    return _concat_block_tables(
        texts["block"][0].as_py(), pa.table(text_columns), pa.table(request_columns)
    )


def _concat_block_tables(block_id: int, *tables: pa.Table) -> pa.Table:
    """Union the tables by name, filling missing columns with nulls, so one task can write them together."""
    combined = pa.concat_tables(tables, promote_options="default")
    return combined.add_column(0, "block", pa.array(np.full(len(combined), block_id)))
