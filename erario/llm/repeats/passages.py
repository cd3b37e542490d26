"""Spark job for suffix-array substring deduplication: partition fragments into shards and remove repeated spans."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import split_batches
from erario.llm.documents import document_id, text_or_empty
from erario.llm.repeats.fragments import (
    FRAGMENT_SCHEMA,
    FRAGMENT_LOCATION_SCHEMA,
    cut_fragments,
    locate_fragments,
)
from erario.llm.repeats.shards import KEY_BYTES, search_shard
from erario.llm.runtime import Batches, map_batches, store, stores_only_result
from erario.operators.joins import join_on

_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    docs: DataFrame, width: int = 400, crowd: int = 256, memory: int = 1 << 17
) -> DataFrame:
    """Remove every substring of `width` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, the maximal `removed` spans (`start` inclusive, `end`
    exclusive), and the concatenated `kept` bytes, which may start or end in the middle of a character.

    All occurrences are removed, including the first, even if they overlap, are in the same text or are in duplicate
    rows. Matches never cross text boundaries. Null, empty and short texts lose no bytes, and ids do not affect matching.

    Each shuffle partition is one shard, sorted externally about `memory` suffixes at a time. An anchor with more than
    `crowd` distinct fragments is treated as skewed and split across shards. Neither setting affects the result.
    """
    if width < 1 or crowd < 1:
        raise ValueError("width and crowd must be positive")
    content = text_or_empty().cast("binary")
    content_hash = F.unhex(F.substring(F.sha2(content, 256), 1, 2 * KEY_BYTES))
    texts = docs.select(
        document_id(), content_hash.alias("key"), content.alias("content")
    )
    texts_with_counts = texts.select(
        "key", "content", F.lit(1).cast("long").alias("copies")
    )
    spans = _find_repeated_spans(
        texts_with_counts, width, (width * 3 // 4, width // 16, 0), crowd, memory
    )
    spans_by_text = (
        spans.distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans"))
    )
    return map_batches(
        join_on(texts, spans_by_text, ["key"]).drop("key"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


@stores_only_result
def _find_repeated_spans(
    texts: DataFrame, width: int, slacks: Sequence[int], crowd: int, memory: int
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) covering the repeated windows. Each input row counts `copies` times.

    A passage shared by many texts skews its anchor, because the fragments around it all differ. Those fragments contain
    every occurrence of their windows, so they are processed recursively as separate texts, with longer anchors. At the
    last level each anchor is a whole window, so it cannot be skewed.
    """
    locations = store(
        map_batches(
            texts,
            partial(locate_fragments, width=width, slack=slacks[0]),
            FRAGMENT_LOCATION_SCHEMA,
        )
    )
    fragments = store(
        _fragments_with_shared_anchor(texts, locations, crowd if slacks[0] else None)
    )
    shards = fragments.filter(~F.col("crowded")).repartition("anchor")
    spans = map_batches(
        shards,
        partial(search_shard, width=width, memory=memory),
        "key binary, start long, end long",
    )
    skewed_fragments = fragments.filter("crowded").select(texts.columns)
    if not skewed_fragments.isEmpty():
        spans = spans.union(
            _find_repeated_spans(skewed_fragments, width, slacks[1:], crowd, memory)
        )
    fragment_spans = (
        spans.groupBy("key")
        .agg(F.min("start"), F.max("end"))
        .toDF("fragment", "from", "to")
    )
    return join_on(locations, fragment_spans, ["fragment"], "inner").select(
        "key",
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("start") + F.col("to")).alias("end"),
    )


def _fragments_with_shared_anchor(
    texts: DataFrame, locations: DataFrame, crowd: int | None
) -> DataFrame:
    """Return the distinct fragments whose anchor occurs more than once. Only these can contain a repeated window."""
    location = F.struct("key", "start", "length", "anchor_at")
    distinct_fragments = locations.groupBy("anchor", "fragment").agg(
        F.sum("copies").alias("copies"), F.min(location).alias("place")
    )
    is_skewed = F.count("*") > crowd if crowd else F.lit(False)
    anchor_stats = distinct_fragments.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"), is_skewed.alias("crowded")
    )
    candidates = join_on(
        distinct_fragments,
        anchor_stats.filter(F.col("occurrences") > 1),
        ["anchor"],
        "inner",
    )
    fields = F.struct(
        "fragment",
        "copies",
        "anchor",
        "crowded",
        "place.start",
        "place.length",
        "place.anchor_at",
    )
    candidates_by_text = candidates.groupBy("place.key").agg(
        F.collect_list(fields).alias("wanted")
    )
    source_texts = (
        texts.select("key", "content")
        .dropDuplicates(["key"])
        .join(candidates_by_text, "key")
    )
    return map_batches(
        source_texts.select("content", "wanted"), cut_fragments, FRAGMENT_SCHEMA
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches, "content"):
        contents = batch["content"].to_pylist()
        removed_spans = [_merge(spans or ()) for spans in batch["spans"].to_pylist()]
        kept_contents = []
        for content, spans in zip(contents, removed_spans):
            offsets = [0, *(offset for span in spans for offset in span), len(content)]
            kept_contents.append(
                b"".join(
                    content[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "removed": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                "kept": pa.array(kept_contents, pa.binary()),
            }
        )


def _merge(spans: Sequence[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
