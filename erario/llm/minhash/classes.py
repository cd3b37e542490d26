"""Group near-duplicate documents into clusters and deduplicate them."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from erario.llm.arrays import split_batches
from erario.llm.documents import (
    IDENTITY,
    broadcast_if_small,
    identity_columns,
    filter_kept_documents,
    valid_utf8_text,
    materialize_with_row_ids,
)
from erario.llm.minhash.buckets import cluster_lsh_buckets
from erario.llm.minhash.darts import (
    compute_band_keys,
    compute_dart_signatures,
    weighted_shingles,
)
from erario.llm.runtime import Batches, map_batches, store, stores_only_result
from erario.operators.joins import join_on


@stores_only_result
def find_near_copies(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Near-duplicates have a weighted Jaccard similarity of at least `threshold` on shingles of `words` lowercase words.
    Every edge is verified against the texts. With the default bands, the false negative rate is 1 in 17,000 at
    similarity 0.8 and negligible at 0.9.

    Returns one row per input row: `doc_id`, `text_hash`, `class_id`, `class_size` and `kept`. The row with the smallest
    ID (nulls last) provides the cluster's `class_id` and is the only one kept, even among identical rows. Texts shorter
    than `words` words match only if all their words match; null, empty and blank texts form a single cluster.
    """
    signature_fn = partial(
        _compute_signatures, words=words, bands=bands, band_size=band_size
    )
    texts = docs.select(*identity_columns(), valid_utf8_text())
    schema = "doc_id long, text_hash long, shingles binary, weight double, buckets array<long>"
    signatures = materialize_with_row_ids(map_batches(texts, signature_fn, schema))

    # Collapse rows with identical shingles into one node, represented by the first row.
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), *IDENTITY, "row")
    ).alias("first")
    node_aggs = (
        F.count("*").alias("rows"),
        F.first("weight").alias("weight"),
        F.first("buckets").alias("buckets"),
    )
    nodes = store(
        signatures.groupBy("shingles")
        .agg(first_row, *node_aggs)
        .withColumn("node", F.col("first.row"))
    )

    bucket_entries = nodes.select(
        F.explode("buckets").alias("bucket"), "node", "weight"
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket")
    )
    members = store(join_on(bucket_entries, shared_buckets, ["bucket"], "left_semi"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.doc_id", "first.text_hash"
    )
    candidate_texts = join_on(
        texts,
        broadcast_if_small(store(candidates)),
        IDENTITY,
        "inner",
        nulls_match=True,
    )
    groups = cluster_lsh_buckets(
        members,
        store(candidate_texts.select("node", "text").distinct()),
        words,
        threshold,
    )

    grouped = join_on(
        nodes.select("node", "shingles", "first", "rows"), groups, ["node"]
    )
    grouped = grouped.withColumn("group", F.coalesce("group", "node"))
    clusters = grouped.groupBy("group").agg(
        F.min("first").alias("keeper"), F.sum("rows").alias("class_size")
    )
    clusters_by_shingles = join_on(
        grouped.select("shingles", "group"), clusters, ["group"], "inner"
    )
    return join_on(signatures, clusters_by_shingles, ["shingles"], "inner").select(
        *IDENTITY,
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Remove near-duplicates, returning the rows that `find_near_copies` marks as `kept` with all their columns."""
    return filter_kept_documents(docs, find_near_copies(docs, **options))


def _compute_signatures(
    batches: Batches, words: int, bands: int, band_size: int
) -> Batches:
    for batch in split_batches(batches, "text", max_bytes=1 << 22):
        digests, weights, buckets = [], [], []
        # Each document needs over a thousand darts, so process small chunks that fit in the CPU cache.
        for chunk in split_batches([batch], "text", max_bytes=1 << 17, max_rows=16):
            sets = weighted_shingles(chunk["text"], words)
            digests += [
                xxh3_128_digest(b"".join(map(np.ndarray.tobytes, arrays)))
                for arrays in sets.split()
            ]
            weights.append(sets.totals())
            buckets.append(
                compute_band_keys(
                    compute_dart_signatures(sets, bands * band_size), bands
                ).ravel()
            )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in IDENTITY},
                "shingles": pa.array(digests, pa.binary()),
                "weight": np.concatenate(weights),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * bands, np.concatenate(buckets)
                ),
            }
        )
