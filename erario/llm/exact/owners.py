"""Select the canonical document in each group of exact duplicates."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import split_batches
from erario.llm.documents import (
    IDENTITY,
    identity_columns,
    filter_kept_documents,
    materialize_with_row_ids,
    text_or_empty,
)
from erario.llm.exact.trie import PatriciaTrie
from erario.llm.runtime import Batches, map_batches, stores_only_result
from erario.operators.joins import join_on

WHITESPACE = " \t\n\v\f\r"

_CLAIM_SCHEMA = (
    "content binary, code_points int, doc_id long, text_hash long, group_size long"
)
_CLAIM_ARROW_TYPES = (pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
_MAX_BATCH_BYTES = 1 << 22


class _Claim(NamedTuple):
    """Partial aggregate of a duplicate group: its highest-priority row and its row count."""

    code_points: int
    doc_id: int | None
    text_hash: int
    group_size: int

    def precedence(self) -> tuple:
        return -self.code_points, self.doc_id is None, self.doc_id or 0, self.text_hash

    def merge(self, other: "_Claim") -> "_Claim":
        return min(self, other, key=_Claim.precedence)._replace(
            group_size=self.group_size + other.group_size
        )


@stores_only_result
def find_exact_copies(
    docs: DataFrame, ignored: str = WHITESPACE, memory: int = 64 << 20
) -> DataFrame:
    """Group texts that are identical after removing the `ignored` ASCII characters, and select one row per group.

    Returns one row per row of `docs`: `doc_id`, `text_hash`, `keep_id` (the canonical row's id), `group_size`, `kept`,
    and `text_sha256` (the digest of the text without the ignored characters). The canonical row is the one with the
    most code points, with ties broken by smallest id, nulls last. Exactly one row per group is kept, even among fully
    identical rows. Null, empty and blank texts form a single group.

    Each task first pre-aggregates its rows in a trie, so a text is shuffled once per task regardless of how often it
    occurs. Texts are then repartitioned by length and hash, and a second trie compares them byte for byte. Each trie
    holds at most `memory` bytes.
    """
    candidates = docs.select(
        text_or_empty().cast("binary").alias("content"),
        F.char_length(text_or_empty()).alias("code_points"),
        *identity_columns(),
        F.lit(1).cast("long").alias("group_size"),
    )
    ignored_bytes = ignored.encode("ascii")
    pre_aggregated = map_batches(
        candidates,
        partial(_merge_claims, deleted=ignored_bytes, memory=memory),
        _CLAIM_SCHEMA,
    )
    repartitioned = pre_aggregated.repartition(
        F.length("content"), F.xxhash64("content")
    )
    duplicate_groups = map_batches(
        repartitioned, partial(_find_duplicate_owners, memory=memory), _CLAIM_SCHEMA
    )
    canonical_docs = duplicate_groups.drop("code_points").toDF(
        "content", "owner", "owner_hash", "size"
    )

    # From here on, `content` holds the SHA-256 digest, used as the join key to the canonical document.
    hashed_docs = materialize_with_row_ids(
        map_batches(
            candidates, partial(_hash_contents, deleted=ignored_bytes), _CLAIM_SCHEMA
        )
    )
    identity_counts = hashed_docs.groupBy(*IDENTITY).agg(
        F.count("*").alias("rows"), F.min("row").alias("first_row")
    )
    hashed_docs = join_on(
        hashed_docs,
        identity_counts.filter(F.col("rows") > 1),
        IDENTITY,
        nulls_match=True,
    )
    is_unique = F.col("size").isNull()
    is_canonical = F.col("doc_id").eqNullSafe(F.col("owner")) & (
        F.col("text_hash") == F.col("owner_hash")
    )
    return join_on(hashed_docs, canonical_docs, ["content"]).select(
        *IDENTITY,
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("owner")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (
            is_unique | is_canonical & (F.col("row") == F.coalesce("first_row", "row"))
        ).alias("kept"),
        F.lower(F.hex("content")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, returning the rows kept by `find_exact_copies` with all their columns."""
    return filter_kept_documents(docs, find_exact_copies(docs, **options))


def _merge_claims(batches: Batches, deleted: bytes, memory: int) -> Batches:
    return _to_record_batches(_build_trie(batches, deleted, memory).drain())


def _find_duplicate_owners(batches: Batches, memory: int) -> Batches:
    duplicates = (
        entry
        for entry in _build_trie(batches, b"", memory).drain()
        if entry[1].group_size > 1
    )
    return _hash_contents(_to_record_batches(duplicates), b"")


def _build_trie(batches: Batches, deleted: bytes, memory: int) -> PatriciaTrie[_Claim]:
    trie = PatriciaTrie(_Claim.merge, memory)
    for batch in split_batches(batches, "content"):
        for content, *fields in zip(*(column.to_pylist() for column in batch.columns)):
            trie.add(content.translate(None, deleted), _Claim(*fields))
    return trie


def _hash_contents(batches: Batches, deleted: bytes) -> Batches:
    for batch in split_batches(batches, "content"):
        digests = [
            sha256(content.translate(None, deleted)).digest()
            for content in batch["content"].to_pylist()
        ]
        yield batch.set_column(0, "content", pa.array(digests, pa.binary()))


def _to_record_batches(entries: Iterable[tuple[bytes, _Claim]]) -> Batches:
    for rows in _chunk_by_size(entries):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), _CLAIM_ARROW_TYPES)),
            ["content", *_Claim._fields],
        )


def _chunk_by_size(entries: Iterable[tuple[bytes, _Claim]]) -> Iterator[list[tuple]]:
    rows, chunk_bytes = [], 0
    for content, claim in entries:
        rows.append((content, *claim))
        chunk_bytes += len(content) + 8 * len(claim)
        if chunk_bytes >= _MAX_BATCH_BYTES:
            yield rows
            rows, chunk_bytes = [], 0
    if rows:
        yield rows
