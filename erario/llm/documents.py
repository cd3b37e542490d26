"""Document keys, and helpers for applying keep/drop decisions without shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.runtime import store
from erario.operators.joins import join_on

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
IDENTITY = ("doc_id", "text_hash")
# Row limit for `broadcast_if_small`. With a few numeric columns per row, this is about 100 MB per executor.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full `text` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def identity_columns() -> list[Column]:
    """Return the column expressions for the `IDENTITY` key."""
    return [document_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize the result so that ids stay stable if a task is rerun."""
    return store(rows.withColumn("row", F.monotonically_increasing_id()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows; otherwise joins fall back to a shuffle.

    Triggers a count. `df` should be materialized and have a narrow schema.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Filter `docs` by the `kept` flag in `decisions`, preserving all columns.

    The join key is `IDENTITY` plus the `also_by` columns. If a key has both keep and drop decisions, its rows are
    deduplicated to one.
    """
    keys = [*IDENTITY, *also_by]
    key_decisions = decisions.groupBy(*keys).agg(
        F.bool_and("kept").alias("all"), F.bool_or("kept").alias("some")
    )
    drop_keys = store(key_decisions.filter(~F.col("all")).drop("all"))
    keyed_docs = docs.select(
        F.struct("*").alias("document"), *identity_columns(), *also_by
    )
    result = join_on(
        keyed_docs, broadcast_if_small(drop_keys), keys, "left_anti", nulls_match=True
    ).select("document")
    duplicate_keys = drop_keys.filter("some")
    if not duplicate_keys.isEmpty():
        duplicates = join_on(
            keyed_docs,
            broadcast_if_small(duplicate_keys),
            keys,
            "left_semi",
            nulls_match=True,
        )
        deduplicated = duplicates.groupBy(*keys).agg(
            F.min_by("document", F.to_json("document")).alias("document")
        )
        result = result.union(deduplicated.select("document"))
    return result.select("document.*")
