"""Assign each piece a sequence and offset according to the packing plan."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.documents import materialize_with_row_ids
from erario.llm.packing.complements import PackingPattern, plan_sequences

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack rows by `length` into few sequences of size `capacity`, adding `sequence_id` and `offset` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicates. Existing `sequence_id` and `offset` columns are overwritten, and all others pass through. Raises
    `ValueError` if a length is null, below 1 or above the capacity.

    The plan is computed globally from at most `capacity` counts, so partitioning adds no padding.
    """
    spark = pieces_df.sparkSession
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    materialized_df = materialize_with_row_ids(
        pieces_df.select(length.alias("length"), F.struct("*").alias("piece"))
    )
    counts = dict(materialized_df.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    # Safe to broadcast: each pattern (nearly) exhausts a length, so the slot count is a small multiple of the capacity.
    slots_df = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(counts, capacity)))
    )
    slot_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + slot_rank % F.col("per_sequence") * F.col("length")
    packed_df = (
        _rank_within_length(materialized_df)
        .join(slots_df, "length")
        .filter((slot_rank >= 0) & (F.col("rank") < F.col("end_rank")))
    )
    piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return packed_df.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(
            {
                "ids": ids,
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
            }
        )
        .drop("pieces")
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length. Rows are salted by `lane` to avoid skew on common lengths."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("lane", F.pmod(F.xxhash64("row"), F.lit(num_salts)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("row")
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + local_rank - 1
    )


def _build_slot_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of piece ranks and its first sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, per_sequence in pieces.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * num_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return pa.Table.from_pylist([dict(zip(_SLOT_COLUMNS, row)) for row in rows], schema)
