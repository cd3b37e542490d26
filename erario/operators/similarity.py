"""Near-duplicate detection: match each text to another within edit distance two, without an all-pairs comparison.

Two such texts can be aligned on a common `frame`: each text minus the extra characters that only it has.
If the frame is split into blocks, the edits affect at most two of them, and the texts are equal everywhere
else. Each text is therefore hashed into one bucket per mask, where a mask selects two blocks to ignore and
whether each contains an extra character. Only texts in the same bucket are compared.

An oversized (`crowded`) bucket, such as that of a common surname, is neither truncated nor dropped.
Its masked blocks are halved repeatedly, so that more of each text goes into the hash, until it is small
enough. If its texts consist mostly of a common prefix and suffix, halving would take many iterations to get
past them. Since no edit needs to touch them, they are instead excluded as `margins`, and the remainder is
split into new blocks. The search is therefore exact.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import flag_matches, join_on
from erario.sources.scratch import materialize

MAX_EDITS = 2
# A bucket's texts are compared once at most this many of them are still unmatched (`seeking`).
MAX_SEEKERS = 32
_FIRST_BLOCKS = MAX_EDITS + 1


def find_near_duplicates(texts: DataFrame, max_seekers: int = MAX_SEEKERS) -> DataFrame:
    """Return one `similar_id` and its edit `distance` for each `id` whose `text` is within two edits of another."""
    distinct_texts = materialize(
        texts.groupBy("text").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    )
    is_unique = F.col("first") == F.col("last")
    duplicate_id = F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )
    exact_duplicates = join_on(
        texts, distinct_texts.filter(~is_unique), ["text"], "inner"
    )
    match_dfs = [
        exact_duplicates.select(
            "id", duplicate_id.alias("similar_id"), F.lit(0).alias("distance")
        )
    ]

    entries = distinct_texts.select(
        F.col("first").alias("id"), "text", is_unique.alias("seeking")
    )
    masks = _build_initial_masks(
        entries.withColumns({"lead": F.lit(0), "trail": F.lit(0)})
    )
    while True:
        bucketed = _file_in_buckets(masks, max_seekers)
        match_dfs.append(
            materialize(
                _find_closest_matches(bucketed.filter(~F.col("crowded")), entries)
            )
        )
        oversized = bucketed.filter("crowded")
        if oversized.isEmpty():
            return reduce(DataFrame.union, match_dfs)
        oversized = flag_matches(oversized, match_dfs[-1], ["id"], "matched")
        masks = _refine_masks(
            oversized.withColumn("seeking", F.col("seeking") & ~F.col("matched")),
            entries,
        )


def _build_initial_masks(rows: DataFrame) -> DataFrame:
    """Generate all masks for the minimum block count, excluding the first `lead` and last `trail` characters."""
    extra_chars = _explode_pairs(
        product(map(F.lit, (0, 1)), repeat=2), "extra_low", "extra_high"
    )
    masks = _explode_block_masks([F.lit(block) for block in range(_FIRST_BLOCKS)])
    return rows.select("*", F.lit(_FIRST_BLOCKS).alias("blocks"), extra_chars).select(
        "*", masks
    )


def _refine_masks(oversized: DataFrame, entries: DataFrame) -> DataFrame:
    texts = entries.select("id", "text")
    min_len = F.min(F.length("text"))
    prefix_len = _common_prefix_length(F.col("text"))
    suffix_len = F.least(_common_prefix_length(F.reverse("text")), min_len - prefix_len)
    should_trim = 2 * (min_len - prefix_len - suffix_len) < min_len - F.max(
        "lead"
    ) - F.max("trail")
    margins = F.when(
        should_trim, F.struct(prefix_len.alias("lead"), suffix_len.alias("trail"))
    ).alias("margins")
    oversized = join_on(
        oversized,
        materialize(oversized.join(texts, "id").groupBy("bucket").agg(margins)),
        ["bucket"],
    )

    trimmed = _build_initial_masks(
        oversized.filter("margins IS NOT NULL")
        .select("id", "seeking", "margins.*")
        .distinct()
    )
    sub_blocks = [
        F.col(block) * 2 + half for block in ("low", "high") for half in (0, 1)
    ]
    halved = oversized.filter("margins IS NULL").withColumn(
        "blocks", F.col("blocks") * 2
    )
    halved = halved.select(
        "id",
        "seeking",
        "lead",
        "trail",
        "blocks",
        "extra_low",
        "extra_high",
        _explode_block_masks(sub_blocks),
    )
    return trimmed.union(halved).distinct().join(texts, "id")


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for the length of a group's longest common prefix, which is that of its min and max."""
    min_text, max_text = F.min(text), F.max(text)
    lengths = F.sequence(F.lit(0), F.length(min_text))
    return (
        F.size(
            F.filter(
                lengths,
                lambda length: F.left(min_text, length) == F.left(max_text, length),
            )
        )
        - 1
    )


def _explode_pairs(
    pairs: Iterable[tuple[Column, Column]], first_name: str, second_name: str
) -> Column:
    return F.inline(
        F.array(
            *(
                F.struct(first.alias(first_name), second.alias(second_name))
                for first, second in pairs
            )
        )
    )


def _explode_block_masks(blocks: list[Column]) -> Column:
    return _explode_pairs(combinations(blocks, 2), "low", "high")


def _file_in_buckets(masks: DataFrame, max_seekers: int) -> DataFrame:
    """Hash each masked text into a `bucket` and flag oversized buckets as `crowded`.

    Only buckets that contain an unmatched text and at least one other text are kept.
    """
    text = F.col("text")
    low = F.col("low")
    high = F.col("high")
    frame_len = F.col("frame")
    extra_low = F.col("extra_low")
    num_extra_chars = F.col("extra_low") + F.col("extra_high")
    num_blocks = F.col("blocks")
    prefix_len = F.col("lead")
    suffix_len = F.col("trail")

    def block_start(block: Column) -> Column:
        return prefix_len + F.floor(block.cast("bigint") * frame_len / num_blocks).cast(
            "int"
        )

    head = F.left(text, block_start(low))
    middle = F.substring(
        text,
        block_start(low + 1) + extra_low + 1,
        block_start(high) - block_start(low + 1),
    )
    tail = F.right(text, prefix_len + frame_len + suffix_len - block_start(high + 1))
    bucketed = (
        masks.withColumn(
            "frame", F.length(text) - num_extra_chars - prefix_len - suffix_len
        )
        .filter(frame_len >= 0)
        .withColumn(
            "bucket",
            F.xxhash64(
                prefix_len,
                suffix_len,
                num_blocks,
                frame_len,
                low,
                high,
                head,
                middle,
                tail,
            ),
        )
        .drop("text")
    )
    # Single-character blocks cannot be halved, but at that point the alphabet size bounds the bucket size.
    is_oversized = (F.count_if("seeking") > max_seekers) & F.bool_or(
        frame_len > num_blocks
    )
    buckets = (
        bucketed.groupBy("bucket")
        .agg(
            is_oversized.alias("crowded"),
            (F.bool_or("seeking") & (F.min("id") < F.max("id"))).alias("useful"),
        )
        .filter("useful")
    )
    return materialize(
        join_on(bucketed, buckets, ["bucket"], "inner").drop("frame", "useful")
    )


def _find_closest_matches(filed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the closest candidate within `MAX_EDITS` for each unmatched text, among those sharing a bucket with it."""
    candidates = filed.select("bucket", F.col("id").alias("similar_id"))
    unmatched = filed.filter("seeking").select("bucket", "id")
    closest = F.min(F.struct("distance", "similar_id"))
    return (
        join_on(
            candidates,
            unmatched,
            ["bucket"],
            "inner",
            where=F.col("id") != F.col("similar_id"),
        )
        .select("id", "similar_id")
        .distinct()
        .transform(join_on, entries.select("id", "text"), ["id"])
        .transform(
            join_on,
            entries.select("id", "text").toDF("similar_id", "similar_text"),
            ["similar_id"],
        )
        .withColumn("distance", F.levenshtein("text", "similar_text", MAX_EDITS))
        .filter(F.col("distance") >= 0)
        .groupBy("id")
        .agg(
            closest["similar_id"].alias("similar_id"),
            closest["distance"].alias("distance"),
        )
    )
