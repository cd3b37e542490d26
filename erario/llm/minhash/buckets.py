"""Cluster the texts in LSH buckets without an all-pairs comparison within each bucket.

Each iteration compares a bucket's members with one pivot member, then removes the pivot from the bucket. This resolves
pairs and clusters of near-duplicates in linear time. Members are then pruned if their overlap with all other groups
combined is too small to reach the threshold, which removes texts that only share a passage. Once the number of
unresolved pairs is small or stops shrinking, they are compared exhaustively. The resulting groups are identical to
those from comparing every pair in every bucket.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import split_batches
from erario.llm.components import find_components
from erario.llm.documents import broadcast_if_small
from erario.llm.minhash.darts import weighted_jaccard, weighted_shingles
from erario.llm.runtime import Batches, map_batches, store
from erario.operators.aggregates import with_group_values
from erario.operators.joins import join_on

# Tolerance so that floating-point rounding does not drop a pair exactly at the threshold.
_SLACK = 1 - 1e-9
_FEW_PAIRS_PER_MEMBER = 4


def cluster_lsh_buckets(
    members: DataFrame, texts: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Return the `group` of each `node` that has a near-duplicate.

    `members` (`bucket`, `node`, `weight`) and `texts` must be materialized.
    """
    threshold *= _SLACK
    members = members.withColumns(
        {"group": F.col("node"), "shareable": F.col("weight")}
    )
    edges, prev_num_pairs = None, math.inf
    while True:
        pivot_pairs = store(_pair_with_pivots(members))
        new_edges = _verify(pivot_pairs, texts, size, threshold)
        edges = edges.union(new_edges) if edges else new_edges
        groups = find_components(edges)
        members = _filter_unresolved_members(
            pivot_pairs.select("bucket", "node", "weight"),
            groups,
            texts,
            size,
            threshold,
        )
        num_members, num_pairs = _count_members_and_pairs(members)
        if not num_pairs:
            return groups
        if (
            num_pairs <= _FEW_PAIRS_PER_MEMBER * num_members
            or num_pairs > prev_num_pairs / 2
        ):
            return find_components(
                edges.union(
                    _verify(_find_cross_group_pairs(members), texts, size, threshold)
                )
            )
        prev_num_pairs = num_pairs


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each non-pivot member with its bucket's pivot, as `other`.

    The pivot is the member with the least unshared weight, since it is likely to match the most members.
    """
    sort_key = F.struct(
        (F.col("weight") - F.col("shareable")).alias("own"),
        "weight",
        "node",
        "group",
        "shareable",
    )
    pivots = members.groupBy("bucket").agg(F.min(sort_key).alias("other"))
    return join_on(members, pivots, ["bucket"], "inner").filter(
        F.col("node") != F.col("other.node")
    )


def _find_cross_group_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct pairs of nodes that share at least one bucket but belong to different groups.

    Nodes are joined to the larger groups in their buckets, then to those groups' nodes, to avoid intra-group pairs.
    """
    nodes = members.groupBy("node", "weight", "group", "shareable").agg(
        F.collect_list("bucket").alias("buckets")
    )
    nodes = store(
        with_group_values(
            nodes, ["group"], standing=F.struct(F.count("*"), F.min("group"))
        )
    )
    exploded = nodes.withColumn("bucket", F.explode("buckets"))
    bucket_groups = (
        exploded.select("bucket", "group", "standing")
        .distinct()
        .toDF("bucket", "rival", "rival_standing")
    )
    candidates = join_on(
        exploded,
        bucket_groups,
        ["bucket"],
        "inner",
        where=F.col("standing") < F.col("rival_standing"),
    )
    other_nodes = nodes.select(
        F.col("group").alias("rival"), F.struct("*").alias("other")
    )
    shares_bucket = F.arrays_overlap("buckets", "other.buckets")
    return join_on(
        candidates.select(*nodes.columns, "rival").distinct(),
        other_nodes,
        ["rival"],
        "inner",
        where=shares_bucket,
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Return an edge for each (`node`, `other`) pair whose exact similarity is at least `threshold`."""
    max_overlap = F.least("shareable", "other.shareable")
    can_match = max_overlap >= threshold * (
        F.col("weight") + F.col("other.weight") - max_overlap
    )
    node_cols = ("node", "other.node")
    candidates = pairs.filter((F.col("group") != F.col("other.group")) & can_match)
    candidates = store(
        candidates.select(
            F.least(*node_cols).alias("source"), F.greatest(*node_cols).alias("target")
        ).distinct()
    )
    with_texts = candidates
    for side in ("source", "target"):
        node_texts = _get_node_texts(
            candidates.select(F.col(side).alias("node")), texts
        )
        with_texts = join_on(
            with_texts, node_texts.toDF(side, f"{side}_text"), [side], "inner"
        )
    return store(
        map_batches(
            with_texts,
            partial(_verify_candidate_pairs, size=size, threshold=threshold),
            "source long, target long",
        )
    )


def _filter_unresolved_members(
    members: DataFrame, groups: DataFrame, texts: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Keep members that may still match another group in their bucket, with their cross-group weight as `shareable`."""
    grouped = join_on(members, groups, ["node"]).withColumn(
        "group", F.coalesce("group", "node")
    )
    members = store(_filter_multi_group_buckets(grouped))
    nodes = store(members.select("node", "group").distinct())
    node_texts = texts.join(broadcast_if_small(nodes), "node")
    schema = "node long, group long, shingle long, weight double"
    shingles = store(
        map_batches(node_texts, partial(_explode_shingles, size=size), schema)
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("crosses"))
        .filter("crosses")
    )
    shared_weights = (
        join_on(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .agg(F.sum("weight"))
    )
    members = join_on(
        members, shared_weights.toDF("node", "shareable"), ["node"], "inner"
    )
    min_union = F.col("weight") + F.greatest(
        F.col("lightest") - F.col("shareable"), F.lit(0)
    )
    candidates = store(
        members.filter(F.col("shareable") >= threshold * min_union).drop("lightest")
    )
    return store(_filter_multi_group_buckets(candidates))


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    has_multiple_groups = (F.min("group") < F.max("group")).alias("mixed")
    buckets = members.groupBy("bucket").agg(
        has_multiple_groups, F.min("weight").alias("lightest")
    )
    return join_on(members, buckets.filter("mixed").drop("mixed"), ["bucket"], "inner")


def _count_members_and_pairs(members: DataFrame) -> tuple[float, float]:
    """Count the members and the cross-group pairs within each bucket, summed over all buckets."""
    count = F.col("count").cast("double")
    buckets = members.groupBy("bucket", "group").count().groupBy("bucket")
    buckets = buckets.agg(
        F.sum(count).alias("members"),
        ((F.sum(count) ** 2 - F.sum(count**2)) / 2).alias("pairs"),
    )
    return buckets.agg(F.sum("members"), F.sum("pairs")).first()


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(nodes), "node", "left_semi")


def _verify_candidate_pairs(batches: Batches, size: int, threshold: float) -> Batches:
    for batch in split_batches(
        split_batches(batches, "source_text", 1 << 18), "target_text", 1 << 18
    ):
        sources, targets = (
            weighted_shingles(batch[side], size).split()
            for side in ("source_text", "target_text")
        )
        is_match = [
            similarity >= threshold
            for similarity in map(weighted_jaccard, sources, targets)
        ]
        yield batch.select(["source", "target"]).filter(pa.array(is_match))


def _explode_shingles(batches: Batches, size: int) -> Batches:
    for batch in split_batches(batches, "text"):
        sets = weighted_shingles(batch["text"], size)
        exploded = batch.select(["node", "group"]).take(sets.owners())
        yield exploded.append_column(
            "shingle", sets.elements.view("int64")
        ).append_column("weight", sets.weights)
