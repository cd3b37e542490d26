"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a lost executor
to one iteration. No step collects a node's neighbours, so callers need no special handling for high-degree nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.logic import all_not_null
from erario.functions.money import share
from erario.operators.aggregates import with_group_values
from erario.operators.joins import join_on
from erario.sources.scratch import materialize, create_scratch_folder

# To limit skew, a node's outgoing edges are salted into buckets of about this size, partitioned independently.
EDGES_PER_SALT_BUCKET = 1_000

_ENDPOINT_COLUMNS = ("source", "target")
# After this many doublings the depth is about to overflow, which only a cycle can cause.
_MAX_DOUBLING_ITERATIONS = 30


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a numeric `component` ID, unique per component, to every `node` that has an edge to another node.

    Each node merges into the node with the lowest hash among itself and its neighbours, rehashing on every
    iteration, until no edges remain. The graph shrinks by a constant factor per iteration regardless of its
    diameter (randomised contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    for iteration in count():
        min_hash_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(endpoint, F.lit(iteration)), F.col(endpoint).alias("id")
                )
                for endpoint in _ENDPOINT_COLUMNS
            )
        )
        candidates = edges.select(
            F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
            min_hash_endpoint.alias("offer"),
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))
        )
        mappings.append(mapping)
        for endpoint in _ENDPOINT_COLUMNS:
            edges = join_on(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.withColumn(endpoint, F.col("component")).drop("component")
        edges = _deduplicate_edges(edges)
        if edges.isEmpty():
            break

    components = mappings.pop()
    for earlier_mapping in reversed(mappings):
        resolved = join_on(
            earlier_mapping, components.toDF("component", "final"), ["component"]
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalize edge direction and remove duplicates."""
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return materialize(
        non_loop_edges.select(
            F.least(*_ENDPOINT_COLUMNS).alias("source"),
            F.greatest(*_ENDPOINT_COLUMNS).alias("target"),
        ).distinct()
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of every `node` in a forest, given one row per node with its `parent`.

    Pointer jumping doubles the distance covered on each iteration, so a chain of n nodes takes log2(n) iterations.
    """
    has_parent = all_not_null("parent")
    pointers = parents.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        has_parent.cast("int").alias("depth"),
        has_parent.alias("climbing"),
    )
    for _ in range(_MAX_DOUBLING_ITERATIONS):
        unresolved = pointers.filter("climbing")
        if unresolved.isEmpty():
            return pointers.drop("climbing")
        ancestors = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "climbing").alias("above"),
        )
        updated_pointers = join_on(unresolved, ancestors, ["root"], "inner").select(
            "node",
            "above.root",
            (F.col("depth") + F.col("above.depth")).alias("depth"),
            "above.climbing",
        )
        pointers = materialize(
            pointers.filter(~F.col("climbing")).union(updated_pointers)
        )
    raise ValueError("The parents form a cycle")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of every `node` over a fixed number of iterations.

    `edges` has one row per edge, with `source`, `target` and `weight`. A dangling node (one with no outgoing
    edges) distributes its score uniformly across all nodes. The edges are partitioned once and cached, so each
    iteration shuffles only the scores.
    """
    edges = materialize(edges)
    num_salt_buckets = F.ceil(F.count("*") / EDGES_PER_SALT_BUCKET).cast("int")
    source_nodes = edges.groupBy(F.col("source").alias("node")).agg(
        num_salt_buckets.alias("lanes")
    )
    target_nodes = edges.select(F.col("target").alias("node"), F.lit(0).alias("lanes"))
    nodes = materialize(
        source_nodes.union(target_nodes)
        .groupBy("node")
        .agg(F.max("lanes").alias("lanes"))
    )
    uniform_score = 1 / max(nodes.count(), 1)
    salted_edges = (
        with_group_values(
            edges, ["source"], lanes=num_salt_buckets, outflow=F.sum("weight")
        )
        .withColumns(
            {
                "lane": F.pmod(F.hash("target"), "lanes"),
                "share": share("weight", "outflow"),
            }
        )
        .select("source", "lane", "target", "share")
        .repartition("source", "lane")
        .sortWithinPartitions("source", "lane")
        .persist()
    )
    try:
        scores = nodes.withColumn("score", F.lit(uniform_score))
        previous_folder = None
        for _ in range(iterations):
            folder = create_scratch_folder(edges.sparkSession)
            scores = materialize(
                _propagate_scores(scores, salted_edges, damping, uniform_score),
                into=folder,
            )
            if previous_folder:
                previous_folder.remove()
            previous_folder = folder
        return scores.select("node", "score")
    finally:
        salted_edges.unpersist()


def _propagate_scores(
    scores: DataFrame, salted_edges: DataFrame, damping: float, uniform_score: float
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    contributions = (
        scores.filter(F.col("lanes") > 0)
        .select(F.col("node").alias("source"), salt.alias("lane"), "score")
        .join(salted_edges, ["source", "lane"])
        .select(
            F.col("target").alias("node"), F.lit(0), F.col("score") * F.col("share")
        )
    )
    dangling_mass = (
        scores.filter(F.col("lanes") == 0)
        .agg(F.coalesce(F.sum("score"), F.lit(0.0)))
        .scalar()
    )
    score = (1 - damping) * uniform_score + damping * (
        F.col("received") + dangling_mass * uniform_score
    )
    return (
        scores.select("node", "lanes", F.lit(0.0).alias("received"))
        .union(contributions)
        .groupBy("node")
        .agg(F.max("lanes").alias("lanes"), F.sum("received").alias("received"))
        .select("node", "lanes", score.alias("score"))
    )
