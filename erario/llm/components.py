"""Connected components for graphs of duplicate pairs, which consist mostly of stars and cliques."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import mix64
from erario.llm.runtime import Batches, map_batches, store
from erario.operators.joins import join_on

EDGES_PER_TASK = 500_000


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Assign each `node` to its connected component, `group`, identified by one of the component's nodes.

    `edges` must be materialized and have `source` and `target` columns. Edges are repartitioned evenly, about
    `edges_per_task` per partition, and each task runs union-find locally. A node with different roots in different
    partitions adds edges between those roots. The resulting contracted graph is smaller by at least a constant
    factor and is processed recursively. High-degree nodes do not cause skew.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned_edges = edges.select("source", "target").repartition(num_partitions)
    roots = store(
        map_batches(
            partitioned_edges,
            partial(_find_local_components, salt=depth),
            "node long, root long",
        )
    )
    if num_partitions == 1:
        return roots.toDF("node", "group")
    min_roots = store(roots.groupBy("node").agg(F.min("root").alias("group")))
    conflicts = join_on(roots, min_roots, ["node"], "inner").filter(
        F.col("root") != F.col("group")
    )
    contracted_edges = store(
        conflicts.select(
            F.col("root").alias("source"), F.col("group").alias("target")
        ).distinct()
    )
    merged = find_components(contracted_edges, edges_per_task, depth + 1).toDF(
        "group", "merged"
    )
    return store(
        join_on(min_roots, merged, ["group"]).select(
            "node", F.coalesce("merged", "group").alias("group")
        )
    )


def _find_local_components(batches: Batches, salt: int) -> Batches:
    endpoints = [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    # Rank nodes by salted hash, a pseudorandom order shared by all tasks, so that a long path yields few roots.
    _, index, ranks = np.unique(
        mix64(mix64(endpoints.view(np.uint64)) + salt),
        return_index=True,
        return_inverse=True,
    )
    nodes, (left, right) = endpoints[index], ranks.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
