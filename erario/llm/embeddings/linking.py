"""Link embeddings by cosine similarity without enumerating the pairs within a cluster.

Identical vectors are deduplicated into one node. Nodes within half the threshold angle of a common centre form a
*ball*. Any two nodes in a ball are guaranteed to be linked, so their links are counted without comparing them. Balls
that share a lattice cell are compared block by block, producing per-node link counts and a single edge between the
balls. Most balls contain only one node.
"""

import math
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.components import find_components
from erario.llm.documents import materialize_with_row_ids
from erario.llm.embeddings.lattice import (
    SKETCH_WORDS,
    LatticeHasher,
    max_hamming_distance,
)
from erario.llm.runtime import Batches, map_batches, store, stores_only_result
from erario.operators.aggregates import with_group_values
from erario.operators.joins import join_on, semi_join

_BLOCK_NODES = 128
_HASHED_AT_ONCE = 256
# Maximum candidate centres per node (largest cells first), and the minimum nodes a cell needs to supply a centre.
_CENTRES_TRIED, _CROWD = 3, 4


@stores_only_result
def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    probes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability at least
    `recall`, and more similar pairs with higher probability. Returns one row per input row: `vec_id`, `n_links` (links
    to other rows), `component_id` (the smallest id in the row's connected component, including its own) and `kept`
    (whether the two ids are equal).

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Neither are vectors
    of different lengths. Duplicate rows link to each other and get identical results. A null id is never chosen to
    identify a component.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    key = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
        ),
    )
    keyed = vectors.select(
        F.col("vec_id").cast("long"), key.alias("key"), vector.alias("vector")
    )
    node_aggs = (
        F.count("*").alias("rows"),
        F.min("vec_id").alias("least_id"),
        F.first("vector").alias("vector"),
    )
    nodes = materialize_with_row_ids(
        keyed.filter(F.col("key").isNotNull()).groupBy("key").agg(*node_aggs)
    )
    nodes = nodes.withColumnRenamed("row", "node")

    hasher = LatticeHasher.tuned(nodes.count(), threshold, recall, probes, seed)
    schema = "node long, rows long, unit array<double>, sketch array<long>, homes array<long>, probed array<long>"
    hashed = store(
        map_batches(
            nodes.select("node", "rows", "vector"),
            partial(_hash_vectors, hasher=hasher),
            schema,
        )
    )
    members = store(_assign_balls(hashed, threshold))
    cross_links = store(
        _compare_balls(
            _find_candidate_ball_pairs(members, threshold), members, threshold
        )
    )
    components = find_components(
        store(cross_links.select("source", "target").distinct())
    ).toDF("ball", "group")

    node_stats = nodes.select("node", "key", "rows", "least_id").join(
        members.select("node", "ball"), "node"
    )
    node_stats = node_stats.join(
        cross_links.groupBy("node").agg(F.sum("links").alias("outward")), "node", "left"
    )
    node_stats = store(
        join_on(node_stats, components, ["ball"]).withColumn(
            "group", F.coalesce("group", "ball")
        )
    )
    node_stats = with_group_values(node_stats, ["ball"], inward=F.sum("rows") - 1)
    node_stats = with_group_values(
        node_stats, ["group"], component_id=F.min("least_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_on(keyed.drop("vector"), node_stats, ["key"]).select(
        "vec_id",
        (F.zeroifnull("inward") + F.zeroifnull("outward")).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _assign_balls(hashed: DataFrame, threshold: float) -> DataFrame:
    """Assign each node to a `ball` and replace its `sketch` with that of the ball's centre.

    `spread` is the Hamming distance between the node's original sketch and the centre's.
    """
    home_cells = hashed.select("node", F.explode("homes").alias("cell"))
    sampled_centre = F.min_by("node", F.xxhash64("node", "cell")).alias("centre")
    dense_cells = (
        home_cells.groupBy("cell")
        .agg(F.count("*").alias("crowd"), sampled_centre)
        .filter(F.col("crowd") >= _CROWD)
    )
    top_cells = F.slice(
        F.sort_array(F.collect_list(F.struct("crowd", "centre")), asc=False),
        1,
        _CENTRES_TRIED,
    )
    candidates = (
        join_on(home_cells, dense_cells, ["cell"], "inner")
        .groupBy("node")
        .agg(top_cells["centre"].alias("centres"))
    )
    candidates = candidates.join(hashed.select("node", "unit"), "node")
    candidates = candidates.select(
        "node", "unit", F.posexplode("centres").alias("choice", "centre")
    )
    centres = hashed.select("node", "unit", "sketch").toDF(
        "centre", "centre_unit", "centre_sketch"
    )
    cosine = F.aggregate(
        F.zip_with("unit", "centre_unit", lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    in_radius = join_on(candidates, centres, ["centre"], "inner").filter(
        cosine >= math.cos(math.acos(threshold) / 2) + 1e-9
    )
    assignments = in_radius.groupBy("node").agg(
        F.min_by(F.struct("centre", "centre_sketch"), "choice").alias("chosen")
    )
    sketch = F.coalesce("chosen.centre_sketch", "sketch")
    centre_distance = _hamming_distance(F.col("sketch"), sketch)
    ball_columns = {
        "ball": F.coalesce("chosen.centre", "node"),
        "spread": centre_distance,
        "sketch": sketch,
    }
    return (
        hashed.join(assignments, "node", "left")
        .withColumns(ball_columns)
        .drop("chosen")
    )


def _find_candidate_ball_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return ball pairs where one probes a home cell of the other, pruning those whose sketches rule out a link."""

    def explode_cells(cells: Column) -> DataFrame:
        # Emit at most two rows per ball and cell: one for the centre and one for all its other nodes.
        node_cells = members.select(
            "node", "ball", "sketch", F.explode(cells).alias("cell"), "spread"
        )
        is_centre = F.col("node") == F.col("ball")
        non_centres = (
            node_cells.filter(~is_centre)
            .groupBy("ball", "sketch", "cell")
            .agg(F.max("spread"))
        )
        return node_cells.filter(is_centre).drop("node").union(non_centres)

    home_cells = explode_cells(F.col("homes")).toDF(
        "resident", "resident_sketch", "cell", "resident_spread"
    )
    tolerance = (
        max_hamming_distance(threshold) + F.col("spread") + F.col("resident_spread")
    )
    within_tolerance = (
        _hamming_distance(F.col("sketch"), F.col("resident_sketch")) <= tolerance
    )
    candidates = explode_cells(F.concat("homes", "probed")).join(home_cells, "cell")
    candidates = candidates.filter(
        (F.col("ball") != F.col("resident")) & within_tolerance
    )
    pair_cols = ("ball", "resident")
    return store(
        candidates.select(
            F.least(*pair_cols).alias("source"), F.greatest(*pair_cols).alias("target")
        ).distinct()
    )


def _compare_balls(pairs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Count each `node`'s `links` to rows in the other ball of a (`source`, `target`) pair, omitting zero counts."""
    paired_balls = pairs.select(F.explode(F.array("source", "target")).alias("ball"))
    nodes = semi_join(
        members.select("ball", "node", "rows", "unit"), paired_balls, ["ball"]
    )
    block_counts = members.groupBy("ball").agg(
        F.ceil(F.count("*") / _BLOCK_NODES).alias("blocks")
    )
    with_block_counts = nodes.join(
        store(block_counts.filter(F.col("blocks") > 1)), "ball", "left"
    )
    blocks = with_block_counts.groupBy(
        "ball", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )
    blocks = store(
        blocks.agg(F.collect_list(F.struct("node", "rows", "unit")))
        .drop("block")
        .toDF("ball", "nodes")
    )
    for side in ("source", "target"):
        pairs = join_on(pairs, blocks.toDF(side, f"{side}_nodes"), [side], "inner")
    return map_batches(
        pairs,
        partial(_compare_vector_blocks, threshold=threshold),
        "source long, target long, node long, links long",
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return reduce(
        add,
        (
            F.bit_count(left[word].bitwiseXOR(right[word]))
            for word in range(SKETCH_WORDS)
        ),
    )


def _hash_vectors(batches: Batches, hasher: LatticeHasher) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            same_length = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length), _HASHED_AT_ONCE):
                chunk = same_length.slice(start, _HASHED_AT_ONCE)
                unit_vectors = _matrix(chunk["vector"])
                unit_vectors = unit_vectors / np.abs(unit_vectors).max(
                    axis=1, keepdims=True
                )
                unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
                cells, sketches = hasher.hash(unit_vectors)
                arrays = {
                    "unit": unit_vectors,
                    "sketch": sketches,
                    "homes": cells[:, :, 0],
                    "probed": cells[:, :, 1:],
                }
                list_columns = {
                    name: _to_list_array(values) for name, values in arrays.items()
                }
                yield pa.record_batch(
                    {"node": chunk["node"], "rows": chunk["rows"], **list_columns}
                )


def _compare_vector_blocks(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for row_index, blocks in enumerate(
            zip(batch["source_nodes"], batch["target_nodes"])
        ):
            left, right = (block.values for block in blocks)
            left_vectors = _matrix(left.field("unit"))
            right_vectors = _matrix(right.field("unit"))
            if (
                left_vectors.shape[1] != right_vectors.shape[1]
                or not (linked := left_vectors @ right_vectors.T >= threshold).any()
            ):
                continue
            for current, other, adjacency in (
                (left, right, linked),
                (right, left, linked.T),
            ):
                links = adjacency @ other.field("rows").to_numpy()
                results.append(
                    np.stack(
                        [
                            np.full(len(current), row_index),
                            current.field("node").to_numpy(),
                            links,
                        ]
                    )[:, links > 0]
                )
        row_indices, nodes, links = np.concatenate(results, axis=1)
        yield batch.select(["source", "target"]).take(row_indices).append_column(
            "node", nodes
        ).append_column("links", links)


def _matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows[0].size, rows.ravel()
    )
