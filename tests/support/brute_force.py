"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import defaultdict

import pandas as pd


def connected_components(edges):
    """Return the connected components as sets of nodes, excluding singletons."""
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            frozenset(edge).union(*overlapping)
        ]
    return {nodes for nodes in components if len(nodes) > 1}


def page_rank(weights, iterations=20, damping=0.85):
    """Compute each node's PageRank score from a mapping of (source, target) to edge weight."""
    nodes = {node for edge in weights for node in edge}
    out_weights = defaultdict(float)
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def edit_distance(left, right, limit=2):
    """Return the Levenshtein distance between two strings, or `limit + 1` if it exceeds `limit`."""
    if abs(len(left) - len(right)) > limit:
        return limit + 1
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if prefix_len is None:
        return abs(len(left) - len(right))
    if limit == 0:
        return 1
    offsets = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        edit_distance(left[prefix_len + a :], right[prefix_len + b :], limit - 1)
        for a, b in offsets
    )


def nearest_distances(texts):
    """Return `{id: {other_id: distance}}` for all pairs of texts within an edit distance of two."""
    distances = defaultdict(dict)
    for left_id, left in texts.items():
        for right_id, right in texts.items():
            if left_id < right_id and (distance := edit_distance(left, right)) <= 2:
                distances[left_id][right_id] = distances[right_id][left_id] = distance
    return dict(distances)


def area_under_roc(labels, scores):
    """Compute ROC AUC, the probability that a positive example scores higher than a negative one."""
    labels = pd.Series(list(labels), dtype=bool)
    num_positives = labels.sum()
    rank_sum = pd.Series(list(scores)).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )
