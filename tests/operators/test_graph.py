import random
from collections import defaultdict
from itertools import pairwise

import pytest

from erario.operators import graph
from tests.support import brute_force
from tests.support.compare import collect_sorted
from tests.support.tables import frame


def test_components_of_path_star_and_random_edges_match_brute_force(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(
        frame(spark, "source long, target long", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == brute_force.connected_components(edges)


def test_find_roots_handles_deep_chain_branch_and_isolated_node(spark):
    parents = [
        (0, None),
        *((node, node - 1) for node in range(1, 70)),
        (100, 3),
        (200, None),
    ]
    expected = [*((node, 0, node) for node in range(70)), (100, 0, 4), (200, 200, 0)]
    assert (
        collect_sorted(
            graph.find_roots(frame(spark, "node long, parent long", parents))
        )
        == expected
    )


def test_find_roots_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        graph.find_roots(frame(spark, "node long, parent long", [(1, 2), (2, 1)]))


def test_page_rank_with_salted_hub_and_dangling_nodes(spark):
    rng = random.Random(7)
    weights = {
        (0, target): rng.uniform(1, 9)
        for target in range(1, 3 * graph.EDGES_PER_SALT_BUCKET)
    }
    weights |= {
        (rng.randrange(1, 50), rng.randrange(50, 80) % 70): rng.uniform(1, 9)
        for _ in range(120)
    }
    edges_df = frame(
        spark,
        "source long, target long, weight double",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = dict(graph.page_rank(edges_df, iterations=4, damping=0.85).collect())
    assert scores == pytest.approx(
        brute_force.page_rank(weights, iterations=4), rel=1e-9
    )
