import math

import numpy as np

from erario.llm.embeddings import link_embeddings, linking
from erario.llm.embeddings.lattice import E8_ROOTS, nearest_e8_point
from erario.llm.queries import embedding_duplicates
from tests.llm.corpus import connected_components
from tests.support.compare import collect_sorted
from tests.support.tables import frame, read_rows


def run_link_embeddings(spark, rows):
    vectors = frame(
        spark,
        "vec_id long, embedding array<double>, node string",
        [(*row, "clash") for row in rows],
    )
    return collect_sorted(link_embeddings(vectors.repartition(3)))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def brute_force_clusters(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    cluster_ids = connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            cluster_ids[vec_id],
            vec_id == cluster_ids[vec_id],
        )
        for vec_id in cluster_ids
    ]


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8_point(points)
    assert len(E8_ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert np.isin((nearest % 1).sum(axis=1), (0, 4)).all()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    anchors = unit(rng.normal(size=(800, 64)))
    vectors = np.vstack(
        [
            anchors,
            make_vectors_at_cosine(anchors[:400], 0.9 + 1e-9, rng),
            make_vectors_at_cosine(anchors[400:], 0.9 - 1e-9, rng),
        ]
    )
    link_counts = np.array(
        [row[1] for row in run_link_embeddings(spark, enumerate(vectors.tolist()))]
    )
    assert (
        link_counts[:400].mean() >= 0.96
        and link_counts.max() == 1
        and not link_counts[400:800].any()
    )


def test_counts_dense_cluster_links_without_enumerating_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centre = unit(rng.normal(size=(1, 64)))
    cluster = make_vectors_at_cosine(centre.repeat(600, 0), 0.995, rng)
    border_points = make_vectors_at_cosine(centre.repeat(3, 0), 0.96, rng)
    vectors = np.vstack(
        [cluster, cluster[:1].repeat(50, 0), border_points, rng.normal(size=(600, 64))]
    )
    pair_counts = []
    original_compare = linking._compare_balls
    monkeypatch.setattr(
        linking,
        "_compare_balls",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_compare(pairs, *args),
    )
    assert run_link_embeddings(
        spark, enumerate(vectors.tolist())
    ) == brute_force_clusters(vectors)
    assert pair_counts[0] < 100


def test_handles_edge_cases_and_transitive_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    chain_rows = [
        (22, [1e300, 0.0]),
        (21, [1.0, 0.3]),
        (20, [1e-300, 0.65e-300]),
        (23, [1.0, 0.0, 0.0]),
    ]
    duplicate_id_rows = [
        (30, [-1.0, 0.0]),
        (30, [-1.0, 0.0]),
        (None, [-1.0, 0.0]),
        (None, [0.0, -1.0]),
    ]
    assert run_link_embeddings(
        spark, [*enumerate(invalid_vectors), *chain_rows, *duplicate_id_rows]
    ) == [
        (None, 0, None, True),
        (None, 2, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (20, 1, 20, True),
        (21, 2, 20, False),
        (22, 1, 20, False),
        (23, 0, 23, True),
        *[(30, 2, 30, True)] * 2,
    ]


def test_handles_empty_input(spark):
    assert run_link_embeddings(spark, []) == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row["embedding"] for row in read_rows(sample_dir, "embeddings")]
    )
    assert collect_sorted(
        embedding_duplicates(spark, sample_dir)
    ) == brute_force_clusters(vectors)
