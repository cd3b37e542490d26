import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from erario.llm.minhash import buckets, drop_near_copies, find_near_copies
from erario.llm.minhash.darts import (
    WeightedSets,
    compute_dart_signatures,
    weighted_jaccard,
    weighted_shingles,
)
from erario.llm.queries import near_duplicates
from tests.llm.corpus import (
    connected_components,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted
from tests.support.tables import read_rows


def shingle_weights(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_classes(rows):
    """Map each document ID to its near-duplicate class by comparing all pairs that share a shingle."""
    shingles_by_doc = {doc_id: shingle_weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return connected_components(
        shingles_by_doc,
        [
            (a, b)
            for a, b in pairs
            if similarity(shingles_by_doc[a], shingles_by_doc[b]) >= 0.8
        ],
    )


def find_duplicate_classes(spark, rows):
    return dict(
        find_near_copies(documents(spark, rows)).select("doc_id", "class_id").collect()
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1.0], [1.0]),
        ([1.0, 2.5], [3.2, 0.4]),
        ([1.0] * 300, [1.0] * 200 + [4.5] * 100),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    elements = np.tile(np.arange(len(left), dtype=np.uint64), 2)
    sets = WeightedSets(elements, np.array(left + right), np.arange(3) * len(left))
    left_signature, right_signature = compute_dart_signatures(sets, 4096)
    exact_jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert weighted_jaccard(*sets.split()) == pytest.approx(exact_jaccard)
    assert np.isfinite(left_signature).all() and (
        left_signature == right_signature
    ).mean() == pytest.approx(exact_jaccard, abs=0.03)


def test_shingles_and_signatures_are_independent_of_batching():
    texts = [
        "",
        "one two",
        "A b c d e a B c d e a b",
        generate_text(500, 1),
        "a b c d e a b",
    ]
    sets = weighted_shingles(pa.array(texts), 5)
    assert [sorted(weights) for _, weights in sets.split()] == [
        sorted(shingle_weights(text).values()) for text in texts
    ]
    unbatched = [
        compute_dart_signatures(weighted_shingles(pa.array([text]), 5), 64)[0].tolist()
        for text in texts
    ]
    assert compute_dart_signatures(sets, 64).tolist() == unbatched


def test_threshold_is_exact_and_classes_are_transitive(spark):
    words = generate_text(200, "chain").split()
    near_miss_words = generate_text(200, "miss").split()
    rows = [
        (3, words[:84]),
        (2, words[:104]),
        (1, words[:129]),
        (4, near_miss_words[:83]),
        (5, near_miss_words[:104]),
    ]
    assert find_duplicate_classes(
        spark, [(doc_id, " ".join(text)) for doc_id, text in rows]
    ) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_edited_and_recombined_documents_match_brute_force(spark):
    rng = random.Random(0)
    base = generate_text(200, "base").split()
    lines = [generate_text(60, seed) for seed in range(10)]
    edited = [
        [
            word if rng.random() > 0.02 else generate_text(1, rng.random())
            for word in base
        ]
        for _ in range(80)
    ]
    recombined = [sorted(rng.sample(lines, rng.randint(5, 7))) for _ in range(40)]
    rows = list(enumerate(" ".join(parts) for parts in edited + recombined))
    expected = brute_force_classes(rows)
    assert (
        find_duplicate_classes(spark, rows) == expected
        and 10 < len(set(expected.values())) < 100
    )


def test_large_cluster_and_shared_passage_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    cluster_texts = [
        f"{generate_text(100, 'family')} {generate_text(1, doc_id)}"
        for doc_id in range(400)
    ]
    shared_passage_texts = [
        f"{generate_text(100, 'passage')} {generate_text(20 + doc_id % 20, doc_id)}"
        for doc_id in range(400, 800)
    ]
    pair_counts, original_verify = [], buckets._verify

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.select("node", "other.node").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(buckets, "_verify", count_and_verify)
    assert find_duplicate_classes(
        spark, list(enumerate(cluster_texts + shared_passage_texts))
    ) == {doc_id: doc_id * (doc_id >= 400) for doc_id in range(800)}
    assert sum(pair_counts) < 10 * 800


def test_deduplicates_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (7, "Two  words"),
            (None, "two words"),
            (8, "two words more"),
        ],
    )
    result_df = find_near_copies(docs)
    expected_kept = [(None, 1), (1, 3), (4, 1), (4, 2), (5, 1), (6, 1), (7, 2), (8, 1)]
    assert (
        result_df.count(),
        collect_sorted(result_df.filter("kept"), "doc_id", "class_size"),
    ) == (12, expected_kept)
    assert collect_sorted(drop_near_copies(docs), "doc_id", "node") == [
        (doc_id, "clash") for doc_id, _ in expected_kept
    ]


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_classes(
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    )
    assert (
        dict(near_duplicates(spark, sample_dir).select("doc_id", "class_id").collect())
        == expected
    )
