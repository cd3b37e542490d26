import math
import pickle
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from erario.llm.language_model import blocks, score_with_hmm
from erario.llm.language_model.hmm import HiddenMarkovModel
from erario.llm.queries import language_model_scores
from erario.llm.sql import UNIGRAM_SCORES_SQL
from tests.llm.corpus import documents, edge_case_rows, run_sql
from tests.support.compare import assert_same_rows, collect_sorted

SEQUENCES = [[0, 2], [1, 1, 3, 0, 2], [3], [2, 0, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array(list(map(len, SEQUENCES)))


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    start_probs = rng.dirichlet(np.ones(3))
    return HiddenMarkovModel(
        start_probs,
        start_probs,
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )


def enumerate_path_probabilities(model, sequence):
    """Return the joint probability of the sequence and each hidden state path."""
    return {
        path: model.start[path[0]]
        * math.prod(model.transitions[transition] for transition in pairwise(path))
        * model.emissions[sequence, path].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_path_enumeration(model):
    expected = [
        math.log10(sum(enumerate_path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_path_enumeration(model):
    counts = model.no_counts()
    expected = model.no_counts()
    model.add_counts(counts, SYMBOLS, LENGTHS, segment=10)
    for sequence in SEQUENCES:
        path_probs = enumerate_path_probabilities(model, sequence)
        for path, probability in path_probs.items():
            np.add.at(
                expected.transitions,
                ([-1, *path[:-1]], path),
                probability / sum(path_probs.values()),
            )
            np.add.at(
                expected.emissions,
                (sequence, path),
                probability / sum(path_probs.values()),
            )
    assert counts.transitions == pytest.approx(expected.transitions, rel=1e-5)
    assert counts.emissions == pytest.approx(expected.emissions, rel=1e-5)


def test_segmented_training_counts_each_symbol_and_sequence_start_once(model):
    counts = model.no_counts()
    model.add_counts(counts, SYMBOLS, LENGTHS, segment=2)
    assert counts.emissions.sum(axis=1) == pytest.approx(np.bincount(SYMBOLS))
    assert counts.transitions[-1].sum() == pytest.approx(len(SEQUENCES))


def test_single_state_hmm_matches_unigram_model_regardless_of_rare_words(spark):
    docs = documents(spark, [(1, "a A\x0ba b É"), (2, None), (3, "b é c a")])
    scores = score_with_hmm(docs, F.col("doc_id") == 3, states=1, iterations=1, words=1)
    expected_scores = [
        math.log10(4**3 * 2 * 2 * 3 / 12**6),
        math.log10(3 / 12),
        math.log10(2 * 1 * 1 * 4 * 3 / 12**5),
    ]
    expected = [(1, False, 6, 6, 7), (2, False, 1, 1, 7), (3, True, 5, 3, 7)]
    assert_same_rows(
        scores.drop("perplexity").collect(),
        [(*row, score, score) for row, score in zip(expected, expected_scores)],
    )


def test_scores_are_independent_of_input_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, ("x y " if doc_id % 2 else "p q r ") * (doc_id + 1))
            for doc_id in range(30)
        ],
    )
    single_partition = collect_sorted(
        score_with_hmm(docs.coalesce(1), F.lit(False), states=2, iterations=2),
        "doc_id",
        "score",
    )
    multi_partition = collect_sorted(
        score_with_hmm(docs.repartition(6), F.lit(False), states=2, iterations=2),
        "doc_id",
        "score",
    )
    assert dict(multi_partition) == pytest.approx(dict(single_partition), rel=1e-5)


def test_learns_rare_words_individually_in_large_vocabulary(spark):
    filler = " ".join(f"w{word_id}" for word_id in range(70_000))
    training_texts = [
        filler,
        filler,
        "a b " * 9000 + "yew " + "a b " * 9000,
        "c d " * 9000 + "zinc " + "c d " * 9000,
    ]
    docs = documents(
        spark,
        list(
            enumerate(
                [
                    "a b yew a b",
                    "a b zinc a b",
                    "c d zinc c d",
                    "c d yew c d",
                    *training_texts,
                ]
            )
        ),
    )
    scores = dict(
        collect_sorted(
            score_with_hmm(docs, F.col("doc_id") < 4, iterations=3), "doc_id", "score"
        )
    )
    assert scores[0] > scores[1] + 0.01 and scores[2] > scores[3] + 0.01


def test_vocabulary_and_emissions_are_never_broadcast(
    spark, monkeypatch, written_plans
):
    broadcast_sizes = [0]
    original_broadcast = SparkContext.broadcast

    def record_broadcast_size(sc, value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast_size)
    docs = documents(
        spark,
        [
            (doc_id, " ".join(f"w{doc_id}x{position}" for position in range(500)))
            for doc_id in range(30)
        ],
    )
    assert (
        collect_sorted(score_with_hmm(docs, F.lit(False), iterations=1), "n_known")
        == [(501,)] * 30
    )
    assert max(broadcast_sizes) < 15_000 and not any(
        "BroadcastExchange" in plan for plan in written_plans
    )


def test_scores_are_independent_of_block_size_and_symbol_partitioning(
    spark, monkeypatch
):
    texts = [
        " ".join(f"w{doc_id * position % 97}" for position in range(doc_id))
        + f" only{doc_id}"
        for doc_id in range(40)
    ]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    held_out = F.col("doc_id") % 4 == 0
    expected = collect_sorted(
        score_with_hmm(docs, held_out, states=3, iterations=2),
        "doc_id",
        "n_known",
        "score",
    )
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(blocks, "_REQUESTS_PER_PART", 50)
    corpus = blocks.encode_texts(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )
    assert corpus.part_count > 5 and corpus.texts.select("block").distinct().count() > 5
    actual = collect_sorted(
        score_with_hmm(docs, held_out, states=3, iterations=2),
        "doc_id",
        "n_known",
        "score",
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


def test_training_and_scoring_shuffle_only_emissions_and_counts(spark, written_plans):
    tables_before = spark.catalog.listTables()
    docs = documents(spark, [(doc_id, f"a b w{doc_id}") for doc_id in range(30)])
    assert score_with_hmm(docs, F.col("doc_id") < 5, iterations=2).count() == 30
    # Each of the two training iterations shuffles emissions and counts. Scoring shuffles only emissions.
    assert [
        len(re.findall(r"\(\d+\) Exchange", plan)) for plan in written_plans[-3:]
    ] == [2, 2, 1]
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("held_out", ["doc_id = 6", "true"])
def test_edge_case_scores_are_finite_even_without_training_data(spark, held_out):
    scores = score_with_hmm(
        documents(spark, edge_case_rows()), F.expr(held_out), iterations=1
    ).collect()
    assert sorted(row.n_tokens for row in scores) == [
        1,
        1,
        1,
        2,
        21,
        31,
        91,
        91,
        150_001,
    ]
    assert all(
        -math.inf < row.score <= 0 and row.held_out is not None for row in scores
    )


def test_report_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores = language_model_scores(spark, sample_dir)
    assert_same_rows(
        scores.drop("score", "perplexity").collect(),
        run_sql(UNIGRAM_SCORES_SQL, sample_dir),
    )
    hmm_score, unigram_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert hmm_score > 0.95 * unigram_score
