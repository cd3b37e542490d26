import random

import numpy as np
import pyarrow as pa
import pytest

from erario.llm.queries import toxicity_scores
from erario.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    judge_toxicity,
    train_toxicity_model,
)
from erario.llm.toxicity.network import TextConvNet, encode
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import collect_sorted
from tests.support.tables import frame, read_rows

# "grumblewort" and "sour plum" are made-up insults for these tests; the latter is toxic only in that word order.
TOXIC_WORD = "grumblewort"
VOCABULARY = generate_text(200, "vocabulary").split()
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_comment(seed, *phrases):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=12)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def predict(model, *texts):
    return model.predict(encode(pa.array(texts)))


@pytest.fixture(scope="module")
def model():
    phrases = [(TOXIC_WORD,), ("sour plum",), ("plum sour",), ("sour",), ("plum",), ()]
    texts = [generate_comment(seed, *phrases[seed % 6]) for seed in range(1200)]
    return TextConvNet.fit(
        encode(pa.array(texts)), (np.arange(1200) % 6 < 2).astype(int), epochs=30
    )


def test_model_learns_words_inflections_and_word_order(model):
    toxic_scores = predict(
        model,
        *(
            generate_comment("new", phrase)
            for phrase in (TOXIC_WORD, "GRUMBLEWORTS!", "sour plum")
        ),
    )
    clean_scores = predict(
        model, generate_comment("new"), generate_comment("new", "plum sour"), ""
    )
    assert toxic_scores.min() > 0.7 and clean_scores.max() < 0.3


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = " ".join(generate_comment(seed) for seed in range(3000))
    assert (
        predict(model, long_text)[0]
        < 0.3
        < 0.7
        < predict(model, f"{long_text} {TOXIC_WORD}")[0]
    )


def test_scores_are_independent_of_batching(model):
    assert predict(model, "sour", "plum").tolist() == [
        predict(model, "sour")[0],
        predict(model, "plum")[0],
    ]


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "en": (0.05, 0.9),
        "fr": (0.555, 0.9),
        None: (0.02, 0.155),
        "rare": (0.7, 0.9),
    }
    rows = [
        (lang, toxic)
        for lang in scores_by_lang
        for toxic in (0, 1)
        for _ in range(2 if lang == "rare" else 20)
    ]
    scores = [
        (doc_id, lang, scores_by_lang[lang][toxic])
        for doc_id, (lang, toxic) in enumerate(rows)
    ]
    labels = frame(
        spark, LABEL_SCHEMA, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)]
    )
    thresholds = calibrate_thresholds(
        frame(spark, "doc_id long, lang string, score double", scores), labels
    )
    assert collect_sorted(thresholds) == [(None, 0.15), ("en", 0.3), ("fr", 0.56)]


def test_handles_edge_case_rows_and_labels(spark, model):
    docs = documents(spark, [*edge_case_rows(), (4, TOXIC_WORD), (None, TOXIC_WORD)])
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (1, None), (2, 0), (2, 0), (4, 0), (4, 1), (99, 1)],
    )
    assert collect_sorted(drop_toxic(docs, labels, model=model)) == collect_sorted(
        documents(spark, edge_case_rows())
    )
    assert (
        judge_toxicity(docs, labels).filter("score BETWEEN 0 AND 1").count()
        == docs.count()
    )


def test_retains_all_documents_when_labels_are_empty(spark):
    assert (
        drop_toxic(
            documents(spark, [(1, TOXIC_WORD), (2, None)]),
            frame(spark, LABEL_SCHEMA, []),
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    ("bounds", "examples"), [({"max_examples": 7}, 7), ({"max_bytes": 45}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    monkeypatch.setattr(TextConvNet, "fit", lambda texts, labels: len(texts))
    docs = documents(spark, [(doc_id, f"{doc_id:010d}") for doc_id in range(50)])
    assert (
        train_toxicity_model(
            docs,
            frame(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(50)]),
            **bounds,
        )
        == examples
    )


@pytest.mark.parametrize(("folder", "least"), [("sample_dir", 0.8), ("large_dir", 0.9)])
def test_held_out_precision_and_recall(spark, request, folder, least):
    data_dir = request.getfixturevalue(folder)
    predictions = dict(
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    pairs = [
        (predictions[row["doc_id"]], row["toxic"])
        for row in read_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) >= least
        and true_positives / (true_positives + pairs.count((0, 1))) >= least
    )
