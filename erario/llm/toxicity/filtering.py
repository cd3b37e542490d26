"""Train the toxicity classifier on a bounded sample, score the corpus, and calibrate a threshold per language."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.arrays import split_batches
from erario.llm.documents import (
    IDENTITY,
    document_id,
    identity_columns,
    filter_kept_documents,
    valid_utf8_text,
)
from erario.llm.runtime import Batches, map_batches, store, stores_only_result
from erario.llm.toxicity.network import TextConvNet, encode
from erario.operators.joins import join_on
from erario.sources.scratch import scratch_scope

DEFAULT_THRESHOLD = 0.3
_THRESHOLD_STEPS = 100


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 32 << 20,
    **training,
) -> TextConvNet:
    """Train the classifier on the texts in `docs` and their `labels` (`doc_id`, `toxic`).

    Training uses a deterministic random sample of at most `max_examples` untruncated texts and `max_bytes` in total.
    Texts are deduplicated. Label rows containing a null are ignored, and an id with conflicting labels counts as toxic.
    """
    sampled_labels = (
        _get_known_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select(document_id(), valid_utf8_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    size = F.octet_length("text").alias("size")
    examples = store(
        labelled_docs.select(
            "text", "toxic", F.xxhash64("text").alias("draw"), size
        ).filter(size <= max_bytes)
    )
    sizes = (
        examples.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    hashes_within_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    train_df = examples.filter(
        F.col("draw") <= int(hashes_within_budget[-1])
        if len(hashes_within_budget)
        else F.lit(False)
    )
    train_table = (
        train_df.groupBy("draw", "text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
        .sort_by("draw")
    )
    encoded_texts = [
        text
        for batch in split_batches(train_table.to_batches(), "text")
        for text in encode(batch["text"])
    ]
    return TextConvNet.fit(encoded_texts, train_table["toxic"].to_numpy(), **training)


def score_toxicity(docs: DataFrame, model: TextConvNet) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang` and a `score` from 0 to 1 for each row, based only on its full text.

    Null and empty texts get the same score as a text that matches no convolutional filter.
    """
    input_df = docs.select(
        *identity_columns(), F.col("lang").cast("string"), valid_utf8_text()
    )
    scorer = partial(
        _score_batches, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_batches(
        input_df, scorer, "doc_id long, text_hash long, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    beta: float = 0.5,
    min_positives: int = 20,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return, per `lang`, the `threshold` (in steps of 0.01) that maximizes the F-`beta` score on its labelled rows.

    A `beta` below 1 favours precision: dropping a clean document costs more than missing a toxic one. Ties go to the
    threshold closest to `default`. Languages with fewer than `min_positives` toxic rows are omitted. A null `lang` is
    treated as its own language.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    labelled_scores = join_on(scores, _get_known_labels(labels), ["doc_id"], "inner")
    histogram = labelled_scores.groupBy("lang", score_bin).agg(
        F.count("*").alias("rows"), F.sum("toxic").alias("toxic")
    )
    histogram = histogram.withColumn(
        "positives", F.sum("toxic").over(Window.partitionBy("lang"))
    )
    flagged_bins = histogram.filter(
        (F.col("positives") >= min_positives) & (F.col("step") > 0)
    )
    flagged_bins = flagged_bins.withColumn(
        "step", F.explode(F.sequence(F.lit(1), "step"))
    )
    threshold = (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
    f_beta = (
        (1 + beta**2) * F.sum("toxic") / (beta**2 * F.max("positives") + F.sum("rows"))
    )
    ranking_key = F.struct("measure", -F.abs(F.col("threshold") - default), "threshold")
    candidates = flagged_bins.groupBy("lang", threshold).agg(f_beta.alias("measure"))
    return candidates.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


@stores_only_result
def judge_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextConvNet | None = None,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the columns of `score_toxicity`, plus the `threshold` for each row's language and a `kept` flag.

    A row is kept if it scores below the threshold, which falls back to `default` for languages with too few labels. If
    no `model` is given, one is trained on the labels. Duplicate rows get identical results.
    """
    scores = store(score_toxicity(docs, model or train_toxicity_model(docs, labels)))
    thresholds = store(calibrate_thresholds(scores, labels, default=default))
    threshold = F.coalesce("threshold", F.lit(default))
    return join_on(scores, thresholds, ["lang"], nulls_match=True).select(
        *IDENTITY,
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") < threshold).alias("kept"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter `docs` to the rows that `judge_toxicity` keeps, preserving all columns."""
    return filter_kept_documents(
        docs, judge_toxicity(docs, labels, **options), also_by=["lang"]
    )


def _get_known_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.select(
        document_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _score_batches(batches: Batches, model: Broadcast) -> Batches:
    for batch in split_batches(batches, "text", max_bytes=1 << 18):
        scores = model.value.predict(encode(batch["text"]))
        yield batch.drop_columns("text").append_column(
            "score", pa.array(scores, pa.float64())
        )
