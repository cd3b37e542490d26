"""Score every document with a language model trained on the corpus."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.logic import holds
from erario.llm.arrays import split_batches
from erario.llm.documents import document_id, text_or_empty
from erario.llm.language_model.blocks import PLACE_TYPE, encode_texts, unpack_rows
from erario.llm.language_model.hmm import HiddenMarkovModel
from erario.llm.language_model.training import train_hmm
from erario.llm.runtime import stores_only_result


@stores_only_result
def score_with_hmm(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    iterations: int = 8,
    words: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Train a hidden Markov model on all rows where `held_out` is not true, and score the full text of every row.

    Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. A null or empty
    text has only the end token. Duplicate rows are counted and returned individually. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under an add-one
    smoothed unigram model), `score` (log10 probability under the HMM) and the HMM's `perplexity`.

    The vocabulary has one symbol per training word and one for unknown words. The model is partitioned across the
    cluster, and each task holds only the rows needed for one block of texts. If `words` is set, only that many of the
    most frequent words get their own symbol. The rest share the unknown-word symbol, whose probability is split among
    them according to their counts over the whole corpus.
    """
    texts = docs.select(
        document_id(), holds(held_out).alias("held_out"), text_or_empty().alias("text")
    )
    corpus = encode_texts(texts, words)
    scored = train_hmm(corpus, states, iterations, seed).map_blocks(
        corpus,
        _score_block,
        "held_out boolean, doc_id long, n_known long, log_counts double, n_tokens long, gain double",
    )
    score = (
        F.col("log_counts")
        - F.col("n_tokens") * math.log10(corpus.symbol_mass)
        + F.col("gain")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(corpus.mass)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _score_block(model: HiddenMarkovModel, texts: pa.Table, _: pa.Table) -> pa.Table:
    """Compute each text's `gain`, the log10 likelihood ratio of the HMM to the unigram model.

    Emissions are stored relative to the unigram distribution, so the forward pass yields this ratio directly.
    """
    scored_batches = []
    for batch in split_batches(
        texts.to_batches(),
        "places",
        max_bytes=PLACE_TYPE.itemsize << 22,
        max_rows=1 << 14,
    ):
        symbol_indices, lengths = unpack_rows(batch["places"], PLACE_TYPE)
        rows = batch.drop_columns(["block", "places"]).append_column(
            "n_tokens", lengths
        )
        scored_batches.append(
            rows.append_column("gain", model.log10_likelihoods(symbol_indices, lengths))
        )
    return pa.Table.from_batches(scored_batches)
