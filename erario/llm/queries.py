"""Queries that run each operator on a full table with production parameters and return a compact report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.documents import is_in_fold
from erario.llm.embeddings import link_embeddings
from erario.llm.exact import find_exact_copies
from erario.llm.language_model import score_with_hmm
from erario.llm.licenses import scan_licenses
from erario.llm.minhash import find_near_copies
from erario.llm.mixing import MixConfig, allocate_copies
from erario.llm.packing import pack_pieces, tokenize_pieces
from erario.llm.repeats import remove_repeats
from erario.llm.toxicity import judge_toxicity
from erario.llm.toxicity.filtering import DEFAULT_THRESHOLD
from erario.llm.urls import ALLOW, BLOCK, ListRule, filter_urls

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total=1.5, max_copies=2)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    ListRule(ALLOW, "com"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels for the toxicity classifier, holding out 25% for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the default and the per-language threshold."""
    scored_df = judge_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        (~F.col("kept")).alias("rejected"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents"), width=400).select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_copies(read_table(spark, data_dir, "documents")).drop("text_hash")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 4096-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's packed position and token id checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces_df = tokenize_pieces(
        docs_df,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9, and its connected component."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix sized at 150% of the corpus."""
    mixed_df = allocate_copies(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license declared in each document, with the matching paragraphs."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the rule list, falling back to rules mined from its verdicts."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a hidden Markov model trained on 6/7 of the corpus."""
    return score_with_hmm(
        read_table(spark, data_dir, "documents"), held_out=is_in_fold(2, 7)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and similarity >= 0.8."""
    return find_near_copies(
        read_table(spark, data_dir, "documents"), words=5, threshold=0.8
    ).drop("text_hash")


def _is_label_held_out() -> Column:
    return is_in_fold(2, 4)
