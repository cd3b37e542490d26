"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one, which is first materialized as Parquet in the cluster's shared
directory. All stages except the last preserve the input schema. Null text is treated as empty, repeated rows are
handled like any other duplicate, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from erario.llm.exact import drop_exact_copies
from erario.llm.minhash import drop_near_copies
from erario.llm.mixing import mix_sources
from erario.llm.queries import MIX_CONFIG, packing_manifest, read_table, training_labels
from erario.llm.runtime import store, stores_only_result
from erario.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, using a classifier trained on `sf_dir` labels."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_copies(docs, words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target shares. Documents keep their id and appear at most twice; blanks are dropped."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 4096-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    return _run_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@stores_only_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    for stage in intermediate_stages:
        docs = store(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
