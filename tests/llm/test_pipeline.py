from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from erario.llm.language_model import score_with_hmm
from erario.llm.licenses import scan_licenses
from erario.llm.queries import read_table
from erario.llm.repeats import remove_repeats
from erario.llm.runtime import store
from erario.sources.folders import Folder
from erario.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import documents, edge_case_rows
from tests.support.tables import read_rows


def apply_stages(spark, docs, data_dir):
    """Run each stage and return its output document ID counts, asserting that all but packing preserve the schema."""
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes or name == "packing"
        doc_level_df = docs.filter("piece = 0") if name == "packing" else docs
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in doc_level_df.select("doc_id").collect()
        )
    return ids_by_stage


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    ids_by_stage = apply_stages(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    texts = {
        row["doc_id"]: "".join(row["text"].split())
        for row in read_rows(sample_dir, "documents")
    }
    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in ids_by_stage["toxicity"])
        for row in read_rows(sample_dir, "labels")
    )
    assert (
        retention_counts[1, True] < 0.1 * retention_counts[1, False]
        and retention_counts[0, False] < 0.02 * retention_counts[0, True]
    )
    assert sorted(texts[doc_id] for doc_id in ids_by_stage["exact_dedup"]) == sorted(
        {texts[doc_id] for doc_id in ids_by_stage["toxicity"]}
    )
    assert ids_by_stage["minhash_near_dedup"] < ids_by_stage["exact_dedup"]
    assert set(ids_by_stage["mixing"]) < set(
        ids_by_stage["minhash_near_dedup"]
    ) and set(ids_by_stage["mixing"].values()) == {1, 2}
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]

    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    entries_before = checkpoint_dir.names()
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert (
        Counter(
            doc_id
            for (doc_id,) in packed_df.filter("piece = 0").select("doc_id").collect()
        )
        == ids_by_stage["packing"]
    )
    assert len(checkpoint_dir.names()) == len(entries_before) + 1


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    spark.range(1, 7).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    ids_by_stage = apply_stages(
        spark, documents(spark, edge_case_rows()), str(tmp_path)
    )
    assert [counts.total() for counts in ids_by_stage.values()][:3] == [9, 6, 6]
    assert (
        set(ids_by_stage["packing"]) == {None, 4, 5, 6}
        and ids_by_stage["packing"] == ids_by_stage["mixing"]
    )


def test_empty_input_returns_no_rows(spark, sample_dir):
    docs = documents(spark, [])
    assert not any(apply_stages(spark, docs, sample_dir).values())
    assert not any(
        df.collect()
        for df in (
            remove_repeats(docs),
            scan_licenses(docs),
            score_with_hmm(docs, F.lit(False)),
        )
    )
