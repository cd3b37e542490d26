import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import documents as documents_module
from erario.llm.arrays import (
    NON_WHITESPACE_TABLE,
    Words,
    flatten_text_bytes,
    split_batches,
)
from erario.llm.components import find_components
from erario.llm.documents import identity_columns, filter_kept_documents
from erario.llm.runtime import store, stores_only_result
from erario.llm.spill import ExternalPriorityQueue, make_records, external_sort
from erario.sources.folders import Folder
from erario.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import connected_components, documents
from tests.support.compare import collect_sorted
from tests.support.plans import physical_plan
from tests.support.tables import frame

KEY_DTYPE = [("key", np.int64)]


@settings(derandomize=True, deadline=None)
@given(st.lists(st.text("ab \n\x0bé\x00", max_size=40), min_size=1))
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.find(
        *flatten_text_bytes(pa.array(["skipped", *texts]).slice(1)),
        NON_WHITESPACE_TABLE,
    )
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_split_batches_preserves_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["ab", "c", "a long one", "", "de"]})
    assert [part["text"].to_pylist() for part in split_batches([batch], "text", 3)] == [
        ["ab", "c"],
        ["a long one"],
        ["", "de"],
    ]


@pytest.mark.parametrize("memory", [3, 700, 10_000])
def test_external_sort_handles_duplicate_keys_and_many_runs(memory):
    keys = np.random.default_rng(0).integers(300, size=3000)
    chunks = external_sort(
        (make_records(KEY_DTYPE, key=part) for part in np.split(keys, 300)), memory
    )
    assert np.concatenate([chunk["key"] for chunk in chunks]).tolist() == sorted(keys)


def test_priority_queue_accepts_pushes_while_draining():
    queue = ExternalPriorityQueue(memory=2)
    popped = []
    queue.push(make_records(KEY_DTYPE, key=[9, 1, 7, 2, 8]))
    for chunk in queue.drain():
        if not popped:
            queue.push(make_records(KEY_DTYPE, key=[5]))
        popped += chunk["key"].tolist()
    assert popped == [1, 2, 5, 7, 8, 9]


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_components_of_path_star_and_pairs_are_independent_of_partitioning(
    spark, links_per_task
):
    nodes = random.Random(0).sample(range(-10_000, 10_000), 700)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[301:600]),
    ]
    edges += zip(nodes[600::2], nodes[601::2])
    component_by_node = dict(
        find_components(
            store(frame(spark, "source long, target long", edges)), links_per_task
        ).collect()
    )
    assert connected_components(
        nodes, component_by_node.items()
    ) == connected_components(nodes, edges)
    assert len(set(component_by_node.values())) == 52


@pytest.mark.parametrize("limit", [0, 10])
def test_document_filter_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, request, limit
):
    request.getfixturevalue("settings")({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(documents_module, "MAX_BROADCAST_ROWS", limit)
    rows = [
        (None, None, False),
        (1, "a", True),
        (1, "b", False),
        (2, "c", True),
        (2, "c", False),
        (2, "c", False),
    ]
    docs = documents(spark, [row[:2] for row in rows])
    filtered_df = filter_kept_documents(
        docs,
        frame(spark, "doc_id long, text string, kept boolean", rows).select(
            *identity_columns(), "kept"
        ),
    )
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id", "text")) == (
        docs.columns,
        [(1, "a"), (2, "c")],
    )
    assert ("Broadcast" in physical_plan(filtered_df)) == bool(limit)


def test_step_removes_intermediate_checkpoints_and_preserves_config(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    entries_before = checkpoint_dir.names()
    assert stores_only_result(lambda df: store(store(df)))(spark.range(3)).count() == 3
    assert len(checkpoint_dir.names()) == len(entries_before) + 1
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
