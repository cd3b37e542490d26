from collections import Counter
from hashlib import sha256
from operator import add

from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.exact import drop_exact_copies, find_exact_copies
from erario.llm.exact.trie import PatriciaTrie
from erario.llm.queries import exact_duplicates
from erario.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import documents, edge_case_rows, generate_text, run_sql
from tests.support.compare import assert_same_rows, collect_sorted


@settings(derandomize=True, deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=6)),
    st.sampled_from(["", "p" * 70]),
    st.sampled_from([1, 2000, 10**9]),
)
def test_trie_matches_counter_within_memory_limit(texts, prefix, memory_limit):
    keys = [(prefix + text).encode() for text in texts]
    trie = PatriciaTrie(add, memory_limit)
    for key in keys:
        trie.add(key, 1)
        assert trie.held <= memory_limit
    assert sorted(trie.drain()) == sorted(Counter(keys).items())


def test_trie_depth_can_exceed_recursion_limit():
    trie = PatriciaTrie(add, 10**9)
    for length in range(3000, 0, -1):
        trie.add(b"a" * length, 1)
    assert len(list(trie.drain())) == 3000


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "aé"),
        (3, "a\x0bé"),
        (2, "a é"),
        (None, "a\té"),
        (4, "a é"),
        (5, "Aé"),
        (None, "b "),
        (6, "b"),
    ]
    assert collect_sorted(
        find_exact_copies(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, None, 2, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, None, 2, False),
    ]


def test_deduplicates_skewed_data_when_tries_spill(spark):
    rows = [(doc_id, generate_text(30, max(doc_id % 60, 20))) for doc_id in range(600)]
    deduplicated = find_exact_copies(documents(spark, rows), memory=1500).filter("kept")
    assert collect_sorted(deduplicated, "doc_id", "group_size") == [
        (0, 210),
        *((doc_id, 10) for doc_id in range(21, 60)),
    ]


def test_handles_edge_cases(spark):
    docs = documents(spark, edge_case_rows())
    blank_docs = find_exact_copies(docs).filter("doc_id <= 3")
    assert (
        collect_sorted(blank_docs, "keep_id", "group_size", "text_sha256")
        == [(3, 3, sha256().hexdigest())] * 3
    )
    assert collect_sorted(drop_exact_copies(docs), "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in (None, 3, 4, 4, 5, 6)
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir).collect(),
        run_sql(EXACT_DUPLICATES_SQL, sample_dir),
    )
