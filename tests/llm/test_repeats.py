import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.queries import repeated_passages
from erario.llm.repeats import remove_repeats
from erario.llm.repeats.induced_sort import build_suffix_array
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import sort_rows, collect_sorted
from tests.support.tables import read_rows


def brute_force_repeats(rows, width):
    """Yield (doc_id, size, removed spans, retained bytes) per row by counting every `width`-byte window."""
    contents = [(text or "").encode() for _, text, *_ in rows]
    window_hashes = [
        [
            hash(content[start : start + width])
            for start in range(len(content) - width + 1)
        ]
        for content in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, *_), content, doc_hashes in zip(rows, contents, window_hashes):
        repeat_mask = bytearray(len(content))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            repeat_mask[start : start + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        yield doc_id, len(content), [
            run.span() for run in re.finditer(b"x+", repeat_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, rows, width, **options):
    actual = remove_repeats(documents(spark, rows), width, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, width))


@settings(derandomize=True, deadline=None, max_examples=80)
@given(
    st.lists(st.integers(1, 4), max_size=30),
    st.integers(1, 3),
    st.sampled_from([2, 7, 1000]),
)
def test_induced_sort_builds_suffix_and_lcp_arrays(symbols, repeats, memory):
    text = [*symbols * repeats, 0]
    suffix_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    expected = [
        (a, b, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    assert [
        row
        for chunk in build_suffix_array(np.array(text, np.int32), memory)
        for row in zip(*chunk)
    ] == expected


def test_text_exceeding_memory_limit_is_sorted_in_small_chunks():
    text = np.append(
        np.tile(np.random.default_rng(0).integers(1, 200, 10_000), 2), 0
    ).astype(np.int32)
    chunks = [positions for positions, _, _ in build_suffix_array(text, memory=200)]
    content = text.astype(np.uint8).tobytes()
    positions = np.concatenate(chunks).tolist()
    assert len(positions) == 20_000 and all(
        content[a:] > content[b:] for a, b in zip(positions, positions[1:])
    )
    assert max(map(len, chunks)) < 400


def test_handles_width_threshold_overlaps_and_document_boundaries(spark):
    passage, short_passage, split_passage = (generate_text(200, seed) for seed in "abc")
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{short_passage[:399]}>"),
        (4, f"[{short_passage[:399]}]"),
        (5, "z" * 401),
        (6, "y" * 400),
        (7, split_passage[:300]),
        (8, split_passage[300:600]),
        (9, split_passage[:600]),
    ]
    sorted_docs = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    removed_df = (
        remove_repeats(sorted_docs)
        .filter("size(removed) > 0")
        .select("doc_id", "removed")
    )
    assert dict(removed_df.collect()) == {1: [(1, 401)], 2: [(1, 401)], 5: [(0, 401)]}


@pytest.mark.parametrize(
    ("width", "crowd", "memory"),
    [(1, 256, 50), (14, 2, 300), (48, 3, 300), (400, 4, 200)],
)
def test_overlapping_excerpts_with_frequent_anchors_and_disk_spill(
    spark, width, crowd, memory
):
    rng = random.Random(width)
    source = "".join(rng.choices("ab\x00é", k=6 * width))

    def generate_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * width)] + "".join(
            rng.choices("abc", k=rng.randrange(width))
        )

    rows = [
        (doc_id, generate_excerpt() + generate_excerpt() + generate_excerpt())
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, width, crowd=crowd, memory=memory)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, edge_case_rows(), 400)


def test_sample_report_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 400)
    ]
    assert collect_sorted(repeated_passages(spark, sample_dir)) == sort_rows(expected)
