import json
import math
import os
import random
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from erario.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces, tokens
from erario.llm.packing.complements import plan_sequences
from erario.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import sort_rows, collect_sorted
from tests.support.tables import frame, read_rows


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_path()).read_text(encoding="utf-8")


def assert_matches_tokenizer(encoder, definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoder.encode(pa.array(texts)) == [
        np.array(encoding.ids, "<u4").tobytes() for encoding in encodings
    ]


def sequence_sizes(packed_df):
    """Return the size of each sequence, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@settings(derandomize=True, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    planned_counts = Counter()
    for pieces, num_sequences in plan_sequences(counts, 30):
        assert num_sequences > 0 and 0 < sum(pieces.elements()) <= 30
        planned_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
    assert planned_counts == counts


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [
        ([7, 3], [[3, 7]]),
        ([4, 4, 3, 3, 3, 3], [[3, 3, 4], [3, 3, 4]]),
        ([4, 2, 2, 2], [[2, 2, 2, 4]]),
        ([6, 2, 9], [[2, 6], [9]]),
    ],
    ids=[
        "single",
        "pairs that best fit would miss",
        "triple",
        "a pair needs two pieces",
    ],
)
def test_plan_fills_remaining_capacity_exactly_when_possible(lengths, sequences):
    plan = plan_sequences(Counter(lengths), 10)
    assert (
        sorted(
            sorted(pieces.elements()) for pieces, count in plan for _ in range(count)
        )
        == sequences
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_match_reference_tokenizer(spark, name):
    rows = [
        *edge_case_rows(),
        (7, "It's ΟΔΟΣ é ́x a\x0bb\x1cc d e <|endoftext|>x<|startoftext|> 12,5"),
    ]
    pieces_df = tokenize_pieces(
        documents(spark, rows), tokenizer_path(name), capacity=64
    )
    assert collect_sorted(pieces_df) == sort_rows(
        expected_pieces(rows, tokenizer_path(name), 64)
    )


def test_plain_words_skip_per_word_normalization_and_pre_tokenization(
    definition, monkeypatch
):
    encoder = tokens._CachingEncoder(definition)
    monkeypatch.setattr(
        encoder, "_ids", lambda text: pytest.fail(f"{text[:40]} went through all steps")
    )
    assert_matches_tokenizer(
        encoder,
        definition,
        [generate_text(500, "plain"), 'Über, "über" (ÜBER)... ΟΔΟΣ слово!?'],
    )


def test_letters_adjacent_to_arbitrary_characters_match_reference_tokenizer(definition):
    # The texts are synthetic fuzz inputs.
    rng = random.Random(0)
    characters = list(map(chr, range(0x600)))
    edge_cases = [
        *"aeİΣÅ \u0301\u0338\u212b\u1100\u1161\u2003中😀",
        "'s",
        "'LL",
        "</w>",
        "<|endoftext|>",
    ]
    texts = [
        f"{char} a{char} {char}B a{char}b .{char}! {char}{char}" for char in characters
    ]
    for alphabet in (characters, [*edge_cases * 2, *string.punctuation]):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)
        ]
    encoder = tokens._CachingEncoder(definition)
    for batch in (texts, [""], [" "], ["12"], ["word"]):
        assert_matches_tokenizer(encoder, definition, batch)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0]["pattern"].update(
            Regex=r"\S+"
        ),
        lambda config: config["added_tokens"][1].update(content="[MASK]"),
        lambda config: config["model"].update(ignore_merges=True),
    ],
    ids=["cased", "split at spaces", "added word", "whole words first"],
)
def test_encoder_respects_custom_tokenizer_config(definition, change):
    config = json.loads(definition)
    change(config)
    custom_definition = json.dumps(config)
    assert_matches_tokenizer(
        tokens._CachingEncoder(custom_definition),
        custom_definition,
        ["The [MASK] sat, in the HALL."],
    )


def test_sequences_contain_each_piece_at_its_offset(spark):
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, edge_case_rows()[:7]), tokenizer_path(), 50),
        50,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert [
        len(sequences[sequence_id].ids) // 4 for sequence_id in sorted(sequences)
    ] == sequence_sizes(packed_df)
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packs_all_duplicate_rows_with_skewed_lengths(spark):
    pieces_df = frame(
        spark,
        "length int, row string, offset string",
        [(3, "own", "old")] * 900 + [(1, "own", "old")] * 300,
    )
    packed_df = pack_pieces(pieces_df.repartition(4), 10)
    assert sequence_sizes(packed_df) == [10] * 300
    assert collect_sorted(packed_df.select("row").distinct()) == [("own",)]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame(spark, "length int", [(None,), (0,), (11,), (10,)]), 10)


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, tokenizer_path(), 4096)
    ]
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1
