"""Fast-path tokenization of plain words: letters with optional leading and trailing punctuation.

A tokenizer spends most of its time on normalization and pre-tokenization, because it tracks every character's offset.
For a plain word, CLIP's rules only lowercase it and split the letters from the punctuation. Arrow vectorizes those
steps, so the tokenizer's model only has to apply BPE merges to each distinct pre-token.
"""

import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

TOKEN_ID_DTYPE = np.dtype("<u4")

_CLIP_TOKENIZER_CONFIG = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_END_OF_WORD_SUFFIX = "</w>"
# Exclude the apostrophe, which may start a contraction, and "<", which may start an added token.
_PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation if char not in "'<")
# Latin, Greek and Cyrillic. Unlike Hangul, none of their letters composes with the preceding letter under NFC.
_CODE_POINTS = range(0x530)
_RUNS_PER_CALL = 64


class FastWordEncoder:
    """Vectorized plain-word encoder that produces the same ids as any tokenizer accepted by `suits`."""

    def __init__(self, tokenizer: Tokenizer):
        letters = list(filter(str.isalpha, map(chr, _CODE_POINTS)))
        case_pairs = zip(letters, pc.utf8_lower(letters).to_pylist())
        alphabet = "".join(
            letter
            for letter, lower in case_pairs
            if tokenizer.normalizer.normalize_str(letter) == lower
        )
        self._pattern = f"^(?P<before>[{_PUNCTUATION}]*)(?P<letters>[{alphabet}]+)(?P<after>[{_PUNCTUATION}]*)$"
        self._merger = Tokenizer(tokenizer.model)
        self._merger.normalizer = normalizers.ByteLevel()
        self._merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            self._merger.normalizer.normalize_str(" ")
        )
        vocabulary = self._merger.get_vocab()
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_run[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer uses CLIP's rules and its model marks the last token of every pre-token."""
        model = definition["model"]
        return (
            all(
                definition.get(key) == expected
                for key, expected in _CLIP_TOKENIZER_CONFIG.items()
            )
            and all("<" in token["content"] for token in definition["added_tokens"])
            and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(
                byte + _END_OF_WORD_SUFFIX in model["vocab"]
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value, or null if it is not a plain word."""
        groups = pc.extract_regex(words, self._pattern).flatten()
        dict_arrays = [pc.utf8_lower(group).dictionary_encode() for group in groups]
        return pc.binary_join_element_wise(
            *(
                self._merge(array.dictionary).take(array.indices)
                for array in dict_arrays
            ),
            b"",
        )

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        ids = []
        for batch in batched(pretokens.to_numpy(zero_copy_only=False), _RUNS_PER_CALL):
            ids += self._merger.encode_batch_fast(
                [" ".join(batch)], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, TOKEN_ID_DTYPE)
        end_offsets = (
            np.append(0, np.flatnonzero(self._ends_run[ids]) + 1)
            * TOKEN_ID_DTYPE.itemsize
        )
        # An empty pre-token produces no ids, so it reuses the previous end offset.
        offsets = end_offsets[
            np.append(0, np.cumsum(pc.binary_length(pretokens).to_numpy() > 0))
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(pretokens), buffers).cast(
            pa.binary()
        )
