"""Multinomial logistic regression on paragraph word n-grams, with an unknown class for non-license text.

Features are limited to n-grams that occur in a template, which keeps the model small and the feature vectors sparse.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import (
    ALPHANUMERIC_TABLE,
    GOLDEN_GAMMA,
    Words,
    flatten_text_bytes,
)
from erario.llm.licenses.templates import HARD_NEGATIVES, Templates

MAX_NGRAM = 3

_EXAMPLES_PER_FAMILY = 300
_EPOCHS, _BATCH, _RATE = 8, 64, 0.5
_PREFILTER_BITS = 18


class LicenseMatch(NamedTuple):
    """A paragraph's predicted license family and the best-matching template in that family."""

    paragraph: int
    family: str
    probability: float
    template: str
    similarity: float


class LicenseClassifier:
    """Classifier trained on `templates`, with `background` paragraphs as negatives. Only templates affect its size."""

    def __init__(self, templates: Templates, background: Sequence[str], seed: int = 0):
        self.families = list(templates)
        self._templates = [
            template for family in templates for template in templates[family]
        ]
        self._template_families = np.repeat(
            np.arange(len(templates)), [len(texts) for texts in templates.values()]
        )

        words = _tokenize(self._templates)
        ngrams = _ngrams(
            words.hashes(), _word_text_indices(words), np.arange(len(words.starts))
        )
        self._ngrams = np.unique(np.concatenate([hashes for hashes, _ in ngrams]))
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[words.hashes() >> 64 - _PREFILTER_BITS] = True
        bigrams = self._matrix(self._templates) & np.isin(self._ngrams, ngrams[1][0])
        self._template_shares = (
            bigrams / np.maximum(bigrams.sum(axis=1, keepdims=True), 1)
        ).T

        rng = np.random.default_rng(seed)
        features, labels = self._examples(background, rng)
        validation_idx, train_idx = np.split(
            rng.permutation(len(labels)), [len(labels) // 5]
        )
        self._fit(features[train_idx], labels[train_idx], rng)
        self._calibrate(features[validation_idx], labels[validation_idx])

    def classify(self, words: Words) -> list[LicenseMatch]:
        """Return a match for each paragraph predicted to be in a license family. `words` must be lowercase."""
        paragraphs, features = self._features(words)
        paragraph_ids, starts = np.unique(paragraphs, return_index=True)
        probabilities = _softmax(
            np.add.reduceat(self._weights[features], starts) + self._bias
        )
        predictions = probabilities.argmax(axis=1)
        stops = np.append(starts[1:], len(features))
        matches = []
        for row in np.flatnonzero(predictions < len(self.families)):
            similarities = self._template_shares[
                features[starts[row] : stops[row]]
            ].sum(axis=0)
            best_idx = np.where(
                self._template_families == predictions[row], similarities, -1
            ).argmax()
            family = self.families[predictions[row]]
            probability = float(probabilities[row].max())
            template = self._templates[best_idx]
            similarity = round(similarities[best_idx], 6)
            matches.append(
                LicenseMatch(
                    int(paragraph_ids[row]), family, probability, template, similarity
                )
            )
        return matches

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph, feature) index pairs as two parallel arrays."""
        hashes = words.hashes()
        positions = np.flatnonzero(self._sieve[hashes >> 64 - _PREFILTER_BITS])
        ngrams, paragraphs = map(
            np.concatenate,
            zip(
                *_ngrams(
                    hashes[positions], _word_text_indices(words)[positions], positions
                )
            ),
        )
        features = np.minimum(self._ngrams.searchsorted(ngrams), len(self._ngrams) - 1)
        pairs = np.sort(
            (paragraphs * len(self._ngrams) + features)[
                self._ngrams[features] == ngrams
            ]
        )
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self._ngrams))

    def _matrix(self, texts: Sequence[str]) -> np.ndarray:
        feature_matrix = np.zeros((len(texts), len(self._ngrams)), bool)
        feature_matrix[self._features(_tokenize(texts))] = True
        return feature_matrix

    def _examples(
        self, background: Sequence[str], rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build training data: templates with word dropout or extra text, and negatives unlike any template."""
        max_similarity = (self._matrix(background) @ self._template_shares).max(
            axis=1, initial=0
        )
        negatives = [
            *HARD_NEGATIVES,
            *(text for text, score in zip(background, max_similarity) if score < 0.5),
        ]

        def augment(text: str) -> str:
            words = text.split()
            if len(words) > 4 and rng.random() < 0.3:
                del words[rng.integers(len(words) // 2)]
            return " ".join(
                [
                    *words,
                    *(
                        negatives[index]
                        for index in rng.integers(len(negatives), size=rng.integers(3))
                    ),
                ]
            )

        families = np.repeat(np.arange(len(self.families)), _EXAMPLES_PER_FAMILY)
        sampled_idx = (
            rng.choice(np.flatnonzero(self._template_families == family))
            for family in families
        )
        template_words = " ".join(self._templates).split()
        unknown_texts = [
            *negatives,
            *(augment(rng.choice(HARD_NEGATIVES)) for _ in range(_EXAMPLES_PER_FAMILY)),
            *(augment(word) for word in sorted(set(template_words)) for _ in range(2)),
        ]
        texts = [
            *(augment(self._templates[index]) for index in sampled_idx),
            *unknown_texts,
        ]
        return self._matrix(texts), np.append(
            families, np.full(len(unknown_texts), len(self.families))
        )

    def _fit(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize log loss with AdaGrad. The last class is the unknown class."""
        targets = np.eye(len(self.families) + 1, dtype=np.float32)[labels]
        weights = np.zeros((len(self._ngrams) + 1, targets.shape[1]), np.float32)
        squared_gradient_sum = np.full_like(weights, 1e-3)
        for _ in range(_EPOCHS):
            for batch in np.array_split(
                rng.permutation(len(labels)), max(1, len(labels) // _BATCH)
            ):
                inputs = np.column_stack(
                    [features[batch], np.ones(len(batch), bool)]
                ).astype(np.float32)
                gradient = (
                    inputs.T
                    @ (_softmax(inputs @ weights) - targets[batch])
                    / len(batch)
                )
                squared_gradient_sum += gradient**2
                weights -= _RATE * gradient / np.sqrt(squared_gradient_sum)
        self._weights, self._bias = weights[:-1], weights[-1]

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Grid-search the temperature and unknown-class offset that minimize log loss on held-out examples."""
        logits = features @ self._weights + self._bias
        is_unknown = np.arange(len(self._bias)) == len(self.families)

        def loss(params: tuple[float, float]) -> float:
            probabilities = _softmax(logits / params[0] + params[1] * is_unknown)
            return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-9).mean()

        temperature, offset = min(
            product(np.geomspace(0.5, 4, 13).tolist(), np.linspace(-3, 3, 13).tolist()),
            key=loss,
        )
        self._weights, self._bias = (
            self._weights / temperature,
            self._bias / temperature + offset * is_unknown,
        )


def _tokenize(texts: Sequence[str]) -> Words:
    return Words.find(
        *flatten_text_bytes(pc.ascii_lower(pa.array(texts, pa.string()))),
        ALPHANUMERIC_TABLE
    )


def _word_text_indices(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def _ngrams(
    hashes: np.ndarray, paragraphs: np.ndarray, positions: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-gram hashes and paragraph indices for each n. An n-gram spans adjacent positions in one paragraph."""
    ngrams_by_size = [(hashes, paragraphs)]
    ngram_hashes = hashes
    for shift in range(1, MAX_NGRAM):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[shift:]
        is_contiguous = (positions[shift:] - positions[:-shift] == shift) & (
            paragraphs[shift:] == paragraphs[:-shift]
        )
        ngrams_by_size.append(
            (ngram_hashes[is_contiguous], paragraphs[shift:][is_contiguous])
        )
    return ngrams_by_size


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
