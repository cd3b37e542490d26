"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

A word's embedding is the sum of hashed embeddings for the word and its byte prefixes, so inflected forms share the
weights learned for their stem. Filters of several widths are convolved over the whole text, and global max pooling
feeds a logistic output layer. A toxic sentence therefore has the same effect regardless of document length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import ALPHANUMERIC_TABLE, Words, flatten_text_bytes, mix64

NUM_HASH_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 12
STEM_BYTE_LENGTHS = (4, 5, 6, 7)

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Marks the active kernel positions of each filter, since all filters are padded to the maximum width.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH) < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None]
_WINDOWS_PER_CHUNK = 4096
_BATCH_SIZE = 32
_MIN_TRAINING_STEPS = 300
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.3


def encode(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as the embedding indices of its words. Index 0 is the zero vector and pads both ends."""
    words = Words.find(*flatten_text_bytes(pc.utf8_lower(texts)), ALPHANUMERIC_TABLE)
    padding = _MAX_KERNEL_WIDTH - 1
    text_offsets = words.bounds + padding * np.arange(len(texts) + 1)
    word_positions = np.arange(len(words.starts)) + padding * np.repeat(
        np.arange(1, len(texts) + 1), np.diff(words.bounds)
    )
    embedding_ids = np.zeros(
        (1 + len(STEM_BYTE_LENGTHS), text_offsets[-1] + padding), np.int32
    )
    embedding_ids[0, word_positions] = _hash_to_bucket(words.hashes())
    for stem_ids, stem_length in zip(embedding_ids[1:], STEM_BYTE_LENGTHS):
        stem_ids[word_positions] = _hash_to_bucket(
            mix64(words.prefixes(stem_length))
        ) * (words.lengths >= stem_length)
    return [
        embedding_ids[:, start : stop + padding]
        for start, stop in zip(text_offsets[:-1], text_offsets[1:])
    ]


@dataclass
class TextConvNet:
    """A convolutional text classifier whose weights have a fixed size of about 17 MB."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each encoded text."""
        return self._classify(np.stack([self._pool(text)[0] for text in texts]))[1]

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        epochs: int = 3,
        seed: int = 0,
    ) -> "TextConvNet":
        """Train on encoded texts with labels 0 and 1. If either class is missing, every text gets the same score."""
        rng = np.random.default_rng(seed)
        model = cls._initial(texts, labels, rng)
        if len(np.unique(labels)) < 2:
            model.output[:] = 0
            return model
        dense_params = (
            model.filters,
            model.filter_bias,
            model.output,
            model.output_bias,
        )
        moments = [np.zeros((2, *weights.shape)) for weights in dense_params]
        num_steps = max(_MIN_TRAINING_STEPS, epochs * len(texts) // _BATCH_SIZE)
        for step in range(1, num_steps + 1):
            batch_indices = rng.integers(len(texts), size=_BATCH_SIZE)
            embedding_ids, embedding_grads, dense_grads = model._gradients(
                [texts[i] for i in batch_indices], labels[batch_indices]
            )
            lr_scale = 1 - (step - 1) / num_steps
            # Plain SGD barely updates the embedding of a rare word, which keeps it from overfitting to its document.
            flat_indices = (
                embedding_ids[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
            ).ravel()
            np.subtract.at(
                model.embeddings.ravel(),
                flat_indices,
                (lr_scale * _EMBEDDING_RATE * embedding_grads).ravel(),
            )
            for weights, grad, (first_moment, second_moment) in zip(
                dense_params, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= (
                    lr_scale
                    * _DENSE_RATE
                    * first_moment
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )
        return model

    @classmethod
    def _initial(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> "TextConvNet":
        """Initialize small random weights, setting embedding dimension 0 to each bucket's positive rate above the prior.

        Max pooling backpropagates only to the argmax window, so predictive words need a warm start to get gradients.
        """
        doc_counts = np.zeros((2, NUM_HASH_BUCKETS))
        for text, label in zip(texts, labels):
            doc_counts[label, np.unique(text)] += 1
        prior = (labels.sum() + 0.1) / (len(labels) + 1)
        embeddings = (
            rng.standard_normal((NUM_HASH_BUCKETS, EMBEDDING_DIM), np.float32) * 0.002
        )
        # Discount the positive count by 2: with so many rare words, some occur in two positive texts by chance.
        embeddings[:, 0] = np.maximum(
            (doc_counts[1] - 2) / (doc_counts.sum(axis=0) + 1) - prior, 0
        )
        embeddings[0] = 0
        filters = (
            rng.standard_normal((*_KERNEL_MASK.shape[:2], EMBEDDING_DIM), np.float32)
            * 0.3
            * _KERNEL_MASK
        )
        output_weights = rng.normal(0, 0.1, len(filters))
        return cls(
            embeddings,
            filters,
            np.zeros(len(filters)),
            output_weights,
            np.log([prior / (1 - prior)]),
        )

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over the text and the word position where that window starts."""
        kernels = self.filters.reshape(len(self.filters), -1)
        pooled = np.full(len(kernels), -np.inf)
        positions = np.zeros(len(kernels), np.int64)
        for start in range(
            0, text.shape[1] - _MAX_KERNEL_WIDTH + 1, _WINDOWS_PER_CHUNK
        ):
            embedded = self.embeddings.take(
                text[:, start : start + _WINDOWS_PER_CHUNK + _MAX_KERNEL_WIDTH - 1],
                axis=0,
            ).sum(axis=0)
            windows = np.ndarray(
                (len(embedded) - _MAX_KERNEL_WIDTH + 1, kernels.shape[1]),
                embedded.dtype,
                embedded,
                strides=embedded.strides,
            )
            activations = kernels @ windows.copy().T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[np.arange(len(kernels)), chunk_argmax]
            pooled, positions = np.maximum(pooled, chunk_max), np.where(
                chunk_max > pooled, start + chunk_argmax, positions
            )
        return pooled, positions

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, np.exp(
            -np.logaddexp(0, -(hidden * self.output).sum(axis=1) - self.output_bias)
        )

    def _gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Backpropagate the mean log loss. Return the embedding indices used, their gradients and the dense gradients."""
        pooled, positions = zip(*map(self._pool, texts))
        embedding_ids = np.stack(
            [
                text[:, starts[:, None] + np.arange(_MAX_KERNEL_WIDTH)]
                for text, starts in zip(texts, positions)
            ],
            axis=1,
        )
        hidden, scores = self._classify(np.stack(pooled))
        logit_grads = (scores - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.output * (hidden > 0)
        filter_grads = (
            np.einsum(
                "bf,bfwd->fwd",
                pooled_grads,
                self.embeddings.take(embedding_ids, axis=0).sum(axis=0),
            )
            * _KERNEL_MASK
        )
        word_grads = (pooled_grads[:, :, None, None] * self.filters).astype(np.float32)
        is_active = (embedding_ids > 0) & _KERNEL_MASK[:, :, 0]
        embedding_grads = np.broadcast_to(
            word_grads, (*embedding_ids.shape, EMBEDDING_DIM)
        )[is_active]
        return (
            embedding_ids[is_active],
            embedding_grads,
            (
                filter_grads,
                pooled_grads.sum(axis=0),
                logit_grads @ hidden,
                logit_grads.sum(keepdims=True),
            ),
        )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return 1 + ((hashes >> 32) * (NUM_HASH_BUCKETS - 1) >> 32).astype(np.int32)
