"""A hidden Markov model using the scaled forward-backward algorithm from Rabiner's tutorial (1989).

Sequences are batched and sorted by descending length, so each time step is one small matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from erario.llm.arrays import expand_group_indices


@dataclass
class ExpectedCounts:
    """Expected `transitions` counts per source state (the last row holds start counts) and `emissions` per symbol."""

    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters, indexed as `emissions[symbol, state]` and `transitions[state, next]`.

    `start` is the initial state distribution and `overall` is the marginal state distribution.
    """

    start: np.ndarray
    overall: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence. Sequences must be concatenated and non-empty."""
        order = np.argsort(-lengths, kind="stable")
        log_likelihoods = np.zeros(len(lengths))
        steps = _symbols_by_time_step(symbols, lengths, order)
        for _, scales in _forward_pass(
            np.tile(self.start, (len(lengths), 1)),
            self.transitions,
            self.emissions,
            steps,
        ):
            log_likelihoods[: len(scales)] += np.log10(scales)
        return log_likelihoods[np.argsort(order)]

    def no_counts(self) -> ExpectedCounts:
        """Return zero-initialized counts matching this model's shape."""
        return ExpectedCounts(
            np.zeros((len(self.start) + 1, len(self.start))),
            np.zeros(self.emissions.shape),
        )

    def add_counts(
        self,
        counts: ExpectedCounts,
        symbols: np.ndarray,
        lengths: np.ndarray,
        segment: int,
    ) -> None:
        """Run the Baum-Welch E-step over all symbols of the sequences, accumulating into `counts`.

        To bound time and memory, sequences are split into segments of at most `segment` symbols. Segments after the
        first start from the marginal state distribution.
        """
        sequence_index, segment_index = expand_group_indices(-(-lengths // segment))
        lengths = np.minimum(lengths[sequence_index] - segment_index * segment, segment)
        order = np.argsort(-lengths, kind="stable")
        is_first_segment = segment_index[order] == 0
        # Normalizing each symbol's emissions leaves the posteriors unchanged and avoids float32 underflow.
        emissions = (
            self.emissions / np.einsum("ws->w", self.emissions)[:, None]
        ).astype(np.float32, copy=False)
        transitions = self.transitions.astype(np.float32)
        priors = np.where(is_first_segment[:, None], self.start, self.overall).astype(
            np.float32
        )
        steps = _symbols_by_time_step(symbols, lengths, order)
        posteriors, scales = zip(*_forward_pass(priors, transitions, emissions, steps))

        beta = np.ones_like(priors)
        for step in range(len(steps) - 1, 0, -1):
            active_count = len(steps[step])
            weighted_beta = emissions.take(steps[step], axis=0)
            weighted_beta *= beta[:active_count]
            weighted_beta /= scales[step][:, None]
            counts.transitions[:-1] += transitions * (
                posteriors[step - 1][:active_count].T @ weighted_beta
            )
            np.matmul(weighted_beta, transitions.T, out=beta[:active_count])
            posteriors[step - 1][:active_count] *= beta[:active_count]

        counts.transitions[-1] += posteriors[0][is_first_segment].sum(axis=0)
        state_indices = np.tile(np.arange(len(transitions)), len(priors))
        for observations, posterior in zip(steps, posteriors):
            flat_indices = np.repeat(observations * len(transitions), len(transitions))
            flat_indices += state_indices[: len(flat_indices)]
            np.add.at(
                counts.emissions.ravel(), flat_indices, posterior.ravel().astype(float)
            )


def _symbols_by_time_step(
    symbols: np.ndarray, lengths: np.ndarray, order: np.ndarray
) -> list[np.ndarray]:
    """Return the symbols of the active sequences at each time step. `order` must sort by descending length."""
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = (np.cumsum(lengths) - lengths)[order]
    return [
        symbols[step:][starts[:count]].astype(np.intp)
        for step, count in enumerate(active_counts.tolist())
    ]


def _forward_pass(
    priors: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
    steps: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each time step's filtered state probabilities and the conditional probability of its symbol."""
    ones = np.ones(len(transitions), transitions.dtype)
    for observations in steps:
        alpha = emissions.take(observations, axis=0).astype(
            transitions.dtype, copy=False
        )
        alpha *= priors[: len(observations)]
        scales = alpha @ ones
        alpha /= scales[:, None]
        priors = alpha @ transitions
        yield alpha, scales
