"""Distributed Baum-Welch training with the emission matrix partitioned across the cluster.

Each iteration sends every block the emission rows it requests, then aggregates the expected counts by vocabulary
partition. Only per-state sums are collected to the driver, so no process has to hold the full emission matrix. The
texts and weights are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.arrays import split_batches
from erario.llm.language_model.blocks import (
    PLACE_TYPE,
    EncodedCorpus,
    pack_rows,
    unpack_rows,
)
from erario.llm.language_model.hmm import HiddenMarkovModel
from erario.llm.runtime import Batches, map_batches, map_cogroups, materialize_bucketed
from erario.sources.scratch import create_scratch_folder

_TRAINING_SEGMENT_LENGTH = 512
# Pseudo-counts per transition and per symbol. The latter is split across states in proportion to their frequency.
_TRANSITION_PRIOR, _SYMBOL_PRIOR = 0.1, 2.0
_WEIGHTS_SCHEMA = "part long, weights binary, sums array<double>"


@dataclass(frozen=True)
class States:
    """Per-state model parameters. The per-symbol weights are expected counts if `counted`, and random otherwise.

    Emissions are stored relative to the unigram distribution, so single precision is sufficient. `scales` normalizes
    each state's emission probabilities to sum to one.
    """

    start: np.ndarray
    overall: np.ndarray
    transitions: np.ndarray
    scales: np.ndarray
    counted: bool

    @classmethod
    def initial(cls, scales: np.ndarray) -> "States":
        """Create initial parameters with uniform state distributions and a bias toward self-transitions."""
        uniform = np.full(len(scales), 1 / len(scales))
        return cls(
            uniform,
            uniform,
            0.9 * np.eye(len(scales)) + 0.1 * uniform,
            scales,
            counted=False,
        )

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> "States":
        """Run the Baum-Welch M-step. Each symbol retains its unigram mass, so no probability drops to zero."""
        transitions, (state_counts, count_mass, prior_mass) = (
            sums[:-3] + _TRANSITION_PRIOR,
            sums[-3:],
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        marginal = (state_counts + 1) / (state_counts + 1).sum()
        return cls(
            transitions[-1],
            marginal,
            transitions[:-1],
            count_mass + prior_mass * marginal,
            counted=True,
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Convert per-symbol weights to emission matrix rows."""
        if self.counted:
            weights = weights + _SYMBOL_PRIOR * self.overall
            weights /= np.einsum("ws->w", weights)[:, None]
        return (weights / self.scales).astype(np.float32)


@dataclass(frozen=True)
class PartitionedModel:
    """An HMM made up of per-state parameters (`states`) and materialized symbol `weights` for each `part`."""

    states: States
    weights: DataFrame

    def map_blocks(
        self,
        corpus: EncodedCorpus,
        function: Callable[[HiddenMarkovModel, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `function` on each block with the model restricted to its symbols, its texts and its sorted requests."""
        block_emissions = map_cogroups(
            corpus.requests,
            self.weights.select("part", "weights"),
            "part",
            partial(_lookup_emissions, states=self.states),
            f"{corpus.requests.schema.toDDL()}, emissions binary",
        )
        process_block = partial(_apply_to_block, states=self.states, function=function)
        return map_cogroups(
            corpus.texts, block_emissions, "block", process_block, schema
        )


def train_hmm(
    corpus: EncodedCorpus, states: int, iterations: int, seed: int
) -> PartitionedModel:
    """Train an HMM from a randomly perturbed unigram distribution. Each iteration scans all training texts."""
    spark = corpus.texts.sparkSession
    is_training = ~F.col("held_out")
    training_corpus = replace(
        corpus,
        texts=corpus.texts.filter(is_training).select("block", "places"),
        requests=corpus.requests.filter(is_training),
    )
    rng_states = _partition_rng_states(
        seed, corpus.part_count, corpus.part_size * states
    )
    folder = create_scratch_folder(spark)
    initial_weights = map_batches(
        corpus.parts,
        partial(_initialize_weights, states=states, positions=rng_states),
        _WEIGHTS_SCHEMA,
    )
    weights = materialize_bucketed(initial_weights, "part", corpus.part_count, folder)
    model = PartitionedModel(States.initial(_sum_partition_totals(weights)), weights)
    for _ in range(iterations):
        counts = model.map_blocks(
            training_corpus,
            _compute_expected_counts,
            "part long, places binary, counts binary, transitions binary",
        )
        updated_weights = map_cogroups(
            corpus.parts,
            counts,
            "part",
            partial(_aggregate_partition_counts, states=states),
            _WEIGHTS_SCHEMA,
        )
        previous_folder = folder
        folder = create_scratch_folder(spark)
        weights = materialize_bucketed(
            updated_weights, "part", corpus.part_count, folder
        )
        previous_folder.remove()
        model = PartitionedModel(
            States.from_sums(_sum_partition_totals(weights).reshape(-1, states)),
            weights,
        )
    return model


def _sum_partition_totals(weights: DataFrame) -> np.ndarray:
    """Sum the `sums` arrays element-wise across all vocabulary partitions."""
    totals = (
        weights.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    )
    return np.array([total for _, total in sorted(totals)])


def _unpack_state_matrix(values: pa.ChunkedArray, states: int) -> np.ndarray:
    return unpack_rows(values, np.dtype(np.float32))[0].reshape(-1, states)


def _partition_rng_states(
    seed: int, part_count: int, draws_per_part: int
) -> list[dict]:
    """Return each partition's starting state in a single RNG stream, so partition size does not affect the model."""
    rng, rng_states = np.random.default_rng(seed), []
    for _ in range(part_count):
        rng_states.append(rng.bit_generator.state)
        rng.standard_normal(draws_per_part)
    return rng_states


def _initialize_weights(
    batches: Batches, states: int, positions: Sequence[dict]
) -> Batches:
    rng = np.random.default_rng()
    for batch in batches:
        for part, unigram in zip(batch["part"].to_pylist(), batch["unigram"]):
            rng.bit_generator.state = positions[part]
            weights = np.exp(rng.standard_normal((len(unigram), states))).astype(
                np.float32
            )
            sums = np.einsum("w,ws->s", unigram.values.to_numpy(), weights)
            yield pa.record_batch(
                {"part": [part], "weights": [weights.tobytes()], "sums": [sums]}
            )


def _lookup_emissions(requests: pa.Table, part: pa.Table, states: States) -> pa.Table:
    part_offsets, lengths = unpack_rows(requests["places"], PLACE_TYPE)
    emissions = states.emissions(
        _unpack_state_matrix(part["weights"], len(states.start))
    )
    return requests.append_column(
        "emissions", pack_rows(emissions.take(part_offsets, axis=0), lengths)
    )


def _apply_to_block(
    texts: pa.Table,
    answers: pa.Table,
    states: States,
    function: Callable[..., pa.Table],
) -> pa.Table:
    answers = answers.sort_by([("held_out", "ascending"), ("part", "ascending")])
    emissions = _unpack_state_matrix(answers["emissions"], len(states.start))
    return function(
        HiddenMarkovModel(states.start, states.overall, states.transitions, emissions),
        texts,
        answers,
    )


def _compute_expected_counts(
    model: HiddenMarkovModel, texts: pa.Table, requests: pa.Table
) -> pa.Table:
    """Compute a block's expected counts, one row per partition. Only the first row holds the transition counts."""
    counts = model.no_counts()
    for batch in split_batches(
        texts.to_batches(), "places", max_bytes=PLACE_TYPE.itemsize << 20
    ):
        model.add_counts(
            counts, *unpack_rows(batch["places"], PLACE_TYPE), _TRAINING_SEGMENT_LENGTH
        )
    return pa.table(
        {
            "part": requests["part"],
            "places": requests["places"],
            "counts": pack_rows(
                counts.emissions.astype(np.float32),
                unpack_rows(requests["places"], PLACE_TYPE)[1],
            ),
            "transitions": [counts.transitions.astype(np.float32).tobytes()]
            + [b""] * (len(requests) - 1),
        }
    )


def _aggregate_partition_counts(
    part: pa.Table, counts: pa.Table, states: int
) -> pa.Table:
    """Aggregate a partition's counts across all blocks and compute its partial sums for `States.from_sums`."""
    unigram = part["unigram"][0].values.to_numpy()
    part_offsets = unpack_rows(counts["places"], PLACE_TYPE)[0].astype(np.intp)
    weights = np.stack(
        [
            np.bincount(part_offsets, state_counts, len(unigram))
            for state_counts in _unpack_state_matrix(counts["counts"], states).T
        ]
    )
    mass_per_count = unigram / (weights.sum(axis=0) + _SYMBOL_PRIOR)
    transitions = (
        _unpack_state_matrix(counts["transitions"], states)
        .reshape(-1, (states + 1) * states)
        .sum(axis=0, dtype=float)
    )
    sums = [
        transitions,
        weights.sum(axis=1),
        weights @ mass_per_count,
        np.full(states, _SYMBOL_PRIOR * mass_per_count.sum()),
    ]
    packed_weights = weights.T.astype(np.float32).tobytes()
    return pa.table(
        {
            "part": part["part"],
            "weights": [packed_weights],
            "sums": [np.concatenate(sums)],
        }
    )
