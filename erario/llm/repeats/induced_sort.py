"""Build the suffix array and longest common prefix (LCP) array of a shard that may not fit in memory.

Uses induced sorting with priority queues (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External
Memory", 2013). A suffix is L-type if it is greater than the next suffix and S-type otherwise. An *LMS* (leftmost
S-type) position is an S-type position that follows an L-type one. Given the order of the LMS suffixes, an ascending
pass induces the order of all L-type suffixes, and a descending pass that of all S-type suffixes. The LMS suffixes
themselves are sorted by naming the LMS substrings and recursing on the reduced text of names.

Each pass pops suffix tuples from a disk-backed queue, ranks them, and pushes the suffixes that start one symbol
earlier. It works in blocks so that NumPy can vectorize it. Tuples cache their preceding symbols and the range minima
needed to derive their LCP values. The on-disk text is read only to seed a pass, to refill a tuple's exhausted symbol
cache, and to compare two LMS suffixes beyond their last common name.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from erario.llm.spill import (
    ExternalPriorityQueue,
    concat_records,
    spill_to_disk,
    make_records,
    external_sort,
)

# Upper bound on symbols, positions and LCP values.
MAX_LENGTH = 2**30 - 1
_MAX_UINT32 = 2**32 - 1
_CACHED_SYMBOLS = 4

_SUFFIX_DTYPE = np.dtype(
    [
        # High 32 bits: the bucket id (twice the first symbol, plus one for a seed). Low 32 bits: the order within it.
        ("key", np.int64),
        ("position", np.int32),
        # Distance from the suffix to its LMS position, and the run length of its first symbol.
        ("steps", np.int32),
        ("run", np.int32),
        # The block in which the inducing suffix was ranked, and two LCP minima in that block: since the previous
        # inducer into the same bucket (lead), and up to the end of the block (trail). A seed's lead is precomputed.
        ("block", np.int32),
        ("lead", np.int32),
        ("trail", np.int32),
        ("before", np.int32, _CACHED_SYMBOLS),
    ]
)
_LMS_DTYPE = np.dtype([("position", np.int32), ("run", np.int32)])
_NAME_DTYPE = np.dtype([("key", np.int32), ("name", np.int32)])

# Chunks of (sorted suffixes, position of the next suffix in that order, LCP of each suffix with the next).
RankedChunks = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def build_suffix_array(text: np.ndarray, memory: int) -> RankedChunks:
    """Yield chunks of suffix positions in descending lexicographic order, with their neighbors and LCP values.

    The text must consist of positive symbols followed by a zero sentinel, which is omitted from the output. Each block
    holds `memory` suffixes, plus those they induce within the block's own symbol range.
    """
    if len(text) > MAX_LENGTH:
        raise ValueError(
            f"A shard holds at most {MAX_LENGTH} symbols; raise spark.sql.shuffle.partitions"
        )
    if len(text) == 1:
        return
    lms = spill_to_disk(_find_lms_positions(text, memory), _LMS_DTYPE)
    sorted_substrings = _induced_sort(
        text, _unsorted_lms_seeds(text, lms, memory), memory
    )
    reduced_text = build_reduced_text(
        _name_lms_substrings(sorted_substrings, len(lms)), memory
    )
    seeds = _sorted_lms_seeds(text, lms, build_suffix_array(reduced_text, memory))
    for suffixes, neighbors, lcp in _induced_sort(text, seeds, memory):
        yield suffixes["position"], neighbors, lcp


def build_reduced_text(
    name_chunks: Iterable[tuple[np.ndarray, np.ndarray]], memory: int
) -> np.ndarray:
    """Build an on-disk text from (positions, names) chunks: the names sorted by position, then a zero sentinel."""
    sorted_chunks = external_sort(
        (
            make_records(_NAME_DTYPE, key=positions, name=names)
            for positions, names in name_chunks
        ),
        memory,
    )
    return spill_to_disk(
        chain((chunk["name"] for chunk in sorted_chunks), [np.zeros(1)]), np.int32
    )


def _find_lms_positions(text: np.ndarray, memory: int) -> Iterator[np.ndarray]:
    run_starts = np.empty(0, np.int64)
    for start in range(0, len(text), memory):
        run_starts = np.append(
            run_starts[-1:],
            start + 1 + np.flatnonzero(np.diff(text[start : start + memory + 1])),
        )
        is_descent = text[run_starts] < text[run_starts - 1]
        lms_indices = np.flatnonzero(is_descent[:-1] & ~is_descent[1:])
        yield make_records(
            _LMS_DTYPE,
            position=run_starts[lms_indices],
            run=run_starts[lms_indices + 1] - run_starts[lms_indices],
        )
    yield make_records(_LMS_DTYPE, position=[len(text) - 1], run=1)


def _unsorted_lms_seeds(
    text: np.ndarray, lms: np.ndarray, memory: int
) -> Iterator[np.ndarray]:
    """Yield LMS positions as one-symbol seeds. Inducing from them sorts each suffix up to its next LMS position."""
    for start in range(0, len(lms), memory):
        positions = lms["position"][start : start + memory]
        yield _build_seeds(text, positions, order=positions, run=1, common=1)


def _name_lms_substrings(
    ranked_chunks: RankedChunks, name: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Assign descending integer names below `name` to the LMS substrings. Equal substrings get the same name."""
    min_lcp = np.zeros(1, np.int32)
    steps = np.zeros(1, np.int32)
    for suffixes, _, lcp in ranked_chunks:
        is_s_type = ~_is_seed(suffixes) & (suffixes["position"] > 0)
        lms_indices = np.flatnonzero(
            is_s_type
            & (_preceding_symbols(suffixes) > MAX_LENGTH - (_bucket_ids(suffixes) >> 1))
        )
        min_lcp = np.minimum.reduceat(
            np.append(min_lcp[-1], lcp), np.append(0, lms_indices + 1)
        )
        steps = np.append(steps[-1], suffixes["steps"][lms_indices])
        is_new_name = (steps[1:] != steps[:-1]) | (min_lcp[:-1] <= steps[1:])
        yield suffixes["position"][lms_indices], name - np.cumsum(is_new_name)
        name -= int(is_new_name.sum())


def _sorted_lms_seeds(
    text: np.ndarray, lms: np.ndarray, ranked_names: RankedChunks
) -> Iterator[np.ndarray]:
    """Yield LMS seeds with their final ranks, converting LCP values from name counts to symbol counts."""
    yield _build_seeds(text, lms["position"][-1:], order=0, run=1, common=0)
    rank = len(lms)
    for indices, neighbors, lcp in ranked_names:
        cursors = lms["position"][indices + lcp]
        neighbor_cursors = lms["position"][neighbors + lcp]
        matching = np.arange(len(indices))
        while len(
            matching := matching[
                text[cursors[matching]] == text[neighbor_cursors[matching]]
            ]
        ):
            cursors[matching] += 1
            neighbor_cursors[matching] += 1
        lms_chunk = lms.take(indices)
        yield _build_seeds(
            text,
            lms_chunk["position"],
            rank - np.arange(len(indices)),
            lms_chunk["run"],
            cursors - lms_chunk["position"],
        )
        rank -= len(indices)


def _build_seeds(
    text: np.ndarray,
    positions: np.ndarray,
    order: np.ndarray | int,
    run: np.ndarray | int,
    common: np.ndarray | int,
) -> np.ndarray:
    bucket = 2 * text[positions].astype(np.int64) + 1
    return _refill_symbol_cache(
        text,
        make_records(
            _SUFFIX_DTYPE,
            position=positions,
            key=bucket << 32 | order,
            run=run,
            lead=common,
        ),
    )


def _induced_sort(
    text: np.ndarray, seeds: Iterable[np.ndarray], memory: int
) -> RankedChunks:
    """Run both passes. The descending pass is the ascending pass on mirrored symbols, seeded with L-type suffixes."""

    def generate_l_type_seeds() -> Iterator[np.ndarray]:
        order = _MAX_UINT32 - 1
        for suffixes, _, lcp in _induce_pass(text, seeds, memory, mirrored=False):
            induced_indices = np.flatnonzero(~_is_seed(suffixes))
            l_suffixes = suffixes.take(induced_indices)
            l_suffixes["key"] = (2 * MAX_LENGTH + 1 - _bucket_ids(l_suffixes)) << 32 | (
                order - np.arange(len(l_suffixes))
            )
            l_suffixes["lead"], l_suffixes["block"] = lcp[induced_indices], 0
            order -= len(l_suffixes)
            yield l_suffixes

    return _induce_pass(text, generate_l_type_seeds(), memory, mirrored=True)


def _induce_pass(
    text: np.ndarray, seeds: Iterable[np.ndarray], memory: int, mirrored: bool
) -> RankedChunks:
    queue = ExternalPriorityQueue(memory)
    for chunk in seeds:
        queue.push(chunk)
    prev_suffix = make_records(_SUFFIX_DTYPE, key=[-1])
    num_ranked = 0
    block_minima = np.empty(0, np.int32)
    for popped in queue.drain():
        (block, inducers), (deferred, deferred_inducers) = _rank_block(
            text, popped, len(block_minima), mirrored
        )
        extended_block = concat_records([prev_suffix, block])
        lcp = _compute_lcp(extended_block, inducers, block_minima)

        deferred["key"] = _bucket_ids(deferred) << 32 | (num_ranked + deferred_inducers)
        deferred["lead"] = _range_minima(
            lcp, _lcp_range_starts(deferred, deferred_inducers), deferred_inducers + 1
        )
        deferred["trail"] = np.minimum.accumulate(np.append(lcp, MAX_LENGTH)[::-1])[
            ::-1
        ][deferred_inducers + 1]
        queue.push(deferred)

        start = 0 if num_ranked else 1
        yield extended_block[start:-1], block["position"][start:], lcp[start:]
        prev_suffix = block[-1:]
        num_ranked = num_ranked + len(block)
        block_minima = np.append(block_minima, lcp.min())
    yield prev_suffix, np.array([len(text) - 1], np.int32), np.zeros(1, np.int32)


def _rank_block(
    text: np.ndarray, popped: np.ndarray, block_id: int, mirrored: bool
) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Rank the popped suffixes along with those they induce below their last bucket, deferring the other induced ones.

    Returns the block and the deferred suffixes. Both are sorted and paired with the index of each suffix's inducer in
    the block, or -1 for a popped suffix.
    """
    last_bucket = _bucket_ids(popped)[-1]
    block_chunks = [popped]
    block_parents = [np.arange(len(popped))]
    deferred_chunks = []
    deferred_parents = []
    offset = 0
    while len(block_chunks[-1]):
        induced, parents = _induce_predecessors(text, block_chunks[-1], mirrored)
        induced["block"] = block_id
        parents = parents + offset
        offset = offset + len(block_chunks[-1])
        in_block = _bucket_ids(induced) < last_bucket
        block_chunks.append(induced.compress(in_block))
        block_parents.append(parents[in_block])
        deferred_chunks.append(induced.compress(~in_block))
        deferred_parents.append(parents[~in_block])
    block = concat_records(block_chunks)
    parents = np.concatenate(block_parents)

    # Suffixes in a bucket are ordered by their inducers. Prefix doubling compares twice as many ancestors each round.
    keys, ancestors = block["key"], parents
    while True:
        distinct_keys, ranks = np.unique(keys, return_inverse=True)
        if len(distinct_keys) == len(block):
            break
        keys = ranks * len(block) + ranks[ancestors]
        ancestors = ancestors[ancestors]
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    inducers = np.where(order < len(popped), -1, ranks[parents[order]])

    deferred = concat_records(deferred_chunks)
    deferred_inducers = ranks[np.concatenate(deferred_parents)]
    deferred_order = np.argsort(_bucket_ids(deferred) << 32 | deferred_inducers)
    return (block.take(order), inducers), (
        deferred.take(deferred_order),
        deferred_inducers[deferred_order],
    )


def _induce_predecessors(
    text: np.ndarray, suffixes: np.ndarray, mirrored: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes starting one symbol earlier that this pass must rank, and the indices of their inducers."""
    symbols = _preceding_symbols(suffixes).astype(np.int64)
    buckets = 2 * (MAX_LENGTH - symbols if mirrored else symbols)
    parents = np.flatnonzero(
        (suffixes["position"] > 0) & (buckets >= _bucket_ids(suffixes))
    )
    induced = suffixes.take(parents)
    buckets = buckets[parents]
    induced["run"] = np.where(buckets == _bucket_ids(induced), induced["run"] + 1, 1)
    induced["key"] = buckets << 32 | _MAX_UINT32
    induced["position"] -= 1
    induced["steps"] += 1
    return _refill_symbol_cache(text, induced), parents


def _compute_lcp(
    extended_block: np.ndarray, inducers: np.ndarray, block_minima: np.ndarray
) -> np.ndarray:
    """Return the LCP of each suffix in a block with the previous suffix in sort order.

    `extended_block` is the block with the previous suffix prepended. The LCP of two adjacent induced suffixes is one
    more than the LCP of their inducers, which is the range minimum of the LCP values between those inducers.
    """
    previous = extended_block[:-1]
    block = extended_block[1:]
    buckets = _bucket_ids(extended_block)
    same_bucket = buckets[1:] == buckets[:-1]
    between_blocks_min = _range_minima(
        block_minima, previous["block"] + 1, block["block"]
    )
    prior_blocks_min = np.where(
        previous["block"] == block["block"],
        MAX_LENGTH,
        np.minimum(previous["trail"], between_blocks_min),
    )
    lcp = np.select(
        [
            buckets[1:] >> 1 != buckets[:-1] >> 1,
            ~same_bucket,
            _is_seed(block),
            inducers >= 0,
        ],
        [
            0,
            np.minimum(previous["run"], block["run"]),
            block["lead"],
            prior_blocks_min + 1,
        ],
        np.minimum(block["lead"], prior_blocks_min) + 1,
    ).astype(np.int32)

    # Values that depend on others in the same block start as upper bounds and are relaxed until they converge.
    pending = np.flatnonzero(inducers >= 0)
    starts = _lcp_range_starts(block.take(pending), inducers[pending])[
        same_bucket[pending]
    ]
    pending = pending[same_bucket[pending]]
    while len(pending):
        new_lcp = np.minimum(
            lcp[pending], _range_minima(lcp, starts, inducers[pending] + 1) + 1
        )
        if np.array_equal(new_lcp, lcp[pending]):
            break
        lcp[pending] = new_lcp
        pending = pending[new_lcp > 1]
        starts = starts[new_lcp > 1]
    return lcp


def _lcp_range_starts(suffixes: np.ndarray, inducers: np.ndarray) -> np.ndarray:
    """For each sorted suffix, return the index after the previous inducer into the same bucket, or 0 if none."""
    return np.where(
        np.diff(_bucket_ids(suffixes), prepend=-1) == 0, np.roll(inducers, 1) + 1, 0
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each `values[start:stop]`, or `MAX_LENGTH` for an empty range."""
    minima = np.full(len(starts), MAX_LENGTH, np.int32)
    lengths = stops - starts
    pending, span = np.flatnonzero(lengths > 0), 1
    while len(pending):
        is_ready = lengths[pending] < 2 * span
        ready = pending[is_ready]
        pending = pending[~is_ready]
        minima[ready] = np.minimum(values[starts[ready]], values[stops[ready] - span])
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima


def _refill_symbol_cache(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    exhausted = np.flatnonzero(suffixes["steps"] % _CACHED_SYMBOLS == 0)
    suffixes["before"][exhausted] = text.take(
        suffixes["position"][exhausted, None] - np.arange(1, _CACHED_SYMBOLS + 1),
        mode="clip",
    )
    return suffixes


def _preceding_symbols(suffixes: np.ndarray) -> np.ndarray:
    return suffixes["before"][
        np.arange(len(suffixes)), suffixes["steps"] % _CACHED_SYMBOLS
    ]


def _bucket_ids(suffixes: np.ndarray) -> np.ndarray:
    return suffixes["key"] >> 32


def _is_seed(suffixes: np.ndarray) -> np.ndarray:
    return _bucket_ids(suffixes) & 1 == 1
