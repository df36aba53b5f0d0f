"""Induced suffix sorting with disk-backed queues, which also computes longest common prefix (LCP) lengths.

This follows external-memory induced sorting (Nong, Zhang and Chan, 2009; Bingmann, Fischer and Osipov, 2013). A suffix
is S-type if it sorts before the next suffix and L-type otherwise. An S-type suffix preceded by an L-type one is LMS
(leftmost S, or S*). The substrings between LMS positions are ranked, and the reduced text of their ranks is sorted
recursively. An ascending pass then induces the order of the L-type suffixes from the LMS suffixes, and a descending
pass induces the order of the S-type suffixes from the L-type ones.

Each pass streams into the next, so the suffix array is never materialized. To allow vectorization with NumPy, a pass
pops tuples in batches, bounded so that no tuple pushed by a batch can sort before a tuple in that batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skylag.llm.arrays import concat_ranges, run_start_mask
from skylag.llm.spill_queue import SpillFolder, SuffixQueue

# A batch of suffix positions, and the LCP length of each suffix with the one listed before it.
Suffixes = tuple[np.ndarray, np.ndarray]

_MAX_POP_SIZE = 8192
_COMPARE_WIDTH = 16


def sort_suffixes_descending(
    text: np.ndarray, spill_folder: SpillFolder
) -> Iterator[Suffixes]:
    """Yield all suffixes in descending order. ``text`` must be one or more positive symbols followed by a 0 sentinel."""
    level = _RecursionLevel(text)
    lms_positions = level.stars
    ranks = _rank_lms_substrings(level)
    if ranks.max() + 1 == len(ranks):
        reduced_suffixes = [(np.argsort(-ranks), np.zeros(len(ranks), np.int64))]
    else:
        reduced_suffixes = sort_suffixes_descending(ranks, spill_folder)
    seeds = (
        (lms_positions[idx], lms_positions[idx + lcp] - lms_positions[idx])
        for idx, lcp in reduced_suffixes
    )
    return _induce(
        level,
        _induce(level, seeds, spill_folder, ascending=True),
        spill_folder,
        ascending=False,
    )


class _RecursionLevel:
    """The text at one recursion level, with the type and bucket of each suffix.

    A bucket holds the suffixes that have the same type, first symbol and leading run length. Including the run length
    in the bucket key allows a whole run of one symbol to be induced in a single step.
    """

    def __init__(self, text: np.ndarray):
        self.text = np.concatenate([text, np.full(_COMPARE_WIDTH, -1, text.dtype)])
        self._stretches = sliding_window_view(self.text, _COMPARE_WIDTH)
        run_starts = np.flatnonzero(run_start_mask(text)).astype(np.int32)
        run_lengths = np.diff(run_starts, append=np.int32(len(text)))
        symbols = text[run_starts]
        is_s_run = np.append(symbols[:-1] < symbols[1:], True)
        self.is_s = np.repeat(is_s_run, run_lengths)
        self.stars = run_starts[1:][is_s_run[1:] & ~is_s_run[:-1]].astype(np.int64)
        # Length of the run that ends just before each position: positive for L-type, negative for S-type.
        self.run_before = np.zeros(len(text), np.int32)
        self.run_before[run_starts[1:]] = np.where(is_s_run, -run_lengths, run_lengths)[
            :-1
        ]

        run_keys = 2 * symbols.astype(np.int32) + is_s_run
        max_run_lengths = np.zeros(run_keys.max() + 1, np.int32)
        np.maximum.at(max_run_lengths, run_keys, run_lengths)
        key_ends = np.cumsum(max_run_lengths, dtype=np.int32)
        self.n_buckets = int(key_ends[-1])
        # Longer runs sort later among L-type suffixes and earlier among S-type suffixes.
        base_buckets = np.where(
            np.arange(len(key_ends)) % 2, key_ends - 1, key_ends - max_run_lengths
        )
        run_remaining = np.repeat(
            run_starts + run_lengths - 1, run_lengths
        ) - np.arange(len(text), dtype=np.int32)
        self.bucket = np.repeat(base_buckets[run_keys], run_lengths) + np.where(
            self.is_s, -run_remaining, run_remaining
        )

    def extend(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> None:
        """Extend the lower bounds in ``lcp``, in place, to the exact LCP length of each pair of suffixes."""
        pending = np.flatnonzero(
            self.text.take(left + lcp) == self.text.take(right + lcp)
        )
        while len(pending):
            offsets = lcp[pending]
            mismatches = (
                self._stretches[left[pending] + offsets]
                != self._stretches[right[pending] + offsets]
            )
            mismatches[:, -1] = True
            n_matched = mismatches.argmax(axis=1)
            lcp[pending] = offsets + n_matched
            pending = pending[n_matched == _COMPARE_WIDTH - 1]


def _rank_lms_substrings(level: _RecursionLevel) -> np.ndarray:
    """Return dense ranks of the LMS substrings, sorting on as many bucket ids per round as fit in a 64-bit key."""
    lms_starts = level.stars
    lms_ends = np.append(lms_starts[1:], lms_starts[-1])
    ranks = np.zeros(len(lms_starts), np.int64)
    tied = np.arange(len(lms_starts))
    bucket_bits = level.n_buckets.bit_length()
    depth = 0
    while len(tied):
        keys = ranks[tied]
        starts = lms_starts[tied]
        ends = lms_ends[tied]
        for _ in range((63 - int(keys.max()).bit_length()) // bucket_bits):
            keys = keys << bucket_bits | level.bucket.take(
                np.minimum(starts + depth, ends)
            )
            depth += 1
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _index_within_run(run_start_mask(prev_ranks))
            - _index_within_run(is_run_start)
        )
        tied = tied[
            (starts + depth <= ends)[order]
            & ~(is_run_start & np.append(is_run_start[1:], True))
        ]
    return (np.cumsum(np.bincount(ranks) > 0, dtype=np.int32) - 1)[ranks]


def _induce(
    level: _RecursionLevel,
    seeds: Iterable[Suffixes],
    spill_folder: SpillFolder,
    ascending: bool,
) -> Iterator[Suffixes]:
    """Run one induction pass, yielding the seeds and the suffixes they induce. ``seeds`` must be in reverse order."""
    last_bucket = level.n_buckets - 1
    direction = 1 if ascending else -1

    def get_buckets(positions: np.ndarray) -> np.ndarray:
        buckets = level.bucket.take(positions).astype(np.int64)
        return buckets if ascending else last_bucket - buckets

    bucket_sizes, seed_counts, pop_limits = _plan_pass(level, ascending)
    bucket_ends = np.cumsum(bucket_sizes)
    queue = SuffixQueue(int(bucket_ends[-1]), spill_folder)
    next_free = bucket_ends - bucket_sizes
    base_priority = bucket_ends - 1 + seed_counts.sum() - np.cumsum(seed_counts)
    n_seen = 0
    for positions, lcp in _realign_lcp(seeds):
        seed_idx = np.flatnonzero(level.is_s.take(positions) == ascending)
        positions, seed_ranks = positions[seed_idx], np.arange(
            n_seen, n_seen + len(seed_idx)
        )
        queue.push(
            base_priority[get_buckets(positions)] - seed_ranks, positions, lcp[seed_idx]
        )
        n_seen += len(seed_idx)
    if not ascending:
        # The sentinel is the smallest suffix, and the only one that is not induced by another.
        queue.push(np.array([queue.size - 1]), level.stars[-1:], np.array([0]))

    prev_position = [len(level.bucket)]
    while queue.popped < queue.size:
        limit = pop_limits[bucket_ends.searchsorted(queue.popped, "right")]
        positions, lcp = queue.pop(min(int(limit), queue.popped + _MAX_POP_SIZE))
        # Propagated LCPs are too low only at bucket and batch boundaries, and within an LMS substring after recursion.
        level.extend(np.concatenate([prev_position, positions[:-1]]), positions, lcp)
        prev_position = positions[-1:]
        yield positions, lcp

        run_lengths = level.run_before.take(positions) * direction
        sources = np.flatnonzero(run_lengths > 0)
        if not len(sources):
            continue
        run_lengths = offsets = run_lengths[sources]
        if run_lengths.max() > 1:
            sources = np.repeat(sources, run_lengths)
            offsets = concat_ranges(run_lengths) + 1
        induced = positions[sources] - offsets
        keys = np.sort(get_buckets(induced) << 32 | np.arange(len(induced)))
        buckets, order = keys >> 32, keys & 0xFFFFFFFF
        is_bucket_start = run_start_mask(buckets)
        priorities = next_free[buckets] + _index_within_run(is_bucket_start)
        np.maximum.at(next_free, buckets, priorities + 1)
        # The LCP of adjacent suffixes in a bucket is their run length plus the minimum LCP between their two sources.
        induced_lcp = offsets[order].astype(np.int64)
        induced_lcp[1:] += np.minimum.reduceat(
            np.append(lcp[1:], 0).astype(np.int32), sources[order]
        )[:-1]
        queue.push(priorities, induced[order], induced_lcp * ~is_bucket_start)


def _plan_pass(
    level: _RecursionLevel, ascending: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size, seed count and pop limit of each bucket, in pass order.

    The pop limit is the first priority that the bucket, or any later one, pushes to.
    """
    n_buckets = level.n_buckets
    bucket = level.bucket if ascending else n_buckets - 1 - level.bucket
    is_seed_bucket = np.zeros(n_buckets, bool)
    is_seed_bucket[bucket] = level.is_s == ascending
    suffix_counts = np.bincount(bucket, minlength=n_buckets)
    seed_counts = (
        np.bincount(bucket[level.stars], minlength=n_buckets)
        if ascending
        else suffix_counts * is_seed_bucket
    )
    bucket_sizes = np.where(is_seed_bucket, seed_counts, suffix_counts)
    is_source = level.run_before[1:] > 0 if ascending else level.run_before[1:] < 0
    min_target_bucket = np.full(n_buckets, n_buckets, np.int32)
    np.minimum.at(
        min_target_bucket, bucket[1:], np.where(is_source, bucket[:-1], n_buckets)
    )
    return (
        bucket_sizes,
        seed_counts,
        np.append(0, np.cumsum(bucket_sizes))[
            np.minimum.accumulate(min_target_bucket[::-1])[::-1]
        ],
    )


def _realign_lcp(suffixes: Iterable[Suffixes]) -> Iterator[Suffixes]:
    """Coalesce suffixes into larger batches, pairing each with its LCP with the next suffix instead of the previous."""
    buffer, n_buffered = [], 0
    for batch in suffixes:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered > 4 * _MAX_POP_SIZE:
            positions, lcp = map(np.concatenate, zip(*buffer))
            yield positions[:-1], lcp[1:]
            buffer = [(positions[-1:], lcp[-1:])]
            n_buffered = 1
    positions, lcp = map(np.concatenate, zip(*buffer))
    yield positions, np.append(lcp[1:], 0)


def _index_within_run(is_run_start: np.ndarray) -> np.ndarray:
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start)
