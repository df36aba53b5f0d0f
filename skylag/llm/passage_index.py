"""One shard of benchmark passages, ready to be sought in texts inside a task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skylag.llm.arrays import (
    GOLDEN,
    concat_ranges,
    flatten_lists,
    lengths_to_offsets,
    find_run_bounds,
    run_start_mask,
)
from skylag.llm.shingles import Words, hash_shingles
from skylag.llm.simhash import HammingIndex, WindowFingerprints

SHINGLE_WORDS = 2
# Window sizes in shingles. Each is odd, so that no bit ties, and about half as large again as the one before.
WINDOW_SIZES = np.array(
    [1, 3, 5, 7, 11, 17, 25, 37, 55, 83, 125, 187, WindowFingerprints.MAX_SIZE]
)
_WINDOWS_AT_ONCE, _SHINGLES_AT_ONCE = 512, 1 << 18
# The bound counts a passage's weight in this many parts, rounding each shingle's share up.
_PARTS = 60_000


class PassageIndex:
    """Passages with their ``item_id``, ``shingles`` and ``weights``.

    A passage is fingerprinted in windows of the largest size that it fills, and of the largest that its least
    reportable part would fill. The windows of each size overlap and cover it from end to end. A text's window within
    the ``radius`` of one tells where the passage would start, and the span from a quarter of the passage's length
    before that to a quarter after its end is verified. Without ``skips_hopeless``, the same takes far longer.
    """

    def __init__(
        self,
        passages: pa.Table,
        min_similarity: float,
        radius: int,
        skips_hopeless: bool = True,
    ):
        self._item_ids = passages["item_id"].to_pylist()
        self._min_similarity = min_similarity
        (shingles, offsets), (weights, _) = flatten_lists(
            passages["shingles"]
        ), flatten_lists(passages["weights"])
        shingles = shingles.view(np.uint64)
        self._lengths = np.diff(offsets)
        owners = np.repeat(np.arange(len(passages)), self._lengths)
        self._keys, distinct = np.unique(
            _hash_shingle_passage(shingles, owners), return_index=True
        )
        self._weights = weights[distinct]
        self._totals = np.bincount(owners[distinct], weights[distinct])

        whole = _select_window_sizes(self._lengths)
        least = _select_window_sizes(np.ceil(self._lengths * min_similarity))
        fingerprints = WindowFingerprints(shingles)
        self._indexes = {}
        self._bounds = {}
        for size in np.union1d(whole, least).tolist():
            own = np.flatnonzero((whole == size) | (least == size))
            steps = self._lengths[own] // size
            passage = np.repeat(own, steps + 1)
            shifts = (
                concat_ranges(steps + 1)
                * (self._lengths[passage] - size)
                // np.repeat(steps, steps + 1)
            )
            # Windows of a single shingle are either equal or unrelated.
            index = HammingIndex(
                fingerprints.of_size(size, offsets[passage] + shifts),
                radius if size > 1 else 0,
            )
            self._indexes[size] = index, passage, shifts
        shares = weights / self._totals[owners]
        needed = min_similarity if skips_hopeless else 0
        for sizes in set(zip(whole.tolist(), least.tolist())):
            own = ((whole == sizes[0]) & (least == sizes[1]))[owners]
            self._bounds[sizes] = _SimilarityUpperBound(
                shingles[own],
                shares[own],
                int(self._lengths[owners[own]].max()),
                needed,
            )

    def matches(
        self, words: Words
    ) -> Iterator[tuple[int, int | None, float, int, int]]:
        """(number of text, item, similarity, start, end) of every candidate that reaches the similarity."""
        shingles = hash_shingles(words.hashes, SHINGLE_WORDS)
        hopeful = {
            sizes: bound.hopeful(shingles) for sizes, bound in self._bounds.items()
        }
        for size, (index, passages, shifts) in self._indexes.items():
            starts = np.unique(
                np.concatenate(
                    [places for sizes, places in hopeful.items() if size in sizes]
                )
            )
            texts = np.searchsorted(words.offsets, starts, "right") - 1
            within_a_text = np.flatnonzero(
                starts + size + SHINGLE_WORDS - 1 <= words.offsets[texts + 1]
            )
            lots = np.flatnonzero(
                run_start_mask(starts[within_a_text] // _WINDOWS_AT_ONCE)
            )
            for lot in np.split(within_a_text, lots)[1:]:
                first, last = starts[lot[[0, -1]]]
                fingerprints = WindowFingerprints(
                    shingles[first : last + size]
                ).of_size(size, starts[lot] - first)
                asked, found = index.search(fingerprints)
                placed = np.stack(
                    [
                        texts[lot][asked],
                        starts[lot][asked] - shifts[found],
                        passages[found],
                    ]
                )
                parts = np.flatnonzero(
                    run_start_mask(
                        np.cumsum(self._lengths[placed[2]]) // _SHINGLES_AT_ONCE
                    )
                )
                for candidates in np.split(placed, parts, axis=1)[1:]:
                    yield from self._verified(words, shingles, *candidates)

    def _verified(
        self,
        words: Words,
        shingles: np.ndarray,
        texts: np.ndarray,
        starts: np.ndarray,
        passages: np.ndarray,
    ) -> Iterator[tuple[int, int | None, float, int, int]]:
        lengths = self._lengths[passages]
        lows = np.maximum(starts - lengths // 4, words.offsets[texts])
        highs = np.minimum(
            starts + lengths + lengths // 4,
            words.offsets[texts + 1] - SHINGLE_WORDS + 1,
        )
        candidates = np.repeat(np.arange(len(texts)), highs - lows)
        places = lows[candidates] + concat_ranges(highs - lows)
        keys = _hash_shingle_passage(shingles[places], passages[candidates])
        entries = np.searchsorted(self._keys, keys) % len(self._keys)
        shared = np.flatnonzero(self._keys[entries] == keys)
        candidates, places, once = (
            candidates[shared],
            places[shared],
            np.unique((candidates << 32 | entries)[shared]),
        )
        similarity = (
            np.bincount(once >> 32, self._weights[once & 0xFFFFFFFF], len(texts))
            / self._totals[passages]
        )

        good = np.flatnonzero((similarity >= self._min_similarity) & (similarity > 0))
        firsts = places[np.searchsorted(candidates, good)]
        lasts = places[np.searchsorted(candidates, good + 1) - 1]
        spans = (
            np.stack([words.starts[firsts], words.ends[lasts + SHINGLE_WORDS - 1]])
            - words.text_starts[texts[good]]
        )
        items = [self._item_ids[passage] for passage in passages[good]]
        return zip(
            texts[good].tolist(), items, similarity[good].tolist(), *spans.tolist()
        )


class _SimilarityUpperBound:
    """An upper bound on the similarity that any of some passages, of at most ``longest`` shingles, has with a span.

    Each shingle of the span counts with the greatest share that it has of any one passage's weight. Repeats, collisions
    in the table and spans that run on into the next text can only raise the sum.
    """

    def __init__(
        self, shingles: np.ndarray, shares: np.ndarray, longest: int, needed: float
    ):
        self._span = longest + 2 * (longest // 4)
        self._needed = math.floor(needed * _PARTS)
        self._parts = np.zeros(32 << len(shingles).bit_length(), np.uint16)
        np.maximum.at(
            self._parts,
            self._slots(shingles),
            np.ceil(shares * _PARTS).astype(np.uint16),
        )

    def hopeful(self, shingles: np.ndarray) -> np.ndarray:
        """The places within any span that may reach the ``needed`` similarity. A window lies within its own span."""
        running = lengths_to_offsets(self._parts.take(self._slots(shingles)))
        span = min(self._span, len(shingles))
        starts, ends = find_run_bounds(
            running[span:] - running[: len(running) - span] >= self._needed
        )
        lengths = np.maximum(ends - starts + span - 1, 0)
        return np.repeat(starts, lengths) + concat_ranges(lengths)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & len(self._parts) - 1


def _hash_shingle_passage(shingles: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """One hash for a shingle and a passage."""
    return shingles + passages.astype(np.uint64) * GOLDEN


def _select_window_sizes(n_shingles: np.ndarray) -> np.ndarray:
    return WINDOW_SIZES[
        np.searchsorted(WINDOW_SIZES, np.maximum(n_shingles, 1), "right") - 1
    ]
