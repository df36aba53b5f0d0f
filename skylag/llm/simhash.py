"""SimHash fingerprints of sliding windows, and exact Hamming-radius search over fingerprints."""

from __future__ import annotations

import numpy as np

from skylag.llm.arrays import concat_ranges, lengths_to_offsets

_BLOCKS, _BLOCK_VALUES = 8, 256
_ENTRIES_PER_BATCH = 1 << 17


class WindowFingerprints:
    """Computes the 64-bit SimHash (the per-bit majority vote) of each sliding window over a sequence of hashes.

    The prefix sums of the 64 bits are stored as one byte each, packed eight per machine word. Carries between bytes
    cancel when two prefix sums are subtracted, provided a window has at most ``MAX_SIZE`` hashes.
    """

    MAX_SIZE = 255

    def __init__(self, hashes: np.ndarray):
        bits = np.unpackbits(
            np.ascontiguousarray(hashes).view(np.uint8), bitorder="little"
        )
        self._counts = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(bits.view(np.uint64).reshape(-1, 8), axis=0, out=self._counts[1:])

    def of_size(
        self, size: int, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the fingerprints of the windows of ``size`` hashes beginning at ``starts`` (all by default)."""
        bit_counts = (self._counts[size:][starts] - self._counts[:-size][starts]).view(
            np.uint8
        )
        return np.packbits(bit_counts > size // 2, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012): finds all fingerprints within ``radius`` bits.

    Fingerprints are split into eight 8-bit blocks, and the radius is divided among them so that, by the pigeonhole
    principle, any match is within the per-block radius in at least one block. Each block's table indexes a fingerprint
    under every value within that radius, so one lookup per table finds all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius, self._tables = radius, []
        self._queries_at_once = (
            _ENTRIES_PER_BATCH * _BLOCKS // (len(fingerprints) + 1) + 1
        )
        all_values = np.arange(_BLOCK_VALUES, dtype=np.uint8)
        for block_idx, block_values in enumerate(_blocks(fingerprints)[: radius + 1]):
            in_radius = (
                np.bitwise_count(all_values[:, None] ^ block_values)
                <= (radius - block_idx) // _BLOCKS
            )
            postings = np.nonzero(in_radius)[1].astype(np.int32)
            self._tables.append(
                (
                    lengths_to_offsets(in_radius.sum(axis=1)),
                    postings,
                    fingerprints[postings],
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all distinct pairs within the radius."""
        pairs = [np.empty(0, np.int64)]
        for start in range(0, len(queries), self._queries_at_once):
            batch = queries[start : start + self._queries_at_once]
            for (offsets, postings, fingerprints), block_values in zip(
                self._tables, _blocks(batch)
            ):
                counts = np.diff(offsets)[block_values]
                entries = np.repeat(offsets[block_values], counts) + concat_ranges(
                    counts
                )
                hits = np.flatnonzero(
                    np.bitwise_count(
                        np.repeat(batch, counts) ^ fingerprints.take(entries)
                    )
                    <= self._radius
                )
                pairs.append(
                    start + np.searchsorted(np.cumsum(counts), hits, "right") << 32
                    | postings[entries[hits]]
                )
        unique_pairs = np.unique(np.concatenate(pairs))
        return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint8).reshape(-1, _BLOCKS).T
