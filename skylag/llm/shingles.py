"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skylag.llm.arrays import GOLDEN, mix64, lengths_to_offsets


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are code point positions in the concatenated texts, where text ``i`` begins at
    ``text_starts[i]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def hash_words(texts: pa.Array, normalize: bool) -> Words:
    """Split UTF-8 byte strings on ASCII whitespace and hash each word.

    With ``normalize``, words are lowercased runs of letters and digits instead.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    char_counts = np.bincount(code_points)
    char_table = np.zeros(len(char_counts), np.uint64)
    for code_point in np.flatnonzero(char_counts).tolist():
        char_table[code_point] = _encode_character(chr(code_point), normalize)
    char_hashes = mix64(char_table).take(code_points)

    in_word = char_hashes != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Polynomial rolling hash: subtract prefix hashes, then rescale so a word's hash is independent of its position.
    powers = np.cumprod(np.broadcast_to(GOLDEN, len(code_points)))
    prefix_hashes = np.cumsum(char_hashes * powers)
    scale = powers[len(code_points) - starts] * np.uint64(
        pow(int(GOLDEN), -len(code_points), 1 << 64)
    )
    hashes = mix64((prefix_hashes[ends] - prefix_hashes[starts - 1]) * scale)

    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in decoded], np.int64)) + 1
    )
    return Words(
        hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive words."""
    n_shingles = max(len(word_hashes) - size + 1, 0)
    hashes = np.ones(n_shingles, np.uint64)
    for shift in range(size):
        hashes = hashes * GOLDEN + word_hashes[shift : shift + n_shingles]
    return mix64(hashes)


def build_shingle_sets(
    texts: pa.Array, size: int, normalize: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array, along with per-text offsets.

    A text with fewer than ``size`` words, including an empty one, is padded to form a single shingle.
    """
    words = hash_words(texts, normalize)
    n_words = np.diff(words.offsets)
    padding = np.maximum(size - n_words, 0)
    shingles = hash_shingles(
        np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0), size
    )
    counts = n_words + padding - size + 1
    starts = lengths_to_offsets(n_words + padding).tolist()
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + n])
            for start, n in zip(starts, counts.tolist())
        ]
    )
    offsets = lengths_to_offsets(counts)
    is_first = np.diff(sorted_shingles, prepend=sorted_shingles[:1]) != 0
    is_first[offsets[:-1]] = True
    return sorted_shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _encode_character(character: str, normalize: bool) -> int:
    """Return a positive code for a word character, or 0 for a separator."""
    if normalize:
        return ord(character.lower()[0]) + 1 if character.isalnum() else 0
    return 0 if character in " \t\n\x0b\x0c\r" else ord(character) + 1
