"""Detect and collapse periodic runs in text: word sequences that repeat with a fixed period.

The dictionary of basic factors (Karp, Miller and Rosenberg, 1972) assigns an ID to every factor (word n-gram) of
length 1, 2, 4, ..., so that equal factors have equal IDs. Evenly spaced occurrences of a factor, at most twice its
length apart, form an arithmetic progression whose step is a candidate period. A run of period q is guaranteed to be
detected through its leading factor of q to 2q words. Candidates are deduplicated across factor lengths and extended to
the right by comparing IDs. Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import (
    to_list_array,
    to_struct_array,
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    get_byte_buffers,
    run_start_mask,
)
from skylag.llm.documents import text_or_empty

RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add each text's ``runs``, sorted by start and then period, and collapse each run to its first period.

    Words are split on ASCII whitespace and indexed from 0. A run is reported with its smallest ``period``, has a
    ``length`` of at least ``min_words`` words and ``min_repeats`` periods, and cannot be extended in either direction.
    Runs may overlap or nest. Every word after the first period of any run is removed from ``text``, along with its
    preceding whitespace; ``n_dropped`` counts the removed words.

    Null or empty text yields an empty string and no runs. Texts are never truncated; time and memory are O(n log n)
    for n words. Duplicate rows each get a result, and empty input yields empty output. Existing columns with the same
    names as the output columns are overwritten; all others pass through.
    """
    if min_repeats < 3:
        raise ValueError("A run must repeat its period at least three times.")

    @F.arrow_udf(f"runs {RUNS_SCHEMA}, n_dropped bigint, text binary")
    def collapse_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                collapse_texts(chunk, min_repeats, min_words)
                for chunk in iter_chunks(texts)
            ]
        )

    result = F.col("runs")
    output_columns = {
        "text": result["text"].cast("string"),
        "runs": result["runs"],
        "n_dropped": result["n_dropped"],
    }
    return docs.withColumn(
        "runs", collapse_udf(text_or_empty().cast("binary"))
    ).withColumns(output_columns)


def collapse_texts(texts: pa.Array, min_repeats: int, min_words: int) -> pa.StructArray:
    """Return the ``runs``, ``n_dropped`` and collapsed ``text`` for each UTF-8 byte string."""
    data, offsets = get_byte_buffers(texts)
    word_ids, word_ends = _encode_words(data, offsets)
    word_offsets = np.searchsorted(word_ends, offsets, "right")
    starts, lengths, periods = find_runs(word_ids, word_offsets, min_repeats, min_words)
    run_offsets = np.searchsorted(starts, word_offsets)
    runs = to_struct_array(
        start=starts - np.repeat(word_offsets[:-1], np.diff(run_offsets)),
        length=lengths,
        period=periods,
    )

    is_dropped = _range_coverage_mask(starts + periods, starts + lengths, len(word_ids))
    dropped_bytes = lengths_to_offsets(np.diff(word_ends, prepend=0) * is_dropped)[
        word_offsets
    ]
    kept_data = data[
        ~_range_coverage_mask(
            word_ends[starts + periods - 1], word_ends[starts + lengths - 1], len(data)
        )
    ]
    return to_struct_array(
        runs=to_list_array(run_offsets, runs),
        n_dropped=np.diff(lengths_to_offsets(is_dropped)[word_offsets]),
        text=to_binary_array(kept_data, offsets - dropped_bytes).cast(pa.binary()),
    )


def find_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_repeats: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of each run in ``word_ids``, which ``offsets`` splits into texts."""
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # A sentinel position follows each text. Sentinels and factors that occur only once in their text have ID 0.
    positions = np.arange(len(word_ids)) + text_ids
    keys = text_ids << 32 | word_ids
    ids_by_level, candidates = [], []
    while not ids_by_level or len(positions):
        factor_length = 1 << len(ids_by_level)
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
        positions = positions[order[is_repeated]]
        is_group_start = is_group_start[is_repeated]
        factor_ids = np.zeros(len(word_ids) + len(offsets), np.int32)
        factor_ids[positions] = np.cumsum(is_group_start)
        ids_by_level.append(factor_ids)
        candidates.append(
            _find_progressions(
                positions, is_group_start, factor_length, min_repeats, min_words
            )
        )
        positions = positions[factor_ids[positions + factor_length] > 0]
        keys = (
            factor_ids[positions].astype(np.int64) << 32
            | factor_ids[positions + factor_length]
        )

    unique_candidates = np.unique(np.concatenate(candidates))
    starts = unique_candidates >> 32
    periods = unique_candidates & 0xFFFFFFFF
    lengths = periods.copy()
    for level in reversed(range(len(ids_by_level))):
        lengths += _have_same_factor_id(
            ids_by_level[level], starts + lengths - periods, starts + lengths
        ) * (1 << level)
    extends_left = _have_same_factor_id(
        ids_by_level[0], starts - 1, starts + periods - 1
    )
    is_run = ~extends_left & (lengths >= np.maximum(min_words, min_repeats * periods))
    n_sentinels_before = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    return (starts - n_sentinels_before)[is_run], lengths[is_run], periods[is_run]


def _find_progressions(
    positions: np.ndarray,
    is_group_start: np.ndarray,
    factor_length: int,
    min_repeats: int,
    min_words: int,
) -> np.ndarray:
    """Return the arithmetic progressions long enough to start a run, packed as ``first position << 32 | step``.

    ``positions`` lists occurrences grouped by factor. Steps of at most half of ``factor_length`` are skipped because
    shorter factors cover them.
    """
    gaps = np.diff(positions)
    steps = np.where(
        ~is_group_start[1:] & (gaps <= 2 * factor_length) & (2 * gaps > factor_length),
        gaps,
        0,
    )
    start_indices = np.flatnonzero(run_start_mask(steps))
    step = steps[start_indices]
    n_steps = np.diff(start_indices, append=len(steps))
    is_long_enough = (step > 0) & (
        (n_steps + 1) * step + factor_length > np.maximum(min_words, min_repeats * step)
    )
    return (positions[start_indices] << 32 | step)[is_long_enough]


def _have_same_factor_id(
    factor_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (factor_ids[left] == factor_ids[right]) & (factor_ids[left] > 0)


def _encode_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words and return each word's ID and end byte offset."""
    in_word = np.append((data != 32) & ((data < 9) | (data > 13)), False)
    prev_in_word = np.roll(in_word, 1)
    continues_word = in_word & prev_in_word
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(prev_in_word & ~continues_word)
    words_and_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return (
        pc.dictionary_encode(
            words_and_gaps.take(2 * np.arange(len(starts)))
        ).indices.to_numpy(),
        ends,
    )


def _range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
