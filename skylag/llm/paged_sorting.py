"""External-memory induced suffix sorting (Bingmann, Fischer and Osipov, 2013).

This follows the same steps as :mod:`~skylag.llm.induced_sorting` and delegates to it once recursion has reduced the
text enough to fit in memory. The text is read in a single pass, page by page: each tuple stores the symbols ``before``
its suffix, back to the previous LMS (S*) position, and LMS substrings (``piece`` columns) are named using an external
sort. Memory use is bounded by a few pages plus the longest LMS substring.

Each run of a repeated symbol is run-length encoded as a *code* of its symbol, type and length. Codes sort in the same
order as the suffixes that start with those runs. The longest common prefix (LCP) of two suffixes with the same code is
the run length plus the LCP of the source suffixes that induced them, which is the minimum LCP popped between the two
sources. Each tuple therefore stores that minimum ``since`` the previous source of its code and ``after`` its own source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.arrays import (
    to_binary_array,
    concat_ranges,
    lengths_to_offsets,
    get_byte_buffers,
    run_start_mask,
)
from skylag.llm.induced_sorting import Suffixes, sort_suffixes_descending
from skylag.llm.run_queue import (
    NO_BOUND,
    RunQueue,
    rebatch_by_rows,
    external_sort_by_key,
)
from skylag.llm.spill_queue import SpillFolder

# Maximum text length to sort in memory, in multiples of ``page_tuples``. A reduced text of LMS substring names needs
# more memory per symbol than a byte text, because it has nearly as many buckets as symbols.
PAGES_OF_BYTES, PAGES_OF_NAMES = 8, 3
_LENGTH_MASK = 0xFFFFFFFF

Batches = Iterator[pa.RecordBatch]


def sort_suffixes_paged(
    text: Iterable[np.ndarray],
    n_symbols: int,
    spill_dir: SpillFolder,
    pages_in_memory: int = PAGES_OF_BYTES,
) -> Iterator[Suffixes]:
    """Yield all suffixes of a chunked text in descending order. Symbols must be positive, except a final 0 sentinel."""
    if n_symbols == 1:
        yield np.zeros(1, np.int64), np.zeros(1, np.int64)
    elif n_symbols <= pages_in_memory * spill_dir.page_tuples:
        yield from sort_suffixes_descending(np.concatenate(list(text)), spill_dir)
    else:
        lms_suffixes = _sort_lms_suffixes_descending(
            _pieces(text, 4 * spill_dir.page_rows), spill_dir
        )
        for rows in _induce(
            _induce(lms_suffixes, spill_dir, ascending=True), spill_dir, ascending=False
        ):
            yield rows["position"].to_numpy(), rows["common"].to_numpy()


def _pieces(text: Iterable[np.ndarray], page_symbols: int) -> Batches:
    """Split the text into run-length encoded LMS substrings, followed by an empty one for the sentinel.

    Each substring begins at the start of the text or at an LMS run, and extends through the next LMS run.
    """
    buffer, buffer_start = np.empty(0, np.int64), 0
    for page in (
        chunk[i : i + page_symbols]
        for chunk in text
        for i in range(0, len(chunk), page_symbols)
    ):
        buffer = np.concatenate([buffer, page])
        run_starts = np.flatnonzero(run_start_mask(buffer))
        symbols = buffer[run_starts]
        is_s_type = np.append(symbols[:-1] < symbols[1:], symbols[-1] == 0)
        codes = _encode_runs(
            symbols << 1 | is_s_type, np.diff(run_starts, append=len(buffer))
        )
        bounds = np.flatnonzero(np.append(True, is_s_type[1:] & ~is_s_type[:-1]))
        n_runs = np.diff(bounds) + 1
        positions = buffer_start + run_starts[bounds]
        encoded = (
            codes[np.repeat(bounds[:-1], n_runs) + concat_ranges(n_runs)]
            .astype(">i8")
            .view(np.uint8)
        )
        substrings = to_binary_array(encoded, 8 * lengths_to_offsets(n_runs))
        yield pa.record_batch(
            {"start": positions[:-1], "end": positions[1:], "piece": substrings}
        )
        buffer = buffer[run_starts[bounds[-1]] :]
        buffer_start = int(positions[-1])
    yield pa.record_batch(
        {
            "start": [buffer_start],
            "end": [buffer_start],
            "piece": pa.array([b""], pa.large_binary()),
        }
    )


def _sort_lms_suffixes_descending(
    substrings: Batches, spill_dir: SpillFolder
) -> Batches:
    """Sort the LMS suffixes by recursively suffix-sorting the reduced text of LMS substring names."""
    loaders, n_substrings = [], 0

    def spill_and_enumerate() -> Batches:
        nonlocal n_substrings
        for page in rebatch_by_rows(substrings, spill_dir.page_rows):
            rows = pa.record_batch(
                {"key": page["piece"], "number": n_substrings + np.arange(len(page))}
            )
            yield rows if loaders else rows[1:]
            loaders.append(spill_dir.store(page))
            n_substrings += len(page)

    names = external_sort_by_key(
        _named(external_sort_by_key(spill_and_enumerate(), spill_dir)), spill_dir
    )
    reduced = sort_suffixes_paged(
        (rows["name"].to_numpy() for rows in names),
        n_substrings - 1,
        spill_dir,
        PAGES_OF_NAMES,
    )
    fetched = _fetch_requested_rows(
        external_sort_by_key(_build_fetch_requests(reduced), spill_dir),
        (load() for load in loaders),
    )
    for rows in rebatch_by_rows(
        external_sort_by_key(fetched, spill_dir), 3 * spill_dir.page_rows
    ):
        preceding, mismatch, prev_mismatch = rows[0::3], rows[1::3], rows[2::3]
        positions = preceding["end"].to_numpy()
        lcp = (
            mismatch["start"].to_numpy()
            - positions
            + _common_prefix_lengths(mismatch["piece"], prev_mismatch["piece"])
        )
        codes, before = _split_last_code(preceding["piece"])
        yield pa.record_batch(
            {"code": codes, "position": positions, "common": lcp, "before": before}
        )


def _named(sorted_batches: Batches) -> Batches:
    previous, last_name = b"", 0
    for rows in sorted_batches:
        substrings = rows["key"]
        is_new = pc.not_equal(
            substrings,
            pa.concat_arrays([pa.array([previous], substrings.type), substrings[:-1]]),
        )
        names = last_name + np.cumsum(
            is_new.to_numpy(zero_copy_only=False), dtype=np.int32
        )
        yield pa.record_batch({"key": rows["number"], "name": names})
        previous = substrings[-1].as_py()
        last_name = names[-1]


def _build_fetch_requests(reduced_suffixes: Iterable[Suffixes]) -> Batches:
    """Request three LMS substrings per LMS suffix.

    These are the substring that ends at the suffix, and the first mismatching substring of both the suffix and its
    predecessor in sort order.
    """
    previous, n_requests = [0], 0
    for suffixes, lcp in reduced_suffixes:
        indices = np.column_stack(
            [
                suffixes,
                suffixes + lcp + 1,
                np.concatenate([previous, suffixes[:-1]]) + lcp + 1,
            ]
        )
        yield pa.record_batch(
            {"key": indices.ravel(), "slot": n_requests + np.arange(indices.size)}
        )
        previous = suffixes[-1:]
        n_requests = n_requests + indices.size


def _fetch_requested_rows(requests: Batches, pages: Batches) -> Batches:
    """Yield the row of ``pages`` for each of the sorted ``requests``, keyed by the request's slot."""
    pending, page_start = next(requests), 0
    for page in pages:
        while pending is not None:
            indices = pending["key"].to_numpy() - page_start
            n_in_page = int(np.searchsorted(indices, len(page)))
            yield page.take(indices[:n_in_page]).append_column(
                "key", pending["slot"][:n_in_page]
            )
            if n_in_page < len(pending):
                pending = pending[n_in_page:]
                break
            pending = next(requests, None)
        page_start += len(page)


def _induce(seeds: Batches, spill_dir: SpillFolder, ascending: bool) -> Batches:
    """Run one induction pass, yielding the seeds and the suffixes they induce. ``seeds`` must be in reverse order."""
    queue = RunQueue(spill_dir, _merge_lcp_across_runs)
    direction = 1 if ascending else -1
    queue.push(_reverse_seed_suffixes(seeds, spill_dir, ascending))
    n_skip, rows_per_run = 0, 2
    while queue.size > n_skip:
        rows = queue.peek(rows_per_run)
        codes = rows["key"].to_numpy() * direction
        lcp = np.append(0, _run_overlap(codes[1:], codes[:-1])) + rows[
            "since"
        ].to_numpy() * ~run_start_mask(codes)
        columns = {
            "code": codes,
            "position": rows["position"],
            "common": lcp,
            "before": rows["before"],
        }
        suffixes = pa.record_batch(columns)[n_skip:]
        keys = codes[n_skip:] * direction

        runs, prefixes = _split_last_code(suffixes["before"])
        lengths = _decode_run_length(runs) * (_is_s_type(runs) != ascending)
        min_induced = np.minimum.accumulate(
            np.where(lengths > 0, _encode_runs(runs >> 32, 1) * direction, NO_BOUND)
        )
        n_safe = 1 + np.count_nonzero(
            (keys[1:] <= min_induced[:-1])
            & (np.cumsum(lengths)[1:] <= 4 * spill_dir.page_rows)
        )
        queue.drop(n_skip + n_safe - 1)
        popped = suffixes[:n_safe]
        yield popped
        queue.push(
            [
                _build_induced_tuples(
                    popped, runs, lengths[:n_safe], prefixes, direction
                )
            ],
            pc.min(popped["common"]).as_py(),
        )
        n_skip, rows_per_run = 1, 2 * n_safe


def _build_induced_tuples(
    popped: pa.RecordBatch,
    runs: np.ndarray,
    lengths: np.ndarray,
    prefixes: pa.Array,
    direction: int,
) -> pa.RecordBatch:
    """Build sorted tuples for all positions in the run before each suffix. Only a run's first position has a prefix."""
    sources = np.repeat(np.arange(len(popped)), lengths)
    steps = concat_ranges(lengths) + 1
    keys = _encode_runs(runs[sources] >> 32, steps) * direction
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    sources = sources[order]
    steps = steps[order]
    lcp = np.append(popped["common"].to_numpy(), NO_BOUND)
    min_since_previous = np.roll(np.minimum.reduceat(lcp, sources + 1), 1)
    return pa.record_batch(
        {
            "key": keys,
            "position": popped["position"].to_numpy()[sources] - steps,
            "before": prefixes.take(
                pa.array(sources, mask=steps < lengths[sources])
            ).fill_null(b""),
            "since": np.where(
                run_start_mask(keys),
                np.minimum.accumulate(lcp)[sources],
                min_since_previous,
            ),
            "after": np.minimum.accumulate(lcp[::-1])[::-1][sources + 1],
        }
    )


def _reverse_seed_suffixes(
    suffixes: Batches, spill_dir: SpillFolder, ascending: bool
) -> Batches:
    """Yield a pass's seeds as tuples in reverse order: the sentinel and all suffixes of the type it does not induce."""

    def filter_seeds(rows: pa.RecordBatch) -> pa.RecordBatch:
        codes = rows["code"].to_numpy()
        return rows.filter((_is_s_type(codes) == ascending) | (codes >> 33 == 0))

    loaders = [
        spill_dir.store(page)
        for page in rebatch_by_rows(map(filter_seeds, suffixes), spill_dir.page_rows)
    ]
    next_lcp = 0
    while loaders:
        rows = loaders.pop()()[::-1]
        codes, lcp = rows["code"].to_numpy(), rows["common"].to_numpy()
        since = np.append(next_lcp, lcp[:-1]) - _decode_run_length(codes)
        next_lcp = lcp[-1]
        payload = {
            "position": rows["position"],
            "before": rows["before"],
            "since": since,
            "after": since,
        }
        yield pa.record_batch({"key": codes if ascending else -codes, **payload})


def _merge_lcp_across_runs(
    rows: pa.RecordBatch, origins: np.ndarray, floors: list[int]
) -> pa.RecordBatch:
    """Extend the ``since`` and ``after`` LCP minima from each row's own sorted run to all merged runs.

    ``floors`` holds, for each sorted run, the minimum LCP of the popped suffixes that induced it.
    """
    range_min = np.full((len(floors) + 1, len(floors) + 1), NO_BOUND)
    for start in range(len(floors)):
        range_min[start, start + 1 :] = np.minimum.accumulate(floors[start:])
    is_new_key = run_start_mask(rows["key"].to_numpy())
    since = rows["since"].to_numpy()
    after = rows["after"].to_numpy()
    prev_origins = np.where(is_new_key, -1, np.roll(origins, 1))
    gap_min = np.minimum(
        np.where(is_new_key, NO_BOUND, np.roll(after, 1)),
        range_min[prev_origins + 1, origins],
    )
    since = np.where(prev_origins == origins, since, np.minimum(since, gap_min))
    after = np.minimum(after, range_min[origins + 1, -1])
    return pa.record_batch([*rows.columns[:3], since, after], rows.schema)


def _encode_runs(typed_symbols: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Encode runs as sortable codes. Longer L-type runs sort later, and longer S-type runs sort earlier.

    ``typed_symbols`` is twice the symbol, plus one for S-type runs.
    """
    return typed_symbols << 32 | np.where(
        typed_symbols & 1, _LENGTH_MASK - lengths, lengths
    )


def _is_s_type(codes: np.ndarray) -> np.ndarray:
    return codes >> 32 & 1 == 1


def _decode_run_length(codes: np.ndarray) -> np.ndarray:
    return np.where(_is_s_type(codes), ~codes, codes) & _LENGTH_MASK


def _run_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum(_decode_run_length(left), _decode_run_length(right)) * (
        left >> 33 == right >> 33
    )


def _decode_pieces(substrings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_byte_buffers(substrings)
    return data.view(">i8").astype(np.int64), offsets // 8


def _split_last_code(substrings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the last code of each substring (0 if it is empty) and the codes that precede it."""
    codes, offsets = _decode_pieces(substrings)
    return np.append(0, codes)[offsets[1:]] * (np.diff(offsets) > 0), pc.binary_slice(
        substrings, 0, -8
    )


def _common_prefix_lengths(
    left_substrings: pa.Array, right_substrings: pa.Array
) -> np.ndarray:
    (left, left_offsets), (right, right_offsets) = _decode_pieces(
        left_substrings
    ), _decode_pieces(right_substrings)
    n_runs = np.minimum(np.diff(left_offsets), np.diff(right_offsets))
    pair_ids = np.repeat(np.arange(len(n_runs)), n_runs)
    steps = concat_ranges(n_runs)
    left = left[left_offsets[pair_ids] + steps]
    right = right[right_offsets[pair_ids] + steps]
    mismatch_counts = lengths_to_offsets(left != right)
    prefix_matches = (
        mismatch_counts[:-1] == mismatch_counts[np.arange(len(steps)) - steps]
    )
    return np.bincount(
        pair_ids, _run_overlap(left, right) * prefix_matches, len(n_runs)
    ).astype(np.int64)
