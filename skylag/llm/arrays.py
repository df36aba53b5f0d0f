"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-spread bits: the golden ratio, and the two of the SplitMix64 finalizer.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """``0 .. length - 1`` for each length, end to end."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive parts of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def find_run_bounds(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists of numbers end to end, and the lists' offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls end to end, not copied, and the texts' offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive ``cuts``, not copied."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """Consecutive slices of about ``chunk_bytes``, which bound the temporary arrays. No text is cut."""
    numbers = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // chunk_bytes
    )
    for start, end in pairwise([*np.flatnonzero(run_start_mask(numbers)), len(texts)]):
        yield texts.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` into tables of about ``block_bytes`` that divide no key's rows."""
    held, size, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        firsts = np.flatnonzero(run_start_mask(keys))[int(keys[0] == last_key) :]
        row_bytes = batch.nbytes / len(batch)
        taken = 0
        last_key = keys[-1]
        while (
            at := np.searchsorted(firsts, taken + (block_bytes - size) / row_bytes)
        ) < len(firsts):
            yield pa.Table.from_batches([*held, batch.slice(taken, firsts[at] - taken)])
            held, size, taken = [], 0, firsts[at]
        held.append(batch.slice(taken))
        size += (len(batch) - taken) * row_bytes
    if held:
        yield pa.Table.from_batches(held)
