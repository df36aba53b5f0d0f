"""Exact substring deduplication: remove every long repeated byte string from a corpus using sharded suffix sorting.

A *window* is a substring of ``min_bytes``, and its *anchor* (minimizer) is the minimum hash of its substrings of a fixed
shorter length. Equal windows have equal anchors, and adjacent windows usually do. Texts are therefore split into
overlapping *segments* with one anchor each, and shards partitioned by anchor can be sorted independently without
missing a repeat.

Three lossless optimizations keep the shards small. A segment whose anchor occurs once in the corpus cannot contain a
repeat and is never extracted. Identical texts and segments are deduplicated and counted before sorting. The segments of
a hot anchor are split again with longer anchors, up to the full window length, to limit skew.

Every text is processed at two *granularities* at once (the ``spelling`` column): as raw bytes, to find the spans to
remove, and as a two-byte hash per word, to find passages shared with other documents regardless of word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import (
    GOLDEN,
    MIX_1,
    MIX_2,
    to_list_array,
    to_struct_array,
    to_binary_array,
    concat_ranges,
    rebatch_by_key,
    iter_chunks,
    get_byte_buffers,
    find_run_bounds,
    run_start_mask,
)
from skylag.llm.documents import (
    ROW_KEY,
    attach_results,
    join_on_row_key,
    select_with_row_key,
    let,
    text_or_empty,
)
from skylag.llm.paged_sorting import sort_suffixes_paged
from skylag.llm.shingles import hash_words
from skylag.llm.spill_queue import SpillFolder
from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join
from skylag.session import (
    freeing_shuffle_files,
    materialize,
    materialize_result,
    new_scratch_path,
)

MAX_SEGMENT_WINDOWS = 1024
GRANULARITIES = IN_BYTES, IN_WORDS = range(2)
_WINDOWS_PER_BATCH = 1 << 15
_SEGMENTS_SCHEMA = (
    "segments array<struct<anchor: bigint, start: int, length: int, recurs: boolean>>"
)
# Sentinel used instead of a segment's text ID when repeats within the same text should also count.
_ANY_OWNER = -1


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    passage_words: int = 50,
    block_bytes: int = 2 << 20,
    page_tuples: int = 1 << 20,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, within or across documents, overlapping or not. Matches never span document boundaries.
    Adds ``n_bytes`` (original size), ``removed_spans`` (maximal removed ranges: start, exclusive end) and ``kept_bytes``.
    ``text`` is replaced by the kept bytes, with U+FFFD where a span boundary splits a character.

    ``shares_passage`` flags rows that share ``passage_words`` consecutive words with another row, even if the passage is
    too short to remove. Words are compared by 16-bit hashes, so one in 65,536 passages that differ by one word is a
    false positive.

    Shards of any size are streamed through their task in blocks of about ``block_bytes``. Each queue keeps
    ``page_tuples`` in memory and spills the rest to the shared directory, which must be accessible to PyArrow. Blocks
    larger than eight such pages are sorted entirely on disk with the same result; only their bytes and one flag per byte
    stay in memory.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows count as separate occurrences.
    Empty input produces empty output. Other columns pass through, unless they share a name with an added column, in
    which case they are overwritten.
    """
    if min_bytes < 2 or passage_words < 5:
        raise ValueError("min_bytes must be at least 2, and passage_words at least 5.")
    windows = (min_bytes, 2 * passage_words)
    with freeing_shuffle_files(docs.sparkSession):
        spans = materialize_result(
            docs.sparkSession,
            lambda: _find_document_repeats(docs, windows, block_bytes, page_tuples),
        )
    removed = F.coalesce("removed_spans", F.array())

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.length(data))
        return F.array_join(
            F.zip_with(
                starts,
                ends,
                lambda a, b: F.substring(data, a + 1, b - a).cast("string"),
            ),
            "",
        )

    output_columns = {
        "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
        "removed_spans": removed,
        "kept_bytes": let(text_or_empty().cast("binary"), remove_spans).cast("binary"),
        "shares_passage": F.coalesce("shares_passage", F.lit(False)),
    }
    deduped_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return (
        attach_results(docs, spans)
        .withColumns(output_columns)
        .withColumn("text", deduped_text)
    )


def find_segments(texts: pa.Array, min_bytes: int, anchor_bytes: int) -> pa.ListArray:
    """Split each text of at least ``min_bytes`` into runs of windows that share an anchor.

    Each segment has its ``anchor``, the ``start`` of its first window, its ``length`` in bytes, and whether the anchor
    ``recurs`` within it. A segment can only contain the same window twice if its anchor recurs.
    """
    data, offsets = get_byte_buffers(texts)
    change_points, anchors, recurrences = [], [], []
    for base in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        hashes, min_hashes = _compute_anchors(
            data[base : base + _WINDOWS_PER_BATCH + min_bytes], min_bytes, anchor_bytes
        )
        is_run_start = run_start_mask(min_hashes)
        is_run_start[0] = base == 0
        change_points.append(base + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[is_run_start])
        recurrences.append(
            base
            + np.flatnonzero(
                (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_run_start[1:]
            )
        )
    change_points, anchors, recurrences = map(
        np.concatenate, (change_points, anchors, recurrences)
    )

    past_last_window = offsets[1:] - min_bytes + 1
    boundaries = np.unique(
        np.concatenate([change_points, offsets[:-1], past_last_window])
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_parts = np.where(
        boundaries[:-1] < past_last_window[text_idx],
        -(-np.diff(boundaries) // MAX_SEGMENT_WINDOWS),
        0,
    )
    starts = (
        np.repeat(boundaries[:-1], n_parts)
        + concat_ranges(n_parts) * MAX_SEGMENT_WINDOWS
    )
    ends = np.minimum(starts + MAX_SEGMENT_WINDOWS, np.repeat(boundaries[1:], n_parts))
    segments = to_struct_array(
        anchor=anchors[np.searchsorted(change_points, starts, "right") - 1].view(
            np.int64
        ),
        start=(starts - offsets[np.repeat(text_idx, n_parts)]).astype(np.int32),
        length=(ends - starts + min_bytes - 1).astype(np.int32),
        recurs=np.searchsorted(recurrences, starts)
        < np.searchsorted(recurrences, ends),
    )
    return to_list_array(np.searchsorted(starts, offsets), segments)


def find_repeats(
    segments: pa.Array,
    is_duplicate: np.ndarray,
    owners: np.ndarray,
    min_bytes: int,
    spill_folder: SpillFolder,
) -> pa.ListArray:
    """Return the byte ranges of repeated windows in each segment, or the whole segment if ``is_duplicate`` is set.

    Matches between windows with the same owner (text ID) are ignored. An owner that shares a window with another owner
    still has at least one of its occurrences reported.
    """
    data, offsets = get_byte_buffers(segments)
    lengths = np.diff(offsets)
    segment_starts = offsets + np.arange(len(offsets))
    # Append a separator to each segment. Windows never contain one, so any match of a window is also a valid window.
    text = np.append(np.insert(data.astype(np.int16) + 2, offsets[1:], 1), np.int16(0))
    is_repeated = np.append(np.repeat(is_duplicate, lengths + 1), False)
    prev_position = [0]
    has_owners = (owners != _ANY_OWNER).any()
    for positions, lcp in sort_suffixes_paged([text], len(text), spill_folder):
        match_idx = np.flatnonzero(lcp >= min_bytes)
        pairs = np.stack(
            [
                positions[match_idx],
                np.concatenate([prev_position, positions])[match_idx],
            ]
        )
        if has_owners:
            owner, prev_owner = owners[
                np.searchsorted(segment_starts, pairs, "right") - 1
            ]
            pairs = pairs[:, (owner != prev_owner) | (owner == _ANY_OWNER)]
        is_repeated[pairs] = True
        prev_position = positions[-1:]
    is_repeated[segment_starts[1:, None] - np.arange(1, min_bytes + 1)] = False

    starts, ends = find_run_bounds(is_repeated)
    base_offsets = segment_starts[np.searchsorted(segment_starts, starts, "right") - 1]
    ranges = to_struct_array(
        start=(starts - base_offsets).astype(np.int32),
        end=(ends - base_offsets + min_bytes - 1).astype(np.int32),
    )
    return to_list_array(np.searchsorted(starts, segment_starts), ranges)


def _compute_anchors(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash of ``anchor_bytes`` at each position and its minimum per window, both by prefix doubling."""
    hashes, width = (data + MIX_1) * GOLDEN, 1
    while step := min(width, anchor_bytes - width):
        multiplier = np.uint64(pow(int(MIX_2), width, 1 << 64))
        hashes = hashes[:-step] * multiplier + hashes[step:]
        width = width + step
    min_hashes, width = hashes, 1
    while step := min(width, min_bytes - anchor_bytes + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return hashes, min_hashes


def _encode_as_words(texts: pa.Array) -> pa.Array:
    def encode_chunk(chunk: pa.Array) -> pa.Array:
        words = hash_words(chunk, normalize=False)
        return to_binary_array(words.hashes.astype("<u2"), 2 * words.offsets).cast(
            pa.binary()
        )

    return pa.concat_arrays([encode_chunk(chunk) for chunk in iter_chunks(texts)])


def _group_by_granularity(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for granularity in pc.unique(rows["spelling"]).to_pylist():
        yield granularity, rows.filter(pc.equal(rows["spelling"], granularity))


def _build_segment_metadata(
    rows: DataFrame, windows: Sequence[int], anchors: Sequence[int]
) -> DataFrame:
    """Return ``md5``, ``end`` and ``segments`` per row and granularity, skipping texts shorter than one window."""

    def compute_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for granularity, encoded in zip(
                GRANULARITIES, (batch["bytes"], _encode_as_words(batch["bytes"]))
            ):
                is_long = pc.greater_equal(
                    pc.binary_length(encoded), windows[granularity]
                )
                if len(texts := encoded.filter(is_long)):
                    metadata = {
                        "spelling": np.full(len(texts), granularity),
                        "md5": [md5(text.as_buffer()).digest() for text in texts],
                        "end": pc.binary_length(texts).cast(pa.int32()),
                        "segments": find_segments(
                            texts, windows[granularity], anchors[granularity]
                        ),
                    }
                    yield pa.record_batch(
                        {
                            **{name: batch[name].filter(is_long) for name in ROW_KEY},
                            **metadata,
                        }
                    )

    key_ddl = rows.select(*ROW_KEY).schema.toDDL()
    return rows.mapInArrow(
        compute_metadata,
        f"{key_ddl}, spelling bigint, md5 binary, end int, {_SEGMENTS_SCHEMA}",
    )


def _with_segments(
    df: DataFrame, windows: Sequence[int], anchors: Sequence[int]
) -> DataFrame:
    def add_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for granularity, group in (
            item for batch in batches for item in _group_by_granularity(batch)
        ):
            yield group.append_column(
                "segments",
                find_segments(
                    group["bytes"], windows[granularity], anchors[granularity]
                ),
            )

    return df.mapInArrow(add_segments, f"{df.schema.toDDL()}, {_SEGMENTS_SCHEMA}")


def _explode_segments(rows: DataFrame, origin: Column) -> DataFrame:
    """Explode ``segments`` into one row each. ``origin`` is the offset of ``bytes`` in the original text."""

    def extract_segment(segment: Column) -> Column:
        data = F.substring("bytes", segment["start"] + 1, segment["length"]).alias(
            "bytes"
        )
        return F.struct(
            segment["anchor"].alias("anchor"),
            (origin + segment["start"]).alias("start"),
            data,
        )

    exploded = rows.select(
        "text_id", "spelling", F.inline(F.transform("segments", extract_segment))
    )
    return exploded.withColumns(
        {"digest": F.unhex(F.md5("bytes")), "length": F.length("bytes")}
    )


def _without_hot_anchors(
    segments: DataFrame,
    windows: Sequence[int],
    anchors: Sequence[int],
    block_bytes: int,
) -> DataFrame:
    """Recursively split the segments of any anchor whose distinct segments exceed ``block_bytes`` in total."""
    sizes = (
        segments.select("anchor", "digest", "length")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("length").alias("n"))
    )
    hot_anchors = materialize(sizes.filter(F.col("n") > block_bytes).select("anchor"))
    if anchors == windows or hot_anchors.isEmpty():
        return segments
    longer_anchors = tuple(
        window - (window - anchor) // 8 for window, anchor in zip(windows, anchors)
    )
    hot_segments = lookup_join(segments, hot_anchors, ["anchor"], "left_semi")
    split_segments = _explode_segments(
        _with_segments(hot_segments, windows, longer_anchors), F.col("start")
    )
    rebalanced = _without_hot_anchors(
        materialize(split_segments), windows, longer_anchors, block_bytes
    )
    return union_all(
        lookup_join(segments, hot_anchors, ["anchor"], "left_anti"), rebalanced
    )


def _find_repeats_in_shards(
    segments: DataFrame, windows: Sequence[int], block_bytes: int, page_tuples: int
) -> DataFrame:
    """Return (``text_id``, ``start``, ``end``) for every run of repeated windows in ``segments``."""
    spill_folder = SpillFolder(
        new_scratch_path(segments.sparkSession, "queues"), page_tuples
    )
    key_cols = ["anchor", "digest", "spelling"]

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", block_bytes):
            for granularity, group in _group_by_granularity(block):
                is_duplicate = group["is_copied"].to_numpy()
                owners = group["owner"].to_numpy()
                repeats = find_repeats(
                    group["bytes"].combine_chunks(),
                    is_duplicate,
                    owners,
                    windows[granularity],
                    spill_folder,
                )
                yield from group.select(key_cols).append_column(
                    "repeats", repeats
                ).to_batches()

    is_duplicate = F.expr(
        f"if(spelling = {IN_WORDS}, min(text_id) < max(text_id), count(*) > 1)"
    )
    owner = F.when(
        (F.col("spelling") == IN_WORDS) & ~is_duplicate, F.min("text_id")
    ).otherwise(_ANY_OWNER)
    distinct_segments = segments.groupBy(*key_cols, "bytes").agg(
        is_duplicate.alias("is_copied"), owner.alias("owner")
    )
    shards = distinct_segments.repartition("anchor").sortWithinPartitions(
        "spelling", "anchor"
    )
    schema = "anchor bigint, digest binary, spelling bigint, repeats array<struct<start: int, end: int>>"
    return (
        lookup_join(
            segments,
            shards.mapInArrow(sort_shard, schema).filter(F.size("repeats") > 0),
            key_cols,
            "inner",
        )
        .withColumn("repeat", F.explode("repeats"))
        .selectExpr(
            "text_id", "start + repeat.start AS start", "start + repeat.end AS end"
        )
    )


def _find_document_repeats(
    docs: DataFrame, windows: Sequence[int], block_bytes: int, page_tuples: int
) -> DataFrame:
    """Return ``removed_spans`` and ``shares_passage`` for the rows that have either."""
    anchor_bytes = tuple(max(window // 3, 1) for window in windows)
    rows = select_with_row_key(docs).select(
        *ROW_KEY, F.col("text").cast("binary").alias("bytes")
    )
    metadata = materialize(_build_segment_metadata(rows, windows, anchor_bytes))
    is_word_level = F.col("spelling") == IN_WORDS
    texts = materialize(
        metadata.groupBy("md5", "spelling", "end")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*ROW_KEY)).alias("row"),
            F.first("segments").alias("parts"),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )

    all_segments = texts.select("text_id", F.inline("parts"))
    anchors = all_segments.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.bool_or("recurs")).alias("is_shared")
    )
    candidates = lookup_join(
        all_segments, anchors.filter("is_shared"), ["anchor"], "left_semi"
    )
    by_text = candidates.groupBy("text_id").agg(
        F.collect_list(F.struct("anchor", "start", "length")).alias("segments")
    )
    candidate_texts = materialize(
        by_text.join(texts.select("text_id", "spelling", "row.*"), "text_id")
    )
    words = F.arrow_udf(_encode_as_words, "binary")(
        F.when(is_word_level, F.col("bytes")).otherwise(b"")
    )
    encoded = join_on_row_key(rows, candidate_texts, "inner").withColumn(
        "bytes", F.when(is_word_level, words).otherwise(F.col("bytes"))
    )
    segments = materialize(_explode_segments(encoded, F.lit(0)))

    segments = _without_hot_anchors(segments, windows, anchor_bytes, block_bytes)
    runs = _find_repeats_in_shards(segments, windows, block_bytes, page_tuples)
    by_text = runs.groupBy("text_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")
    )
    full_span = F.array(F.struct(F.lit(0).alias("start"), "end"))
    removed = (
        F.when(is_word_level, None)
        .when(F.col("copies") > 1, full_span)
        .otherwise(_merged(F.col("runs")))
    )
    texts_with_repeats = texts.join(by_text, "text_id", "left").filter(
        "copies > 1 OR runs IS NOT NULL"
    )
    spans = texts_with_repeats.select("md5", "spelling", removed.alias("spans"))
    return (
        lookup_join(metadata, spans, ["md5", "spelling"], "inner")
        .groupBy(*ROW_KEY)
        .agg(
            F.first("spans", ignorenulls=True).alias("removed_spans"),
            F.bool_or(is_word_level).alias("shares_passage"),
        )
    )


def _merged(runs: Column) -> Column:
    """Merge adjacent or overlapping ranges. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["start"] > F.get(runs, i - 1)["end"], F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["end"] < F.get(runs, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )
