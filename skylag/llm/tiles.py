"""All-pairs comparison of the sets in a bucket, using bounded-size tiles instead of materializing the pairs.

Each bucket is partitioned into blocks, and a tile contains one or two blocks. Two sets can share many buckets, but the
pair is compared only in the first one, ordered by descending size. Per-set counts from different tiles can therefore be
summed without double counting. Tiles exclude pairs already counted by their rings (:mod:`~skylag.llm.rings`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import flatten_lists, rebatch_by_key, run_start_mask
from skylag.llm.chosen_path import N_TOKENS
from skylag.llm.rings import OUTSIDE_RING, N_RINGS, cumulative_sum_by_ring
from skylag.operators.joins import lookup_join

BLOCK_SHINGLES = 1 << 20
_MATRIX_CELLS = 1 << 22
_BYTES_PER_BATCH = 1 << 22


def build_bucket_members(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set and bucket, with the set's ``size``, ``sketch`` and ``earlier`` buckets.

    ``n`` and ``n_shingles`` are the bucket's totals, and ``home`` is the set's first bucket.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("size").alias("n_shingles")
    )
    largest_first = F.sort_array(
        F.collect_list(F.struct("n", "bucket", "n_shingles")), asc=False
    ).alias("buckets")
    by_set = (
        lookup_join(buckets, bucket_stats, ["bucket"])
        .groupBy("set_id")
        .agg(largest_first)
    )
    return (
        by_set.join(sets.select("set_id", "size", "sketch"), "set_id")
        .select(
            "*",
            F.col("buckets.bucket").alias("names"),
            F.posexplode("buckets").alias("rank", "own"),
        )
        .selectExpr(
            "own.*",
            "set_id",
            "size",
            "sketch",
            "slice(names, 1, rank) AS earlier",
            "names[0] AS home",
        )
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per set and tile. Intended for small buckets, which only span multiple blocks if texts are long."""
    n_blocks = F.ceil(F.col("n_shingles") / BLOCK_SHINGLES)
    with_blocks = members.withColumns(
        {"ring": F.lit(OUTSIDE_RING), "block": F.pmod(F.xxhash64("set_id"), n_blocks)}
    )
    return _explode_block_pairs(with_blocks, F.lit(0), n_blocks - 1)


def assign_tiles_by_ring(members: DataFrame, block_sets: int) -> DataFrame:
    """Like :func:`assign_tiles` for buckets of any size, but skip tiles whose pairs are all resolved by ``ring``.

    A bucket's rings map to consecutive offset ranges, innermost first, and each set is hashed to an offset in its ring's
    range. Blocks are equal-width ranges of these offsets, so a block only needs to be paired with the blocks from the
    first ring that is not guaranteed to match it onward.
    """
    weighted = members.withColumn(
        "weight", F.greatest("size", F.lit(BLOCK_SHINGLES // block_sets))
    )
    bucket_layouts = (
        weighted.groupBy("bucket")
        .agg(
            cumulative_sum_by_ring("weight").alias("ends"),
            F.sum("weight").alias("total"),
        )
        .withColumn(
            "width", F.ceil(F.col("total") / F.ceil(F.col("total") / BLOCK_SHINGLES))
        )
    )
    with_blocks = (
        lookup_join(members, bucket_layouts, ["bucket"])
        .withColumn("start", F.expr("coalesce(get(ends, ring - 1), 0)"))
        .withColumn(
            "block",
            F.expr("(start + pmod(xxhash64(set_id), ends[ring] - start)) div width"),
        )
        .withColumn(
            "outermost",
            F.expr(
                "size(filter(ends, edge -> edge < least((block + 1) * width, total)))"
            ),
        )
        .withColumn("reach", F.expr(f"coalesce(get(ends, {N_RINGS} - outermost), 0)"))
    )
    return _explode_block_pairs(
        with_blocks.filter("reach < total"),
        F.expr("reach div width"),
        F.expr("(total - 1) div width"),
    )


def _explode_block_pairs(
    df: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    return df.withColumn(
        "facing", F.explode(F.sequence(first_block, last_block))
    ).select(
        F.xxhash64(
            "bucket", F.least("block", "facing"), F.greatest("block", "facing")
        ).alias("tile"),
        F.signum(F.col("block") - F.col("facing")).cast("byte").alias("side"),
        "set_id",
        "sketch",
        "earlier",
        "ring",
    )


def with_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Filter ``tiles`` to the sets that have at least one sketch-based candidate pair to verify in that tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile", _BYTES_PER_BATCH):
            has_candidate = np.concatenate(
                [
                    pair_mask.any(axis=1)
                    for _, pair_mask in _candidate_pairs(rows, threshold)
                ]
            )
            yield from rows.filter(has_candidate).to_batches()

    return _partition_by_tile(tiles).mapInArrow(filter_candidates, tiles.schema)


def verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates by the exact Jaccard similarity of their ``shingles``. Return one row per matched set and tile.

    ``n_links`` sums the ``copies`` of the set's matches in the tile, and ``root`` is the minimum set ID of its connected
    component within the tile.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile", _BYTES_PER_BATCH):
            set_ids = rows["set_id"].to_numpy()
            copies = rows["copies"].to_numpy()
            shingles, offsets = flatten_lists(rows["shingles"])
            sizes = np.diff(offsets)
            roots = np.empty_like(set_ids)
            n_links = np.empty_like(copies)
            for tile, pair_mask in _candidate_pairs(rows, threshold):
                intersections = _pairwise_intersection_sizes(
                    shingles, offsets[tile.start : tile.stop + 1]
                )
                adjacency = pair_mask & (
                    intersections / (sizes[tile, None] + sizes[tile] - intersections)
                    >= threshold
                )
                roots[tile], n_links[tile] = (
                    set_ids[tile][_label_components(adjacency)],
                    adjacency @ copies[tile],
                )
            yield pa.record_batch(
                {"set_id": set_ids, "root": roots, "n_links": n_links}
            ).filter(n_links > 0)

    return _partition_by_tile(tiles).mapInArrow(
        count_links, "set_id bigint, root bigint, n_links bigint"
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile", "set_id")


def _candidate_pairs(
    rows: pa.Table, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's row slice and a mask of its pairs that have similar sketches and are not counted elsewhere."""
    # The Hamming distance cutoff is five standard deviations above the mean for a pair at the threshold, so about one in
    # a million such pairs is missed.
    mismatch_prob = (1 - threshold) / 2
    max_distance = math.ceil(
        N_TOKENS * mismatch_prob
        + 5 * math.sqrt(N_TOKENS * mismatch_prob * (1 - mismatch_prob))
    )
    sketches = flatten_lists(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1).T
    earlier_buckets, offsets = flatten_lists(rows["earlier"])
    sides = rows["side"].to_numpy()
    rings = rows["ring"].to_numpy()
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(rows["tile"].to_numpy())).tolist(), len(rows)]
    ):
        tile = slice(start, end)
        distances = sum(
            np.bitwise_count(bits[tile, None] ^ bits[tile]) for bits in sketches
        )
        pair_mask = (distances <= max_distance) & (sides[tile, None] == -sides[tile])
        pair_mask &= rings[tile, None] > N_RINGS - rings[tile]
        np.fill_diagonal(pair_mask, False)
        if offsets[end] > offsets[start] and pair_mask.any():
            pair_mask &= (
                _pairwise_intersection_sizes(earlier_buckets, offsets[start : end + 1])
                == 0
            )
        yield tile, pair_mask


def _pairwise_intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of distinct sets, as the incidence matrix times its transpose."""
    n_sets = len(offsets) - 1
    values = values[offsets[0] : offsets[-1]]
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_idx = np.repeat(np.arange(n_sets), np.diff(offsets))[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((n_sets, n_sets))
    for start, end in pairwise(
        [
            *np.flatnonzero(run_start_mask(columns * n_sets // _MATRIX_CELLS)),
            len(columns),
        ]
    ):
        incidence = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_idx[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
