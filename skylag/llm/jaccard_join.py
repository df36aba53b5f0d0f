"""Self-join documents on the Jaccard similarity of their word shingles, using the Chosen Path algorithm.

1. Deduplicate identical shingle sets, recording the number of documents that share each one.
2. Partition the sets into buckets with repeated Chosen Path runs, using only MinHash values
   (:mod:`~skylag.llm.chosen_path`).
3. Compare all pairs in each bucket, first on sketches and then exactly (:mod:`~skylag.llm.tiles`). Shingles are
   recomputed for the sets that reach exact verification, and are never stored for the others.
4. In large buckets, compare each set with a pivot first. Links implied by the pivot similarities are counted without
   pairwise comparison (:mod:`~skylag.llm.rings`).
5. Group linked sets into duplicate classes using connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import to_list_array, to_struct_array, iter_chunks, mix64
from skylag.llm.chosen_path import N_TOKENS, build_leaf_buckets
from skylag.llm.components import connected_components
from skylag.llm.documents import (
    ROW_KEY,
    attach_results,
    join_on_row_key,
    deduplicate_by_row_key,
    select_with_row_key,
)
from skylag.llm.rings import OUTSIDE_RING, find_ring_links, assign_rings
from skylag.llm.shingles import build_shingle_sets
from skylag.llm.tiles import (
    build_bucket_members,
    assign_tiles,
    assign_tiles_by_ring,
    verify_candidates,
    with_candidates,
)
from skylag.operators.joins import lookup_join
from skylag.session import freeing_shuffle_files, materialize, materialize_result


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Every link is verified exactly. A pair exactly at the threshold is found with probability at least ``recall``, and
    more similar pairs with much higher probability. Words are split on ASCII whitespace; ``normalize`` also ignores
    case and punctuation. Buckets with at most ``bucket_limit`` sets are not split further. Cost is linear in the number
    of texts when they are all near-duplicates of one template. Pairs whose link cannot be inferred from the template
    are compared in tiles of ``block_sets`` by ``block_sets`` sets.

    A text with fewer than ``shingle_words`` words has a single shingle containing all of them, so null, empty and blank
    texts are duplicates of each other. Long texts are not truncated. Each duplicate row counts as another copy. Empty
    input produces empty output. Other columns pass through.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    normalize: bool = False
    bucket_limit: int = 256
    block_sets: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1).")

    def with_classes(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``class_id``, ``class_size`` and ``n_links`` (the number of rows linked to each row).

        A class is a connected component of the link graph. Its id is its minimum ``doc_id``, which is null only if
        every id in the class is null.
        """
        return attach_results(
            docs,
            self._classes(docs).select(*ROW_KEY, "class_id", "class_size", "n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ``doc_id`` in each class, nulls last. Ties are broken by row content."""
        return deduplicate_by_row_key(
            docs, self._classes(docs).filter("is_first").select(*ROW_KEY, "n_rows")
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession

        def compute_classes() -> DataFrame:
            profiled = select_with_row_key(docs).select(
                *ROW_KEY, self._profile(F.col("text")).alias("profile")
            )
            profiles = materialize(profiled.select(*ROW_KEY, "profile.*"))
            sets = materialize(_deduplicate_sets(profiles))
            buckets = materialize(
                build_leaf_buckets(
                    sets, self.threshold, self.recall, self.bucket_limit, self.seed
                )
            )
            links = materialize(
                self._links(
                    materialize(build_bucket_members(buckets, sets)), sets, docs
                )
            )
            return _assign_duplicate_classes(profiles, sets, links)

        with freeing_shuffle_files(spark):
            return materialize_result(spark, compute_classes)

    def _links(self, members: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
        """Return (``set_id``, ``root``, ``n_links``) rows. Sum ``n_links`` by ``set_id`` to get each set's total."""
        large = members.filter(F.col("n") > self.block_sets)
        small = members.filter(F.col("n") <= self.block_sets)
        tiles = materialize(with_candidates(assign_tiles(small), self.threshold))
        shingles = self._shingles_for(
            tiles.select("set_id").union(large.select("set_id")), sets, docs
        )
        if large.isEmpty():
            return verify_candidates(tiles.join(shingles, "set_id"), self.threshold)

        shingles = materialize(shingles)
        home_counts = large.groupBy("bucket", "home").count()
        top_homes = home_counts.groupBy("bucket").agg(
            F.max(F.struct("count", "home"))["home"].alias("home")
        )
        top_members = materialize(
            lookup_join(large, materialize(top_homes), ["bucket", "home"], "left_semi")
        )
        rings = materialize(
            assign_rings(
                top_members.filter("home = bucket").join(shingles, "set_id"),
                self.threshold,
            )
        )
        # Sets that share a different home bucket are already compared with each other in that bucket.
        non_home_members = top_members.filter("home != bucket").selectExpr(
            "bucket", "set_id", "0 AS ring"
        )
        with_rings = large.join(
            rings.drop("copies").union(non_home_members), ["bucket", "set_id"], "left"
        )
        ring_tiles = assign_tiles_by_ring(
            materialize(with_rings.fillna({"ring": OUTSIDE_RING})), self.block_sets
        )
        tiles = tiles.union(with_candidates(ring_tiles, self.threshold))
        return verify_candidates(tiles.join(shingles, "set_id"), self.threshold).union(
            find_ring_links(rings)
        )

    def _profile(self, text: Column) -> Column:
        """Compute the shingle set's 128-bit ``digest``, ``size``, MinHash ``tokens`` and 1-bit MinHash ``sketch``."""
        shingle_words = self.shingle_words
        normalize = self.normalize
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=N_TOKENS, dtype=np.uint32
            )
            | 1
        )

        def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
            return to_list_array(
                np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
            )

        def profile_chunk(texts: pa.Array) -> pa.Array:
            shingles, offsets = build_shingle_sets(texts, shingle_words, normalize)
            low32 = shingles.astype(np.uint32)
            starts = offsets[:-1]
            tokens = np.column_stack(
                [
                    np.minimum.reduceat(low32 * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            digest = np.column_stack(
                [
                    np.add.reduceat(hashes, starts)
                    for hashes in (shingles, mix64(shingles))
                ]
            )
            sketch = np.packbits(mix64(tokens.astype(np.uint64)) % 2 == 1, axis=1)
            return to_struct_array(
                digest=matrix_to_lists(digest.view(np.int64)),
                size=np.diff(offsets),
                tokens=matrix_to_lists(tokens.view(np.int32)),
                sketch=matrix_to_lists(sketch.view(np.int64)),
            )

        @F.arrow_udf(
            "digest array<bigint>, size bigint, tokens array<int>, sketch array<bigint>"
        )
        def profile_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [profile_chunk(chunk) for chunk in iter_chunks(texts)]
            )

        return profile_udf(text.cast("binary"))

    def _shingles_for(
        self, set_ids: DataFrame, sets: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Return ``copies`` and ``shingles`` for each set in ``set_ids``, shingling its representative document."""
        shingle_words = self.shingle_words
        normalize = self.normalize

        @F.arrow_udf("array<bigint>")
        def shingles_udf(texts: pa.Array) -> pa.Array:
            chunks = (
                build_shingle_sets(chunk, shingle_words, normalize)
                for chunk in iter_chunks(texts)
            )
            return pa.concat_arrays(
                [
                    to_list_array(offsets, values.view(np.int64))
                    for values, offsets in chunks
                ]
            )

        requested_sets = materialize(
            sets.join(set_ids, "set_id", "left_semi").select(
                "set_id", "copies", "first.*"
            )
        )
        texts = join_on_row_key(
            select_with_row_key(docs), requested_sets, "inner"
        ).dropDuplicates(["set_id"])
        return texts.select(
            "set_id",
            "copies",
            shingles_udf(F.col("text").cast("binary")).alias("shingles"),
        )


def _representative_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    profile_cols = (F.first(name).alias(name) for name in ("size", "tokens", "sketch"))
    sets = profiles.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(_representative_sort_key()).alias("first"),
        *profile_cols,
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _assign_duplicate_classes(
    profiles: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labeled_sets = materialize(
        sets.join(degrees, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            "digest",
            "copies",
            "first",
            F.coalesce("component", "set_id").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    classes = labeled_sets.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    row_counts = profiles.groupBy(*ROW_KEY, "digest").agg(F.count("*").alias("n_rows"))
    return lookup_join(
        row_counts, lookup_join(labeled_sets, classes, ["component"]), ["digest"]
    ).select(
        *ROW_KEY,
        "n_rows",
        F.col("leader.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        F.col("leader").eqNullSafe(_representative_sort_key()).alias("is_first"),
    )
