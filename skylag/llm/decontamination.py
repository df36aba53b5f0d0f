"""Detect benchmark items in training documents, including edited copies and changes in case or punctuation.

A sliding window of roughly an item's length starts at every word of every document. Windows whose SimHash fingerprint
is within a Hamming radius of an item's become candidates and are verified with an exact weighted shingle comparison.
A window is pruned only if an upper bound proves that verification would fail, so pruning never changes the result.

The benchmark is written to shared storage in shards of bounded size. Each text is read and hashed once, in a task that
iterates over the shards. The corpus is therefore never shuffled, and nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.files import get_pyarrow_uri
from skylag.llm.arrays import (
    to_list_array,
    concat_ranges,
    iter_chunks,
    lengths_to_offsets,
)
from skylag.llm.documents import text_or_empty
from skylag.llm.passage_index import SHINGLE_WORDS, PassageIndex
from skylag.llm.shingles import hash_shingles, hash_words
from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join
from skylag.session import materialize, new_scratch_path

LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, similarity: double, start: bigint, end: bigint>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# Weight of a shingle that is unique to one item. Weights are integers so that their sums are exact.
FULL_WEIGHT = 1 << 24
_SHARDS_IN_MEMORY = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.6,
    radius: int = 20,
    min_line_words: int = 13,
    block_shingles: int = 200_000,
) -> DataFrame:
    """Add a ``leaks`` column with the best match (item_id, similarity, start, end) per benchmark item found in a text.

    ``benchmark`` has an integer ``item_id`` and a ``text``. The search covers each full item and, because a question
    often leaks without its answer, each line of at least ``min_line_words`` words that is unique to that item. Words
    are case-insensitive runs of letters and digits. ``similarity`` is the fraction of a passage's word bigrams found
    within a window 1.5 times its length, weighted by their inverse frequency across items. Exact copies are always
    found; edited copies are found if some window's 64-bit fingerprint is within Hamming distance ``radius``. Each
    benchmark shard holds about ``block_shingles`` shingles; the shard size does not affect the result, and the corpus
    is always scanned once. Shared storage must be accessible to PyArrow.

    ``leaks`` is empty for null or empty texts, and for all texts if the benchmark is empty. Items with fewer than two
    words never match. Texts and items are never truncated. Ties go to the earliest match. Duplicate rows get the same
    list, and duplicate items count once. Empty input produces empty output. Other columns pass through, but an
    existing ``leaks`` column is overwritten.
    """
    uri = _write_shards(
        materialize(build_weighted_passages(benchmark, min_line_words)), block_shingles
    )

    @F.arrow_udf(LEAKS_SCHEMA)
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, shard_dir = fs.FileSystem.from_uri(uri)
        shard_paths = [
            info.path
            for info in filesystem.get_file_info(fs.FileSelector(shard_dir))
            if info.extension == "parquet"
        ]

        @lru_cache(_SHARDS_IN_MEMORY)
        def load_index(shard_path: str) -> PassageIndex:
            with pq.ParquetFile(shard_path, filesystem=filesystem) as parquet_file:
                return PassageIndex(
                    parquet_file.read(use_threads=False), min_similarity, radius
                )

        for texts in batches:
            hashed_chunks = [
                hash_words(chunk, normalize=True) for chunk in iter_chunks(texts)
            ]
            best_matches = [[{} for _ in words.offsets[1:]] for words in hashed_chunks]
            # Reverse the order for each batch so that it starts with the shards still in the LRU cache.
            shard_paths.reverse()
            for index in map(load_index, shard_paths):
                for words, chunk_matches in zip(hashed_chunks, best_matches):
                    for text_idx, item_id, similarity, start, end in index.matches(
                        words
                    ):
                        chunk_matches[text_idx][item_id] = min(
                            chunk_matches[text_idx].get(item_id, (0,)),
                            (-similarity, start, end),
                        )
            matches_per_text = [
                matches.items()
                for chunk_matches in best_matches
                for matches in chunk_matches
            ]
            yield pa.array(
                [
                    [(item_id, -match[0], *match[1:]) for item_id, match in matches]
                    for matches in matches_per_text
                ],
                pa.list_(_LEAK_ARROW_TYPE),
            )

    return docs.withColumn(
        "leaks", F.sort_array(detect_leaks(text_or_empty().cast("binary")))
    )


def build_weighted_passages(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """Return the passages to search for, with ``item_id``, ordered ``shingles`` and inverse-frequency ``weights``."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    lines = items.select(
        "item_id",
        F.col("text").alias("item"),
        F.explode(F.split("text", "\n")).alias("text"),
    )
    unique_lines = lookup_join(
        lines, _count_items(lines, "text").filter("n_items = 1"), ["text"], "left_semi"
    )
    passages = (
        union_all(items.withColumn("item", F.col("text")), unique_lines)
        .select(
            "item_id", "item", "text", _shingle_text(F.col("text")).alias("shingles")
        )
        .filter(
            (F.col("text") == F.col("item"))
            | (F.size("shingles") > min_line_words - SHINGLE_WORDS)
        )
    )
    key_columns = (
        "item_id",
        F.xxhash64("item").alias("item"),
        F.xxhash64("text").alias("passage"),
    )
    exploded_shingles = materialize(
        passages.select(
            *key_columns, F.posexplode("shingles").alias("position", "shingle")
        )
    )
    entry = F.struct(
        "position", "shingle", F.ceil(FULL_WEIGHT / F.col("n_items")).alias("weight")
    )
    return (
        lookup_join(
            exploded_shingles, _count_items(exploded_shingles, "shingle"), ["shingle"]
        )
        .groupBy("item_id", "passage")
        .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
        .selectExpr(
            "item_id",
            "passage",
            "entries.shingle AS shingles",
            "entries.weight AS weights",
        )
    )


def _count_items(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count_distinct("item").alias("n_items"))


def _shingle_text(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, normalize=True)
        counts = np.maximum(np.diff(words.offsets) - SHINGLE_WORDS + 1, 0)
        valid_starts = np.repeat(words.offsets[:-1], counts) + concat_ranges(counts)
        return to_list_array(
            lengths_to_offsets(counts),
            hash_shingles(words.hashes, SHINGLE_WORDS)[valid_starts].view(np.int64),
        )

    return compute_shingles(text.cast("binary"))


def _write_shards(passages: DataFrame, block_shingles: int) -> str:
    """Hash-partition the passages into files of about ``block_shingles`` shingles and return the directory URI."""
    n_shards = math.ceil(
        (passages.agg(F.sum(F.size("shingles"))).first()[0] or 1) / block_shingles
    )
    shard_dir = new_scratch_path(passages.sparkSession, "benchmark")
    passages.repartition(n_shards, "item_id", "passage").write.parquet(shard_dir)
    return get_pyarrow_uri(passages.sparkSession, shard_dir)
