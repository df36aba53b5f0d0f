"""SentencePiece tokenization of a corpus, using a lookup table of its distinct chunks.

If no piece spans a word and the whitespace after it, normalized text splits into *chunks* (a word with its leading
space markers) that can be tokenized independently. Each distinct chunk in the corpus is then tokenized only once:

1. Each block of documents is dictionary-encoded into its distinct chunks and an index into them for every word.
2. The chunks are hash-partitioned into buckets. Each bucket tokenizes a chunk on first use and caches the result.
3. The token ids are shuffled back to their blocks in request order and joined to the words by position.

A block emits each distinct chunk once, so frequent words do not create hot keys. Only the model is broadcast, and the
materialized blocks are not reshuffled. Chunks and ids are shuffled as compressed lists, which are much smaller than
individual rows.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from skylag.llm.arrays import (
    to_list_array,
    to_binary_array,
    flatten_lists,
    iter_chunks,
    lengths_to_offsets,
    get_byte_buffers,
    run_start_mask,
)
from skylag.llm.documents import (
    restore_column_names,
    rename_columns_by_position,
    text_or_empty,
)
from skylag.llm.tables import materialize_by_key
from skylag.llm.tokens import read_vocabulary
from skylag.session import prepare_session

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Protobuf fields that disable the normalizer when appended to a serialized model: normalizer_spec (3) with an
# empty precompiled_charsmap (2), and with add_dummy_prefix (3) and remove_extra_whitespaces (4) set to false.
WITHOUT_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")
# Safe delimiters: 0xFF never occurs in valid UTF-8, and -1 is never a token id.
_BETWEEN_CHUNKS, _END_OF_CHUNK = b"\xff", -1
_BLOCK_SCHEMA = (
    "documents binary, chunks binary, chunk_bytes bigint, counts binary, ranks binary"
)
_WORDS_PER_BATCH = 1 << 16


class SentencePieceTokenizer:
    """A distributed tokenizer that matches the sentencepiece library exactly, without BOS/EOS ids or sampling.

    ``path`` is any model file that Spark can read, and defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Models
    whose pieces can span a word and the following whitespace raise ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        model = read_vocabulary(prepare_session(spark), path, DEFAULT_MODEL)
        processor = _load_processor(model + WITHOUT_NORMALIZER)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if SPACE_MARKER not in pieces or any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError(
                "The pieces of this model can cross white space, so its words are not independent."
            )
        # Consecutive unknown characters collapse into one id, unless the model uses byte fallback.
        encodes_newline = processor.unk_id() not in processor.encode("\n")
        self._cuts_lines = encodes_newline and not any(
            "\n" in piece[:-1] for piece in pieces
        )
        self._model = spark.sparkContext.broadcast(model)

    def encode(
        self, docs: DataFrame, block_bytes: int = 10 << 20, bucket_bytes: int = 2 << 20
    ) -> DataFrame:
        """Replace ``text`` with its token ``ids``.

        Whole documents are grouped into blocks of about ``block_bytes``. The bucket count is derived from the total
        chunk size of all blocks, so that on average a bucket caches at most ``bucket_bytes`` of chunks.

        Null or empty text yields no ids. Texts and words are never truncated. Duplicate rows are each encoded. Empty
        input yields empty output. Other columns pass through, and an existing ``ids`` column is replaced.
        """
        replaced_cols = [
            f"column_{i}"
            for i, name in enumerate(docs.columns)
            if name.lower() in ("text", "ids")
        ]
        df = rename_columns_by_position(docs, text=text_or_empty().cast("binary")).drop(
            *replaced_cols
        )
        blocks_with_id = self._cut(df, block_bytes).withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = materialize_by_key(blocks_with_id, "block")
        n_buckets = math.ceil(
            (blocks.agg(F.sum("chunk_bytes")).first()[0] or 1) / bucket_bytes
        )
        token_ids = self._segment(
            _bucket_chunks(
                blocks,
                max(n_buckets, docs.sparkSession.sparkContext.defaultParallelism),
            )
        )
        schema = StructType(list(df.drop("text").schema)).add(
            "ids", ArrayType(IntegerType())
        )
        cogrouped = (
            blocks.drop("chunks").groupBy("block").cogroup(token_ids.groupBy("block"))
        )
        return cogrouped.applyInArrow(_join_by_position, schema).select(
            *restore_column_names(docs, ("text", "ids")), "ids"
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Add or replace ``text`` by decoding ``ids``. Null ids yield empty text; an out-of-range id raises."""
        model = self._model

        @F.arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = _load_processor(model.value)
            for id_lists in batches:
                ids, offsets = flatten_lists(id_lists)
                yield pa.array(
                    [
                        processor.decode(ids[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    pa.string(),
                )

        return encoded_docs.withColumn(
            "text", decode_ids(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
        )

    def _cut(self, df: DataFrame, block_bytes: int) -> DataFrame:
        """Return one row per block: distinct ``chunks`` in hash order, their ``counts`` and each word's frequency rank."""
        model = self._model
        split_on_newline = self._cuts_lines

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            processor = _load_processor(model.value)
            for block in _rebatch_by_bytes(batches, block_bytes):
                yield pa.RecordBatch.from_pylist(
                    [_split_block(block, processor, split_on_newline)]
                )
                pa.default_memory_pool().release_unused()

        return df.mapInArrow(build_blocks, _BLOCK_SCHEMA)

    def _segment(self, bucketed_chunks: DataFrame) -> DataFrame:
        """Tokenize each list of ``chunks`` into ``ids``. Lists are streamed, and one bucket is cached at a time."""
        model = self._model

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor, cache, current_bucket = (
                _load_processor(model.value + WITHOUT_NORMALIZER),
                {},
                None,
            )
            for batch in batches:
                packed_ids = []
                for bucket, packed in zip(
                    batch["bucket"].to_pylist(), batch["chunks"].to_pylist()
                ):
                    if bucket != current_bucket:
                        cache, current_bucket = {}, bucket
                    chunks = zstandard.decompress(packed).split(_BETWEEN_CHUNKS)
                    uncached = [chunk for chunk in chunks if chunk not in cache]
                    for chunk, ids in zip(
                        uncached, processor.encode(uncached, num_threads=1)
                    ):
                        cache[chunk] = array("i", [*ids, _END_OF_CHUNK]).tobytes()
                    packed_ids.append(
                        _compress_ints(
                            np.frombuffer(b"".join(map(cache.get, chunks)), np.intc)
                        )
                    )
                yield batch.select(["block", "bucket"]).append_column(
                    "ids", pa.array(packed_ids, pa.binary())
                )

        by_bucket = bucketed_chunks.repartition("bucket").sortWithinPartitions("bucket")
        return by_bucket.mapInArrow(
            tokenize_partition, "block bigint, bucket bigint, ids binary"
        )


def split_into_chunks(
    texts: pa.Array, split_on_newline: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks with each text's offsets into them.

    Space markers must already be replaced with spaces. ``split_on_newline`` also splits after each newline.
    """
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    if split_on_newline:
        is_boundary[1:] |= data == 10
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _split_block(
    block: pa.Table,
    processor: sentencepiece.SentencePieceProcessor,
    split_on_newline: bool,
) -> dict:
    def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalized = [
            processor.normalize(text).replace(SPACE_MARKER.encode(), b" ")
            for text in texts.to_pylist()
        ]
        words, offsets = split_into_chunks(
            pa.array(normalized, pa.large_binary()), split_on_newline
        )
        return words.cast(pa.binary()), np.diff(offsets)

    words, n_words = zip(*map(split_words, block["text"].chunks))
    dict_encoded = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
    indices = dict_encoded.indices.to_numpy()
    hash_order = np.argsort(_hash_chunks(dict_encoded.dictionary.to_numpy(False)))
    counts = np.bincount(indices)[hash_order]
    ranks = np.empty(len(hash_order), np.int32)
    ranks[hash_order[_argsort_by_frequency(counts)]] = np.arange(len(hash_order))
    chunks = _BETWEEN_CHUNKS.join(
        dict_encoded.dictionary.take(hash_order).to_numpy(False)
    )
    documents = block.drop_columns("text").append_column(
        "words_end", pa.array(np.cumsum(np.concatenate(n_words)))
    )
    return {
        "documents": _serialize_table(documents.combine_chunks()),
        "chunks": zstandard.compress(chunks),
        "chunk_bytes": len(chunks),
        "counts": _compress_ints(counts),
        "ranks": _compress_ints(ranks[indices]),
    }


def _bucket_chunks(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Split each block's ``chunks`` by ``bucket``. Buckets are hash ranges, so they preserve the chunk order."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunks = zstandard.decompress(row["chunks"]).split(_BETWEEN_CHUNKS)
            buckets = _hash_chunks(chunks) * n_buckets >> 32
            starts = np.flatnonzero(run_start_mask(buckets))
            payloads = [
                zstandard.compress(_BETWEEN_CHUNKS.join(chunks[a:b]))
                for a, b in pairwise([*starts, len(chunks)])
            ]
            yield pa.record_batch(
                {
                    "block": [row["block"]] * len(payloads),
                    "bucket": buckets[starts],
                    "chunks": payloads,
                }
            )

    non_empty_blocks = blocks.filter("chunk_bytes > 0").select("block", "chunks")
    return non_empty_blocks.mapInArrow(
        assign_buckets, "block bigint, bucket bigint, chunks binary"
    )


def _join_by_position(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    (block,) = blocks.to_pylist()
    delimited_ids = np.concatenate(
        [
            np.empty(0, np.int32),
            *map(_decompress_ints, answers.sort_by("bucket")["ids"].to_pylist()),
        ]
    )
    chunk_ends = np.flatnonzero(delimited_ids == _END_OF_CHUNK)
    ids_by_hash = to_list_array(
        np.append(0, chunk_ends - np.arange(len(chunk_ends))),
        delimited_ids[delimited_ids != _END_OF_CHUNK],
    )
    ids_by_rank = ids_by_hash.take(
        _argsort_by_frequency(_decompress_ints(block["counts"]))
    )
    ranks = _decompress_ints(block["ranks"])
    documents = pa.ipc.open_stream(block["documents"]).read_all()
    word_offsets = np.append(0, documents["words_end"].to_numpy())

    def gather_ids(start: int, end: int) -> pa.Array:
        ids_by_word = ids_by_rank.take(ranks[word_offsets[start] : word_offsets[end]])
        return to_list_array(
            ids_by_word.offsets.to_numpy()[
                word_offsets[start : end + 1] - word_offsets[start]
            ],
            ids_by_word.values,
        )

    doc_ranges = pairwise(
        [
            *np.flatnonzero(run_start_mask(word_offsets[:-1] // _WORDS_PER_BATCH)),
            len(documents),
        ]
    )
    pa.default_memory_pool().release_unused()
    return documents.drop_columns("words_end").append_column(
        "ids", pa.chunked_array(starmap(gather_ids, doc_ranges))
    )


def _load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for start, end in pairwise(
            lengths_to_offsets([len(texts) for texts in iter_chunks(batch["text"])])
        ):
            buffered.append(batch.slice(start, end - start))
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _hash_chunks(chunks: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, chunks), np.int64)


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers >= -1, splitting them into byte planes first so that small values compress well."""
    return zstandard.compress(
        (values + 1).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<i4") - 1


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
