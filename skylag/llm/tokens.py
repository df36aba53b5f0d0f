"""Byte-level BPE tokenization of a text column, using a published vocabulary in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skylag.llm.arrays import (
    to_list_array,
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    get_byte_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that byte-level BPE vocabularies of this format are trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 32 << 20
# tiktoken's regex engine overflows its stack on very long whitespace runs, so words longer than this are pre-split.
_MATCHED_CHARS = 4096
_CHUNK_BYTES = 8 << 20


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read ``path``, or ``default_name`` in the local ``$TOKENIZER_DIR`` if it is None. Reject empty or oversized files."""
    if path is not None:
        file = (
            spark.read.format("binaryFile")
            .load(path)
            .filter(F.col("length") <= MAX_VOCABULARY_BYTES)
            .first()
        )
        content = file and bytes(file["content"])
    elif "TOKENIZER_DIR" in os.environ:
        file = Path(os.environ["TOKENIZER_DIR"], default_name)
        content = file.stat().st_size <= MAX_VOCABULARY_BYTES and file.read_bytes()
    else:
        raise ValueError("Pass the path of a vocabulary, or set TOKENIZER_DIR.")
    if not content:
        raise ValueError(
            f"{path or default_name} is empty or too large for a vocabulary."
        )
    return content


class Tokenizer:
    """Encodes texts and appends ``end_of_text``, the first token ID after the vocabulary, to each one.

    ``path`` is any file that Spark can read. It defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        entries = read_vocabulary(spark, path, DEFAULT_VOCABULARY).split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(entries[::2], entries[1::2])
        }
        self.end_of_text = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def tokens(self, text: Column) -> Column:
        """Return the token IDs of ``text``, which must not be null."""

        def concat_tokens(
            word_tokens: pa.ListArray, word_indices: np.ndarray, offsets: np.ndarray
        ) -> pa.Array:
            ordered_tokens = word_tokens.take(word_indices)
            return to_list_array(
                ordered_tokens.offsets.to_numpy()[offsets], ordered_tokens.values
            )

        return F.array_append(
            self._encoded(text, "array<int>", concat_tokens), self.end_of_text
        )

    def count(self, text: Column) -> Column:
        """Return the number of tokens in ``text``, including ``end_of_text``."""

        def count_tokens(
            word_tokens: pa.ListArray, word_indices: np.ndarray, offsets: np.ndarray
        ) -> pa.Array:
            return pa.array(
                np.diff(
                    lengths_to_offsets(
                        pc.list_value_length(word_tokens).to_numpy()[word_indices]
                    )[offsets]
                )
            )

        return self._encoded(text, "bigint", count_tokens) + 1

    def _encoded(
        self, text: Column, result_type: str, aggregate: Callable[..., pa.Array]
    ) -> Column:
        """Encode each distinct word once per chunk of texts, then build the per-text results with ``aggregate``."""
        ranks = self._ranks

        def encode_chunk(
            get_encoding: Callable[[str], tiktoken.Encoding], texts: pa.Array
        ) -> pa.Array:
            words, offsets = _split_on_spaces(texts)
            distinct = pc.dictionary_encode(words)
            tokens = (
                _encode_word(get_encoding, word.decode(errors="replace"))
                for word in distinct.dictionary.to_numpy(False)
            )
            word_tokens = pa.array(
                tokens, pa.list_(pa.int32()), size=len(distinct.dictionary)
            )
            return aggregate(word_tokens, distinct.indices.to_numpy(), offsets)

        @F.arrow_udf(result_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @cache
            def get_encoding(pattern: str) -> tiktoken.Encoding:
                return tiktoken.Encoding(
                    "ranks",
                    pat_str=pattern,
                    mergeable_ranks=ranks.value,
                    special_tokens={},
                )

            for texts in batches:
                yield pa.concat_arrays(
                    [
                        encode_chunk(get_encoding, chunk)
                        for chunk in iter_chunks(texts, _CHUNK_BYTES)
                    ]
                )

        return encode(text.cast("binary"))


def _encode_word(
    get_encoding: Callable[[str], tiktoken.Encoding], word: str
) -> list[int]:
    if len(word) <= _MATCHED_CHARS:
        return get_encoding(SPLIT_PATTERN).encode_ordinary(word)
    no_split_encoding = get_encoding("(?s).+")
    return [
        token
        for piece in regex.findall(SPLIT_PATTERN, word)
        for token in no_split_encoding.encode_ordinary(piece)
    ]


def _split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, where ``SPLIT_PATTERN`` always splits too.

    Returns the words of all texts, and the offsets of each text's words.
    """
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_visible = (data > 32) & (data < 127)
    is_boundary[1:-2] |= (data[1:-1] == 32) & (
        is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:-1])
    )
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
