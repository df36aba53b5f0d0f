import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skylag.llm import queries
from skylag.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    SentencePieceTokenizer,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import session_settings

TEXT_FRAGMENTS = (
    " ",
    " ",
    "    ",
    "\n",
    "\r\n",
    "\t",
    SPACE_MARKER,
    "\xa0",
    "the",
    "é",
    "ﬁ",
    "12",
    "🙂",
    "\0",
    "�",
    ".",
    "<s>",
)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def pieces(spark):
    return SentencePieceTokenizer(spark)


def assert_matches_sentencepiece(spark, tokenizer, model_proto, rows):
    reference = SentencePieceProcessor(model_proto=model_proto)
    with session_settings(spark, SMALL_BATCH_CONF):
        encoded_df = tokenizer.encode(
            make_documents_df(spark, rows, "ids", "block", "words_end"),
            block_bytes=1,
            bucket_bytes=9000,
        )
        actual = Counter(
            (row["doc_id"], tuple(row["ids"]), row["text"])
            for row in collect_and_check_passthrough(tokenizer.decode(encoded_df))
        )
    expected_ids = [reference.encode(row[1] or "") for row in rows]
    assert actual == Counter(
        (row[0], tuple(ids), reference.decode(ids))
        for row, ids in zip(rows, expected_ids)
    )


def generate_random_texts():
    rng = Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)
    ]


def test_encode_and_decode_match_sentencepiece(spark, pieces, model):
    long_words = [
        "abc" * 40_000,
        " " * 5000 + "x",
        "漢字" * 9000,
        *(" " * n + "a" + " " * n for n in range(40)),
    ]
    assert_matches_sentencepiece(
        spark,
        pieces,
        model,
        [
            *make_document_rows([*generate_random_texts(), *long_words]),
            *make_edge_case_rows(),
        ],
    )


def test_supports_model_that_collapses_whitespace_without_dummy_prefix(
    spark, model, tmp_path
):
    # Append normalizer fields to the proto: add_dummy_prefix=false, remove_extra_whitespaces=true.
    patched_model = model + b"\x1a\x04\x18\x00\x20\x01"
    (tmp_path / "squeezing.model").write_bytes(patched_model)
    assert_matches_sentencepiece(
        spark,
        SentencePieceTokenizer(spark, f"{tmp_path}/squeezing.model"),
        patched_model,
        make_document_rows(generate_random_texts()),
    )


def test_rejects_model_with_pieces_spanning_whitespace(spark, model, tmp_path):
    piece = f"of{SPACE_MARKER}the".encode()
    (tmp_path / "crossing.model").write_bytes(
        model + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="cross white space"):
        SentencePieceTokenizer(spark, f"{tmp_path}/crossing.model")


def test_chunks_are_deduplicated_per_block_and_bucketed_consistently(
    spark, pieces, monkeypatch
):
    captured_rows = []
    original_segment = pieces._segment
    monkeypatch.setattr(
        pieces,
        "_segment",
        lambda chunks_df: captured_rows.extend(chunks_df.collect())
        or original_segment(chunks_df),
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        pieces.encode(
            make_documents_df(
                spark,
                make_document_rows(
                    f"hot hot {generate_text(n, 5)}" for n in range(600)
                ),
            ),
            1,
            2000,
        )
    emitted = [
        (row.block, row.bucket, chunk)
        for row in captured_rows
        for chunk in zstandard.decompress(row.chunks).split(b"\xff")
    ]
    blocks, buckets, chunks = map(set, zip(*emitted))
    assert min(len(blocks), len(buckets)) > 5
    assert sum(chunk == b" hot" for _, _, chunk in emitted) == len(blocks)
    assert len({(bucket, chunk) for _, bucket, chunk in emitted}) == len(chunks)


@pytest.mark.parametrize("texts", [[], ["", None]])
def test_handles_empty_table_and_empty_or_null_text(spark, pieces, model, texts):
    assert_matches_sentencepiece(spark, pieces, model, make_document_rows(texts))


def test_handles_invalid_utf8_and_special_token_ids(spark, pieces, model):
    reference = SentencePieceProcessor(model_proto=model)
    # Covers deliberately corrupted bytes, plus control, unknown and incomplete byte-fallback token IDs.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff b\xe2\x96").cast("string").alias("text")
    )
    assert pieces.encode(invalid_utf8_df).first()["ids"] == reference.encode(
        b"a\xff b\xe2\x96"
    )
    id_sequences = [[1, 0, 264, 2], [230, 264], [], None]
    decoded_rows = pieces.decode(
        spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<bigint>")
    ).collect()
    assert [row["text"] for row in decoded_rows] == [
        reference.decode(ids or []) for ids in id_sequences
    ]


def test_round_trip_query_hashes_match_sentencepiece(spark, model, small_data):
    reference = SentencePieceProcessor(model_proto=model)
    ids_by_doc = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_stored_rows(small_data, "documents")
    }
    assert set(
        map(tuple, queries.sentence_piece_round_trip(spark, small_data).collect())
    ) == {
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, ids)), reference.decode(ids))
            ),
        )
        for doc_id, ids in ids_by_doc.items()
    }
