"""Predefined report queries. Each takes ``(spark, data_dir)`` and runs one operator with defaults on a full table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import pii_candidates, quality, secret_scan
from skylag.llm.decontamination import find_leaks
from skylag.llm.documents import text_or_empty
from skylag.llm.html_extraction import extract_main_text, train_extractor
from skylag.llm.html_training_set import generate_training_pages
from skylag.llm.jaccard_join import JaccardJoin
from skylag.llm.line_dedup import dedup_lines
from skylag.llm.packing import plan_sequences
from skylag.llm.pii import train_pii_model
from skylag.llm.pii_training_set import generate_training_texts
from skylag.llm.sentence_pieces import SentencePieceTokenizer
from skylag.llm.sharding import write_shards
from skylag.llm.substring_dedup import dedup_substrings
from skylag.llm.tables import read_table, read_texts
from skylag.llm.tokens import Tokenizer
from skylag.session import new_scratch_path


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, with counts of live (single-owner) secrets and widely copied examples."""
    scanned = secret_scan.scan_secrets(read_texts(spark, data_dir))
    verdict_counts = [
        _count_spans("secrets", "verdict", verdict) for verdict in ("live", "example")
    ]
    return scanned.select(
        "doc_id",
        *_span_summary_columns("secrets", F.col("secrets"), secret_scan.CERTAIN_KINDS),
        *verdict_counts,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report each document's dropped count and remaining text digest."""
    n_dropped = F.size("dropped_lines").cast("bigint").alias("n_dropped")
    kept_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return dedup_lines(read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", n_dropped, kept_sha256
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality filter for its language and source."""
    evaluated = quality.evaluate_quality(read_texts(spark, data_dir))
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "robust_distance"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate such as menus, ads, notices and comments."""
    extracted = extract_main_text(
        read_texts(spark, data_dir, "pages"),
        train_extractor(generate_training_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the matched item count, and the best match with its span."""
    with_leaks = find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = F.get(
        "leaks",
        F.array_position("leaks.similarity", F.array_max("leaks.similarity")).cast(
            "int"
        )
        - 1,
    )
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        best_match["start"].alias("leak_start"),
        best_match["end"].alias("leak_end"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts of well-formed matches by kind, and all spans to redact."""
    docs = read_texts(spark, data_dir)
    with_pii = train_pii_model(generate_training_texts(spark)).find(docs)
    certain_spans = F.filter("personal_data", lambda span: span["certain"])
    return with_pii.select(
        "doc_id",
        *_span_summary_columns(
            "personal_data", certain_spans, pii_candidates.CERTAIN_KINDS
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains after removing repeated 400-byte substrings, and flag documents sharing a 50-word passage."""
    return dedup_substrings(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "shares_passage",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shuffled shards with equal row counts, and report the contents of the files."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return shards.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and match count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return (
        JaccardJoin()
        .with_classes(read_texts(spark, data_dir))
        .select("doc_id", "class_id", "n_links", "class_size")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document chunk in packed training sequences of 512 to 8,192 tokens."""
    return plan_sequences(read_texts(spark, data_dir), Tokenizer(spark)).drop(
        "row_hash"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    tokenizer = SentencePieceTokenizer(spark)
    return tokenizer.decode(
        tokenizer.encode(read_texts(spark, data_dir).select("doc_id", "text"))
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _count_spans(spans: Column | str, field: str, value: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )


def _span_summary_columns(
    spans_col: str, certain_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a digest of the ``certain_spans`` of ``kinds``, plus ``spans_col`` as a string."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_spans = F.filter(certain_spans, lambda span: span["kind"].isin(*kinds))
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return [
        *(_count_spans(base_spans, "kind", kind) for kind in kinds),
        digest,
        serialize_spans(spans_col).alias("spans"),
    ]
