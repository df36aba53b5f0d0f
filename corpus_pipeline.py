"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. Every stage except the last returns the ``documents`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.decontamination import find_leaks
from skylag.llm.jaccard_join import JaccardJoin
from skylag.llm.line_dedup import dedup_lines
from skylag.llm.packing import fill_sequences, plan_sequences
from skylag.llm.quality import evaluate_quality
from skylag.llm.tables import read_table, read_texts
from skylag.llm.tokens import Tokenizer
from skylag.session import (
    freeing_shuffle_files,
    materialize,
    materialize_result,
    prepare_session,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts are dropped; duplicate rows get the same result."""
    prepare_session(spark)
    return (
        evaluate_quality(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute ``n_chars``. All rows are kept, even if empty."""
    prepare_session(spark)
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    prepare_session(spark)
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    docs_with_leaks = find_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return docs_with_leaks.filter(F.size("leaks") == 0).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a sequence and return one row per piece. A null or empty text yields a single end token."""
    return plan_sequences(docs, Tokenizer(prepare_session(spark)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def load_filtered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``documents`` through every stage except packing, materializing each result in the shared directory.

    In every stage, texts are never truncated, extra columns are dropped, and empty input produces empty output.
    """

    def apply_filter_stages() -> DataFrame:
        docs = read_texts(spark, sf_dir)
        for _, stage in STAGES[:-2]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-2][1](spark, docs, sf_dir)

    with freeing_shuffle_files(spark):
        return materialize_result(spark, apply_filter_stages)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Packed pieces join to :func:`load_filtered_documents` on ``doc_id`` and ``row_hash``."""
    return STAGES[-1][1](spark, load_filtered_documents(spark, sf_dir), sf_dir)


def write_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run all stages and write the filtered ``documents``, their ``pieces`` and the token ``sequences`` as Parquet."""

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}.parquet")
        return read_table(spark, output_dir, name)

    docs = write_and_reload(load_filtered_documents(spark, sf_dir), "documents")
    write_and_reload(
        fill_sequences(
            docs,
            write_and_reload(pack(spark, docs, sf_dir), "pieces"),
            Tokenizer(spark),
        ),
        "sequences",
    )
