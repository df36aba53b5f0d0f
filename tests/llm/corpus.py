"""Builders for small test corpora. All text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_hash",
    "column_0",
    "start",
    "kind",
    "bucket",
    "draw",
    "set_id",
    "bytes",
    "batch",
    "n_rows",
    "a.b",
)


def generate_text(seed, n_words):
    """Generate lowercase words of a few syllables each, deterministically for a given seed."""
    rng = Random(seed)
    syllables = "ba do fi gu ke lo mi na pe ri su té vo wa ze".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text, one_in, seed=0):
    """Replace each word with a random token with probability ``1 / one_in``."""
    rng = Random(seed)
    return " ".join(
        f"x{rng.randrange(10**6)}" if rng.random() < 1 / one_in else word
        for word in text.split(" ")
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate IDs and rows."""
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\n\r\n", "en", None),
        (None, generate_text("no id", 120), "en", "web"),
        (None, generate_text("no id either", 120), "en", "web"),
        (None, None, None, None),
        (9003, generate_text("one id", 120), "en", "web"),
        (9003, generate_text("two texts", 120), "en", "web"),
        (9004, generate_text("repeated", 120), "en", "web"),
        (9004, generate_text("repeated", 120), "en", "web"),
        (
            9005,
            "\n".join(generate_text(f"long {line}", 50) for line in range(1200)),
            "en",
            "web",
        ),
        (9006, "🙂 naïve \x00 " + generate_text("wide", 40), "en", "web"),
    ]


def make_document_rows(texts):
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def make_documents_df(spark, rows, *extra_columns):
    """Build a DataFrame of (doc_id, text, lang, source) rows, adding ``CONFLICTING_COLUMNS`` and ``extra_columns``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    passthrough_columns = (
        F.lit("theirs").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )
    return spark.createDataFrame(table).select(
        "*", F.length("text").cast("bigint").alias("n_chars"), *passthrough_columns
    )


def collect_and_check_passthrough(df):
    """Collect the rows as dicts, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_stored_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
