"""Flag documents whose text statistics are outliers for their language and source.

Two fixed rules reject texts that are too short or too repetitive to measure. The rest are scored by Mahalanobis
distance from a robust estimate of their group's distribution, so low-quality documents cannot bias the baseline.
Only built-in Spark functions are used, and the text statistics are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.documents import (
    ROW_KEY,
    attach_results,
    select_with_row_key,
    let,
    null_aware_hash,
)
from skylag.llm.robust import (
    GROUP_COLUMN,
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from skylag.operators.joins import lookup_join
from skylag.session import materialize, materialize_result

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CORPUS_GROUP_ID = 0

# Feature name -> (SQL for the variance-stabilized statistic, smallest meaningful difference, used as its scale).
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.04),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.08),
    "non_letters": ("asin(sqrt(n_non_letters / word_chars))", 0.08),
    "variety": ("ln(1 + n_distinct_words) / ln(1 + n_words)", 0.04),
    "repetition": ("asin(sqrt(n_repeat_words / n_words))", 0.2),
}


def evaluate_quality(
    docs: DataFrame,
    language_col: str = "lang",
    source_col: str = "source",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    support_fraction: float = 0.6,
    false_positive_rate: float = 1e-5,
    shrinkage_size: int = 15,
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` (see :func:`compute_text_statistics`), ``base_failed``, ``robust_distance`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than ``max_repeated_percent`` percent
    repeated words; their distance is null. Other texts are kept unless their distance exceeds the cutoff for normally
    distributed features at ``false_positive_rate``. Estimates are fitted on the most concentrated ``support_fraction``
    of each group's distinct texts. Source estimates are shrunk towards their language's, and language estimates towards
    the corpus estimate. A group of n texts has weight n^2 / (n^2 + ``shrinkage_size``^2), so a small group cannot
    define its own baseline.

    Null or empty text has no words and fails. Texts are never truncated. A null language or source forms its own group.
    Duplicate texts and rows count once in the estimates, but each gets a result. Empty input yields empty output.
    Existing columns with the same names as the output columns are overwritten; all others pass through.
    """
    group_cols = (language_col, source_col)
    group_ids = (
        null_aware_hash(language_col).alias("language_group"),
        null_aware_hash(*group_cols).alias("source_group"),
    )
    too_short = F.col("n_words") < max(min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    features = {
        name: F.expr(f"if(base_failed, NULL, {sql} / {scale}D)")
        for name, (sql, scale) in FEATURES.items()
    }
    max_squared_distance = chi_square_quantile(1 - false_positive_rate, len(FEATURES))

    def score_documents() -> DataFrame:
        keyed_docs = select_with_row_key(docs, *group_ids, by=group_cols).withColumn(
            "text_hash", F.xxhash64("text")
        )
        stats = materialize(compute_text_statistics(keyed_docs).distinct())
        vectors = stats.withColumn(
            "base_failed", too_short | too_repetitive
        ).withColumns(features)
        scored = with_mahalanobis_distance(
            _with_blended_estimates(vectors, support_fraction, shrinkage_size),
            list(FEATURES),
        )
        distance = F.sqrt("squared_distance").alias("robust_distance")
        is_kept = F.coalesce(
            F.col("squared_distance") <= max_squared_distance, F.lit(False)
        ).alias("kept")
        return scored.select(*ROW_KEY, *COUNT_COLUMNS, "base_failed", distance, is_kept)

    return attach_results(
        docs, materialize_result(docs.sparkSession, score_documents), group_cols
    )


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with count columns. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by any eight-word window that occurs more than once in the text.
    """

    def build_counts(words: Column) -> Column:
        lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    return df.select("*", F.inline(F.transform(F.array(words), build_counts))).drop(
        "text"
    )


def _window_hashes(words: Column) -> Column:
    """Hash each eight-word sliding window by combining the hashes of two-word and then four-word windows."""

    def double_window(hashes: Column, width: int) -> Column:
        def hash_pairs(halves: Column) -> Column:
            shifted = F.slice(halves, width + 1, F.size(halves))
            return F.zip_with(
                halves, shifted, lambda left, right: F.xxhash64(left, right)
            )

        return let(hashes, hash_pairs)

    n_windows = F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    return F.slice(
        double_window(double_window(double_window(words, 1), 2), 4), 1, n_windows
    )


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(by_hash, i - 1)["hash"]) | (
                window["hash"] == F.get(by_hash, i + 1)["hash"]
            )

        return F.sort_array(F.filter(by_hash, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    by_hash = F.sort_array(
        F.transform(
            windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(by_hash, find_duplicate_starts), count_covered_words)
    )


def _with_blended_estimates(
    vectors: DataFrame, support_fraction: float, shrinkage_size: int
) -> DataFrame:
    """Fit MCD estimates at the corpus, language and (language, source) levels, and add their blend to each row."""
    group_id = F.explode(
        F.array(F.lit(_CORPUS_GROUP_ID), "language_group", "source_group")
    ).alias(GROUP_COLUMN)
    distinct_texts = (
        vectors.filter("NOT base_failed")
        .select(group_id, "text_hash", *FEATURES)
        .distinct()
    )
    estimates = materialize(fit_mcd(distinct_texts, list(FEATURES), support_fraction))
    estimate_cols = [
        name for name in estimates.columns if name.startswith(("mean_", "factor_"))
    ]
    corpus_estimate = estimates.filter(
        F.col(GROUP_COLUMN) == _CORPUS_GROUP_ID
    ).first() or dict.fromkeys(estimate_cols, 1.0)
    blended = vectors.withColumns(
        {name: F.lit(corpus_estimate[name]) for name in estimate_cols}
    )
    weight_expr = (
        f"pow(group_size, 2) / (pow(group_size, 2) + {shrinkage_size**2}) AS trust"
    )
    group_estimates = estimates.selectExpr(
        GROUP_COLUMN, weight_expr, *(f"{name} AS own_{name}" for name in estimate_cols)
    )
    for group_col in ("language_group", "source_group"):
        blend_exprs = (
            f"{name} + trust * (own_{name} - {name}) AS {name}"
            for name in estimate_cols
        )
        blended = lookup_join(
            blended, group_estimates, {GROUP_COLUMN: group_col}
        ).selectExpr(*vectors.columns, *blend_exprs)
    return blended
