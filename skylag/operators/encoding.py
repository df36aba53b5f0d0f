"""Feature encoding, imputation and alignment for model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import ColumnLike
from skylag.operators.joins import lookup_join
from skylag.operators.ordering import with_rank


def one_hot(
    value: ColumnLike, categories: Sequence[str], prefix: str
) -> dict[str, Column]:
    """Return a 0/1 column ``<prefix>_<category>`` per category. Unknown values and nulls encode as all zeros."""
    return {
        f"{prefix}_{category}": F.equal_null(value, F.lit(category)).cast("int")
        for category in categories
    }


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code`` for each string column: the value's 0-based index among the sorted distinct values.

    The dictionaries stay distributed, so there is no limit on cardinality. Nulls encode as null.
    """
    distinct_df = df.unpivot([], list(columns), "field", "value").dropna().distinct()
    dictionary_df = with_rank(distinct_df, ["field"], ["value"], "rank")
    for name in columns:
        code = (F.col("rank") - 1).cast("int").alias(f"{name}_code")
        df = lookup_join(
            df,
            dictionary_df.filter(F.col("field") == name).select("value", code),
            {"value": name},
        )
    return df


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, omitting all-null columns."""
    means = df.agg(*[F.avg(name) for name in columns]).first()
    return {name: mean for name, mean in zip(columns, means) if mean is not None}


def impute(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls in double columns with ``fill_values``, and count each row's imputed values in ``n_imputed``."""
    n_imputed = sum((F.isnull(name).cast("int") for name in fill_values), F.lit(0))
    imputed_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    return df.withColumns({**imputed_cols, "n_imputed": n_imputed})


def align_features(
    df: DataFrame, features: Sequence[str], absent: float | None = None
) -> DataFrame:
    """Move ``features`` to the end in the given order, adding any missing ones with the value ``absent``."""
    existing_cols = set(df.columns)
    other_cols = [name for name in df.columns if name not in features]
    default = F.lit(absent).cast("double")
    return df.select(
        *other_cols,
        *[name if name in existing_cols else default.alias(name) for name in features],
    )
