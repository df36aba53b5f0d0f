"""Grouped permutation importance: the increase in model error when a feature group is permuted (Breiman, 2001).

Split-based importances apply only to trees, are computed on training data, and are diluted across correlated features.
Here each row takes a whole feature group from another row and is rescored, which works for any model.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.models.regressors import FittedModel
from skylag.operators.encoding import align_features
from skylag.operators.splits import DEFAULT_SEED, hash_uniform
from skylag.session import materialize

BLOCK_ROWS = 50_000
IMPORTANCE_FIELDS = "n_rows bigint, rmse double, permuted_rmse double, mse_increase double, standard_error double"


def with_permuted_columns(
    df: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a ``donor`` struct with the ``columns`` of a random row, using each row exactly once. Scans ``df`` twice.

    Rows are bucketed into blocks of about ``block_rows`` and ordered by a hash of ``key``, which avoids skew and makes
    the result independent of partitioning. Each row takes the next row's values, wrapping around within its block.
    """
    # The holdout split uses the same key, so hash it first to keep the permutation independent of the split.
    random_value = hash_uniform([F.xxhash64(*key)], seed)
    values = F.struct(*columns)
    window = Window.partitionBy(
        F.floor(random_value * math.ceil(df.count() / block_rows))
    ).orderBy(random_value, *key)
    return df.withColumn(
        "donor", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )


def compute_permutation_importance(
    model: FittedModel,
    df: DataFrame,
    groups: Sequence[Collection[str]],
    key: Sequence[str] = ("ingest_seq",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ``IMPORTANCE_FIELDS`` for each zero-indexed feature ``group`` over the rows with a non-null ``label``.

    ``mse_increase`` is the mean increase in per-row squared error, and ``standard_error`` is the standard error of that
    mean. Missing values are permuted like any other value. All groups share one permutation and one scoring pass.
    Empty input gives an empty result.
    """
    features = model.features
    labelled_df = materialize(
        align_features(df.filter(F.isnotnull("label")), features).select(
            *key, "label", *features
        )
    )
    # Repartition before scoring each row once per group, since the few blocks are unevenly distributed across tasks.
    permuted_df = with_permuted_columns(labelled_df, features, key, seed).repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    baseline_df = model.predict(permuted_df, "intact")
    groups_by_feature = {
        name: [index for index, group in enumerate(groups) if name in group]
        for name in features
    }
    permuted_cols = {
        name: F.when(F.col("group").isin(group_ids), F.col("donor")[name]).otherwise(
            F.col(name)
        )
        for name, group_ids in groups_by_feature.items()
    }
    exploded_df = baseline_df.withColumn(
        "group", F.explode(F.lit(list(range(len(groups)))))
    ).withColumns(permuted_cols)
    baseline_loss, permuted_loss = (
        F.pow(F.col(name) - F.col("label"), 2) for name in ("intact", "prediction")
    )
    return (
        model.predict(exploded_df.drop("donor"))
        .groupBy("group")
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(F.avg(baseline_loss)).alias("rmse"),
            F.sqrt(F.avg(permuted_loss)).alias("permuted_rmse"),
            F.avg(permuted_loss - baseline_loss).alias("mse_increase"),
            (F.stddev_samp(permuted_loss - baseline_loss) / F.sqrt(F.count("*"))).alias(
                "standard_error"
            ),
        )
    )
