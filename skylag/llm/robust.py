"""Minimum covariance determinant (MCD) estimates for many groups at once, using only built-in Spark functions.

A group's estimate is the mean and covariance of the fixed-size subset of its rows with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to
the current estimate and refit on them. Steps run in parallel from two initial estimates, the classical one and a
spherical one centered on the coordinate-wise median, and the result with the lower determinant is kept.

The identity matrix is added to every covariance, as in the regularized MCD (Boudt et al., 2020). This keeps it
invertible when a feature is constant, and means features must be scaled so that one unit is the smallest meaningful
difference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.joins import lookup_join
from skylag.session import materialize

GROUP_COLUMN = "group_id"
# Features are quantized to multiples of 1 / _GRID. This makes their sums exact in any order, and a median needs only a
# bounded histogram.
_GRID = 32
# Distances are ranked in logarithmic bins ("shells"), with this many bins per doubling.
_N_SHELLS = 16


def fit_mcd(
    df: DataFrame,
    feature_cols: Sequence[str],
    support: float = 0.6,
    max_steps: int = 8,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit one estimate per ``GROUP_COLUMN`` value on the ``support`` fraction of the group's rows.

    The result is meant for :func:`with_mahalanobis_distance`. It has ``group_size``, the center ``mean_i``, the
    covariance's Cholesky factor ``factor_i_j`` and ``log_det``. Iteration stops once every group's log determinant
    changes by less than ``tolerance``. Each step is one pass over all rows with map-side aggregation, so a group's
    rows are never sorted or collected.
    """
    n_dims = len(feature_cols)
    point_cols = [f"x_{i}" for i in range(n_dims)]
    quantized_cols = [
        (F.rint(F.col(source) * _GRID) / _GRID).alias(name)
        for source, name in zip(feature_cols, point_cols)
    ]
    points = materialize(df.select(GROUP_COLUMN, *quantized_cols))
    # Trimming a normal sample to its nearest rows underestimates the covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    estimates = materialize(_factorize_covariance(_starts(points, n_dims), n_dims, 1.0))
    for _ in range(max_steps):
        distances = with_mahalanobis_distance(
            lookup_join(points, estimates, [GROUP_COLUMN], "inner"), point_cols
        )
        estimates = materialize(
            _factorize_covariance(
                _compute_trimmed_moments(distances, n_dims, support),
                n_dims,
                consistency_factor,
            )
        )
        if estimates.filter(
            F.abs(F.col("earlier_log_det") - F.col("log_det")) >= tolerance
        ).isEmpty():
            break

    rank = F.row_number().over(
        Window.partitionBy(GROUP_COLUMN).orderBy("log_det", "start")
    )
    return (
        estimates.withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank", "start", "earlier_log_det")
    )


def with_mahalanobis_distance(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance of each row from the estimate joined to it."""
    whitened_cols = [f"whitened_{i}" for i in range(len(feature_cols))]
    for i, name in enumerate(feature_cols):
        substitution_terms = "".join(
            f" - factor_{i}_{j} * {whitened_cols[j]}" for j in range(i)
        )
        df = df.withColumn(
            whitened_cols[i],
            F.expr(f"({name} - mean_{i}{substitution_terms}) / factor_{i}_{i}"),
        )
    sum_of_squares = " + ".join(f"{name} * {name}" for name in whitened_cols)
    return df.withColumn("squared_distance", F.expr(sum_of_squares)).drop(
        *whitened_cols
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 20.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _lower_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _starts(points: DataFrame, n_dims: int) -> DataFrame:
    summary = points.groupBy(GROUP_COLUMN).agg(
        F.count("*").alias("group_size"),
        *(F.expr(f"avg(x_{i}) AS average_{i}") for i in range(n_dims)),
        *(F.expr(f"median(x_{i}) AS median_{i}") for i in range(n_dims)),
        *(
            F.expr(f"avg(x_{i} * x_{j}) - avg(x_{i}) * avg(x_{j}) AS cov_{i}_{j}")
            for i, j in _lower_triangle_indices(n_dims)
        ),
    )
    return summary.withColumn(
        "start", F.explode(F.lit(["classical", "median"]))
    ).selectExpr(
        GROUP_COLUMN,
        "start",
        "group_size",
        *(
            f"if(start = 'median', median_{i}, average_{i}) AS mean_{i}"
            for i in range(n_dims)
        ),
        *(
            f"if(start = 'median', 0, cov_{i}_{j}) AS cov_{i}_{j}"
            for i, j in _lower_triangle_indices(n_dims)
        ),
    )


def _compute_trimmed_moments(
    distances: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Compute the mean and covariance of the nearest ``support`` fraction of rows.

    The distance bin that straddles the cutoff gets a fractional weight.
    """
    group_keys = [GROUP_COLUMN, "start", "group_size", "earlier_log_det"]
    distance_bin = F.floor(
        F.log2(1 + _GRID * F.col("squared_distance")) * _N_SHELLS
    ).alias("shell")
    bin_sums = (
        distances.withColumn("earlier_log_det", F.col("log_det"))
        .groupBy(*group_keys, distance_bin)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum(x_{i}) AS sum_{i}") for i in range(n_dims)),
            *(
                F.expr(f"sum(x_{i} * x_{j}) AS sum_{i}_{j}")
                for i, j in _lower_triangle_indices(n_dims)
            ),
        )
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy(GROUP_COLUMN, "start").orderBy("shell")
    ) - F.col("n")
    n_support = F.ceil(F.col("group_size") * support)
    weight = (
        F.greatest(
            F.least((n_support - n_preceding) / F.col("n"), F.lit(1.0)), F.lit(0.0)
        )
        / n_support
    )
    cov_template = "sum(weight * sum_{0}_{1}) - sum(weight * sum_{0}) * sum(weight * sum_{1}) AS cov_{0}_{1}"
    return (
        bin_sums.withColumn("weight", weight)
        .groupBy(*group_keys)
        .agg(
            *(F.expr(f"sum(weight * sum_{i}) AS mean_{i}") for i in range(n_dims)),
            *(
                F.expr(cov_template.format(i, j))
                for i, j in _lower_triangle_indices(n_dims)
            ),
        )
    )


def _factorize_covariance(moments: DataFrame, n_dims: int, scale: float) -> DataFrame:
    """Replace the covariance columns with the Cholesky factor and log determinant of ``scale * cov + I``."""

    def residual_sql(i: int, j: int) -> str:
        return f"{scale}D * cov_{i}_{j}" + "".join(
            f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
        )

    for j in range(n_dims):
        moments = moments.selectExpr(
            "*", f"sqrt(1 + {residual_sql(j, j)}) AS factor_{j}_{j}"
        )
        below_diagonal = (
            f"({residual_sql(i, j)}) / factor_{j}_{j} AS factor_{i}_{j}"
            for i in range(j + 1, n_dims)
        )
        moments = moments.selectExpr("*", *below_diagonal)
    log_det = " + ".join(f"2 * ln(factor_{i}_{i})" for i in range(n_dims))
    return moments.withColumn("log_det", F.expr(log_det)).drop(
        *(f"cov_{i}_{j}" for i, j in _lower_triangle_indices(n_dims))
    )
