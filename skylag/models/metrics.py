"""Regression metrics as aggregate expressions, so any number of them can be computed in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(label: str, prediction: str) -> list[Column]:
    """Return ``n``, ``mae``, ``rmse``, the label's population ``variance``, and ``r2`` (null for a constant label)."""
    error = F.col(prediction) - F.col(label)
    mse = F.avg(error * error)
    variance = F.when(F.min(label) == F.max(label), 0.0).otherwise(F.var_pop(label))
    return [
        F.count("*").alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        variance.alias("variance"),
        (1 - F.try_divide(mse, variance)).alias("r2"),
    ]


def constant_rmse(label: str, baseline: float) -> Column:
    """Return the RMSE of always predicting ``baseline``, as a benchmark for fitted models."""
    return F.sqrt(F.avg(F.pow(F.col(label) - baseline, 2)))


def mae_in_minutes(log_label: str, log_prediction: str) -> Column:
    """Return the mean absolute error of a log-delay model after converting label and prediction back to minutes."""
    return F.avg(F.abs(F.expm1(log_prediction) - F.expm1(log_label)))


def evaluate(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    **extra_metrics: Column,
) -> dict:
    """Compute :func:`regression_metrics` and any ``extra_metrics`` over ``df``."""
    extra_cols = [metric.alias(name) for name, metric in extra_metrics.items()]
    return df.agg(*regression_metrics(label, prediction), *extra_cols).first().asDict()
