"""Compare per-airport departure models with the shared model to find where the shared model is less accurate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.jobs.daily import DEPARTURE_LEARNER
from skylag.models.group_boosting import fit_per_group
from skylag.models.metrics import regression_metrics
from skylag.models.regressors import fit
from skylag.operators.splits import in_leading_percent
from skylag.plans.flights import with_chronological_position
from skylag.session import map_concurrently, materialize
from skylag.sources.keyed_table import KeyedTable, TableSpec

log = logging.getLogger(__name__)

AIRPORT_MODEL_ERRORS = TableSpec(
    name="airport_model_errors",
    version=1,
    schema=(
        "dep_airport string, n_train bigint, n_test bigint, shared_mae double, shared_rmse double, shared_r2 double, "
        "own_mae double, own_rmse double, own_r2 double"
    ),
    key=("dep_airport",),
)


def compare_airport_models(
    matrix_df: DataFrame, features: Sequence[str], store: str
) -> DataFrame:
    """Fit a shared departure model and one model per airport on the earliest 80% of the training matrix.

    Returns every flight that has a departure time, with ``is_test``, ``shared_prediction`` and ``own_prediction``.
    ``own_prediction`` is null if the airport is null or has no training rows. Neither model type imputes missing
    values. Overwrites the store's ``airport_model_errors`` table with the result of :func:`compute_airport_errors`.
    """
    spark = matrix_df.sparkSession
    learner = replace(DEPARTURE_LEARNER, keeps_gaps=True)
    split_df = with_chronological_position(matrix_df).withColumn(
        "is_test", ~in_leading_percent(80)
    )
    train_df = split_df.filter("NOT is_test")
    fit_tasks = (
        lambda: fit(learner, train_df, features),
        lambda: fit_per_group(learner, train_df, "dep_airport", features),
    )
    shared_model, airport_models = map_concurrently(
        spark, lambda task: task(), fit_tasks
    )
    flights_df = split_df.select(
        "ingest_seq", "dep_airport", "label", "is_test", *features
    )
    scored_df = materialize(
        shared_model.predict(
            airport_models.predict(flights_df, "own_prediction"), "shared_prediction"
        ).drop(*features)
    )

    errors_table = KeyedTable(spark, store, AIRPORT_MODEL_ERRORS)
    errors_table.replace(compute_airport_errors(scored_df))
    counts = (
        errors_table.read()
        .selectExpr("count_if(own_rmse < shared_rmse)", "count(own_rmse)")
        .first()
    )
    log.info(
        "An airport's own model has the lower test RMSE at %d of %d airports; see %s.",
        *counts,
        errors_table.path,
    )
    return scored_df


def compute_airport_errors(scored_df: DataFrame) -> DataFrame:
    """Return per-airport row counts and both models' test MAE, RMSE and R², on the ln(1 + minutes) scale."""
    test_only_cols = {
        name: F.when(F.col("is_test"), F.col(name))
        for name in ("label", "shared_prediction", "own_prediction")
    }
    metric_aggs = [
        F.struct(*regression_metrics("label", f"{model}_prediction")).alias(model)
        for model in ("shared", "own")
    ]
    count_aggs = (
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if("is_test").alias("n_test"),
    )
    metric_exprs = [
        f"{model}.{name} AS {model}_{name}"
        for model in ("shared", "own")
        for name in ("mae", "rmse", "r2")
    ]
    metrics_df = (
        scored_df.withColumns(test_only_cols)
        .groupBy("dep_airport")
        .agg(*count_aggs, *metric_aggs)
    )
    return metrics_df.selectExpr("dep_airport", "n_train", "n_test", *metric_exprs)
