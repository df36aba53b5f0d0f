"""Single-model studies: quick baselines, and how the deployed model behaves with more trees or more training days."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.jobs.daily import (
    DEPARTURE_LEARNER,
    DEPARTURE_MODEL,
    HOLDOUT_FRACTION,
    LAG_DAYS,
)
from skylag.models.metrics import constant_rmse, evaluate
from skylag.models.registry import ModelRegistry
from skylag.models.regressors import (
    BoostedTreesLearner,
    FittedModel,
    RandomForestLearner,
    fit,
)
from skylag.models.trials import staged_rmse
from skylag.operators.encoding import impute, one_hot
from skylag.operators.splits import in_random_sample
from skylag.plans.flights import hold_out_latest
from skylag.plans.weather import (
    BASIC_VARIABLES,
    build_point_in_time_view,
    deduplicate_readings,
    with_weather_by_hour_index,
)
from skylag.session import map_concurrently, materialize, create_summary_df

log = logging.getLogger(__name__)


def train_on_known_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit boosted trees and a random forest to the raw departure delay, using the latest weather before departure.

    Returns each flight with a non-null delay, with its ``label``, ``is_test`` and both predictions, in minutes.
    """
    features = [f"dep_{name}" for name in BASIC_VARIABLES]
    readings_df = deduplicate_readings(weather, BASIC_VARIABLES)
    examples_df = _build_delay_examples(
        build_point_in_time_view(flights, readings_df).filter(F.isnotnull("dep_delay")),
        features,
    )
    if examples_df.isEmpty():
        return examples_df.drop(*features).withColumns(
            dict.fromkeys(["boosted_prediction", "forest_prediction"], F.lit(0.0))
        )
    learners = [
        BoostedTreesLearner(trees=100, rate=0.1),
        RandomForestLearner(trees=100, depth=10),
    ]
    boosted_model, forest_model = map_concurrently(
        examples_df.sparkSession,
        lambda learner: fit(learner, examples_df.filter("NOT is_test"), features),
        learners,
    )
    for model in (boosted_model, forest_model):
        examples_df = model.predict(examples_df, f"{model.kind}_prediction")
        metrics = evaluate(
            examples_df.filter("is_test"), prediction=f"{model.kind}_prediction"
        )
        log.info(
            "Hold-out errors of the %s model: MAE %s minutes, R² %s.",
            model.kind,
            metrics["mae"],
            metrics["r2"],
        )
    log.info(
        "Feature importances of the boosted model: %s.", boosted_model.importances()
    )
    return examples_df.drop(*features)


def train_on_hour_slots(
    flights: DataFrame, responses_df: DataFrame, origins: Sequence[str]
) -> DataFrame:
    """Fit boosted trees to the raw delay of departures from ``origins``, directly from single-day weather payloads.

    Returns ``label``, ``is_test`` and ``prediction``, in minutes, for each flight with a matching payload. The result
    is empty if no flights match; training fails if all matching flights fall in the test set.
    """
    one_hot_cols = one_hot("dep_airport", origins, "dep_airport")
    features = ["dep_hour", "day_of_week", *BASIC_VARIABLES, *one_hot_cols]
    joined_df = with_weather_by_hour_index(
        flights.filter(F.col("dep_airport").isin(list(origins))), responses_df
    )
    examples_df = _build_delay_examples(joined_df.withColumns(one_hot_cols), features)
    if examples_df.isEmpty():
        log.warning("No flight from %s has a day payload.", ", ".join(origins))
        return examples_df.drop(*features).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    model = fit(
        BoostedTreesLearner(trees=100), examples_df.filter("NOT is_test"), features
    )
    scored_df = model.predict(examples_df).drop(*features)
    log.info("Hold-out MAE: %s minutes.", evaluate(scored_df.filter("is_test"))["mae"])
    return scored_df


def _build_delay_examples(flights: DataFrame, features: Sequence[str]) -> DataFrame:
    is_test = in_random_sample(["ingest_seq"], 0.2).alias("is_test")
    return materialize(
        flights.select(
            "ingest_seq", F.expr("double(dep_delay) AS label"), is_test, *features
        )
    )


def train_with_missing_values(
    matrix_df: DataFrame,
    features: Sequence[str],
    model_folder: str,
    run_date: date,
    name: str = DEPARTURE_MODEL,
) -> DataFrame:
    """Fit and register a departure model that handles missing values natively, and compare with mean-imputed inputs.

    Returns each row of ``matrix_df`` with ``n_missing``, ``is_test``, the ``prediction`` of the model reloaded from
    the registry, and its ``filled_prediction`` after missing values are imputed with their training mean.
    """
    examples_df = materialize(
        matrix_df.withColumn(
            "is_test", in_random_sample(["ingest_seq"], HOLDOUT_FRACTION)
        )
    )
    fitted_model = fit(
        replace(DEPARTURE_LEARNER, keeps_gaps=True),
        examples_df.filter("NOT is_test"),
        features,
    )
    metrics = evaluate(fitted_model.predict(examples_df.filter("is_test")))
    log.info(
        "Hold-out errors of ln(1 + minutes): MAE %(mae)s, RMSE %(rmse)s, R² %(r2)s.",
        metrics,
    )
    registry = ModelRegistry(matrix_df.sparkSession, model_folder)
    registry.register(name, fitted_model, run_date, metrics)
    model = registry.load(name)
    scored_df = model.predict(
        impute(model.predict(examples_df, "with_gaps"), model.means),
        "filled_prediction",
    )
    return scored_df.withColumnsRenamed(
        {"with_gaps": "prediction", "n_imputed": "n_missing"}
    )


def top_features(
    matrix_df: DataFrame, features: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the ``n`` most important features of the departure model fitted on the full training matrix."""
    importances = fit(
        DEPARTURE_LEARNER, materialize(matrix_df), features
    ).importances()[:n]
    ranked_rows = [
        {"importance_rank": rank, "feature": name, "importance": score}
        for rank, (name, score) in enumerate(importances, 1)
    ]
    return create_summary_df(
        matrix_df.sparkSession,
        ranked_rows,
        "importance_rank int, feature string, importance double",
    )


def compute_boosting_curve(
    matrix_df: DataFrame, features: Sequence[str], trees: int = 100
) -> DataFrame:
    """Compute train and test RMSE after 0 to ``trees`` boosting rounds, holding out the latest 20% of flights.

    ``is_best`` flags the earliest round with the lowest test RMSE.
    """
    spark = matrix_df.sparkSession
    examples_df = hold_out_latest(matrix_df, train_percent=80)
    splits = [examples_df.filter("NOT is_test"), examples_df.filter("is_test")]
    model = fit(BoostedTreesLearner(trees=trees), splits[0], features)
    (n_train, train_rmses), (n_test, test_rmses) = map_concurrently(
        spark, lambda df: staged_rmse(model, df), splits
    )
    best_round = test_rmses.index(min(test_rmses))
    curve = [
        {
            "n_rounds": n,
            "n_train": n_train,
            "n_test": n_test,
            "train_rmse": train_rmse,
            "test_rmse": test_rmse,
            "is_best": n == best_round,
        }
        for n, (train_rmse, test_rmse) in enumerate(zip(train_rmses, test_rmses))
    ]
    schema = "n_rounds int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, is_best boolean"
    return create_summary_df(spark, curve, schema)


def backtest_retraining(
    matrix_df: DataFrame,
    features: Sequence[str],
    test_dates: Sequence[date],
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Evaluate each test date with a model trained only on flights up to ``lag_days`` before it.

    Dates with no training flights or no test flights are omitted.
    """
    examples_df = materialize(matrix_df.withColumn("day", F.to_date("dep_time_sched")))

    def backtest_date(test_date: date) -> dict | None:
        model = _fit_until(examples_df, features, test_date - timedelta(lag_days))
        if model is None:
            return None
        scored_df = model.predict(examples_df.filter(F.col("day") == test_date))
        metrics = evaluate(
            scored_df, baseline_rmse=constant_rmse("label", model.label_mean)
        )
        return {
            "test_date": test_date,
            "n_train": model.n_train,
            "n_test": metrics["n"],
            **metrics,
        }

    results = [
        result
        for result in map_concurrently(
            matrix_df.sparkSession, backtest_date, test_dates
        )
        if result and result["n_test"]
    ]
    schema = "test_date date, n_train bigint, n_test bigint, baseline_rmse double, mae double, rmse double"
    return create_summary_df(matrix_df.sparkSession, results, schema)


def register_model_history(
    matrix_df: DataFrame,
    features: Sequence[str],
    cutoffs: Sequence[date],
    model_folder: str,
    name: str = DEPARTURE_MODEL,
) -> DataFrame:
    """Register one model per cutoff date, each fitted on the flights up to that date, and verify the saved models.

    Returns their registry rows with ``is_latest`` and ``max_abs_diff``, the largest difference over all of
    ``matrix_df`` between a model's predictions before saving and after reloading.
    """
    spark = matrix_df.sparkSession
    registry = ModelRegistry(spark, model_folder)
    examples_df = materialize(matrix_df.withColumn("day", F.to_date("dep_time_sched")))
    fitted_models = map_concurrently(
        spark, lambda cutoff: _fit_until(examples_df, features, cutoff), cutoffs
    )
    saved_models = [
        registry.register(name, model, cutoff)
        for model, cutoff in zip(fitted_models, cutoffs)
        if model
    ]
    latest_version = registry.latest(name)
    checks = [
        {
            "model_path": model.path,
            "is_latest": model.path == latest_version["model_path"],
            "max_abs_diff": max_abs_diff,
        }
        for model, max_abs_diff in zip(
            saved_models, _compute_reload_diffs(examples_df, saved_models)
        )
    ]
    schema = "model_path string, is_latest boolean, max_abs_diff double"
    return registry.versions(name).join(
        create_summary_df(spark, checks, schema), "model_path"
    )


def _compute_reload_diffs(
    rows: DataFrame, saved_models: Sequence[FittedModel]
) -> list[float | None]:
    """Return the maximum absolute prediction difference between each model and its reloaded copy, in a single pass."""
    diff_exprs = [f"max(abs(before_{i} - after_{i}))" for i in range(len(saved_models))]
    for i, model in enumerate(saved_models):
        reloaded_model = FittedModel.load(rows.sparkSession, model.path)
        rows = reloaded_model.predict(model.predict(rows, f"before_{i}"), f"after_{i}")
    return list(rows.selectExpr(*diff_exprs).first()) if saved_models else []


def _fit_until(
    rows: DataFrame, features: Sequence[str], cutoff: date
) -> FittedModel | None:
    try:
        return fit(DEPARTURE_LEARNER, rows.filter(F.col("day") <= cutoff), features)
    except NoDataError:
        log.warning("No flight departs on or before %s.", cutoff)
        return None
