"""Monitoring of model inputs: feature drift between training and scoring data, and weather forecast accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.times import DAY_SECONDS
from skylag.operators.columns import add_column_affixes, union_all
from skylag.operators.joins import lookup_join
from skylag.operators.ordering import with_running_totals
from skylag.plans.weather import get_latest_forecasts, deduplicate_readings
from skylag.session import materialize, create_summary_df
from skylag.sources.schemas import READING_KEY, WEATHER_VARIABLES
from skylag.sources.weather_feed import parse_hourly_readings


def feature_drift(
    training: DataFrame,
    comparison_sets: Mapping[str, DataFrame],
    features: Sequence[str],
) -> DataFrame:
    """Compute drift metrics against ``training``, with one row per comparison set and feature.

    Values are rounded to six decimals; null and non-finite values count as missing. ``ks_distance`` is the exact
    Kolmogorov-Smirnov statistic, and ``outside_share`` is the fraction of values outside the training range. A metric
    is null if a dataset it depends on has no values. All metrics come from one histogram, pre-aggregated map-side.
    """
    dataset_ids = range(len(comparison_sets) + 1)
    rounded_cols = [
        F.round(_finite_or_null(F.col(name).cast("double")), 6).alias(name)
        for name in features
    ]
    datasets = [training, *comparison_sets.values()]
    combined = union_all(
        *(
            datasets[i].select(F.lit(i).alias("side"), *rounded_cols)
            for i in dataset_ids
        )
    )
    count_exprs = [F.count_if(F.col("side") == i).alias(f"n_{i}") for i in dataset_ids]
    histogram = materialize(
        combined.unpivot("side", None, "feature", "value")
        .groupBy("feature", "value")
        .agg(*count_exprs)
    )
    feature_counts = histogram.groupBy("feature").agg(
        *[
            F.expr(f"sum(if(value IS NULL, 0, n_{i})) AS present_{i}")
            for i in dataset_ids
        ],
        *[
            F.expr(f"sum(if(value IS NULL, n_{i}, 0)) AS missing_{i}")
            for i in dataset_ids
        ],
    )
    running_total_cols = {f"up_to_{i}": F.col(f"n_{i}") for i in dataset_ids}
    cumulative = with_running_totals(
        histogram.filter("value IS NOT NULL"),
        ["feature"],
        "value",
        **running_total_cols,
    )
    is_out_of_range = "present_0 > 0 AND n_0 = 0 AND up_to_0 IN (0, present_0)"
    metric_templates = (
        "sum(value * try_divide(n_{0}, present_{0})) AS mean_{0}",
        "max(abs(try_divide(up_to_0, present_0) - try_divide(up_to_{0}, present_{0}))) AS gap_{0}",
        f"sum(if({is_out_of_range}, n_{{0}}, 0)) AS outside_{{0}}",
    )
    metrics = lookup_join(cumulative, feature_counts, ["feature"]).groupBy("feature")
    metrics = metrics.agg(
        *[
            F.expr(template.format(i))
            for i in dataset_ids
            for template in metric_templates
        ]
    )

    def build_drift_struct(dataset_id: int, name: str) -> Column:
        fields = (
            "zeroifnull(present_0 + missing_0) AS n_train",
            "zeroifnull(present_{0} + missing_{0}) AS n_rows",
            "zeroifnull(missing_0) AS train_missing",
            "zeroifnull(missing_{0}) AS n_missing",
            "mean_0 AS train_mean",
            "mean_{0} AS set_mean",
            "gap_{0} AS ks_distance",
            "if(present_0 > 0, try_divide(outside_{0}, present_{0}), NULL) AS outside_share",
        )
        return F.struct(
            F.lit(name).alias("flight_set"),
            "feature",
            *[F.expr(field.format(dataset_id)) for field in fields],
        )

    all_features = create_summary_df(
        training.sparkSession,
        [{"feature": name} for name in features],
        "feature string",
    )
    per_feature = all_features.join(feature_counts, "feature", "left").join(
        metrics, "feature", "left"
    )
    return per_feature.select(
        F.inline(
            F.array(
                *[
                    build_drift_struct(i, name)
                    for i, name in enumerate(comparison_sets, 1)
                ]
            )
        )
    )


def forecast_accuracy(responses: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute ``bias``, ``mae`` and ``rmse`` of forecast minus stored weather per airport, lead day and variable.

    Lead time is floored to whole days, and hours already in the past at fetch time are excluded. ``n_pairs`` counts
    rows where both values are finite. Wind direction error is the shortest signed angular difference; weather code
    error is 0 for a match and 1 otherwise.
    """
    forecasts = parse_hourly_readings(responses, "forecast").filter(
        "weather_timestamp >= fetched_at"
    )
    actuals = add_column_affixes(
        deduplicate_readings(weather), WEATHER_VARIABLES, prefix="true_"
    )
    pairs = lookup_join(
        get_latest_forecasts(forecasts, [*READING_KEY, "fetched_at"]),
        actuals,
        READING_KEY,
    )
    lead_days_expr = f"int((unix_micros(weather_timestamp) - unix_micros(fetched_at)) div {DAY_SECONDS * 1_000_000}) AS lead_days"
    errors = pairs.select(
        "airport_iata",
        F.expr(lead_days_expr),
        *[_forecast_error(name).alias(name) for name in WEATHER_VARIABLES],
    )
    error = F.col("error")
    return (
        errors.unpivot(["airport_iata", "lead_days"], None, "variable", "error")
        .groupBy("airport_iata", "lead_days", "variable")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count(error).alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def _forecast_error(variable: str) -> Column:
    forecast, actual = (
        _finite_or_null(F.col(name).cast("double"))
        for name in (variable, f"true_{variable}")
    )
    if variable == "weather_code":
        return (forecast != actual).cast("double")
    if variable == "wind_direction_10m":
        return F.pmod(forecast - actual + 180, F.lit(360)) - 180
    return forecast - actual
