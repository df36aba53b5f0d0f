"""Reports on flight delays by hour, route and weather, and on the accuracy of published predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.delays import clip_delay, delay_severity
from skylag.functions.weather import condition_description
from skylag.models.metrics import regression_metrics
from skylag.operators.statistics import describe
from skylag.plans.dashboard import get_latest_predictions
from skylag.plans.flights import (
    physical_flights,
    deduplicate_marketed_departures,
    filter_known_departures,
)
from skylag.plans.weather import with_departure_weather
from skylag.sources.schemas import DEPARTURE_KEY

AIRPORT_HOUR_KEYS = ("dep_airport", "dep_hour")
# The half-width of the band drawn around the mean delay, in standard deviations.
BAND_STD_MULTIPLIER = 0.2


def with_departure_hour(flights: DataFrame) -> DataFrame:
    """Filter to flights with a known departure and add ``dep_hour``."""
    return filter_known_departures(flights).withColumn(
        "dep_hour", F.hour("dep_time_sched")
    )


def compute_hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Summarize unclipped delays of marketed departures per airport and hour of day, with a band around the mean."""
    return describe(
        with_departure_hour(deduplicate_marketed_departures(flights)),
        AIRPORT_HOUR_KEYS,
        "dep_delay",
    ).selectExpr(
        *AIRPORT_HOUR_KEYS,
        "n_rows AS n_flights",
        "mean AS mean_delay",
        "median AS median_delay",
        "std AS std_delay",
        f"mean - {BAND_STD_MULTIPLIER} * std AS band_low",
        f"mean + {BAND_STD_MULTIPLIER} * std AS band_high",
    )


def compute_hourly_delay_wind_profile(
    flights: DataFrame, readings: DataFrame
) -> DataFrame:
    """Summarize clipped delays and mean departure wind speed of physical flights per airport and hour of day."""
    departures = with_departure_weather(
        with_departure_hour(physical_flights(flights)), readings
    )
    profile = describe(
        departures.withColumn("delay", clip_delay("dep_delay")),
        AIRPORT_HOUR_KEYS,
        "delay",
        n_with_weather=F.col("has_weather").cast("int"),
        n_with_wind=F.isnotnull("wind_speed_10m_dep").cast("int"),
        total_wind=F.col("wind_speed_10m_dep"),
    )
    return profile.selectExpr(
        *AIRPORT_HOUR_KEYS,
        "n_rows AS n_flights",
        "n_with_weather",
        "mean AS mean_delay",
        "median AS median_delay",
        "std AS std_delay",
        "try_divide(total_wind, n_with_wind) AS mean_wind",
    )


def estimate_hourly_delay_medians(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the median delay per airport and hour over all stored rows, without deduplication.

    ``rank_error`` is the maximum error in the median's rank, as a fraction of the row count.
    """
    median = F.percentile_approx("dep_delay", 0.5, int(1 / rank_error)).cast("double")
    grouped = (
        with_departure_hour(flights)
        .filter(F.isnotnull("dep_delay"))
        .groupBy(*AIRPORT_HOUR_KEYS)
    )
    return grouped.agg(F.count("*").alias("n_rows"), median.alias("median_delay"))


def delayed_flight_shares(flights: DataFrame) -> DataFrame:
    """Count total and delayed physical flights per route. A null delay counts as not delayed."""
    by_route = physical_flights(flights).groupBy("dep_airport", "arr_airport")
    route_counts = by_route.agg(
        F.expr("count(*) AS n_flights"),
        F.expr("count_if(arr_delay > 0) AS n_arr_delayed"),
        F.expr("count_if(arr_delay > 5) AS n_arr_over_5"),
        F.expr("count_if(dep_delay > 5) AS n_dep_over_5"),
    )
    return route_counts.withColumn("delayed_share", F.expr("n_arr_delayed / n_flights"))


def delay_by_weather_condition(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the mean clipped delay per airport and weather condition, and its difference from the airport mean."""
    departures = with_departure_weather(
        filter_known_departures(physical_flights(flights)), readings
    )
    description = F.when(
        F.col("has_weather"), condition_description("weather_code_dep")
    ).otherwise("No reading")
    delay = clip_delay("dep_delay")
    condition_totals = departures.groupBy(
        "dep_airport", description.alias("description")
    ).agg(
        F.count("*").alias("n_flights"),
        F.sum(delay).alias("minutes"),
        F.count_if(delay > 5).alias("n_over_5"),
    )
    return condition_totals.selectExpr(
        "dep_airport",
        "description",
        "n_flights",
        "minutes / n_flights AS mean_delay",
        "n_over_5 / n_flights AS share_over_5",
        "minutes / n_flights - sum(minutes) OVER (PARTITION BY dep_airport)"
        " / sum(n_flights) OVER (PARTITION BY dep_airport) AS extra_delay",
    )


def with_actual_delay(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Join predictions to the actual ``dep_delay``, keeping only rows where both delays are non-null."""
    actual_delays = (
        deduplicate_marketed_departures(flights)
        .select(*DEPARTURE_KEY, "dep_delay")
        .filter(F.isnotnull("dep_delay"))
    )
    return (
        predictions.filter(F.isnotnull("predicted_dep_delay"))
        .drop("dep_delay")
        .join(actual_delays, list(DEPARTURE_KEY))
    )


def model_leaderboard(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Rank published models by MAE in minutes and by R-squared, using each model's latest prediction per flight."""
    labelled_predictions = with_actual_delay(
        get_latest_predictions(predictions, per=["model_path"]), flights
    )
    model_metrics = labelled_predictions.groupBy("model_path").agg(
        *regression_metrics("dep_delay", "predicted_dep_delay")
    )
    # These unpartitioned windows process only one row per model.
    # Rounding prevents floating-point summation order from breaking ties.
    mae_window = Window.orderBy(F.round("mae", 9), "model_path")
    r2_window = Window.orderBy(F.round("r2", 9).desc_nulls_last(), "model_path")
    ranked = model_metrics.withColumns(
        {
            "mae_rank": F.row_number().over(mae_window),
            "r2_rank": F.row_number().over(r2_window),
        }
    )
    is_winner = "r2_rank = 1 AND r2 IS NOT NULL AS is_winner"
    return ranked.selectExpr(
        "model_path",
        "n AS n_pairs",
        "mae",
        "rmse",
        "r2",
        "mae_rank",
        "r2_rank",
        is_winner,
    )


def severity_outcome_matrix(predictions: DataFrame, flights: DataFrame) -> DataFrame:
    """Build a confusion matrix of predicted versus actual delay severity for each airport."""
    labelled_predictions = with_actual_delay(
        get_latest_predictions(predictions), flights
    )
    confusion_counts = labelled_predictions.groupBy(
        F.upper("dep_airport").alias("dep_airport"),
        delay_severity("predicted_dep_delay").alias("predicted_severity"),
        delay_severity("dep_delay").alias("actual_severity"),
    ).agg(F.count("*").alias("n_flights"))
    predicted_class_total = F.sum("n_flights").over(
        Window.partitionBy("dep_airport", "predicted_severity")
    )
    return confusion_counts.withColumn(
        "outcome_share", F.col("n_flights") / predicted_class_total
    )
