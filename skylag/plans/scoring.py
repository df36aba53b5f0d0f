"""Score upcoming departures and what-if scenarios with saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.delays import deviation_bucket
from skylag.functions.times import as_utc, truncate_to_hour
from skylag.models.regressors import FittedModel
from skylag.operators.columns import add_column_affixes
from skylag.operators.timeseries import asof_join
from skylag.plans.features import with_scoring_features
from skylag.plans.tracks import build_scenario_snapshots
from skylag.plans.weather import (
    get_forecast_as_of,
    get_latest_forecasts,
    with_departure_weather,
)
from skylag.sources.schemas import READING_KEY, WEATHER_VARIABLES


def with_current_forecast(
    departures: DataFrame, responses: DataFrame, now: datetime
) -> DataFrame:
    """Join upcoming departures with the latest forecast for their departure hour as of ``now``."""
    return with_departure_weather(
        departures, get_forecast_as_of(responses, now, first_day=as_utc(now).date())
    )


def with_forecast_as_of_fetch(
    departures: DataFrame, hourly_forecasts: DataFrame
) -> DataFrame:
    """Join each timetable row with the latest forecast for its departure hour as of the row's fetch time."""
    version_key = [*READING_KEY, "fetched_at"]
    forecast_versions = get_latest_forecasts(hourly_forecasts, version_key).select(
        *version_key, *WEATHER_VARIABLES
    )
    series = add_column_affixes(
        forecast_versions, WEATHER_VARIABLES, suffix="_dep"
    ).withColumnRenamed("fetched_at", "forecast_at")
    join_keys = {
        "airport_iata": "dep_airport",
        "weather_timestamp": truncate_to_hour("dep_time_sched"),
    }
    joined = asof_join(
        departures, series, join_keys, at="fetched_at", time="forecast_at"
    )
    return joined.withColumn("has_weather", F.isnotnull("forecast_at")).drop(
        "forecast_at"
    )


def score_departures(
    departures: DataFrame, model: FittedModel, run_time: Column
) -> DataFrame:
    """Add ``predicted_dep_delay`` in minutes, the model path and the inference time to departures joined with weather."""
    scored = model.predict(with_scoring_features(departures, model.features))
    return scored.select(
        *departures.columns,
        F.expm1("prediction").alias("predicted_dep_delay"),
        F.lit(model.path).cast("string").alias("model_path"),
        run_time.alias("inference_timestamp"),
    )


def score_scenarios(
    scenarios: DataFrame, hourly_weather: DataFrame, model: FittedModel
) -> DataFrame:
    """Add weather snapshots, ``predicted_delay_sec`` relative to the route's baseline duration, and its ``bucket``."""
    scored = model.predict(
        build_scenario_snapshots(scenarios, hourly_weather), "predicted_delay_sec"
    )
    return scored.withColumn("bucket", deviation_bucket("predicted_delay_sec"))
