"""Estimate how much of a predicted delay is attributable to weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.times import HOUR_SECONDS, truncate_to_hour
from skylag.models.regressors import FittedModel
from skylag.operators.columns import add_column_affixes
from skylag.operators.joins import lookup_join, with_keys
from skylag.plans.features import with_scoring_features
from skylag.sources.schemas import WEATHER_VARIABLES

IMPACT_FIELDS = "n_readings bigint, usual_dep_delay double, weather_minutes double"


def filter_comparable_weather(weather: DataFrame, departures: DataFrame) -> DataFrame:
    """Return the ``weather`` rows that match any departure's airport and hour of day, keeping duplicates."""
    airport_hours = departures.select(
        "dep_airport", F.hour("dep_time_sched").alias("dep_hour")
    )
    return with_keys(
        weather,
        airport_hours,
        {"dep_airport": "airport_iata", "dep_hour": F.hour("weather_timestamp")},
    )


def compute_baseline_delays(
    slots: DataFrame, readings: DataFrame, model: FittedModel
) -> DataFrame:
    """Compute each slot's ``usual_dep_delay``: the mean predicted delay in minutes over its historical readings.

    A slot is a combination of ``dep_airport``, ``dep_hour`` and ``arr_hour``, the model's only non-weather inputs.
    Each reading is therefore scored at most 24 times, regardless of how many flights its airport has.
    ``n_readings`` counts the readings taken exactly on the slot's departure hour; slots without any are omitted.
    """
    arrival_hours = slots.groupBy("dep_airport", "dep_hour").agg(
        F.collect_set("arr_hour").alias("arr_hours")
    )
    hourly_readings = readings.filter(
        F.col("weather_timestamp") == truncate_to_hour("weather_timestamp")
    )
    history = add_column_affixes(
        hourly_readings, WEATHER_VARIABLES, suffix="_dep"
    ).withColumnsRenamed(
        {"airport_iata": "dep_airport", "weather_timestamp": "dep_time_sched"}
    )
    synthetic_flights = (
        lookup_join(
            history.withColumn("dep_hour", F.hour("dep_time_sched")),
            arrival_hours,
            ["dep_airport", "dep_hour"],
            "inner",
        )
        .withColumn("arr_hour", F.explode("arr_hours"))
        .withColumn(
            "arr_time_sched", F.timestamp_seconds(F.col("arr_hour") * HOUR_SECONDS)
        )
    )
    scored = model.predict(with_scoring_features(synthetic_flights, model.features))
    aggregations = (
        F.count("*").alias("n_readings"),
        F.avg(F.expm1("prediction")).alias("usual_dep_delay"),
    )
    return scored.groupBy(*slots.columns).agg(*aggregations)


def with_weather_impact(
    predictions: DataFrame, readings: DataFrame, model: FittedModel
) -> DataFrame:
    """Add ``IMPACT_FIELDS``, comparing each prediction with its baseline from :func:`compute_baseline_delays`.

    ``weather_minutes`` is the predicted delay minus the baseline. It is null if the flight has no forecast or its
    airport has no reading for that hour of day.
    """
    slot_keys = {
        "dep_airport": F.col("dep_airport"),
        "dep_hour": F.hour("dep_time_sched"),
        "arr_hour": F.hour("arr_time_sched"),
    }
    joined = lookup_join(
        predictions,
        compute_baseline_delays(
            predictions.withColumns(slot_keys).select(*slot_keys), readings, model
        ),
        slot_keys,
    )
    weather_minutes = F.when(
        F.col("has_weather"), F.col("predicted_dep_delay") - F.col("usual_dep_delay")
    )
    return joined.withColumns(
        {"n_readings": F.zeroifnull("n_readings"), "weather_minutes": weather_minutes}
    )
