"""Features, labels and splits for the delay models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators import encoding
from skylag.operators.ordering import POSITION
from skylag.operators.splits import in_leading_percent, in_random_sample
from skylag.plans import features, flights, monitoring
from skylag.plans.scoring import with_current_forecast
from skylag.plans.weather import deduplicate_readings
from skylag.queries.settings import HOME_AIRPORT, HUBS, RUN_TIME, TOURNAMENT_HUBS
from skylag.sources.inputs import InputTables
from skylag.sources.schemas import PHYSICAL_FLIGHT_KEY

DEPARTURE_FEATURES = tuple(features.get_departure_feature_names(HUBS, HOME_AIRPORT))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, cyclical and operating-period features from scheduled departure and arrival times."""
    time_columns = ("dep_time_sched", "arr_time_sched")
    return features.with_time_features(
        InputTables(spark, data_dir).flights.select("ingest_seq", *time_columns)
    ).drop(*time_columns)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each flight's departure airport, arrival airport and airline as dense integer codes."""
    columns = ("dep_airport", "arr_airport", "airline")
    return encoding.label_encode(
        InputTables(spark, data_dir).flights.select("ingest_seq", *columns), columns
    )


def delay_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each departure with the rolling mean delay of the previous ten departures at the same airport."""
    return flights.compute_delay_momentum(InputTables(spark, data_dir).flights)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag physical flights for reproducible random test splits of 10% and 20%."""
    split_flags = [
        in_random_sample(PHYSICAL_FLIGHT_KEY, percent / 100).alias(f"is_test_{percent}")
        for percent in (10, 20)
    ]
    physical_flights = flights.physical_flights(InputTables(spark, data_dir).flights)
    return physical_flights.select(
        "ingest_seq", "dep_airport", "dep_time_sched", *split_flags
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag physical flights for chronological train/test splits at exactly 80% and 95%."""
    split_flags = [
        in_leading_percent(percent).alias(f"is_train_{percent}") for percent in (80, 95)
    ]
    physical_flights = flights.physical_flights(
        InputTables(spark, data_dir).flights
    ).select("ingest_seq", "dep_time_sched")
    return flights.with_chronological_position(physical_flights).select(
        *physical_flights.columns, F.col(POSITION).alias("time_rank"), *split_flags
    )


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather features with means computed only on the earliest 80% of flights."""
    feature_names = features.get_weather_feature_names("dep")
    cast_exprs = [f"double({name}) AS {name}" for name in feature_names]
    ordered_df = flights.with_chronological_position(
        training_matrix(spark, data_dir).selectExpr(*flights.TIME_ORDER, *cast_exprs)
    )
    split_df = ordered_df.select(
        "ingest_seq", in_leading_percent(80).alias("is_train"), *feature_names
    )
    return encoding.impute(
        split_df,
        encoding.compute_column_means(split_df.filter("is_train"), feature_names),
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deployed model's 23 features and log-delay label, with one row per physical flight."""
    inputs = InputTables(spark, data_dir)
    matrix = features.training_matrix(
        inputs.flights, deduplicate_readings(inputs.weather), DEPARTURE_FEATURES
    )
    return matrix.select("ingest_seq", "dep_time_sched", *DEPARTURE_FEATURES, "label")


def inference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for upcoming physical flights from the latest forecast; wind direction defaults to north."""
    inputs = InputTables(spark, data_dir)
    departures = flights.physical_flights(
        flights.get_upcoming_departures(inputs.read("timetable"), RUN_TIME)
    )
    departures_with_forecast = with_current_forecast(
        departures, inputs.read("weather_responses"), RUN_TIME
    )
    matrix = features.with_scoring_features(
        departures_with_forecast, DEPARTURE_FEATURES, default_wind=0.0
    )
    return matrix.select("ingest_seq", "dep_time_sched", *DEPARTURE_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift from the training data for the latest 5% of flights and for upcoming flights."""
    ordered_df = flights.with_chronological_position(training_matrix(spark, data_dir))
    is_train = in_leading_percent(95)
    comparison_dfs = {
        "test": ordered_df.filter(~is_train),
        "upcoming": inference_matrix(spark, data_dir),
    }
    return monitoring.feature_drift(
        ordered_df.filter(is_train), comparison_dfs, DEPARTURE_FEATURES
    )


def sequence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence models' weather, hour and delay-momentum features for all airports."""
    inputs = InputTables(spark, data_dir)
    matrix = features.sequence_matrix(
        flights.compute_delay_momentum(inputs.flights),
        deduplicate_readings(inputs.weather),
    )
    feature_names = (*features.SEQUENCE_WEATHER_FEATURES, *features.MOMENTUM_FEATURES)
    return matrix.select(
        "ingest_seq", "dep_airport", "dep_time_sched", *feature_names, "label"
    )


def tournament_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30 features and both delay labels used for model comparison."""
    inputs = InputTables(spark, data_dir)
    matrix = features.tournament_matrix(
        inputs.flights, deduplicate_readings(inputs.weather), TOURNAMENT_HUBS
    )
    return matrix.drop("arr_time_sched")
