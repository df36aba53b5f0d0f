"""Feature matrices for the delay models. Training and scoring share every expression, so they cannot drift apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.delays import clip_delay, log_delay
from skylag.functions.times import (
    BIN_NAMES,
    truncate_to_hour,
    encode_hour_cyclical,
    operational_bin,
)
from skylag.functions.weather import encode_wind_direction
from skylag.operators.dedup import first_per_key
from skylag.operators.encoding import align_features, one_hot
from skylag.plans.flights import physical_flights
from skylag.plans.weather import (
    get_endpoint_column_names,
    with_departure_weather,
    with_route_weather,
)
from skylag.sources.schemas import PHYSICAL_FLIGHT_KEY, WEATHER_VARIABLES

HOUR_FEATURES = ("dep_hour_sin", "dep_hour_cos", "arr_hour_sin", "arr_hour_cos")
BIN_FEATURES = tuple(
    f"{end}_bin_{name}" for end in ("dep", "arr") for name in BIN_NAMES
)
MOMENTUM_FEATURES = ("hour_sin", "hour_cos", "prev_10_avg_delay")
SEQUENCE_WEATHER_FEATURES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_gusts_10m",
    "cloudcover",
    "wind_dir_sin",
    "wind_dir_cos",
)
_HUB_PREFIX = "dep_airport_"


def get_hub_feature_names(hubs: Sequence[str]) -> list[str]:
    """The names of the indicators of the departure airport."""
    return [f"{_HUB_PREFIX}{hub}" for hub in hubs]


def get_weather_feature_names(end: str) -> list[str]:
    """The ten weather features of one end: the variables, with a sine and cosine for the wind direction."""
    plain = [name for name in WEATHER_VARIABLES if name != "wind_direction_10m"]
    return get_endpoint_column_names(end, [*plain, "wind_dir_sin", "wind_dir_cos"])


def get_departure_feature_names(hubs: Sequence[str], home: str) -> list[str]:
    """The ordered features of the departure model. The home airport is the base case and has no indicator."""
    codes = dict.fromkeys(hub.strip().lower() for hub in hubs)
    indicated = [code for code in codes if code != home.strip().lower()]
    return [
        *get_hub_feature_names(indicated),
        *get_weather_feature_names("dep"),
        *HOUR_FEATURES,
    ]


def with_time_features(flights: DataFrame) -> DataFrame:
    """Add the hour floor, hour, weekday (Monday is 0), hour sine and cosine and operating period of both ends."""
    columns = {}
    for end in ("dep", "arr"):
        time = f"{end}_time_sched"
        columns[f"{end}_time_hour"] = truncate_to_hour(time)
        columns[f"{end}_hour"] = F.hour(time)
        columns[f"{end}_weekday"] = F.weekday(time)
        columns.update(_hour_columns(end))
        columns[f"{end}_bin"] = operational_bin(time)
    return flights.withColumns(columns)


def with_bin_indicators(flights: DataFrame) -> DataFrame:
    """Add ``BIN_FEATURES``; an end without a time is all zeros."""
    binned = flights.withColumns(
        {f"{end}_bin": operational_bin(f"{end}_time_sched") for end in ("dep", "arr")}
    )
    return binned.withColumns(
        {
            **one_hot("dep_bin", BIN_NAMES, "dep_bin"),
            **one_hot("arr_bin", BIN_NAMES, "arr_bin"),
        }
    )


def training_matrix(
    flights: DataFrame,
    readings: DataFrame,
    features: Sequence[str],
    order: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """One row per physical flight with the departure model's ``features`` and the log of its clipped delay.

    ``order`` is the load order that picks among a flight's rows. Missing values stay null.
    """
    physical = physical_flights(
        flights.select(*order, *PHYSICAL_FLIGHT_KEY, "dep_delay"), order
    )
    columns = {
        **_departure_columns(features, F.col("wind_direction_10m_dep")),
        "label": log_delay(clip_delay("dep_delay")),
    }
    matrix = with_departure_weather(physical, readings).withColumns(columns)
    return matrix.select("ingest_seq", *PHYSICAL_FLIGHT_KEY, *features, "label")


def with_scoring_features(
    flights: DataFrame, features: Sequence[str], default_wind: float | None = None
) -> DataFrame:
    """Add a saved model's ``features``, in its order, to flights that carry their departure weather.

    A listed feature that cannot be derived is 0. A missing wind direction counts as ``default_wind`` degrees, or
    stays null, as in training, for the model to impute.
    """
    direction = F.coalesce("wind_direction_10m_dep", F.lit(default_wind))
    return align_features(
        flights.withColumns(_departure_columns(features, direction)),
        features,
        absent=0.0,
    )


def build_momentum_matrix(momentum: DataFrame) -> DataFrame:
    """Rows of ``delay_momentum`` with ``MOMENTUM_FEATURES`` and the log of the unclipped delay."""
    sine, cosine = encode_hour_cyclical("dep_time_sched")
    return momentum.withColumns(
        {"hour_sin": sine, "hour_cos": cosine, "label": log_delay("dep_delay")}
    )


def sequence_matrix(momentum: DataFrame, readings: DataFrame) -> DataFrame:
    """:func:`momentum_matrix` with ``SEQUENCE_WEATHER_FEATURES``, for the flights whose temperature is known.

    The others are dropped only here, so they still count in the momentum of their successors.
    """
    weathered = with_departure_weather(
        build_momentum_matrix(momentum), readings
    ).filter(F.isnotnull("temperature_2m_dep"))
    encoded = weathered.withColumns(
        _wind_columns("dep", F.col("wind_direction_10m_dep"))
    )
    return encoded.withColumnsRenamed(
        {f"{name}_dep": name for name in SEQUENCE_WEATHER_FEATURES}
    )


def get_tournament_feature_names(hubs: Sequence[str]) -> list[str]:
    """The ordered features on which models are compared."""
    return [
        *get_hub_feature_names(hubs),
        *get_weather_feature_names("dep"),
        *get_weather_feature_names("arr"),
        *HOUR_FEATURES,
    ]


def tournament_matrix(
    flights: DataFrame,
    readings: DataFrame,
    hubs: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Departures from ``hubs`` with :func:`tournament_features` and the log of both unclipped delays.

    Rows that share the origin and both times count as one flight, whatever destination they name. ``also`` lists
    further columns of ``flights`` to keep.
    """
    from_hubs = flights.filter(
        F.col("dep_airport").isin(list(hubs)) & F.isnotnull("dep_time_sched")
    )
    distinct = first_per_key(
        from_hubs, ["dep_airport", "dep_time_sched", "arr_time_sched"], ["ingest_seq"]
    )
    columns = one_hot("dep_airport", hubs, "dep_airport")
    for end in ("dep", "arr"):
        columns.update(_wind_columns(end, F.col(f"wind_direction_10m_{end}")))
        columns.update(_hour_columns(end))
        columns[f"{end}_label"] = log_delay(f"{end}_delay")
    matrix = with_route_weather(distinct, readings).withColumns(columns)
    times = ("dep_time_sched", "arr_time_sched")
    return matrix.select(
        "ingest_seq",
        *times,
        *get_tournament_feature_names(hubs),
        "dep_label",
        "arr_label",
        *also,
    )


def _departure_columns(
    features: Sequence[str], wind_direction: Column
) -> dict[str, Column]:
    hubs = [
        name.removeprefix(_HUB_PREFIX)
        for name in features
        if name.startswith(_HUB_PREFIX)
    ]
    return {
        **one_hot("dep_airport", hubs, "dep_airport"),
        **_wind_columns("dep", wind_direction),
        **_hour_columns("dep"),
        **_hour_columns("arr"),
    }


def _wind_columns(end: str, direction: Column) -> dict[str, Column]:
    return dict(
        zip(
            get_endpoint_column_names(end, ["wind_dir_sin", "wind_dir_cos"]),
            encode_wind_direction(direction),
        )
    )


def _hour_columns(end: str) -> dict[str, Column]:
    return dict(
        zip(
            [f"{end}_hour_sin", f"{end}_hour_cos"],
            encode_hour_cyclical(f"{end}_time_sched"),
        )
    )
