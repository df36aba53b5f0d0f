"""Normalize stored rows: trim codes, standardize their case and replace NaN with null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.text import lower_code, normalize_code
from skylag.operators.columns import nan_to_null


def clean_flights(flights: DataFrame) -> DataFrame:
    """Normalize flight numbers to upper case and airport codes to lower case."""
    return flights.withColumns(
        {
            "flight_iata": normalize_code("flight_iata"),
            "dep_airport": lower_code("dep_airport"),
            "arr_airport": lower_code("arr_airport"),
        }
    )


def clean_predictions(predictions: DataFrame) -> DataFrame:
    """Normalize codes as in :func:`clean_flights` and replace NaN with null."""
    return nan_to_null(clean_flights(predictions))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Lower-case the airport code of weather or station readings and replace NaN with null."""
    return nan_to_null(readings).withColumn("airport_iata", lower_code("airport_iata"))


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Upper-case airport codes, replace empty callsigns with null and trim the rest."""
    airport_cols = (
        "query_airport_icao",
        "est_departure_airport",
        "est_arrival_airport",
    )
    callsign = F.trim(F.nullif("callsign", F.lit("")))
    return tracks.withColumns(
        {**{name: normalize_code(name) for name in airport_cols}, "callsign": callsign}
    )
