"""Read the track workflow's inputs from raw files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skylag.sources.inputs import InputTables
from skylag.sources.landing import read_airport_csv
from skylag.sources.schemas import (
    INPUT_SCHEMAS,
    TRACK_WEATHER_VARIABLES,
    build_hourly_schema,
)


class TrackFileReader(InputTables):
    """Reads ``airports.csv`` and the JSON lines in ``tracks.json``, ``track_weather.json`` and ``scenarios.json``.

    Each may be a file or a folder of files, with the fields of its input table. ``variables`` names the weather lists
    that the payloads hold besides the usual ones.
    """

    def __init__(self, spark: SparkSession, folder: str, variables: Sequence[str] = ()):
        super().__init__(spark, folder)
        hourly_schema = build_hourly_schema(
            "bigint", list(dict.fromkeys([*TRACK_WEATHER_VARIABLES, *variables]))
        )
        payload_schema = (
            f"payload_id bigint, icao string, day_utc date, hourly {hourly_schema}"
        )
        self._schemas = {**INPUT_SCHEMAS, "track_weather": payload_schema}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{'csv' if table == 'airports' else 'json'}"

    def read(self, table: str) -> DataFrame:
        if table == "airports":
            return read_airport_csv(self.spark, self.path(table))
        return self.spark.read.schema(self._schemas[table]).json(self.path(table))
