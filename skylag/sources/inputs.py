"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.files import Folder
from skylag.session import prepare_session, create_summary_df
from skylag.sources.cleaning import (
    clean_flights,
    clean_predictions,
    clean_readings,
    clean_tracks,
)
from skylag.sources.schemas import INPUT_SCHEMAS


class InputTables:
    """Reader for ``<data_dir>/<table>.parquet``, which may be a single file or a directory.

    :meth:`read` and :meth:`stream` return raw rows; the properties return cleaned rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare_session(spark)
        self.folder = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, in order of file arrival."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(self.spark, self.folder).has_file(f"{table}.parquet"):
            # The file source requires a directory or a glob, so match a single file with a glob.
            return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
        return reader.parquet(self.path(table))

    @property
    def flights(self) -> DataFrame:
        return clean_flights(self.read("flights"))

    @property
    def weather(self) -> DataFrame:
        return clean_readings(self.read("weather"))

    @property
    def station_readings(self) -> DataFrame:
        return clean_readings(self.read("station_readings"))

    @property
    def tracks(self) -> DataFrame:
        return clean_tracks(self.read("tracks"))

    @property
    def prediction_log(self) -> DataFrame:
        return clean_predictions(self.read("prediction_log"))


class FeedOnlyInputTables(InputTables):
    """Input tables that use only landed feed data. Flight and weather history is read as empty and need not exist."""

    def read(self, table: str) -> DataFrame:
        if table in ("flights", "weather"):
            return create_summary_df(self.spark, [], INPUT_SCHEMAS[table])
        return super().read(table)
