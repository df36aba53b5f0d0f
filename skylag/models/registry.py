"""A registry of saved models, keyed by name and version."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skylag.errors import ModelNotFoundError
from skylag.models.regressors import FittedModel
from skylag.session import create_summary_df
from skylag.sources.journal import CommitLog

VERSION_SCHEMA = (
    "name string, version int, kind string, run_date date, n_train bigint, features array<string>, "
    "metrics map<string,double>, trained_on string, model_path string, saved_at timestamp"
)


class ModelRegistry:
    """A folder of model artifacts with one metadata record per version, committed only after the model is saved."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._loaded: FittedModel | None = None

    def register(
        self,
        name: str,
        model: FittedModel,
        run_date: date,
        metrics: Mapping[str, float | None] | None = None,
        trained_on: Mapping | None = None,
    ) -> FittedModel:
        """Save ``model`` as the next version under a date-stamped name. ``trained_on`` identifies its training data."""
        commit_log = self._journal(name)
        last_commit = commit_log.latest()[0]
        latest_record = self.latest(name)
        version = (latest_record["version"] or 0) + 1 if latest_record else 1
        artifact_name = (
            f"{run_date:%Y%m%d}_{model.kind}_v{version}_{uuid.uuid4().hex[:8]}"
        )
        saved_model = model.save(self.spark, f"{self.folder}/{name}/{artifact_name}")
        record = {
            "name": name,
            "version": version,
            "kind": model.kind,
            "run_date": run_date.isoformat(),
            "n_train": model.n_train,
            "features": model.features,
            "metrics": metrics,
            "trained_on": json.dumps(trained_on, sort_keys=True),
            "model_path": saved_model.path,
            "saved_at": datetime.now(timezone.utc).isoformat(),
        }
        commit_log.publish(last_commit + 1, record)
        return saved_model

    def versions(self, name: str) -> DataFrame:
        """Return one row per registered version."""
        log_folder = self._journal(name).folder
        if not log_folder.names():
            return create_summary_df(self.spark, [], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).json(log_folder.path)

    def latest(self, name: str) -> Row | None:
        """Return the record with the highest version (null counts as 0), breaking ties by the latest ``saved_at``."""
        return (
            self.versions(name)
            .orderBy(F.zeroifnull("version").desc(), F.desc("saved_at"))
            .first()
        )

    def is_current(self, name: str, trained_on: Mapping) -> bool:
        """Return whether the latest version was registered with exactly this training data."""
        latest_record = self.latest(name)
        return latest_record is not None and latest_record["trained_on"] == json.dumps(
            trained_on, sort_keys=True
        )

    def load(self, name: str) -> FittedModel:
        """Load the latest version. Saved models are immutable, so the most recently loaded one is cached."""
        latest_record = self.latest(name)
        if latest_record is None:
            raise ModelNotFoundError(
                f"No version of the model {name} is registered in {self.folder}."
            )
        if not latest_record["model_path"]:
            raise ModelNotFoundError(
                f"The latest record of the model {name} in {self.folder} names no saved model."
            )
        if self._loaded is None or self._loaded.path != latest_record["model_path"]:
            self._loaded = FittedModel.load(self.spark, latest_record["model_path"])
        return self._loaded

    def _journal(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/{name}/versions")
