"""A random forest trained as several MLlib forests (sub-forests) that are fitted concurrently on the same data.

Every task of an MLlib fit shuffles a histogram for every node, so adding tasks increases the total work. Sub-forests
use more cores without that overhead, and each task caches sample weights and node ids for only one sub-forest's trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.files import Folder
from skylag.session import get_heap_bytes_per_task, map_concurrently

TREES_PER_SUBFOREST = 50
# Bounds on a task's histogram memory per pass, in MB. Above the maximum, passes are already long enough.
MIN_HISTOGRAM_MB, MAX_HISTOGRAM_MB = 16, 512


def histogram_memory_mb(spark: SparkSession) -> int:
    """Return the histogram memory budget per task: half of its share of Spark's user memory, within the bounds."""
    user_fraction = 1 - float(
        spark.sparkContext.getConf().get("spark.memory.fraction", "0.6")
    )
    return min(
        max(
            int(get_heap_bytes_per_task(spark) * user_fraction / 2) >> 20,
            MIN_HISTOGRAM_MB,
        ),
        MAX_HISTOGRAM_MB,
    )


@dataclass(frozen=True)
class SubforestEnsemble:
    """An ensemble of fitted sub-forests in which every tree has equal weight."""

    members: Sequence[RandomForestRegressionModel]

    @classmethod
    def grow(
        cls, train_df: DataFrame, trees: int, seed: int, **forest_params
    ) -> SubforestEnsemble:
        """Fit ``trees`` trees in total. Sub-forest sizes and seeds are fixed; memory affects only the pass count."""
        spark = train_df.sparkSession
        sizes = [
            min(TREES_PER_SUBFOREST, trees - start)
            for start in range(0, trees, TREES_PER_SUBFOREST)
        ]
        # MLlib adds the partition index to the seed, so consecutive seeds would produce duplicate samples.
        seeds = (
            np.random.default_rng(seed % 2**64)
            .integers(2**31, size=len(sizes))
            .tolist()
        )
        perf_params = {
            "maxMemoryInMB": histogram_memory_mb(spark),
            "cacheNodeIds": True,
        }
        estimators = [
            RandomForestRegressor(numTrees=n, seed=s, **perf_params, **forest_params)
            for n, s in zip(sizes, seeds)
        ]
        return cls(
            map_concurrently(
                spark, lambda estimator: estimator.fit(train_df), estimators
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``features`` vector."""
        prediction_cols = [f"_grove_{index}" for index in range(len(self.members))]
        for subforest, name in zip(self.members, prediction_cols):
            df = subforest.transform(df).withColumnRenamed("prediction", name)
        weighted_mean = sum(
            F.col(name) * weight
            for name, weight in zip(prediction_cols, self._shares())
        )
        return df.withColumn("prediction", weighted_mean).drop(*prediction_cols)

    def importances(self) -> np.ndarray:
        return np.dot(
            self._shares(),
            [subforest.featureImportances.toArray() for subforest in self.members],
        )

    def save(self, path: str) -> None:
        def save_subforest(index: int) -> None:
            self.members[index].save(f"{path}/grove-{index:04d}")

        map_concurrently(
            SparkSession.active(), save_subforest, range(len(self.members))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubforestEnsemble:
        """Load saved sub-forests, falling back to a single MLlib forest at ``path``."""
        subforest_paths = [
            f"{path}/{name}"
            for name in Folder(spark, path).names()
            if name.startswith("grove-")
        ]
        return cls(
            map_concurrently(
                spark, RandomForestRegressionModel.load, subforest_paths or [path]
            )
        )

    def _shares(self) -> list[float]:
        sizes = [subforest.getNumTrees for subforest in self.members]
        return [size / sum(sizes) for size in sizes]
