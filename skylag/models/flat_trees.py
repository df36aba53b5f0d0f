"""Depth-limited tree models stored as flat arrays for vectorized batch scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.files import Folder
from skylag.models.encoding import FeatureEncoding
from skylag.models.splitting import to_matrix

# With up to this many feature bin combinations, compute once per combination instead of once per row.
GRID_CELLS = 1 << 16
_TABLE_NAME = "flat_trees"


def enumerate_grid_bins(widths: Sequence[int]) -> np.ndarray:
    """Return every combination of bins, with one row per feature. ``widths`` holds each feature's bin count."""
    return (
        np.arange(np.prod(widths))
        // np.cumprod([1, *widths[:-1]])[:, None]
        % np.array(widths)[:, None]
    )


def get_grid_indices(bins: Iterable[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    """Return the column index in :func:`enumerate_grid_bins` for each row's ``bins``."""
    return sum(
        feature_bins * stride
        for feature_bins, stride in zip(bins, np.cumprod([1, *widths[:-1]]))
    )


def traverse_tree(
    values: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    levels: int,
) -> np.ndarray:
    """Return the node that each of ``rows`` reaches after ``levels`` splits. ``values`` has one row per feature."""
    flat_values = values.ravel()
    offsets = features.astype(np.intp) * values.shape[1]
    nodes = np.ones(len(rows), np.intp)
    for _ in range(levels):
        goes_right = flat_values.take(offsets.take(nodes) + rows) > thresholds.take(
            nodes
        )
        nodes += nodes
        nodes += goes_right
    return nodes


@dataclass(frozen=True, eq=False)
class FlatTrees:
    """An additive tree ensemble whose ``leaves`` sum to the prediction. Every array has one row per tree.

    Nodes are numbered from 1 at the root. A row goes from node n to 2n + 1 if its value of the node's feature exceeds
    the threshold, and otherwise to 2n; a node without a split has an infinite threshold. ``gains`` are per feature.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray

    def predictions(self, encoding: FeatureEncoding) -> Column:
        """Return a column with the prediction for each row's features."""
        score = self._scorer(len(encoding.slots))
        encode = encoding.encoder()

        def predict(raw_features: pa.Array) -> pa.Array:
            return pa.array(score(encode(raw_features)))

        return F.arrow_udf(predict, "double")(encoding.given())

    def staged_errors(
        self, rows: DataFrame, encoding: FeatureEncoding
    ) -> list[float | None]:
        """Return the mean squared error against ``label`` after 1, 2, ... trees, in one pass over ``rows``."""
        predict_per_tree = self._steps()
        encode = encoding.encoder()
        stages = np.arange(len(self.leaves))

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                labels = batch["label"].to_numpy()
                sse = [
                    np.square(preds - labels).sum()
                    for preds in accumulate(predict_per_tree(encode(batch["given"])))
                ]
                yield pa.record_batch(
                    {
                        "stage": stages,
                        "squares": sse,
                        "n": np.full(len(stages), len(batch)),
                    }
                )

        labelled_df = rows.select("label", encoding.given().alias("given"))
        partial_sums = labelled_df.mapInArrow(
            sum_squared_errors, "stage bigint, squares double, n bigint"
        )
        mse_by_stage = dict(
            partial_sums.groupBy("stage").agg(F.sum("squares") / F.sum("n")).collect()
        )
        return [mse_by_stage.get(stage) for stage in stages.tolist()]

    def importances(self) -> np.ndarray:
        return self.gains.sum(axis=0) / (self.gains.sum() or 1)

    def save(self, path: str) -> None:
        table = pa.table(
            {
                "tree": np.arange(len(self.leaves)),
                **{name: list(array) for name, array in vars(self).items()},
            }
        )
        SparkSession.active().createDataFrame(table).write.parquet(
            f"{path}/{_TABLE_NAME}"
        )

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        return _TABLE_NAME in Folder(spark, path).names()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FlatTrees:
        table = (
            spark.read.parquet(f"{path}/{_TABLE_NAME}")
            .toArrow()
            .sort_by("tree")
            .drop_columns("tree")
        )
        return cls(**{name: to_matrix(table[name]) for name in table.column_names})

    def _scorer(self, n_features: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores encoded rows, using a lookup table if there are few bin combinations."""
        predict_per_tree = self._steps()
        is_split = np.isfinite(self.thresholds)
        cuts = [
            np.unique(self.thresholds[is_split & (self.features == feature)])
            for feature in range(n_features)
        ]
        widths = [len(edges) + 1 for edges in cuts]
        if math.prod(widths) > GRID_CELLS:
            return lambda values: sum(predict_per_tree(values))
        lookup_table = sum(
            predict_per_tree(
                np.array(
                    [
                        np.append(edges, np.inf)[bins]
                        for edges, bins in zip(cuts, enumerate_grid_bins(widths))
                    ]
                )
            )
        )
        return lambda values: lookup_table.take(
            get_grid_indices(map(np.searchsorted, cuts, values), widths)
        )

    def _steps(self) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Return a function yielding each tree's output for encoded rows. It captures only arrays, so tasks can unpickle it."""
        trees = list(zip(self.features, self.thresholds, self.leaves))
        depth = self.leaves.shape[1].bit_length() - 1

        def predict_per_tree(values: np.ndarray) -> Iterator[np.ndarray]:
            rows = np.arange(values.shape[1])
            for features, thresholds, leaves in trees:
                yield leaves.take(
                    traverse_tree(values, rows, features, thresholds, depth)
                    - len(leaves)
                )

        return predict_per_tree
