"""Regression learners, and the fitted model that bundles a regressor with its features and missing-value handling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import ClassVar

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.errors import ModelNotFoundError
from skylag.files import Folder
from skylag.models import block_trees
from skylag.models.deep_forest import ForestTables
from skylag.models.encoding import FeatureEncoding
from skylag.models.examples import TrainingSet
from skylag.models.flat_trees import FlatTrees
from skylag.models.groves import TREES_PER_SUBFOREST, SubforestEnsemble
from skylag.operators.encoding import align_features
from skylag.operators.splits import DEFAULT_SEED

# Boosting stops once a tree reduces the squared error on the validation set by less than this fraction.
VALIDATION_TOLERANCE = 1e-7
FOREST_BINS = 32


@dataclass(frozen=True)
class EarlyStoppingHistory:
    """Training and validation RMSE after each retained boosting round."""

    max_rounds: int
    train_rmse: Sequence[float]
    validation_rmse: Sequence[float]

    @property
    def rounds_used(self) -> int:
        return len(self.validation_rmse)

    @property
    def stopped_early(self) -> bool:
        return self.rounds_used < self.max_rounds


@dataclass(frozen=True)
class BoostedTreesLearner:
    """Gradient-boosted trees with squared-error loss. Setting ``validation_share`` enables early stopping.

    The first tree has full weight; each later tree fits the residuals and is scaled by the learning rate, ``rate``.
    With ``keeps_gaps``, each split routes missing values to the child that fits the training data better.
    Small datasets are trained with MLlib, and large ones with :mod:`skylag.models.block_trees`.
    """

    kind: ClassVar[str] = "boosted"
    trees: int = 10
    depth: int = 6
    rate: float = 0.3
    bins: int = 32
    min_leaf_rows: int = 1
    validation_share: float = 0.0
    keeps_gaps: bool = False

    def fit(self, training_set: TrainingSet, seed: int) -> FittedModel:
        if self.keeps_gaps:
            training_set = training_set.keeping_gaps(self.bins)
        if block_trees.should_use_block_training(training_set, self.depth, self.bins):
            return self._fit_on_blocks(training_set, seed)
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        estimator = GBTRegressor(
            maxIter=self.trees, maxDepth=self.depth, stepSize=self.rate / 2, seed=seed
        )
        estimator.setMaxBins(self.bins).setMinInstancesPerNode(self.min_leaf_rows)
        if not self.validation_share:
            return FittedModel.of(
                self.kind,
                training_set,
                estimator.fit(training_set.for_trees(self.depth)),
            )
        split_set = training_set.with_slice("validates", self.validation_share, seed)
        vectors_df = split_set.for_trees(self.depth, validates=F.col("validates"))
        estimator.setValidationIndicatorCol("validates").setParams(
            validationTol=VALIDATION_TOLERANCE
        )
        regressor = estimator.fit(vectors_df)
        split_dfs = (vectors_df.filter("NOT validates"), vectors_df.filter("validates"))
        rmse_curves = (
            list(map(math.sqrt, regressor.evaluateEachIteration(df, "squared")))
            for df in split_dfs
        )
        return FittedModel.of(
            self.kind,
            training_set,
            regressor,
            EarlyStoppingHistory(self.trees, *rmse_curves),
        )

    def _fit_on_blocks(self, training_set: TrainingSet, seed: int) -> FittedModel:
        params = (self.trees, self.depth, self.rate, self.bins, self.min_leaf_rows)
        if not self.validation_share:
            return FittedModel.of(
                self.kind, training_set, block_trees.boost(training_set, *params)[0]
            )
        split_set = training_set.with_slice("validates", self.validation_share, seed)
        regressor, rmse_curves = block_trees.boost(
            split_set, *params, F.col("validates"), VALIDATION_TOLERANCE
        )
        return FittedModel.of(
            self.kind,
            training_set,
            regressor,
            EarlyStoppingHistory(self.trees, *rmse_curves),
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """A depth-limited random forest; ``features_per_split`` is an MLlib feature subset strategy.

    The label is mean-centered for training, so a tree with an empty bootstrap sample predicts the mean.
    On large datasets with all features considered per split, :mod:`skylag.models.block_trees` is used instead of MLlib.
    """

    kind: ClassVar[str] = "forest"
    trees: int = 100
    depth: int = 10
    features_per_split: str = "all"
    min_leaf_rows: int = 1
    bootstrap: bool = True

    def fit(self, training_set: TrainingSet, seed: int) -> FittedModel:
        if self.features_per_split == "all" and block_trees.should_use_block_training(
            training_set, self.depth, FOREST_BINS, is_forest=True
        ):
            params = (
                self.trees,
                self.depth,
                FOREST_BINS,
                self.min_leaf_rows,
                self.bootstrap,
            )
            return FittedModel.of(
                self.kind,
                training_set,
                block_trees.grow_forest(training_set, *params, seed),
            )
        centered_label = F.col("label") - training_set.label_mean
        ensemble = SubforestEnsemble.grow(
            training_set.for_trees(
                self.depth,
                self.trees,
                math.ceil(self.trees / TREES_PER_SUBFOREST),
                label=centered_label,
            ),
            self.trees,
            seed,
            maxDepth=self.depth,
            maxBins=FOREST_BINS,
            featureSubsetStrategy=self.features_per_split,
            minInstancesPerNode=self.min_leaf_rows,
            bootstrap=self.bootstrap,
        )
        return FittedModel.of(self.kind, training_set, ensemble)


@dataclass(frozen=True)
class DeepForestLearner:
    """A random forest of any depth, stored in tables. Each task holds at most ``task_values`` training data values."""

    kind: ClassVar[str] = "deep_forest"
    trees: int = 100
    depth: int = 30
    task_values: int = 8_000_000

    def fit(self, training_set: TrainingSet, seed: int) -> FittedModel:
        tables = ForestTables.grow(
            training_set, self.trees, self.depth, self.task_values, seed
        )
        return FittedModel.of(self.kind, training_set, tables)


@dataclass(frozen=True)
class LinearLearner:
    """Least-squares regression with an intercept, solved from normal equations aggregated in a single pass."""

    kind: ClassVar[str] = "linear"

    def fit(self, training_set: TrainingSet, seed: int) -> FittedModel:
        # A negligible ridge penalty keeps the equations solvable with collinear features without affecting the fit.
        estimator = LinearRegression(
            solver="normal", regParam=1e-9 * training_set.label_std
        )
        return FittedModel.of(
            self.kind, training_set, estimator.fit(training_set.vectors())
        )


Learner = BoostedTreesLearner | RandomForestLearner | DeepForestLearner | LinearLearner
Regressor = RegressionModel | SubforestEnsemble | ForestTables | FlatTrees
_LOADERS = {
    BoostedTreesLearner.kind: lambda spark, path: GBTRegressionModel.load(path),
    RandomForestLearner.kind: SubforestEnsemble.load,
    DeepForestLearner.kind: ForestTables.load,
    LinearLearner.kind: lambda spark, path: LinearRegressionModel.load(path),
}


def create_forest_learner(
    trees: int, depth: int
) -> RandomForestLearner | DeepForestLearner:
    """Return the MLlib forest learner if ``depth`` keeps the model small enough, otherwise the table-backed one."""
    return (
        RandomForestLearner(trees, depth)
        if depth <= RandomForestLearner.depth
        else DeepForestLearner(trees, depth)
    )


@dataclass(frozen=True)
class FittedModel:
    """A fitted regressor and its scoring metadata. ``early_stop`` is set only for boosting with a validation set."""

    kind: str
    encoding: FeatureEncoding
    n_train: int
    label_mean: float
    regressor: Regressor
    early_stop: EarlyStoppingHistory | None = None
    path: str | None = None

    @classmethod
    def of(
        cls,
        kind: str,
        training_set: TrainingSet,
        regressor: Regressor,
        early_stop: EarlyStoppingHistory | None = None,
    ) -> FittedModel:
        return cls(
            kind,
            training_set.encoding,
            training_set.n_rows,
            training_set.label_mean,
            regressor,
            early_stop,
        )

    @property
    def means(self) -> Mapping[str, float]:
        """The training mean of each feature, in feature order."""
        return self.encoding.means

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Null or absent features are handled like missing values in training."""
        return self.encoding.select(align_features(df, self.features), *df.columns)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the model's prediction to every row as ``output_col``."""
        if isinstance(self.regressor, FlatTrees):
            predictions = self.regressor.predictions(self.encoding)
            scored_df = align_features(df, self.features).withColumn(
                "prediction", predictions
            )
        else:
            scored_df = self.regressor.transform(self.vectorize(df))
        if self.kind == RandomForestLearner.kind:
            scored_df = scored_df.withColumn(
                "prediction", F.col("prediction") + self.label_mean
            )
        return scored_df.drop("features").withColumnRenamed("prediction", output_col)

    def importances(self) -> list[tuple[str, float]]:
        """Return a tree model's feature importances (fraction of the total split gain), highest first."""
        is_mllib = isinstance(self.regressor, GBTRegressionModel)
        by_slot = (
            self.regressor.featureImportances.toArray()
            if is_mllib
            else self.regressor.importances()
        )
        by_feature = dict.fromkeys(self.features, 0.0)
        for name, importance in zip(self.encoding.slots, by_slot.tolist()):
            by_feature[name] += importance
        return sorted(by_feature.items(), key=lambda item: (-item[1], item[0]))

    def save(self, spark: SparkSession, path: str) -> FittedModel:
        """Save the model to a new folder. ``card.json`` is written last and serves as the completion marker."""
        self.regressor.save(f"{path}/regressor")
        metadata = {
            "kind": self.kind,
            "n_train": self.n_train,
            "label_mean": self.label_mean,
            "features": self.features,
            **asdict(self.encoding),
            "early_stop": self.early_stop and asdict(self.early_stop),
        }
        Folder(spark, path).create_json("card.json", metadata)
        return replace(self, path=path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        folder = Folder(spark, path)
        if not folder.has_file("card.json"):
            raise ModelNotFoundError(f"There is no saved model at {path}.")
        metadata = folder.read_json("card.json")
        encoding = FeatureEncoding(
            {name: metadata["means"][name] for name in metadata["features"]},
            metadata.get("gap_cuts", {}),
        )
        loader = (
            FlatTrees.load
            if FlatTrees.is_saved_at(spark, f"{path}/regressor")
            else _LOADERS[metadata["kind"]]
        )
        regressor = loader(spark, f"{path}/regressor")
        early_stop = (
            EarlyStoppingHistory(**metadata["early_stop"])
            if metadata.get("early_stop")
            else None
        )
        return cls(
            metadata["kind"],
            encoding,
            metadata["n_train"],
            metadata["label_mean"],
            regressor,
            early_stop,
            path,
        )


def fit(
    learner: Learner,
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    key: Sequence[str] = ("ingest_seq",),
    seed: int = DEFAULT_SEED,
    drop_empty_features: bool = False,
) -> FittedModel:
    """Fit ``learner`` on the labelled rows of ``df``, which is scanned more than once and should be materialized.

    Missing values are imputed with the feature's training mean unless the learner sets ``keeps_gaps``. An all-null
    feature becomes a constant 0, or is dropped with ``drop_empty_features``. ``key`` uniquely identifies a row.
    """
    return learner.fit(
        TrainingSet.profile(df, features, label, key, drop_empty_features), seed
    )
