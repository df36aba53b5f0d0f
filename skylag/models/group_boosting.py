"""Fit one gradient-boosted model per group of rows, such as each airport's flights, in parallel.

MLlib fits one model at a time and runs a Spark job for each level of each tree. Here a group that fits in one task is
trained locally in that task. Larger groups are sharded, and each level's splits are chosen from histograms that Spark
aggregates across the shards, in one pass for all large groups. Both paths run the same steps on exact sums, so the
task size limit affects only the execution plan, never the models. Models are stored in a DataFrame, one row per group.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.models.encoding import to_finite_array
from skylag.models.flat_trees import traverse_tree
from skylag.models.regressors import BoostedTreesLearner
from skylag.models.splitting import (
    BIN_SAMPLE_ROWS,
    MAX_BINS,
    to_matrix,
    find_best_histogram_splits,
    bin_values,
    histograms,
    compute_label_scale,
)
from skylag.operators.columns import filter_not_null
from skylag.operators.joins import lookup_join
from skylag.operators.splits import DEFAULT_SEED, hash_uniform
from skylag.session import materialize

MAX_ROWS_PER_TASK = 100_000
_ROWS_PER_SHARD = 25_000
_SHARD_SCHEMA = "member bigint, labels binary, bins binary"
_MODEL_SCHEMA = "member bigint, ensemble binary"
_CELL_SCHEMA = "member bigint, cell bigint, weight double, total double"


@dataclass(frozen=True)
class GroupModels:
    """Per-group models. ``models`` holds a serialized ``ensemble`` for each value of the ``group`` column."""

    group: str
    features: Sequence[str]
    models: DataFrame

    def predict(
        self,
        rows: DataFrame,
        output: str = "prediction",
        task_rows: int = MAX_ROWS_PER_TASK,
    ) -> DataFrame:
        """Add each row's prediction from its group's model, or null if there is no model. Scans ``rows`` twice."""
        n_shards = F.ceil(F.count("*") / task_rows).alias("_n_shards")
        shard_counts = materialize(rows.groupBy(self.group).agg(n_shards))
        shards = lookup_join(
            rows, shard_counts, [self.group], match_nulls=True
        ).withColumns(
            {
                "_shard": F.pmod(F.xxhash64(*rows.columns), "_n_shards"),
                "_values": to_finite_array(self.features),
            }
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_n_shards") - 1))
        replicated_models = lookup_join(
            self.models, shard_counts, [self.group], "inner"
        ).select(self.group, shard_ids, "ensemble")

        def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
            predictions = pa.nulls(len(shard), pa.float64())
            if len(shard) and len(model):
                ensemble = _Ensemble.unpacked(model["ensemble"][0].as_py())
                predictions = pa.array(
                    ensemble.predict(ensemble.bins_of(to_matrix(shard["_values"])))
                )
            return shard.drop_columns(["_n_shards", "_shard", "_values"]).append_column(
                output, predictions
            )

        models_by_shard = replicated_models.toDF("group", "shard", "ensemble").groupBy(
            "group", "shard"
        )
        cogrouped = shards.groupBy(self.group, "_shard").cogroup(models_by_shard)
        return cogrouped.applyInArrow(
            score_shard, StructType(list(rows.schema)).add(output, "double")
        )


def fit_per_group(
    learner: BoostedTreesLearner,
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    label: str = "label",
    key: Sequence[str] = ("ingest_seq",),
    seed: int = DEFAULT_SEED,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> GroupModels:
    """Fit a model on each group's labelled ``rows``, however few, using the ``learner``'s trees, depth, rate and bins.

    Boosting starts from the group's mean label. Each split sends missing values to the side that fits better.
    Rows with a null group are dropped. ``rows`` is scanned several times, so it should be materialized.
    """
    if (
        learner.validation_share
        or learner.min_leaf_rows > 1
        or not 4 <= learner.bins <= MAX_BINS
    ):
        raise ValueError(
            f"Models per group take 4 to {MAX_BINS} bins, no validation slice and no least leaf size."
        )
    shape = (learner.trees, learner.depth, learner.bins)
    rate = learner.rate
    labelled_df = filter_not_null(rows, [group, label]).select(
        F.col(group).alias("group"),
        hash_uniform([F.xxhash64(*key)], seed).alias("draw"),
        F.col(label).cast("double").alias("label"),
        to_finite_array(features).alias("values"),
    )
    agg_exprs = ("count(*) AS n_rows", "min(label) AS lowest", "max(label) AS highest")
    group_stats = (
        labelled_df.groupBy("group")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("member", F.monotonically_increasing_id())
    )
    group_stats = materialize(group_stats)
    is_large = F.col("n_rows") > task_rows
    in_bin_sample = F.col("draw") * F.col("n_rows") < BIN_SAMPLE_ROWS

    def get_group_rows(groups_df: DataFrame) -> DataFrame:
        return (
            lookup_join(labelled_df, groups_df, ["group"], "inner")
            .drop("group")
            .withColumn("places_bins", in_bin_sample)
        )

    def init_model(group_rows: pa.Table) -> pa.Table:
        return _Ensemble.start(group_rows, *shape, rate).as_row(group_rows)

    def fit_locally(group_rows: pa.Table) -> pa.Table:
        ensemble = _Ensemble.start(group_rows, *shape, rate)
        bins = ensemble.bins_of(to_matrix(group_rows["values"]))
        labels = group_rows["label"].to_numpy()
        for level in range(shape[0] * shape[1]):
            # Residuals change after each completed tree, and after the first level sets the group mean as the baseline.
            if level == 1 or level % shape[1] == 0:
                residuals = ensemble.residuals(bins, labels)
            ensemble.extend(*ensemble.histograms(bins, residuals))
        return ensemble.as_row(group_rows)

    models = (
        get_group_rows(group_stats.filter(~is_large))
        .groupBy("member")
        .applyInArrow(fit_locally, _MODEL_SCHEMA)
    )
    if not group_stats.filter(is_large).isEmpty():
        large_group_rows = get_group_rows(group_stats.filter(is_large))
        large_group_models = materialize(
            large_group_rows.filter("places_bins")
            .groupBy("member")
            .applyInArrow(init_model, _MODEL_SCHEMA)
        )
        shards = materialize(
            _build_shards(
                large_group_rows,
                lookup_join(large_group_models, group_stats, ["member"]),
                task_rows,
            )
        )
        for _ in range(learner.trees * learner.depth):
            large_group_models = materialize(_extended(large_group_models, shards))
        models = models.unionByName(large_group_models)
    keyed_models = lookup_join(models, group_stats, ["member"]).select(
        F.col("group").alias(group), "ensemble"
    )
    return GroupModels(group, tuple(features), materialize(keyed_models))


def _build_shards(rows: DataFrame, models: DataFrame, task_rows: int) -> DataFrame:
    """Pack each shard of a group into a single row, so the model is joined once per shard instead of once per row.

    Rows are binned once here and reused in every pass. Both ``rows`` and ``models`` must have the group's ``n_rows``.
    """

    def pack_shard(shard_rows: pa.Table, model: pa.Table) -> pa.Table:
        ensemble = _Ensemble.unpacked(model["ensemble"][0].as_py())
        bins = (
            ensemble.bins_of(to_matrix(shard_rows["values"])).tobytes("F")
            if len(shard_rows)
            else b""
        )
        shard = pa.table(
            {
                "member": model["member"],
                "labels": [shard_rows["label"].to_numpy().tobytes()],
                "bins": [bins],
            }
        )
        return shard.slice(0, len(shard_rows))

    n_shards = F.ceil(F.col("n_rows") / min(task_rows, _ROWS_PER_SHARD))
    sharded_df = rows.select(
        "member", F.floor(F.col("draw") * n_shards).alias("lot"), "label", "values"
    )
    replicated_models = models.select(
        "member", F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("lot"), "ensemble"
    )
    return (
        sharded_df.groupBy("member", "lot")
        .cogroup(replicated_models.groupBy("member", "lot"))
        .applyInArrow(pack_shard, _SHARD_SCHEMA)
    )


def _extended(models: DataFrame, shards: DataFrame) -> DataFrame:
    """Add one level to every model. Histograms are built per shard, and only non-empty cells are shuffled."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ensemble = _Ensemble.unpacked(shard["ensemble"])
            labels = np.frombuffer(shard["labels"])
            bins = np.frombuffer(shard["bins"], np.uint8).reshape(-1, len(labels)).T
            weights, residual_sums = ensemble.histograms(
                bins, ensemble.residuals(bins, labels)
            )
            cells = np.flatnonzero(weights)
            sums = {
                "cell": cells,
                "weight": weights.flat[cells],
                "total": residual_sums.flat[cells],
            }
            yield pa.record_batch(
                {"member": np.full(len(cells), shard["member"]), **sums}
            )

    def add_level(model: pa.Table, cells: pa.Table) -> pa.Table:
        ensemble = _Ensemble.unpacked(model["ensemble"][0].as_py())
        weights, residual_sums = np.zeros((2, *ensemble.histogram_shape()))
        weights.flat[cells["cell"].to_numpy()] = cells["weight"].to_numpy()
        residual_sums.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
        ensemble.extend(weights, residual_sums)
        return ensemble.as_row(model)

    partial_histograms = lookup_join(shards, models, ["member"]).mapInArrow(
        build_histograms, _CELL_SCHEMA
    )
    merged_histograms = partial_histograms.groupBy("member", "cell").agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )
    return (
        models.groupBy("member")
        .cogroup(merged_histograms.groupBy("member"))
        .applyInArrow(add_level, _MODEL_SCHEMA)
    )


@dataclass
class _Ensemble:
    """One group's boosted trees, with ``n_levels`` levels grown so far. The children of node n are 2n and 2n + 1.

    Every feature is binned twice, with missing values below and above all other values, so each split also chooses
    the direction for missing values. A node without a split sends all its rows left.
    """

    cuts: np.ndarray
    lowest: float
    unit: float
    rate: float
    columns: np.ndarray
    last_bins: np.ndarray
    leaves: np.ndarray
    base: float = 0.0
    n_levels: int = 0

    @classmethod
    def start(
        cls, rows: pa.Table, trees: int, depth: int, n_bins: int, rate: float
    ) -> _Ensemble:
        sample = np.sort(to_matrix(rows.filter(rows["places_bins"])["values"]), axis=0)
        ranks = (
            np.arange(n_bins - 3)[:, None]
            * np.isfinite(sample).sum(axis=0)
            // (n_bins - 3)
        )
        cuts = np.nan_to_num(np.take_along_axis(sample, ranks, axis=0).T)
        min_label = rows["lowest"][0].as_py()
        max_label = rows["highest"][0].as_py()
        split_columns, split_bins, leaves = (
            np.zeros((trees, 2**depth), dtype) for dtype in (np.int32, np.uint8, float)
        )
        return cls(
            cuts,
            min_label,
            compute_label_scale(min_label, max_label),
            rate,
            split_columns,
            split_bins,
            leaves,
        )

    @classmethod
    def unpacked(cls, serialized: bytes) -> _Ensemble:
        return cls(
            **{
                name: values[()]
                for name, values in np.load(io.BytesIO(serialized)).items()
            }
        )

    def as_row(self, rows: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return pa.table({"member": rows["member"][:1], "ensemble": [buffer.getvalue()]})

    @property
    def depth(self) -> int:
        return self.leaves.shape[1].bit_length() - 1

    def histogram_shape(self) -> tuple[int, int, int]:
        return (
            2 * len(self.cuts),
            2 ** (self.n_levels % self.depth),
            self.cuts.shape[1] + 3,
        )

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        bins = bin_values(values, self.cuts) + 1
        is_missing = np.isnan(values)
        return np.asfortranarray(
            np.hstack(
                [
                    np.where(is_missing, missing_bin, bins)
                    for missing_bin in (0, self.cuts.shape[1] + 2)
                ]
            )
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Predict using only the completed trees."""
        tree_outputs = (
            self.leaves[tree, self._nodes(bins, tree, self.depth)]
            for tree in range(self.n_levels // self.depth)
        )
        return self.lowest + self.unit * sum(
            tree_outputs, np.full(len(bins), self.base)
        )

    def residuals(self, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the residuals of the completed trees, quantized to integer counts of ``unit``."""
        return np.rint((labels - self.predict(bins)) / self.unit)

    def histograms(self, bins: np.ndarray, residuals: np.ndarray) -> list[np.ndarray]:
        """Return histograms of row counts and residual sums for the nodes to be split next."""
        nodes = self._nodes(bins, *divmod(self.n_levels, self.depth))
        return histograms(nodes, bins, self.histogram_shape(), None, residuals)

    def extend(self, weights: np.ndarray, residual_sums: np.ndarray) -> None:
        """Split the next level's nodes, given histograms over all of the group's rows."""
        tree, level = divmod(self.n_levels, self.depth)
        if not self.n_levels:
            self.base = np.rint(residual_sums[0].sum() / weights[0].sum())
            residual_sums = residual_sums - self.base * weights
        split_columns, split_bins, gains = find_best_histogram_splits(
            weights, residual_sums
        )
        split_bins[gains == 0] = MAX_BINS - 1
        nodes = np.arange(2**level)
        (
            self.columns[tree, 2**level + nodes],
            self.last_bins[tree, 2**level + nodes],
        ) = (split_columns, split_bins)
        if level == self.depth - 1:
            leaf_indices = (
                2 * nodes[:, None] + (np.arange(weights.shape[2]) > split_bins[:, None])
            ).ravel()
            leaf_weights, leaf_sums = (
                np.bincount(
                    leaf_indices, sums[split_columns, nodes].ravel(), 2 << level
                )
                for sums in (weights, residual_sums)
            )
            self.leaves[tree] = self.rate * leaf_sums / np.maximum(leaf_weights, 1)
        self.n_levels += 1

    def _nodes(self, bins: np.ndarray, tree: int, levels: int) -> np.ndarray:
        """Return the node each row reaches after ``levels`` splits of a tree, as a zero-based index within that level."""
        return (
            traverse_tree(
                bins.T,
                np.arange(len(bins)),
                self.columns[tree],
                self.last_bins[tree],
                levels,
            )
            - 2**levels
        )
