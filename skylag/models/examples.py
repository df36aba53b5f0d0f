"""Training data for the learners, profiled once and partitioned for many short passes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.models.encoding import FeatureEncoding, finite, to_finite_array
from skylag.models.splitting import BIN_SAMPLE_ROWS
from skylag.operators.splits import in_random_sample
from skylag.session import get_shared_dir

# Feature values per training task. Every tree level is a Spark job, so overhead dominates for tiny tasks;
# the upper bound limits a task's cached rows to tens of megabytes.
MIN_VALUES_PER_TASK = 500_000
MAX_VALUES_PER_TASK = 10_000_000
# A task emits a histogram for every node regardless of its row count, so it should have this many rows per node.
MIN_ROWS_PER_NODE = 16


def _round_mean(mean: float) -> float:
    """Round to 12 significant digits to remove floating-point noise caused by the order of partial sums."""
    return float(f"{mean:.12g}")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled ``rows``, each with its key hash in ``example``, and summary statistics computed in one pass.

    ``with_gaps`` lists the features that are missing in some rows but not all.
    """

    rows: DataFrame
    encoding: FeatureEncoding
    with_gaps: Sequence[str]
    n_rows: int
    label_mean: float
    label_std: float
    label_range: tuple[float, float]
    first_example: int

    @classmethod
    def profile(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        key: Sequence[str],
        drop_empty_features: bool,
    ) -> TrainingSet:
        labelled_df = df.filter(F.isnotnull(label)).select(
            F.xxhash64(*key).alias("example"),
            F.col(label).cast("double").alias("label"),
            *features,
        )
        agg_exprs = (
            "count(*)",
            "avg(label)",
            "stddev_pop(label)",
            "min(label)",
            "max(label)",
            "min(example)",
        )
        summary_df = labelled_df.selectExpr(
            *agg_exprs,
            *[f"(sum({finite(name)}), count({finite(name)}))" for name in features],
        )
        (
            n_rows,
            label_mean,
            label_std,
            min_label,
            max_label,
            first_example,
            *feature_stats,
        ) = summary_df.collect()[0]
        if not n_rows:
            raise NoDataError(f"No training row has a value for {label}.")
        means = {
            name: _round_mean(total / count) if count else 0.0
            for name, (total, count) in zip(features, feature_stats)
            if count or not drop_empty_features
        }
        if not means:
            raise NoDataError("No feature has a value in any training row.")
        partially_missing = [
            name
            for name, (_, count) in zip(features, feature_stats)
            if 0 < count < n_rows
        ]
        return cls(
            labelled_df,
            FeatureEncoding(means),
            partially_missing,
            n_rows,
            _round_mean(label_mean),
            label_std,
            (min_label, max_label),
            first_example,
        )

    @property
    def means(self) -> Mapping[str, float]:
        return self.encoding.means

    def cuts(self, features: Sequence[str], n_bins: int) -> dict[str, list[float]]:
        """Return each feature's ascending upper edges for up to ``n_bins`` quantile bins, excluding the last bin."""
        sample_df = self.rows.filter(
            in_random_sample(["example"], min(BIN_SAMPLE_ROWS / self.n_rows, 1), seed=0)
        )
        values_df = sample_df.select(F.posexplode(to_finite_array(features)))
        sorted_df = values_df.groupBy("pos").agg(
            F.sort_array(F.collect_list("col")).alias("known")
        )
        quantiles = f"transform(sequence(0, {n_bins - 2}), n -> get(known, int(n * size(known) DIV {n_bins - 1})))"
        cuts_by_index = dict(
            sorted_df.selectExpr(
                "pos", f"array_distinct(array_compact({quantiles}))"
            ).collect()
        )
        return {
            name: cuts_by_index.get(i) or [self.means[name]]
            for i, name in enumerate(features)
        }

    def keeping_gaps(self, n_bins: int) -> TrainingSet:
        """Return the same rows with missing values encoded in one of the ``n_bins`` instead of imputed."""
        if not self.with_gaps:
            return self
        return replace(
            self,
            encoding=FeatureEncoding(self.means, self.cuts(self.with_gaps, n_bins - 1)),
        )

    def with_slice(self, name: str, fraction: float, seed: int) -> TrainingSet:
        """Flag a random ``fraction`` of rows in column ``name``. The first example is in both splits, so neither is empty."""
        # The hold-out split uses the same key, so sample on the key's hash to keep the two splits independent.
        sample_flag = F.array(in_random_sample(["example"], fraction, seed))
        flags = F.when(
            F.col("example") == self.first_example, F.lit([False, True])
        ).otherwise(sample_flag)
        return replace(self, rows=self.rows.withColumn(name, F.explode(flags)))

    def vectors(self) -> DataFrame:
        """Return ``label`` and ``features`` without repartitioning or checkpointing."""
        return self.encoding.select(self.rows, "label")

    def in_tasks(
        self, df: DataFrame, depth: int = 0, trees: int = 1, concurrent_fits: int = 1
    ) -> DataFrame:
        """Repartition ``df`` by ``example``, with a partition count sized for ``trees`` across ``concurrent_fits``.

        Partitioning and sorting by the hash balances the tasks, and makes MLlib's sampling, and therefore the model,
        independent of the input partitioning.
        """
        n_values = self.n_rows * len(self.encoding.slots)
        cores = df.sparkSession.sparkContext.defaultParallelism
        target_partitions = math.ceil(
            n_values * math.ceil(trees / concurrent_fits / 10) / MIN_VALUES_PER_TASK
        )
        max_partitions = min(
            math.ceil(self.n_rows / MIN_ROWS_PER_NODE / 2**depth),
            cores // concurrent_fits,
        )
        n_partitions = max(
            min(target_partitions, max_partitions),
            math.ceil(n_values / MAX_VALUES_PER_TASK),
        )
        return df.repartition(n_partitions, "example").sortWithinPartitions("example")

    def for_trees(
        self, depth: int, trees: int = 1, concurrent_fits: int = 1, **columns: Column
    ) -> DataFrame:
        """Return ``label``, ``features`` and ``columns``, checkpointed because tree learners make many passes."""
        output_cols = [
            value.alias(name)
            for name, value in {"label": F.col("label"), **columns}.items()
        ]
        get_shared_dir(self.rows.sparkSession)
        return self.encoding.select(
            self.in_tasks(self.rows, depth, trees, concurrent_fits), *output_cols
        ).checkpoint()
