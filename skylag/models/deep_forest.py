"""Random forests of arbitrary depth, stored as DataFrames.

MLlib holds the whole forest on the driver and transfers a histogram for every node, which limits it to about ten
levels: a fully grown forest has several nodes per training row and tree. Following PLANET (Panda et al., 2009), each
tree is trained in two phases. The top nodes (``crown``) are the root and every node with too many rows for one task.
They are split level by level using histograms aggregated by Spark. The rows of each remaining node are then shuffled
to a single task, which grows its subtree (``branches``) locally. Both phases choose the same splits, so the task size
limit affects only the execution plan, never the model.

Rows are packed into *row batches*, each holding the rows of one Arrow batch that belong to one node of one tree. Nodes
are numbered from 1 at the root, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.files import Folder
from skylag.models.examples import TrainingSet
from skylag.models.splitting import (
    MAX_BINS,
    to_matrix,
    find_best_histogram_splits,
    find_best_splits,
    bin_values,
    histograms,
    compute_label_scale,
)
from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join
from skylag.session import repartition_small_scan, materialize

MAX_DEPTH = 62
NODE_KEYS = ["tree", "node"]
_ROW_BATCH_SCHEMA = "tree bigint, node bigint, records binary"
_HISTOGRAM_SCHEMA = "tree bigint, node bigint, above array<bigint>, cells binary"
_SPLIT_SCHEMA = "tree bigint, node bigint, feature bigint, bin bigint, gain double, path array<bigint>, sizes array<bigint>"
_SUBTREE_SCHEMA = "tree bigint, node bigint, above array<bigint>, reach bigint, gains array<double>, nodes binary"
# Subtree nodes are stored in level order. ``left`` is 0 for a leaf; the right child is at ``left + 1``.
_SUBTREE_NODE_DTYPE = np.dtype(
    [("feature", "<u2"), ("bin", "u1"), ("left", "<i4"), ("value", "<i4")]
)
_CELL_DTYPE = np.dtype([("cell", "<i4"), ("sums", "<f8", 3)])
# Pre-aggregate a node's partial histograms in buckets of this many partitions, so no single task merges them all.
_HISTOGRAM_BUCKETS = 64
_MAX_CHUNK_VALUES = 16_000
# This many rows plus one more small node fit in the 12-bit row index of a sort key.
_MAX_SORT_ROWS = 2**12 - MAX_BINS
# CDF of Poisson(1), the distribution of the number of times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# The leading bits of a hash almost always determine that count. The lookup table bounds it for each bit prefix.
_LEADING_BITS = 12
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, np.linspace(0, 1, 2**_LEADING_BITS + 1)
).astype(np.int8)


@dataclass(frozen=True)
class ForestTables:
    """A fitted forest. A node value v decodes to the label ``lowest + v * unit``; ``cuts`` are the feature bin edges."""

    crown: DataFrame
    branches: DataFrame
    trees: int
    crown_depth: int
    cuts: list[list[float]]
    lowest: float
    unit: float

    @classmethod
    def grow(
        cls, examples: TrainingSet, trees: int, depth: int, task_values: int, seed: int
    ) -> ForestTables:
        """Fit each tree on its bootstrap sample, with no feature subsampling and a minimum leaf size of one row."""
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"A forest's depth must lie between 1 and {MAX_DEPTH}.")
        min_label, max_label = examples.label_range
        cuts = list(examples.cuts(list(examples.means), MAX_BINS).values())
        label_scale = compute_label_scale(min_label, max_label)
        record_dtype = np.dtype(
            [("weight", "u1"), ("label", "<i4"), ("bins", "u1", (len(cuts),))]
        )
        quantized_label = F.floor((F.col("label") - min_label) / label_scale).alias(
            "label"
        )
        train_df = examples.rows.select(
            "example", quantized_label, examples.encoding.filled().alias("values")
        )
        row_batches = _bootstrap(
            materialize(examples.in_tasks(train_df)), cuts, record_dtype, trees, seed
        )

        top_levels = []
        subtrees = []
        is_large = F.col("n_rows") > max(task_values // len(cuts), 1)
        while True:
            top_levels.append(
                materialize(_split_by_histograms(row_batches, record_dtype, depth))
            )
            row_batches = _route_to_children(
                row_batches.drop("above", "n_rows"),
                top_levels[-1].filter("gain > 0"),
                record_dtype,
                "inner",
            )
            if (
                top_levels[-1]
                .selectExpr("array_max(sizes) AS n_rows")
                .filter(is_large)
                .isEmpty()
            ):
                break
            child_batches = materialize(row_batches)
            subtrees.append(
                materialize(
                    _grow_subtrees(child_batches.filter(~is_large), record_dtype, depth)
                )
            )
            row_batches = child_batches.filter(is_large)
        subtrees.append(materialize(_grow_subtrees(row_batches, record_dtype, depth)))
        return cls(
            union_all(*top_levels),
            union_all(*subtrees),
            trees,
            len(top_levels),
            cuts,
            min_label,
            label_scale,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``features`` column."""
        scored_df = self.at_depths(df, [MAX_DEPTH])
        return scored_df.withColumn("prediction", F.col("predictions")[0]).drop(
            "predictions"
        )

    def at_depths(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Add the ``predictions`` of the forest truncated at each of ``depths``, in one pass.

        Training is greedy, so a truncated forest is identical to one trained with that maximum depth.
        """
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        cuts = self.cuts
        trees = self.trees
        record_dtype = np.dtype([("row", "<i8"), ("bins", "u1", (len(self.cuts),))])

        def replicate_per_tree(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                records = _pack_records(
                    record_dtype,
                    row=batch["_row"],
                    bins=bin_values(to_matrix(batch["values"]), cuts),
                )
                yield from (
                    _make_single_row_batch(tree=tree, node=1, records=records.tobytes())
                    for tree in range(trees)
                )

        values_df = repartition_small_scan(
            indexed_df.select("_row", vector_to_array("features").alias("values"))
        )
        row_batches = values_df.mapInArrow(replicate_per_tree, _ROW_BATCH_SCHEMA)
        for _ in range(self.crown_depth):
            row_batches = _route_to_children(
                row_batches, self.crown.filter("gain > 0"), record_dtype, "left"
            ).drop("above", "n_rows")
        terminal_nodes = union_all(
            self.branches,
            self.crown.filter("gain = 0").withColumnRenamed("path", "above"),
        )
        tree_preds = _predict_at_depths(
            lookup_join(
                row_batches,
                terminal_nodes.select(*NODE_KEYS, "above", "nodes"),
                NODE_KEYS,
                "inner",
            ),
            record_dtype,
            depths,
        )
        means = [
            self.lowest + F.sum(name) / trees * self.unit
            for name in tree_preds.columns[1:]
        ]
        return lookup_join(
            indexed_df,
            tree_preds.groupBy("_row").agg(F.array(*means).alias("predictions")),
            ["_row"],
        ).drop("_row")

    def depth_reached(self) -> int:
        """Return the number of splits on the longest root-to-leaf path."""
        top_node_depths = self.crown.selectExpr("size(path) - 1L AS reach")
        return (
            union_all(top_node_depths, self.branches.select("reach"))
            .agg(F.max("reach"))
            .first()[0]
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total reduction in squared error."""
        subtree_gains = self.branches.select(
            F.posexplode("gains").alias("feature", "gain")
        )
        gains = np.zeros(len(self.cuts))
        for feature, gain in (
            union_all(self.crown, subtree_gains)
            .groupBy("feature")
            .sum("gain")
            .collect()
        ):
            gains[feature] = gain
        return gains / (gains.sum() or 1)

    def save(self, path: str) -> None:
        self.crown.write.parquet(f"{path}/crown")
        self.branches.write.parquet(f"{path}/branches")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, DataFrame)
        }
        Folder(self.crown.sparkSession, path).create_json("forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestTables:
        top_nodes, subtrees = (
            spark.read.parquet(f"{path}/{name}") for name in ("crown", "branches")
        )
        return cls(top_nodes, subtrees, **Folder(spark, path).read_json("forest.json"))


def bootstrap_weights(examples: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, derived from its hash so task retries are deterministic."""
    multipliers = (
        np.random.default_rng([seed % 2**64, tree]).integers(
            2**64, size=2, dtype=np.uint64
        )
        | 1
    )
    hashes = examples.view(np.uint64) * multipliers[0]
    hashes ^= hashes >> 32
    hashes *= multipliers[1]
    weight_by_prefix = np.where(np.diff(_POISSON_LOOKUP), -1, _POISSON_LOOKUP[1:])
    weights = weight_by_prefix.take((hashes >> 64 - _LEADING_BITS).view(np.int64))
    ambiguous_rows = np.flatnonzero(weights < 0)
    weights[ambiguous_rows] = np.searchsorted(
        _POISSON_CDF, hashes[ambiguous_rows] / 2.0**64
    )
    return weights


def _bootstrap(
    df: DataFrame,
    cuts: list[list[float]],
    record_dtype: np.dtype,
    trees: int,
    seed: int,
) -> DataFrame:
    """Return each tree's bootstrap sample as row batches assigned to its root node."""

    def sample_per_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = _pack_records(
                record_dtype,
                label=batch["label"],
                bins=bin_values(to_matrix(batch["values"]), cuts),
            )
            for tree in range(trees):
                records["weight"] = bootstrap_weights(
                    batch["example"].to_numpy(), tree, seed
                )
                yield _make_single_row_batch(
                    tree=tree,
                    node=1,
                    records=records.compress(records["weight"]).tobytes(),
                )

    return df.mapInArrow(sample_per_tree, _ROW_BATCH_SCHEMA).withColumn(
        "above", F.array().cast("array<bigint>")
    )


def _split_by_histograms(
    row_batches: DataFrame, record_dtype: np.dtype, depth: int
) -> DataFrame:
    """Return each node's best split, the ``path`` of node values from the root, and the ``sizes`` of any children."""
    shape = (*record_dtype["bins"].shape, 1, MAX_BINS)

    def serialize_histogram(sums: np.ndarray) -> bytes:
        nonempty_cells = np.flatnonzero(sums[:, 0])
        return _pack_records(
            _CELL_DTYPE, cell=nonempty_cells, sums=sums[nonempty_cells]
        ).tobytes()

    def sum_histograms(batches: Iterator[pa.RecordBatch]) -> tuple[dict, np.ndarray]:
        sums = np.zeros((math.prod(shape), 3))
        for histogram in _rows(batches):
            cells = np.frombuffer(histogram["cells"], _CELL_DTYPE)
            sums[cells["cell"]] += cells["sums"]
        return {name: histogram[name] for name in (*NODE_KEYS, "above")}, sums

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_batch in _rows(batches):
            records = np.frombuffer(row_batch.pop("records"), record_dtype)
            weights = records["weight"].astype(float)
            sums = histograms(
                0, records["bins"], shape, None, weights, weights * records["label"]
            )
            yield _make_single_row_batch(
                **row_batch, cells=serialize_histogram(np.reshape(sums, (3, -1)).T)
            )

    def merge_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sums = sum_histograms(batches)
        yield _make_single_row_batch(**node, cells=serialize_histogram(sums))

    def select_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sums = sum_histograms(batches)
        counts, weights, label_sums = sums.T.reshape(3, *shape)
        path = [
            *node.pop("above"),
            round(label_sums[0].sum() / max(weights[0].sum(), 1)),
        ]
        (feature,), (split_bin,), (gain,) = find_best_histogram_splits(
            weights, label_sums
        )
        gain = gain if len(path) <= depth else 0.0
        sizes = (
            [
                int(child_counts.sum())
                for child_counts in np.split(counts[feature, 0], [split_bin + 1])
            ]
            if gain
            else [0]
        )
        yield _make_single_row_batch(
            **node, feature=feature, bin=split_bin, gain=gain, path=path, sizes=sizes
        )

    partial_histograms = row_batches.select(*NODE_KEYS, "above", "records").mapInArrow(
        build_histograms, _HISTOGRAM_SCHEMA
    )
    bucketed_df = partial_histograms.withColumn(
        "lot", F.floor(F.spark_partition_id() / _HISTOGRAM_BUCKETS)
    )
    return (
        bucketed_df.groupBy(*NODE_KEYS, "lot")
        .applyInArrow(merge_histograms, _HISTOGRAM_SCHEMA)
        .groupBy(*NODE_KEYS)
        .applyInArrow(select_split, _SPLIT_SCHEMA)
    )


def _route_to_children(
    row_batches: DataFrame, splits: DataFrame, record_dtype: np.dtype, how: str
) -> DataFrame:
    """Route each row batch's rows to its node's children. A ``left`` join also keeps batches without a split."""

    def apply_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_batch in _rows(batches):
            tree = row_batch["tree"]
            node = row_batch["node"]
            records = np.frombuffer(row_batch["records"], record_dtype)
            if row_batch["path"] is None:
                yield _make_single_row_batch(
                    tree=tree,
                    node=node,
                    records=row_batch["records"],
                    above=[],
                    n_rows=0,
                )
                continue
            goes_right = records["bins"][:, row_batch["feature"]] > row_batch["bin"]
            for side, n_rows in enumerate(row_batch["sizes"]):
                if child_records := records.compress(goes_right == side).tobytes():
                    yield _make_single_row_batch(
                        tree=tree,
                        node=2 * node + side,
                        records=child_records,
                        above=row_batch["path"],
                        n_rows=n_rows,
                    )

    return lookup_join(row_batches, splits, NODE_KEYS, how).mapInArrow(
        apply_splits, f"{_ROW_BATCH_SCHEMA}, above array<bigint>, n_rows bigint"
    )


def _grow_subtrees(
    row_batches: DataFrame, record_dtype: np.dtype, depth: int
) -> DataFrame:
    def fit_subtree(node_batches: pa.Table) -> pa.Table:
        (root,) = node_batches.select([*NODE_KEYS, "above"]).slice(0, 1).to_pylist()
        records = np.frombuffer(
            b"".join(node_batches["records"].to_pylist()), record_dtype
        )
        levels, gains = _grow_subtree(records, depth - len(root["above"]))
        max_leaf_depth = len(root["above"]) + len(levels) - 1
        return pa.table(
            _make_single_row_batch(
                **root,
                reach=max_leaf_depth,
                gains=gains,
                nodes=np.concatenate(levels).tobytes(),
            )
        )

    # Take the partition count from the session config, not the data size: each byte costs far more here than in a scan.
    n_partitions = 4 * int(
        row_batches.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        row_batches.repartition(n_partitions, *NODE_KEYS)
        .groupBy(*NODE_KEYS)
        .applyInArrow(fit_subtree, _SUBTREE_SCHEMA)
    )


def _grow_subtree(
    records: np.ndarray, max_depth: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow a subtree one level at a time, returning each level's nodes and each feature's squared error reduction."""
    bins = np.ascontiguousarray(records["bins"].T)
    labels = records["label"]
    weights = records["weight"].astype(float)
    rows = np.arange(len(records))
    sizes = np.array([len(records)])
    levels = []
    feature_gains = np.zeros(len(bins))
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        row_weights = weights[rows]
        weighted_labels = weights[rows] * labels[rows]
        level = _pack_records(
            _SUBTREE_NODE_DTYPE,
            value=np.rint(
                np.add.reduceat(weighted_labels, starts)
                / np.add.reduceat(row_weights, starts)
            ),
        )
        levels.append(level)
        is_impure = np.minimum.reduceat(labels[rows], starts) < np.maximum.reduceat(
            labels[rows], starts
        )
        if len(levels) > max_depth or not is_impure.any():
            break
        nodes = np.repeat(np.arange(len(sizes)), sizes)
        gain = np.zeros(len(sizes))
        active_rows = np.flatnonzero(is_impure[nodes])
        splits = _find_node_splits(
            sizes[is_impure],
            bins.take(rows[active_rows], axis=1),
            row_weights[active_rows],
            weighted_labels[active_rows],
        )
        level["feature"][is_impure], level["bin"][is_impure], gain[is_impure] = splits
        feature_gains += np.bincount(level["feature"], gain, len(feature_gains))
        level["left"][gain > 0] = sum(map(len, levels)) + 2 * np.arange(
            np.count_nonzero(gain)
        )

        rows = rows[gain[nodes] > 0]
        nodes = nodes[gain[nodes] > 0]
        children = 2 * (np.cumsum(gain > 0) - 1)[nodes] + (
            bins[level["feature"][nodes], rows] > level["bin"][nodes]
        )
        rows = rows[np.argsort(children)]
        sizes = np.bincount(children)
    return levels, feature_gains


def _find_node_splits(
    sizes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
) -> np.ndarray:
    """Like ``find_best_splits``, but for unsorted rows. Nodes with more rows than bins use a histogram.

    The rows of smaller nodes are sorted, in chunks of nodes small enough to fit in the CPU cache.
    """
    splits = np.zeros((3, len(sizes)))
    ends = np.cumsum(sizes)
    is_large = sizes > MAX_BINS
    for node in np.flatnonzero(is_large):
        node_rows = slice(ends[node] - sizes[node], ends[node])
        sums = histograms(
            0,
            bins[:, node_rows].T,
            (len(bins), 1, MAX_BINS),
            weights[node_rows],
            weighted_labels[node_rows],
        )
        splits[:, [node]] = find_best_histogram_splits(*sums)
    small_nodes = np.flatnonzero(~is_large)
    rows = np.flatnonzero(np.repeat(~is_large, sizes))
    starts = np.cumsum(sizes[small_nodes]) - sizes[small_nodes]
    chunk_starts = np.flatnonzero(
        np.diff(
            starts // min(_MAX_CHUNK_VALUES // len(bins) + 1, _MAX_SORT_ROWS),
            prepend=-1,
        )
    )
    for nodes, node_rows in zip(
        np.split(small_nodes, chunk_starts)[1:],
        np.split(rows, starts[chunk_starts])[1:],
    ):
        splits[:, nodes] = _split_by_sorting(
            sizes[nodes],
            bins.take(node_rows, axis=1),
            weights[node_rows],
            weighted_labels[node_rows],
        )
    return splits


def _split_by_sorting(
    sizes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
) -> tuple:
    node_and_row = np.repeat(np.arange(len(sizes)) << 20, sizes) | np.arange(
        len(weights)
    )
    sort_keys = np.sort(
        bins.astype(np.uint32) << 12 | node_and_row.astype(np.uint32), axis=1
    )
    order = (sort_keys & 0xFFF).astype(np.intp)
    return find_best_splits(
        sizes,
        (sort_keys >> 12).astype(np.uint8),
        weights.take(order),
        weighted_labels.take(order),
    )


def _predict_at_depths(
    row_batches: DataFrame, record_dtype: np.dtype, depths: Sequence[int]
) -> DataFrame:
    """For each row of each row batch, return the value of the node it reaches at each of ``depths``."""

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_batch in _rows(batches):
            records, path_values = (
                np.frombuffer(row_batch["records"], record_dtype),
                row_batch["above"],
            )
            values = np.tile(
                [[path_values[min(depth, len(path_values) - 1)]] for depth in depths],
                len(records),
            )
            nodes = np.frombuffer(row_batch["nodes"] or b"", _SUBTREE_NODE_DTYPE)
            rows, node_indices, depth = (
                np.arange(len(records)),
                np.zeros(len(records), np.intp),
                len(path_values),
            )
            while len(nodes) and len(rows):
                current_nodes = nodes.take(node_indices)
                values[np.flatnonzero(np.array(depths) >= depth)[:, None], rows] = (
                    current_nodes["value"]
                )
                rows = rows.compress(current_nodes["left"])
                current_nodes = current_nodes.compress(current_nodes["left"])
                node_indices = current_nodes["left"] + (
                    records["bins"][rows, current_nodes["feature"]]
                    > current_nodes["bin"]
                )
                depth += 1
            yield pa.record_batch([records["row"].copy(), *values], names=output_cols)

    output_cols = ["_row", *(f"value_{i}" for i in range(len(depths)))]
    return row_batches.mapInArrow(
        traverse_subtrees, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _pack_records(dtype: np.dtype, **fields: np.ndarray | pa.Array) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _make_single_row_batch(**values) -> pa.RecordBatch:
    """Build a single-row record batch. Python lists are typed as ``list<int64>``."""
    types = {
        name: pa.list_(pa.int64())
        for name, value in values.items()
        if isinstance(value, list)
    }
    return pa.record_batch(
        {name: pa.array([value], types.get(name)) for name, value in values.items()}
    )
