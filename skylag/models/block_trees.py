"""Histogram-based training of depth-limited gradient-boosted trees and forests on large datasets.

MLlib caches several objects per row, a few hundred bytes in total, and scans them once per tree level. When they
exceed executor memory, every pass reads from disk. Here a row is stored as its label plus at most one byte per
feature, and rows are cached in *blocks* of :mod:`~skylag.models.bundles`. Each task computes histograms for its
blocks, Spark aggregates them, and splits are chosen from the aggregates, whose size depends only on the trees. Only
the smaller of two siblings is computed directly; the other is derived by subtracting it from the parent histogram.
With very few features, a single pass computes the *joint* histogram over all bin combinations, from which every
node's histograms are derived.

Binning, splitting and early stopping follow MLlib's rules, so the same samples produce the same trees. Labels are
quantized to fixed-point integers, which makes all sums exact and the trees independent of the partitioning.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.files import resolve_hadoop_path
from skylag.models.bundles import (
    MAX_CODES,
    NO_SPLIT,
    Bundle,
    BundledRows,
    build_bundles,
    group_features,
)
from skylag.models.deep_forest import bootstrap_weights
from skylag.models.examples import TrainingSet
from skylag.models.flat_trees import (
    GRID_CELLS,
    FlatTrees,
    enumerate_grid_bins,
    get_grid_indices,
)
from skylag.models.splitting import BIN_SAMPLE_ROWS, MAX_BINS, bin_values
from skylag.operators.splits import in_random_sample
from skylag.session import map_concurrently, get_shared_dir

# Up to this row count, MLlib's cached copies are small and its passes have less startup overhead than Python ones.
MLLIB_ROWS = 250_000
# Trees in a forest share passes, so block training pays off earlier: above this value of rows * features.
MLLIB_MAX_FOREST_VALUES = 2_000_000
# Trees are stored as dense arrays, which double in size with every level.
MAX_DEPTH = 10
BLOCK_ROWS, TASK_BYTES = 1 << 19, 128 << 20
# Launching a task costs about as much as aggregating this many feature values for one tree. Up to ``_SHARING_TREES``
# trees per pass justify smaller tasks; beyond that, sending each task's histograms costs more than scanning its rows.
MIN_VALUES_PER_TASK, _SHARING_TREES = 4_000_000, 8
# Limits on histogram cells: computed per pass, and collected to the driver from all tasks without prior aggregation.
PASS_CELLS, UNSUMMED_CELLS = 2_000_000, 8_000_000
CHECKPOINT_TREES = 25
# A cell packs the weight sum (low bits) and label sum (high bits) into one integer, sized to hold a full block.
_WEIGHT_BITS = 20
_TOTAL_BITS = 42
_CELL_ROWS = 1 << 19
_WEIGHT_MASK = (1 << _WEIGHT_BITS) - 1
_PIECE_ROWS = 1024
_CACHED_CELLS = 8000
_LISTED_SHARE = 0.4
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# One fit saturates all cores, and a second uses the idle time between its passes. More would only consume memory.
_FIT_SEMAPHORE = BoundedSemaphore(2)

# Feature bundles, labels (or current residuals), and the per-row tags from which a tree derives sample weights.
Block = tuple[list[Bundle], np.ndarray, np.ndarray]
# One block's histograms: shape, dense node indices, dense values, sparse flat indices and sparse values.
PartialHistogram = tuple[
    tuple[int, ...], np.ndarray, np.ndarray, np.ndarray, np.ndarray
]


def should_use_block_training(
    examples: TrainingSet, depth: int, n_bins: int, is_forest: bool = False
) -> bool:
    """Return whether block training supports these settings and the dataset is large enough to benefit."""
    is_supported = (
        1 <= depth <= MAX_DEPTH
        and 2 <= n_bins <= MAX_BINS
        and math.isfinite(examples.label_std)
    )
    is_large_forest = (
        is_forest
        and examples.n_rows * len(examples.encoding.slots) > MLLIB_MAX_FOREST_VALUES
    )
    return is_supported and (examples.n_rows > MLLIB_ROWS or is_large_forest)


def boost(
    examples: TrainingSet,
    trees: int,
    depth: int,
    rate: float,
    n_bins: int,
    min_leaf_rows: int,
    validates: Column | None = None,
    tolerance: float = 0.0,
) -> tuple[FlatTrees, list[list[float]]]:
    """Train gradient-boosted trees. The first tree is not scaled by the learning rate.

    Rows matching ``validates`` are held out for early stopping: boosting stops before the first tree whose relative
    improvement in validation MSE is below ``tolerance``. In that case, the training and validation RMSE after each
    retained tree are also returned.
    """
    if trees < 1 or not 0 < rate <= 2:
        raise ValueError(
            "Boosting takes at least one tree, and a rate above 0 and at most 2."
        )
    is_train = F.lit(True) if validates is None else ~validates
    fitted_trees = []
    mse_history = []
    cuts, sample = _compute_bin_thresholds(
        replace(examples, rows=examples.rows.where(is_train)), n_bins
    )
    use_joint = validates is None and _has_small_grid(examples, cuts)
    with (
        _build_cached_blocks(examples, cuts, sample, depth, is_train) as blocks,
        (
            nullcontext(_JointResiduals(blocks))
            if use_joint
            else closing(_BlockResiduals(blocks, examples))
        ) as residuals,
    ):
        next_tree = _TreeBuilder(depth, len(cuts), np.asarray)
        for iteration in range(trees):
            tree, next_tree = next_tree, _TreeBuilder(depth, len(cuts), np.asarray)
            residuals.grow(tree, min_leaf_rows)
            if iteration:
                tree.leaves *= rate
                # Gains of later trees are measured on the gradient, which is twice the residual.
                tree.gains *= 4
            residuals.subtract(tree)
            if validates is not None:
                train_mse, val_mse = residuals.measure_and_begin(
                    next_tree, min_leaf_rows
                )
                if mse_history and mse_history[-1][1] - val_mse < tolerance * max(
                    val_mse, 0.01
                ):
                    break
                mse_history.append((train_mse, val_mse))
            fitted_trees.append(tree)
    model = _flatten_trees(fitted_trees, cuts)
    model.leaves[0] += examples.label_mean
    return model, np.sqrt(mse_history).T.tolist()


def grow_forest(
    examples: TrainingSet,
    trees: int,
    depth: int,
    n_bins: int,
    min_leaf_rows: int,
    bootstrap: bool,
    seed: int,
) -> FlatTrees:
    """Train a forest on mean-centered labels, considering every feature at every split."""
    cuts, sample = _compute_bin_thresholds(examples, n_bins)
    weight_fns = (
        partial(bootstrap_weights, tree=tree, seed=seed) if bootstrap else np.ones_like
        for tree in range(trees)
    )
    builders = [_TreeBuilder(depth, len(cuts), weight_fn) for weight_fn in weight_fns]
    with _build_cached_blocks(
        examples, cuts, sample, depth, F.col("example"), trees
    ) as blocks:
        grow = blocks.grow_jointly if _has_small_grid(examples, cuts) else blocks.grow
        # Executors compute histograms for one half while the driver chooses splits for the other.
        halves = [builders[::2], builders[1::2]]
        map_concurrently(
            examples.rows.sparkSession, lambda half: grow(half, min_leaf_rows), halves
        )
    model = _flatten_trees(builders, cuts)
    leaves = (
        model.leaves.clip(*np.subtract(examples.label_range, examples.label_mean))
        / trees
    )
    return replace(
        model,
        leaves=leaves,
        gains=np.array([gains / (gains.sum() or 1) for gains in model.gains]),
    )


class _TreeBuilder:
    """Builds a tree level by level in the :class:`FlatTrees` layout. ``weight_fn`` maps row tags to sample weights.

    ``counted`` holds the nodes whose histograms the next pass must compute, and ``parents`` their parents' histograms.
    """

    def __init__(
        self, depth: int, n_features: int, weight_fn: Callable[[np.ndarray], np.ndarray]
    ):
        self.depth = depth
        self.weigh = weight_fn
        self.level = 0
        self.features = np.zeros(2**depth, np.int32)
        self.last_bins = np.full(2**depth, NO_SPLIT, np.uint8)
        self.leaves = np.zeros(2**depth)
        self.gains = np.zeros(n_features)
        self.counted, self.parents = np.array([1]), None

    def request(self) -> tuple:
        """Return the state a task needs to compute the next level's histograms."""
        return (
            self.weigh,
            self.features[: 2**self.level],
            self.last_bins[: 2**self.level],
            self.counted,
        )

    def split(
        self, sums: np.ndarray, widths: np.ndarray, unit: float, min_leaf_rows: int
    ) -> None:
        """Add one level, given the weight and label-sum histograms of the ``counted`` nodes."""
        nodes = self.counted
        feature_ends = np.cumsum(widths)
        if self.level:
            nodes = np.concatenate([nodes, nodes ^ 1])
            sums = np.concatenate([sums, self.parents - sums], axis=1)
        node_sums = sums[..., : widths[0]].sum(axis=2)
        if not self.level:
            self.leaves[0] = unit * node_sums[1, 0] / max(node_sums[0, 0], 1)
        chunks = np.array_split(
            sums, min(math.ceil(sums[0].size / _CACHED_CELLS), len(nodes)), axis=1
        )
        best_splits = zip(
            *(_find_best_split_cells(chunk, widths, min_leaf_rows) for chunk in chunks)
        )
        cells, gains, left_sums = (
            np.concatenate(parts, axis=-1) for parts in best_splits
        )

        parents = np.flatnonzero(gains)
        nodes = nodes[parents]
        features = np.searchsorted(feature_ends, cells[parents], side="right")
        self.features[nodes], self.last_bins[nodes] = (
            features,
            cells[parents] - (feature_ends - widths)[features],
        )
        self.gains += np.bincount(features, gains[parents], len(widths)) * unit**2
        self.level += 1
        child_sums = left_sums[:, parents], (node_sums - left_sums)[:, parents]
        for side, (weights, label_sums) in enumerate(child_sums):
            self.leaves[
                ((2 * nodes + side) << (self.depth - self.level)) - 2**self.depth
            ] = (unit * label_sums / weights)
        if self.level == self.depth:
            self.counted, self.parents = nodes[:0], None
        else:
            self.counted, self.parents = (
                2 * nodes + (child_sums[1][0] < child_sums[0][0]),
                sums[:, parents],
            )


@dataclass(frozen=True, eq=False)
class _BlockDataset:
    """Cached blocks totaling ``n_rows``. ``widths`` is the bin count per feature, ``unit`` the label quantization step."""

    rdd: RDD
    n_rows: int
    widths: np.ndarray
    unit: float

    def grow(self, trees: Sequence[_TreeBuilder], min_leaf_rows: int) -> None:
        """Grow ``trees`` to completion, sharing passes as long as their histograms fit within ``PASS_CELLS``."""
        while trees := [tree for tree in trees if len(tree.counted)]:
            n_cells = sum(len(tree.counted) for tree in trees) * self.widths.sum()
            if n_cells > PASS_CELLS and len(trees) > 1:
                self.grow(trees[: len(trees) // 2], min_leaf_rows)
                continue
            for tree_idx, sums in self._histograms(
                _compute_histograms, [tree.request() for tree in trees], n_cells
            ):
                trees[tree_idx].split(sums, self.widths, self.unit, min_leaf_rows)

    def grow_jointly(self, trees: Sequence[_TreeBuilder], min_leaf_rows: int) -> None:
        """Grow each of the ``trees`` from its joint histogram."""
        grid = _BinGrid(self.widths, self.unit)
        batch_size = max(PASS_CELLS // grid.cells.n_rows, 1)
        for batch in (
            trees[start : start + batch_size]
            for start in range(0, len(trees), batch_size)
        ):
            for tree_idx, joint_histogram in self.joint_histograms(
                [tree.weigh for tree in batch]
            ):
                grid.grow(batch[tree_idx], joint_histogram, min_leaf_rows)

    def joint_histograms(
        self, weight_fns: Sequence[Callable]
    ) -> Iterable[tuple[int, np.ndarray]]:
        """Return each weight function's index with its weight and label sums for every bin combination."""
        return self._histograms(
            _compute_joint_histograms, weight_fns, len(weight_fns) * self.widths.prod()
        )

    def _histograms(
        self, count: Callable, requests: Sequence, cells: int
    ) -> Iterable[tuple[int, np.ndarray]]:
        n_partitions = self.rdd.getNumPartitions()
        histogram_fn = partial(
            count, requests=requests, widths=self.widths, unit=self.unit
        )
        partials = self.rdd.mapPartitions(_reassemble_blocks).mapPartitions(
            histogram_fn
        )
        if (
            cells * n_partitions * math.ceil(self.n_rows / n_partitions / BLOCK_ROWS)
            <= UNSUMMED_CELLS
        ):
            return _merge_histograms(partials.collect())
        shuffled = partials.partitionBy(min(n_partitions, len(requests)), int)
        try:
            return shuffled.mapPartitions(_merge_histograms).collect()
        finally:
            shuffled.cleanShuffleDependencies()


class _BlockResiduals:
    """Blocks labeled with the current boosting residuals. Each RDD is unpersisted once its successor is materialized."""

    def __init__(self, blocks: _BlockDataset, examples: TrainingSet):
        self.rdd = blocks.rdd
        self._blocks = blocks
        self._spark = examples.rows.sparkSession
        self._trees = 0
        self._earlier: RDD | None = None
        self._checkpoints: list[RDD] = []

    def grow(self, tree: _TreeBuilder, min_leaf_rows: int) -> None:
        replace(self._blocks, rdd=self.rdd).grow([tree], min_leaf_rows)

    def subtract(self, tree: _TreeBuilder) -> None:
        """Subtract the predictions of ``tree``, which must have been grown on the current residuals."""
        features = tree.features
        last_bins = tree.last_bins
        leaves = tree.leaves
        widths = self._blocks.widths

        def update_residuals(block: Block) -> Block:
            bundles, labels, tags = block
            return (
                bundles,
                labels
                - BundledRows(bundles, widths).leaf_values(features, last_bins, leaves),
                tags,
            )

        self._free(kept_checkpoints=1)
        self._earlier, self.rdd = self.rdd, _cache_blocks(
            self.rdd.mapPartitions(_reassemble_blocks).map(update_residuals)
        )
        self._trees += 1
        if self._trees % CHECKPOINT_TREES == 0:
            get_shared_dir(self._spark)
            self.rdd.checkpoint()
            self._checkpoints.append(self.rdd)

    def measure_and_begin(self, tree: _TreeBuilder, min_leaf_rows: int) -> list[float]:
        """Return the training (tag is true) and validation MSE, and split the root of a new ``tree`` in the same pass."""
        requests = [tree.request()]
        widths = self._blocks.widths
        unit = self._blocks.unit

        def compute_block_stats(block: Block) -> tuple[np.ndarray, np.ndarray]:
            _, labels, tags = block
            ((_, root_sums),) = _merge_histograms(
                _compute_histograms([block], requests, widths, unit)
            )
            return (
                np.array(
                    [
                        np.bincount(~tags, weights, 2)
                        for weights in (np.square(labels), None)
                    ]
                ),
                root_sums,
            )

        block_stats = self.rdd.mapPartitions(_reassemble_blocks).map(
            compute_block_stats
        )
        sse_and_counts, sums = block_stats.reduce(
            lambda acc, stats: tuple(map(np.add, acc, stats))
        )
        tree.split(sums, widths, unit, min_leaf_rows)
        return np.divide(*sse_and_counts).tolist()

    def close(self) -> None:
        self.rdd.unpersist()
        self._free(kept_checkpoints=0)

    def _free(self, kept_checkpoints: int) -> None:
        if self._earlier is not None:
            self._earlier.unpersist()
        while len(self._checkpoints) > kept_checkpoints:
            if checkpoint_file := self._checkpoints.pop(0).getCheckpointFile():
                fs, path = resolve_hadoop_path(self._spark, checkpoint_file)
                fs.delete(path, True)


class _BinGrid:
    """The Cartesian product of all features' bins. Each entry in ``cells`` represents all rows with that combination."""

    def __init__(self, widths: np.ndarray, unit: float):
        singletons = [[feature] for feature in range(len(widths))]
        self.cells = BundledRows(
            list(
                build_bundles(
                    enumerate_grid_bins(widths).astype(np.uint8), singletons, MAX_BINS
                )
            ),
            widths,
        )
        self.widths, self.unit = widths, unit

    def grow(
        self,
        tree: _TreeBuilder,
        joint_histogram: Sequence[np.ndarray],
        min_leaf_rows: int,
    ) -> None:
        """Grow ``tree`` to completion from the per-cell weight and label sums."""
        while len(tree.counted):
            cells, nodes = self.cells.rows_in(
                tree.features, tree.last_bins, tree.counted
            )
            sums = [
                self.cells.histograms(
                    cells, nodes, values.take(cells), len(tree.counted)
                )
                for values in joint_histogram
            ]
            tree.split(np.array(sums), self.widths, self.unit, min_leaf_rows)


class _JointResiduals:
    """Boosting residuals tracked on a joint histogram, since all rows in a cell get the same prediction."""

    def __init__(self, blocks: _BlockDataset):
        ((_, (self._weights, self._totals)),) = blocks.joint_histograms([np.asarray])
        self._grid, self._explained = _BinGrid(blocks.widths, blocks.unit), np.zeros(
            len(self._weights)
        )

    def grow(self, tree: _TreeBuilder, min_leaf_rows: int) -> None:
        prediction_sums = np.rint(
            self._weights * self._explained / self._grid.unit
        ).astype(np.int64)
        self._grid.grow(
            tree, (self._weights, self._totals - prediction_sums), min_leaf_rows
        )

    def subtract(self, tree: _TreeBuilder) -> None:
        self._explained += self._grid.cells.leaf_values(
            tree.features, tree.last_bins, tree.leaves
        )


def _has_small_grid(examples: TrainingSet, cuts: Sequence[np.ndarray]) -> bool:
    """Return whether the number of bin combinations exceeds neither ``GRID_CELLS`` nor the row count."""
    return math.prod(len(thresholds) + 1 for thresholds in cuts) <= min(
        GRID_CELLS, examples.n_rows
    )


def _compute_bin_thresholds(
    examples: TrainingSet, n_bins: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return sampled thresholds for up to ``n_bins`` quantile bins per encoded feature, and the binned sample."""
    fraction = min(max(n_bins**2, BIN_SAMPLE_ROWS) / examples.n_rows, 1)
    sample_df = examples.rows.where(
        in_random_sample(["example"], fraction, seed=0)
    ).select(examples.encoding.given())
    values = examples.encoding.encoder()(sample_df.toArrow()[0].combine_chunks())
    cuts = [_thresholds(feature_values, n_bins) for feature_values in values]
    return cuts, np.ascontiguousarray(bin_values(values.T, cuts).T)


def _thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < n_bins:
        return midpoints
    ranks = np.arange(n_bins - 1)
    center_ranks = (np.cumsum(counts) - counts / 2)[1:]
    nearest = np.searchsorted(
        center_ranks, (ranks + 1) * len(values) / n_bins, side="right"
    )
    # Shift quantiles that land on the same frequent value to the next distinct values, so no bin is wasted.
    indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[indices[indices < len(midpoints)]]


@contextmanager
def _build_cached_blocks(
    examples: TrainingSet,
    cuts: Sequence[np.ndarray],
    sample: np.ndarray,
    depth: int,
    tag: Column,
    trees_at_once: int = 1,
) -> Iterator[_BlockDataset]:
    """Yield all rows as evenly partitioned blocks with mean-centered labels, cached until the context exits."""
    centered_label = (F.col("label") - examples.label_mean).alias("label")
    df = examples.rows.select(
        examples.encoding.given().alias("given"), centered_label, tag.alias("tag")
    )
    encode = examples.encoding.encoder()
    tag_dtype = bool if dict(df.dtypes)["tag"] == "boolean" else np.int64
    record_dtype = np.dtype(
        [("bins", "u1", (len(cuts),)), ("label", "<f8"), ("tag", tag_dtype)]
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = np.empty(len(batch), record_dtype)
            records["bins"] = bin_values(encode(batch["given"]).T, cuts)
            records["label"], records["tag"] = batch["label"], batch["tag"]
            chunks = np.array_split(records, math.ceil(len(records) / _PIECE_ROWS))
            yield pa.record_batch({"records": [chunk.tobytes() for chunk in chunks]})

    def build_blocks(chunks: Iterator[tuple[bytes]]) -> Iterator[Block]:
        while block_chunks := list(islice(chunks, BLOCK_ROWS // _PIECE_ROWS)):
            records = np.frombuffer(
                b"".join(chunk for (chunk,) in block_chunks), record_dtype
            )
            bins, labels, tags = (
                np.ascontiguousarray(records[name].T) for name in record_dtype.names
            )
            # The feature groups were chosen from a sample, so allow headroom on the code limit.
            yield list(build_bundles(bins, feature_groups, 2 * max_codes)), labels, tags

    n_rows = examples.n_rows
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows * record_dtype.itemsize / TASK_BYTES / n_cores)
    n_values = n_rows * len(cuts) * min(trees_at_once, _SHARING_TREES)
    n_partitions = min(math.ceil(n_values / MIN_VALUES_PER_TASK), n_waves * n_cores)
    # Bundling only pays off while a bundle's histogram cells (nodes * codes) are fewer than the rows in a block.
    max_codes = min(min(n_rows // n_partitions, BLOCK_ROWS) >> depth, MAX_CODES)
    feature_groups = group_features(sample, max_codes)
    # By Cauchy-Schwarz, a cell's label sum is bounded via its squared weights and the sum of all squared labels,
    # which boosting reduces.
    label_scale = math.hypot(examples.label_std, 1e-11 * examples.label_mean)
    unit = 2.0 ** (
        math.frexp(math.sqrt(4 * _CELL_ROWS * n_rows) * label_scale)[1] - _TOTAL_BITS
    )
    with _FIT_SEMAPHORE:
        rdd = _cache_blocks(
            df.mapInArrow(serialize_batches, "records binary")
            .repartition(n_partitions)
            .rdd.mapPartitions(build_blocks)
        )
        try:
            yield _BlockDataset(
                rdd,
                n_rows,
                np.array([len(thresholds) + 1 for thresholds in cuts]),
                unit,
            )
        finally:
            rdd.unpersist().cleanShuffleDependencies()


def _cache_blocks(blocks: RDD) -> RDD:
    """Cache ``blocks`` with one record per bundle; read them back with :func:`_reassemble_blocks`.

    Each record sent to a Python worker is copied through several buffers of its own size. Small buffers are reused,
    whereas block-sized ones would be reallocated on every pass.
    """
    return blocks.flatMap(lambda block: [len(block[0]), *block[0], *block[1:]]).persist(
        _STORAGE_LEVEL
    )


def _reassemble_blocks(records: Iterable) -> Iterator[Block]:
    _freeze_gc_once()
    records = iter(records)
    for n_bundles in records:
        *bundles, labels, tags = islice(records, n_bundles + 2)
        yield bundles, labels, tags


@cache
def _freeze_gc_once() -> None:
    """Exclude loaded objects from the garbage collection that Spark runs after every task, once per Python worker.

    Traversing the NumPy, pandas and PySpark objects takes longer than computing the histograms for a tree level.
    """
    gc.collect()
    gc.freeze()


def _compute_histograms(
    blocks: Iterable[Block], requests: Sequence[tuple], widths: np.ndarray, unit: float
) -> Iterator[tuple[int, PartialHistogram]]:
    """Yield the request index and the requested nodes' histograms for each block and request."""
    for bundles, labels, tags in blocks:
        block = BundledRows(bundles, widths)
        for request_idx, (weight_fn, features, last_bins, target_nodes) in enumerate(
            requests
        ):
            rows, nodes = block.rows_in(features, last_bins, target_nodes)
            weights = weight_fn(tags.take(rows))
            if not weights.all():
                nonzero = np.flatnonzero(weights != 0)
                rows = rows.take(nonzero)
                nodes = nodes.take(nonzero)
                weights = weights.take(nonzero)
            cells = block.histograms(
                rows,
                nodes,
                _pack_labels(labels.take(rows), unit) * weights,
                len(target_nodes),
            )
            yield request_idx, _compact_histogram(cells)


def _compute_joint_histograms(
    blocks: Iterable[Block],
    requests: Sequence[Callable],
    widths: np.ndarray,
    unit: float,
) -> Iterator[tuple[int, PartialHistogram]]:
    """Yield the request index and a histogram over all bin combinations for each block and weight function."""
    for bundles, labels, tags in blocks:
        grid_indices = get_grid_indices(
            map(BundledRows(bundles, widths).bins, range(len(widths))), widths
        )
        packed_labels = _pack_labels(labels, unit)
        for request_idx, weight_fn in enumerate(requests):
            cells = np.zeros(widths.prod(), np.int64)
            np.add.at(cells, grid_indices, packed_labels * weight_fn(tags))
            yield request_idx, _compact_histogram(cells)


def _pack_labels(labels: np.ndarray, unit: float) -> np.ndarray:
    """Quantize each label and pack it with a weight of 1 into the integer format of a histogram cell."""
    return np.rint(labels / unit).astype(np.int64) << _WEIGHT_BITS | 1


def _compact_histogram(cells: np.ndarray) -> PartialHistogram:
    """Encode ``cells`` for transfer, using a sparse representation for nodes whose cells are mostly empty."""
    by_node = np.atleast_2d(cells)
    sparse_mask = by_node != 0
    is_dense = sparse_mask.sum(axis=1, dtype=np.int32) > _LISTED_SHARE * cells.shape[-1]
    sparse_mask[is_dense] = False
    sparse_indices = np.flatnonzero(sparse_mask).astype(np.min_scalar_type(cells.size))
    return (
        cells.shape,
        np.flatnonzero(is_dense),
        by_node[is_dense],
        sparse_indices,
        by_node[sparse_mask],
    )


def _merge_histograms(
    parts: Iterable[tuple[int, PartialHistogram]],
) -> Iterable[tuple[int, np.ndarray]]:
    """Aggregate the partial histograms by request, unpacking their cells into weight and label sums."""
    sums = {}
    for request_idx, (
        shape,
        dense_nodes,
        dense_values,
        sparse_indices,
        sparse_values,
    ) in parts:
        if request_idx not in sums:
            sums[request_idx] = np.zeros((2, *shape), np.int64)
        weights, label_sums = sums[request_idx].reshape(2, -1, shape[-1])
        weights[dense_nodes] += dense_values & _WEIGHT_MASK
        label_sums[dense_nodes] += dense_values >> _WEIGHT_BITS
        # An unpickled array has its own dtype instance, which sends ``add.at`` down a much slower code path.
        sparse_indices = sparse_indices.astype(np.intp)
        sparse_values = sparse_values.view(np.int64)
        np.add.at(weights.ravel(), sparse_indices, sparse_values & _WEIGHT_MASK)
        np.add.at(label_sums.ravel(), sparse_indices, sparse_values >> _WEIGHT_BITS)
    return iter(sums.items())


def _find_best_split_cells(
    sums: np.ndarray, widths: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split: the left child's last cell, the squared-error reduction and the left child's sums.

    Ties are broken by the lowest cell index.
    """
    node_sums = sums[..., : widths[0]].sum(axis=2, keepdims=True)
    left_sums = sums.copy()
    # Each feature's cells add up to the node total, so subtracting it at feature boundaries resets the cumulative sum.
    left_sums[..., np.cumsum(widths)[:-1]] -= node_sums
    (weight, total), (left_weight, left_total) = node_sums.astype(
        float
    ), left_sums.cumsum(axis=2, out=left_sums).astype(float)
    weight_products = left_weight * (weight - left_weight)
    gains = np.square(left_total * weight - left_weight * total)
    gains[(left_weight < min_leaf_rows) | (left_weight > weight - min_leaf_rows)] = 0
    gains /= np.maximum(weight_products, 1, out=weight_products)
    nodes = np.arange(len(gains))
    best_cells = gains.argmax(axis=1)
    return (
        best_cells,
        gains[nodes, best_cells] / np.maximum(weight[:, 0], 1),
        left_sums[:, nodes, best_cells],
    )


def _flatten_trees(
    trees: Sequence[_TreeBuilder], cuts: Sequence[np.ndarray]
) -> FlatTrees:
    tree_arrays = (
        (tree.features, tree.last_bins, tree.leaves, tree.gains) for tree in trees
    )
    features, last_bins, leaves, gains = map(np.array, zip(*tree_arrays))
    upper_edges = np.array(
        [
            np.pad(thresholds, (0, MAX_BINS - len(thresholds)), constant_values=np.inf)
            for thresholds in cuts
        ]
    )
    return FlatTrees(features, upper_edges[features, last_bins], leaves, gains)
