"""Least-squares split finding on binned data, for the two tree model types that MLlib cannot fit.

Features are binned and labels are quantized to integer multiples of a small scale. All sums are therefore exact, so
splits are deterministic regardless of partitioning or aggregation order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BINS = 256
# Bin edges are computed from a sample of about this many rows, as in MLlib. Trees are trained on all rows.
BIN_SAMPLE_ROWS = 10_000
_LABEL_BITS = 22


def compute_label_scale(min_label: float, max_label: float) -> float:
    """Return the power-of-two quantization step for labels in this range."""
    return 2.0 ** (math.frexp(max_label - min_label)[1] - _LABEL_BITS)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list; nulls become NaN."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def bin_values(values: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Map each matrix value to its bin index: the number of its column's ascending ``bin_edges`` below it."""
    return np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, values.T)]
    ).astype(np.uint8)


def histograms(
    nodes: np.ndarray | int,
    bins: np.ndarray,
    shape: tuple[int, int, int],
    *row_stats: np.ndarray,
) -> list:
    """Sum each of ``row_stats`` by feature, node and bin into an array of the given ``shape``."""
    _, n_nodes, n_bins = shape
    node_offsets = np.asarray(nodes, np.intp) * n_bins
    sums = np.empty((len(row_stats), shape[0], n_nodes * n_bins))
    for feature, feature_bins in enumerate(np.ascontiguousarray(bins.T)):
        cell_indices = node_offsets + feature_bins
        for index, stat in enumerate(row_stats):
            sums[index, feature] = np.bincount(cell_indices, stat, n_nodes * n_bins)
    return list(sums.reshape(-1, *shape))


def find_best_splits(
    node_sizes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    label_sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature, last bin of the left child, and squared-error reduction (0 without a split).

    The matrices have one row per feature. Within a row, each node has ``node_sizes`` contiguous entries sorted by bin.
    An entry is a training row or a histogram cell. Ties are broken by the first feature, then by the lowest bin.
    """
    ends = np.cumsum(node_sizes)
    starts = ends - node_sizes
    node_weight, node_sum = (
        np.add.reduceat(stat[0], starts) for stat in (weights, label_sums)
    )
    left_weight, left_sum = (np.cumsum(stat, axis=1) for stat in (weights, label_sums))
    left_weight -= np.repeat(np.cumsum(node_weight) - node_weight, node_sizes)
    left_sum -= np.repeat(np.cumsum(node_sum) - node_sum, node_sizes)

    parent_weight = np.repeat(node_weight, node_sizes)
    left_sum *= parent_weight
    left_sum -= left_weight * np.repeat(node_sum, node_sizes)
    weight_product = left_weight * (parent_weight - left_weight)
    is_valid_split = weight_product > 0
    is_valid_split[:, :-1] &= bins[:, :-1] != bins[:, 1:]
    gains = np.square(left_sum, out=left_sum)
    gains *= is_valid_split
    gains /= np.maximum(weight_product, 1, out=weight_product)

    feature_gains = np.maximum.reduceat(gains, starts, axis=1)
    features = feature_gains.argmax(axis=0)
    best_gains = feature_gains.max(axis=0)
    best_indices = np.flatnonzero(
        gains[np.repeat(features, node_sizes), np.arange(ends[-1])]
        == np.repeat(best_gains, node_sizes)
    )
    return (
        features,
        bins[features, best_indices[np.searchsorted(best_indices, starts)]],
        best_gains / np.maximum(node_weight, 1),
    )


def find_best_histogram_splits(
    weights: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`find_best_splits` to the output of :func:`histograms`."""
    n_features, n_nodes, n_bins = weights.shape
    bins = np.tile(np.arange(n_bins), (n_features, n_nodes))
    return find_best_splits(
        np.full(n_nodes, n_bins),
        bins,
        weights.reshape(bins.shape),
        label_sums.reshape(bins.shape),
    )
