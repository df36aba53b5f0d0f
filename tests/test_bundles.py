"""Tests for histograms over bundled features, using per-feature histograms as the reference."""

import numpy as np
import pytest

from skylag.models.bundles import NO_SPLIT, BundledRows, build_bundles, group_features
from skylag.models.flat_trees import traverse_tree

WIDTHS = np.array([32, 2, 256, 33, 2, 1, 32])


@pytest.fixture(scope="module")
def bins():
    """Binned data where features 0 and 3 are nearly equal, and 1 and 4 one-hot encode the same categorical variable."""
    base, offset, category, high_cardinality, independent = (
        np.random.default_rng(0).integers([32, 2, 3, 256, 32], size=(40_003, 5)).T
    )
    return np.array(
        [
            base,
            category == 1,
            high_cardinality,
            base + offset,
            category == 2,
            0 * base,
            independent,
        ],
        np.uint8,
    )


def test_correlated_features_are_grouped_together(bins):
    groups = group_features(bins[:, :5000], most_codes=200)
    assert sorted(sum(groups, [])) == list(range(len(bins)))
    assert len(groups) == 3 and any({0, 3} <= set(group) for group in groups)


def test_group_exceeding_code_limit_is_split_losslessly(bins):
    bundles = list(build_bundles(bins, [range(len(bins))], most_codes=300))
    assert len(bundles) > 1 and all(
        lookup_table.shape[1] <= 300 for _, lookup_table, _ in bundles
    )
    np.testing.assert_equal(
        list(map(BundledRows(bundles, WIDTHS).bins, range(len(bins)))), bins
    )


@pytest.mark.parametrize("level", [0, 1, 2, 9, 10])
def test_nodes_and_histograms_match_unbundled_traversal(bins, level):
    rng = np.random.default_rng(level)
    row_indices = np.arange(bins.shape[1])
    split_features = rng.choice([0, 2, 3, 6], 2**level)
    split_bins = rng.integers(WIDTHS[split_features] - 1).astype(np.uint8)
    split_bins[2**level // 2 + 1 :: 5] = NO_SPLIT
    parents = [
        node for node in range(2**level // 2, 2**level) if split_bins[node] != NO_SPLIT
    ]
    target_nodes = rng.permutation([2 * node + (node + 1) % 2 for node in parents])
    node_ids = traverse_tree(bins, row_indices, split_features, split_bins, level)
    values = rng.integers(-99, 99, len(row_indices))

    block = BundledRows(
        list(build_bundles(bins, [[3, 0], [2], [6, 4, 1, 5]], 300)), WIDTHS
    )
    rows, nodes = block.rows_in(split_features, split_bins, target_nodes)
    expected = [
        np.concatenate(
            [
                np.bincount(feature_bins[mask], values[mask], n_bins)
                for feature_bins, n_bins in zip(bins, WIDTHS)
            ]
        )
        for mask in (node_ids == node for node in target_nodes)
    ]
    np.testing.assert_equal(
        block.histograms(rows, nodes, values[rows], len(target_nodes)), expected
    )
    np.testing.assert_equal(
        block.leaf_values(split_features, split_bins, np.arange(2**level, 2 << level)),
        node_ids,
    )
