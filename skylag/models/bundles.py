"""Feature bundling for a task's binned rows, so that computing histograms takes few operations per row.

Correlated features, such as one-hot indicators of one category or two readings of one variable, have few distinct
bin combinations. A *bundle* dictionary-encodes each row's combination as a single code. Rows are aggregated once per
bundle instead of once per feature, and per-feature histograms are derived by summing the per-code cells. The encoding
is lossless: no bin is dropped or merged.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np

from skylag.models.splitting import MAX_BINS

NO_SPLIT = MAX_BINS - 1
MAX_CODES = 1 << 11
_REMEMBERED_SPLITS, _ROWS_IN_CACHE = 1024, 1 << 14

# Feature indices, a bin lookup table of shape (n_features, n_codes), and each row's code.
Bundle = tuple[tuple[int, ...], np.ndarray, np.ndarray]


def group_features(sample: np.ndarray, most_codes: int) -> list[list[int]]:
    """Greedily group the features of a binned ``sample``.

    Each group is estimated to have at most ``most_codes`` distinct bin combinations in the full dataset.
    """
    cardinalities = [len(np.unique(feature_bins)) for feature_bins in sample]
    remaining = sorted(range(len(sample)), key=cardinalities.__getitem__)
    groups = []
    while remaining:
        bundle = _create_single_feature_bundle(remaining.pop(), sample)
        while True:
            offsets, n_codes = bundle[2].astype(np.int32) * MAX_BINS, bundle[1].shape[1]
            estimates = {
                feature: _estimate_cardinality(offsets + sample[feature])
                for feature in remaining
            }
            if not (
                candidates := [
                    feature for feature in remaining if estimates[feature] <= most_codes
                ]
            ):
                break
            # Pick the feature that increases the group's cardinality least relative to its own cardinality.
            best = min(
                candidates,
                key=lambda feature: np.log(estimates[feature] / n_codes)
                / np.log1p(cardinalities[feature]),
            )
            remaining.remove(best)
            bundle = _add_feature_to_bundle(bundle, best, sample)
        groups.append(list(bundle[0]))
    return groups


def build_bundles(
    bins: np.ndarray, groups: Sequence[Sequence[int]], most_codes: int
) -> Iterator[Bundle]:
    """Yield one bundle per group, splitting groups that exceed ``most_codes``. ``bins`` has one row per feature."""
    for first, *rest in groups:
        bundle = _create_single_feature_bundle(first, bins)
        for feature in rest:
            candidate = _add_feature_to_bundle(bundle, feature, bins)
            if candidate[1].shape[1] > most_codes:
                yield bundle
                candidate = _create_single_feature_bundle(feature, bins)
            bundle = candidate
        yield bundle


def _create_single_feature_bundle(feature: int, bins: np.ndarray) -> Bundle:
    return (
        (feature,),
        np.arange(int(bins[feature].max(initial=0)) + 1, dtype="u1")[None],
        bins[feature].copy(),
    )


def _add_feature_to_bundle(bundle: Bundle, feature: int, bins: np.ndarray) -> Bundle:
    (features, table, codes), n_bins = bundle, int(bins[feature].max(initial=0)) + 1
    pair_keys = codes.astype(np.intp) * n_bins + bins[feature]
    is_present = np.zeros(table.shape[1] * n_bins, bool)
    is_present[pair_keys] = True
    distinct_keys = np.flatnonzero(is_present)
    key_to_code = np.zeros(len(is_present), np.min_scalar_type(len(distinct_keys) - 1))
    key_to_code[distinct_keys] = np.arange(len(distinct_keys))
    new_table = np.vstack(
        [table[:, distinct_keys // n_bins], distinct_keys % n_bins]
    ).astype(np.uint8, order="C")
    return (*features, feature), new_table, key_to_code.take(pair_keys)


def _estimate_cardinality(sample: np.ndarray) -> float:
    """Estimate the number of distinct values with the Chao1 estimator, based on values sampled once or twice."""
    counts = np.unique(sample, return_counts=True)[1]
    n_singletons = np.count_nonzero(counts == 1)
    n_doubletons = np.count_nonzero(counts == 2)
    return len(counts) + n_singletons * (n_singletons - 1) / (2 * n_doubletons + 2)


class BundledRows:
    """Routes rows to tree nodes and computes their histograms, caching intermediate results for reuse across trees.

    A tree is passed as its per-node ``features`` and ``last_bins``. Row sets are stored as bitmaps, so a single
    instruction applies a split to many rows.
    """

    def __init__(self, bundles: Sequence[Bundle], widths: np.ndarray):
        self.n_rows = len(bundles[0][2])
        self._bundles = bundles
        self._starts = np.cumsum(widths) - widths
        self._n_cells = widths.sum()
        self._coded = {
            feature: (lookup, codes)
            for features, table, codes in bundles
            for feature, lookup in zip(features, table)
        }
        self._bins = {}
        self._splits = {}
        self._summands = {}
        # Single-feature bundles accumulate directly into their cells. Other bundles get per-code columns after those.
        self._columns, self._n_columns = [], self._n_cells
        for (feature, *rest), table, _ in bundles:
            self._columns.append(self._n_columns if rest else self._starts[feature])
            self._n_columns += table.shape[1] if rest else 0

    def bins(self, feature: int) -> np.ndarray:
        if feature not in self._bins:
            table, codes = self._coded[feature]
            self._bins[feature] = (
                codes
                if np.array_equal(table, np.arange(len(table)))
                else _lookup_in_chunks(table, codes)
            )
        return self._bins[feature]

    def leaf_values(
        self, features: np.ndarray, last_bins: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        right_masks, _ = self._descend(
            features, last_bins, len(leaves).bit_length() - 1
        )
        return _lookup_in_chunks(leaves, self._places(right_masks))

    def rows_in(
        self, features: np.ndarray, last_bins: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that reach any of ``nodes``, and each row's index into ``nodes``.

        All nodes must be on the same level, and no two may be siblings.
        """
        level = int(nodes[0]).bit_length() - 1
        right_masks, target_mask = self._descend(
            features, last_bins, level, set(nodes.tolist())
        )
        rows = np.flatnonzero(np.unpackbits(target_mask, count=self.n_rows).view(bool))
        index_by_parent = np.zeros(1 << max(level - 1, 0), np.intp)
        index_by_parent[nodes // 2 % len(index_by_parent)] = np.arange(len(nodes))
        return rows, index_by_parent.take(self._places(right_masks[:-1]).take(rows))

    def histograms(
        self, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Sum the ``values`` of ``rows`` into an array with one row per node and one column per (feature, bin) pair."""
        cells = np.zeros((n_nodes, self._n_columns), np.int64)
        accumulators = [
            (cells.ravel()[offset:], codes)
            for offset, (_, _, codes) in zip(self._columns, self._bundles)
        ]
        for chunk in _iter_chunk_slices(len(rows)):
            chunk_rows = rows[chunk]
            chunk_values = values[chunk]
            node_offsets = nodes[chunk] * self._n_columns
            for accumulator, codes in accumulators:
                indices = codes.take(chunk_rows).astype(np.intp)
                if n_nodes > 1:
                    indices += node_offsets
                np.add.at(accumulator, indices, chunk_values)
        for offset, (features, table, _) in zip(self._columns, self._bundles):
            if len(features) > 1:
                target_cells, sorted_codes, starts = self._summands_of(features, table)
                cells[:, target_cells] = np.add.reduceat(
                    cells.take(offset + sorted_codes, axis=1), starts, axis=1
                )
        return cells[:, : self._n_cells]

    def _summands_of(
        self, features: tuple[int, ...], table: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a bundle's target cells, its codes grouped by target cell, and the start offset of each group."""
        if features not in self._summands:
            order = np.argsort(table, axis=1, kind="stable")
            cells = (
                np.take_along_axis(table, order, axis=1)
                + self._starts[list(features), None]
            ).ravel()
            starts = np.flatnonzero(np.diff(cells, prepend=-1) != 0)
            self._summands[features] = cells[starts], order.ravel(), starts
        return self._summands[features]

    def _descend(
        self,
        features: np.ndarray,
        last_bins: np.ndarray,
        n_levels: int,
        target_nodes: Collection[int] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one bitmap per level of the rows that branch right, and a bitmap of those reaching ``target_nodes``."""
        splits = list(zip(features.tolist(), last_bins.tolist()))
        all_rows = np.full(-(-self.n_rows // 8), 255, "u1")
        right_masks = np.zeros((n_levels, len(all_rows)), "u1")
        target_mask = np.zeros_like(all_rows)
        stack = [(1, all_rows)]
        while stack:
            node, node_mask = stack.pop()
            if node in target_nodes:
                target_mask |= node_mask
            elif node < 1 << n_levels and splits[node][1] != NO_SPLIT:
                right_mask = node_mask & self._beyond(splits[node])
                level_mask = right_masks[node.bit_length() - 1]
                level_mask |= right_mask
                node_mask ^= right_mask
                stack += (2 * node, node_mask), (2 * node + 1, right_mask)
        return right_masks, target_mask

    def _beyond(self, split: tuple[int, int]) -> np.ndarray:
        if (mask := self._splits.get(split)) is None:
            mask = np.packbits(self.bins(split[0]) > split[1])
            if len(self._splits) < _REMEMBERED_SPLITS:
                self._splits[split] = mask
        return mask

    def _places(self, right_masks: np.ndarray) -> np.ndarray:
        """Return the node each row reaches by following ``right_masks``, as a zero-based index within its level."""
        node_indices = np.zeros(
            self.n_rows, np.min_scalar_type(2 ** len(right_masks) - 1)
        )
        for level_mask in right_masks:
            node_indices += node_indices
            node_indices += np.unpackbits(level_mask, count=self.n_rows)
        return node_indices


def _iter_chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_IN_CACHE)
        for start in range(0, n_rows, _ROWS_IN_CACHE)
    )


def _lookup_in_chunks(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [table.take(codes[chunk]) for chunk in _iter_chunk_slices(len(codes))]
    )
