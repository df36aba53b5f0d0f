"""L2AP-style similarity join: find all (query, row) pairs whose inner product meets the query's threshold.

By the Cauchy-Schwarz inequality, any suffix of the dimensions contributes at most the product of the two vectors' suffix
norms (Anastasiu and Karypis, 2014). This bound excludes a query's trailing dimensions from the inverted index and prunes
pairs after the indexed dimensions are summed. Dimensions are indexed in bands, so each band's postings are scored with
a single matrix product.
"""

from __future__ import annotations

import math

import numpy as np

_MIN_BAND_WIDTH, _MAX_BANDS = 8, 16
# Round norms up by more than the floating-point error, so upper bounds are never underestimated.
_ROUND_UP_FACTOR = 1 + 1e-9


class QueryIndex:
    """An inverted index of ``queries`` for rows with norm at most ``max_norm``. Vectors are integers stored as doubles."""

    def __init__(self, queries: np.ndarray, thresholds: np.ndarray, max_norm: float):
        width = max(_MIN_BAND_WIDTH, math.ceil(queries.shape[1] / _MAX_BANDS))
        self._bands = [
            slice(start, start + width) for start in range(0, queries.shape[1], width)
        ]
        self._queries, self._thresholds, self._norms = (
            queries,
            thresholds,
            self._suffix_norms(queries),
        )
        # Index only the leading bands: the remaining ones cannot reach the threshold on their own for any row.
        self.indexed_bands = (
            self._norms[:, :-1] * max_norm >= thresholds[:, None]
        ).sum(axis=1)
        self._postings = []
        for band_idx, band in enumerate(self._bands):
            query_ids = np.flatnonzero(
                (self.indexed_bands > band_idx) & queries[:, band].any(axis=1)
            )
            self._postings.append(
                (
                    slice(None) if len(query_ids) == len(queries) else query_ids,
                    queries[query_ids, band],
                )
            )

    def join(
        self, rows: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and exact score of each ``allowed`` pair that meets its threshold."""
        partial_scores = np.zeros(allowed.shape)
        row_norms = self._suffix_norms(rows).T.copy()
        for band, (query_ids, values) in zip(self._bands, self._postings):
            partial_scores[query_ids] += values @ rows[:, band].T
        unindexed_norms = np.take_along_axis(
            self._norms, self.indexed_bands[:, None], axis=1
        )
        is_candidate = (
            partial_scores + unindexed_norms * row_norms[self.indexed_bands]
            >= self._thresholds[:, None]
        )
        query_idx, row_idx = np.nonzero(is_candidate & allowed)

        scores = partial_scores[query_idx, row_idx]
        for band_idx, band in enumerate(self._bands):
            pending = np.flatnonzero(self.indexed_bands[query_idx] <= band_idx)
            if len(pending):
                pending_queries = query_idx[pending]
                pending_rows = row_idx[pending]
                scores[pending] += np.einsum(
                    "ij,ij->i",
                    self._queries[pending_queries, band],
                    rows[pending_rows, band],
                )
                suffix_bound = (
                    self._norms[pending_queries, band_idx + 1]
                    * row_norms[band_idx + 1, pending_rows]
                )
                pruned = pending[
                    scores[pending] + suffix_bound < self._thresholds[pending_queries]
                ]
                query_idx, row_idx, scores = (
                    np.delete(values, pruned) for values in (query_idx, row_idx, scores)
                )
        return query_idx, row_idx, scores.astype(np.int64)

    def _suffix_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's suffix norm starting at each band, plus a trailing 0 for the empty suffix."""
        squares = np.add.reduceat(
            vectors * vectors, [band.start for band in self._bands], axis=1
        )
        return (
            np.pad(
                np.sqrt(np.cumsum(squares[:, ::-1], axis=1))[:, ::-1], [(0, 0), (0, 1)]
            )
            * _ROUND_UP_FACTOR
        )
