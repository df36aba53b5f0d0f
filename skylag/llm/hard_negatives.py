"""Hard negative mining for contrastive training: rows with a different label that score just below the positives.

Positives and negatives are both the top-k rows within a score range, called a *window*. For each window, a threshold
is estimated that a few dozen rows should reach, and an exact threshold join (:mod:`~skylag.llm.threshold_join`) fetches
those rows. Windows with too few hits are retried with a lower threshold, down to their lower bound. The estimate
therefore affects only the number of passes, never the result.

Anchors are broadcast in blocks of bounded size, one block at a time. Hits are materialized in the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.arrays import concat_ranges, flatten_lists, run_start_mask
from skylag.llm.threshold_join import QueryIndex
from skylag.operators.columns import union_all, with_columns_no_pushdown
from skylag.operators.dedup import top_n_per_key
from skylag.operators.joins import lookup_join
from skylag.session import (
    materialize,
    materialize_result,
    prepare_session,
    create_summary_df,
)

TRIPLETS_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_HIT_COLUMNS = (
    "window",
    "score",
    "vec_id",
    "positive_id",
    "positive_score",
    "anchor_id",
)
_HIT_SCHEMA = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
# Oversampling factor for the first pass (target hits per requested hit), and its multiplier for each later pass.
_FIRST_AIM, _AIM_GROWTH = 6, 16
_ANCHORS_AT_ONCE = 128
_ROWS_AT_ONCE = 1024
_HITS_AT_ONCE = 1 << 20


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Mine triplets (``TRIPLETS_SCHEMA``) from a table with an integer ``vec_id``, an ``embedding`` and a ``label``.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, with ties broken by ascending id. An anchor's positives are the top
    ``n_positives`` other rows with the same label. For each positive, the top ``n_negatives`` rows with a different
    label and a score within ``window_percent`` of the positive's are returned with their ``rank``. A positive that
    scores below 0 has no negatives. All rows are scanned a few times per ``block_bytes`` of anchors.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded, and vectors too large for exact scores raise ``ValueError``. Duplicate rows are treated as distinct, so
    each can be an anchor and a positive for its duplicate. Empty input gives empty output. Other columns are ignored.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] < window_percent[1] <= 1000
    ):
        raise ValueError(
            "At least one positive and negative are needed, and a window between 0 and 1000 percent."
        )
    spark = prepare_session(embeddings.sparkSession)

    def build_triplets() -> DataFrame:
        quantized_df = materialize(_quantize_embeddings(embeddings, is_anchor, scale))
        search = _CandidateSearch.over(quantized_df, max(n_positives + 1, n_negatives))
        triplet_dfs = [
            search.negatives(
                anchors,
                search.positives(anchors, n_positives),
                n_negatives,
                window_percent,
            )
            for anchors in _iter_anchor_blocks(
                quantized_df,
                search.n_anchors,
                block_bytes // (8 * search.width + 48 * n_positives),
            )
        ]
        return union_all(create_summary_df(spark, [], TRIPLETS_SCHEMA), *triplet_dfs)

    return materialize_result(spark, build_triplets)


@dataclass(frozen=True)
class _CandidateSearch:
    """Top-k search over candidate rows, using per-dimension means and variances to estimate score thresholds."""

    candidates: DataFrame
    n_rows: int
    n_anchors: int
    max_norm: float
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def over(cls, quantized_df: DataFrame, max_k: int) -> _CandidateSearch:
        components = quantized_df.select("norm", "is_anchor", F.posexplode("vector"))
        agg_exprs = (
            "count(*)",
            "count_if(is_anchor)",
            "max(norm)",
            "avg(col)",
            "var_pop(col)",
        )
        dimension_stats = sorted(
            components.groupBy("pos").agg(*map(F.expr, agg_exprs)).collect()
        ) or [(0,) * 6]
        _, (n_rows, *_), (n_anchors, *_), (max_norm, *_), means, variances = zip(
            *dimension_stats
        )
        if max_norm**2 >= 2**53:
            raise ValueError(
                "Some vectors are too large for exact scores; choose a smaller scale."
            )
        # Among duplicates with the same label and vector, only those with the smallest ids can reach the top k.
        pruned_df = top_n_per_key(
            quantized_df, ["label", "norm", "vector"], ["vec_id", "row"], max_k
        )
        candidates = materialize(pruned_df.select("row", "vec_id", "label", "vector"))
        return cls(
            candidates,
            n_rows,
            n_anchors,
            max_norm,
            np.array(means),
            np.array(variances),
        )

    @property
    def width(self) -> int:
        return len(self.means)

    def positives(self, anchors: pa.Table, k: int) -> pa.Table:
        """Return each positive's ``vec_id`` and ``score``, with its anchor's index in the block as ``window``."""
        score_bounds = np.ceil(
            anchors["norm"].to_numpy() * self.max_norm * 1.001
        ).astype(np.int64)
        zeros = np.zeros(len(anchors), np.int64)
        windows = {
            "anchor": np.arange(len(anchors)),
            "positive_id": zeros,
            "positive_score": zeros,
        }
        top_hits = self._fill(
            anchors, pa.table(windows), -score_bounds, score_bounds, k, same_label=True
        )
        return top_hits.select("window", "vec_id", "score").toArrow().sort_by("window")

    def negatives(
        self,
        anchors: pa.Table,
        positives: pa.Table,
        k: int,
        window_percent: tuple[int, int],
    ) -> DataFrame:
        windows = positives.rename_columns(["anchor", "positive_id", "positive_score"])
        scores = positives["score"].to_numpy()
        min_scores = -(-window_percent[0] * scores // 100)
        max_scores = window_percent[1] * scores // 100
        return self._fill(
            anchors, windows, min_scores, max_scores, k, same_label=False
        ).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    def _fill(
        self,
        anchors: pa.Table,
        windows: pa.Table,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        same_label: bool,
    ) -> DataFrame:
        """Return the ranked top ``k`` hits per window. Each pass fetches the score range just below the previous one."""
        anchor_idx = windows["anchor"].to_numpy()
        vectors = _to_dense_matrix(anchors["vector"], self.width)
        score_means = vectors @ self.means
        score_stds = np.sqrt(vectors**2 @ self.variances) + 1
        label_counts = anchors["n_alike"].to_numpy()
        n_eligible = label_counts - 1 if same_label else self.n_rows - label_counts
        max_scores = max_scores.copy()
        n_missing = np.minimum(k, n_eligible[anchor_idx])
        target_hits = _FIRST_AIM * k
        hit_dfs = [create_summary_df(self.candidates.sparkSession, [], _HIT_SCHEMA)]
        while len(
            pending := np.flatnonzero((n_missing > 0) & (max_scores >= min_scores))
        ):
            idx = anchor_idx[pending]
            z_scores = _lower_normal_bounds(
                (max_scores[pending] - score_means[idx]) / score_stds[idx],
                target_hits / n_eligible[idx],
            )
            estimates = score_means[idx] + score_stds[idx] * z_scores
            thresholds = np.floor(
                np.clip(estimates, min_scores[pending], max_scores[pending])
            ).astype(np.int64)
            pending_windows = windows.take(pending)
            for name, values in {
                "window": pending,
                "threshold": thresholds,
                "top": max_scores[pending],
            }.items():
                pending_windows = pending_windows.append_column(name, pa.array(values))
            hit_dfs.append(
                self._threshold_join(anchors, pending_windows, k, same_label)
            )
            counts = hit_dfs[-1].groupBy("window").count().toArrow()
            n_missing[counts["window"].to_numpy()] -= counts["count"].to_numpy()
            max_scores[pending], target_hits = thresholds - 1, target_hits * _AIM_GROWTH
        return top_n_per_key(
            union_all(*hit_dfs), ["window"], [F.desc("score"), "vec_id"], k
        )

    def _threshold_join(
        self, anchors: pa.Table, windows: pa.Table, k: int, same_label: bool
    ) -> DataFrame:
        """Scan the candidates once. Each task emits only its top ``k`` hits per window."""
        broadcast = self.candidates.sparkSession.sparkContext.broadcast(
            (anchors, windows)
        )
        dimension_order = np.argsort(-(self.means**2 + self.variances), kind="stable")
        max_norm = self.max_norm

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probe = _Probe(*broadcast.value, dimension_order, max_norm, same_label)
            buffer, n_new = [np.empty((3, 0), np.int64)], 0
            for hits in (hits for batch in batches for hits in probe.hits(batch)):
                buffer.append(hits)
                n_new += hits.shape[1]
                if n_new > _HITS_AT_ONCE:
                    buffer = [_top_k_hits(np.hstack(buffer), k)]
                    n_new = 0
            yield probe.described(_top_k_hits(np.hstack(buffer), k))

        try:
            return materialize(self.candidates.mapInArrow(join_partition, _HIT_SCHEMA))
        finally:
            broadcast.destroy()


class _Probe:
    """Per-task index of a block's pending windows. Each anchor is indexed once, at its windows' lowest threshold."""

    def __init__(
        self,
        anchors: pa.Table,
        windows: pa.Table,
        order: np.ndarray,
        max_norm: float,
        same_label: bool,
    ):
        self._order, self._same_label = order, same_label
        self._windows = {
            name: windows[name].to_numpy() for name in windows.column_names
        }
        self._windows["anchor_id"] = anchors["vec_id"].to_numpy()[
            self._windows["anchor"]
        ]
        self._firsts = np.flatnonzero(run_start_mask(self._windows["anchor"]))
        self._n_windows = np.diff(self._firsts, append=len(windows))
        queries = anchors.take(self._windows["anchor"][self._firsts])
        self._rows = queries["row"].to_numpy()
        self._labels = queries["label"].to_numpy()
        vectors = _to_dense_matrix(queries["vector"], len(order))[:, order]
        thresholds = np.minimum.reduceat(self._windows["threshold"], self._firsts)
        shards = [
            slice(start, start + _ANCHORS_AT_ONCE)
            for start in range(0, len(queries), _ANCHORS_AT_ONCE)
        ]
        self._indexes = [
            (shard, QueryIndex(vectors[shard], thresholds[shard], max_norm))
            for shard in shards
        ]

    def hits(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield (window index, score, id) arrays for rows that score between a window's threshold and upper bound."""
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            chunk = batch.slice(start, _ROWS_AT_ONCE)
            vectors = _to_dense_matrix(chunk["vector"], len(self._order))[
                :, self._order
            ]
            row_ids, vec_ids, labels = (
                chunk[name].to_numpy() for name in ("row", "vec_id", "label")
            )
            for shard, index in self._indexes:
                label_matches = self._labels[shard, None] == labels
                allowed = (
                    label_matches & (self._rows[shard, None] != row_ids)
                    if self._same_label
                    else ~label_matches
                )
                anchor_idx, row_idx, scores = index.join(vectors, allowed)
                n_windows = self._n_windows[shard][anchor_idx]
                hits = np.stack(
                    [self._firsts[shard][anchor_idx], scores, vec_ids[row_idx]]
                ).repeat(n_windows, axis=1)
                hits[0] += concat_ranges(n_windows)
                thresholds, max_scores = (
                    self._windows[name][hits[0]] for name in ("threshold", "top")
                )
                yield hits[:, (thresholds <= hits[1]) & (hits[1] <= max_scores)]

    def described(self, hits: np.ndarray) -> pa.RecordBatch:
        window_idx, scores, vec_ids = np.ascontiguousarray(hits)
        columns = {"score": scores, "vec_id": vec_ids}
        return pa.record_batch(
            {
                name: (
                    columns[name]
                    if name in columns
                    else self._windows[name][window_idx]
                )
                for name in _HIT_COLUMNS
            }
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    valid_df = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    ).select(
        F.col("vec_id").cast("bigint"),
        F.xxhash64("label").alias("label"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    components = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    quantized_df = with_columns_no_pushdown(
        valid_df,
        vector=F.when(F.size("embedding") > 0, components).otherwise(F.lit([0])),
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return quantized_df.drop("embedding").withColumns(
        {"norm": norm, "row": F.monotonically_increasing_id()}
    )


def _iter_anchor_blocks(
    df: DataFrame, n_anchors: int, block_rows: int
) -> Iterator[pa.Table]:
    """Yield the anchors in tables of at most ``block_rows`` rows, with their label's row count as ``n_alike``."""
    label_counts = df.groupBy("label").agg(F.count("*").alias("n_alike"))
    anchors = materialize(lookup_join(df.filter("is_anchor"), label_counts, ["label"]))
    block_rows = max(block_rows, 1)
    n_buckets = math.ceil(1.1 * n_anchors / block_rows)
    for bucket_id in range(n_buckets):
        bucket = anchors.filter(
            F.pmod(F.xxhash64("row"), F.lit(n_buckets)) == bucket_id
        ).toArrow()
        for start in range(0, len(bucket), block_rows):
            yield bucket.take(np.arange(start, min(start + block_rows, len(bucket))))


def _lower_normal_bounds(
    upper_bounds: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the lower bounds of the standard normal intervals with the given upper bounds and probabilities."""
    normal = NormalDist()
    lower_cdf = (
        np.array([normal.cdf(bound) for bound in upper_bounds.tolist()]) - probabilities
    )
    return np.array(
        [normal.inv_cdf(mass) if mass > 0 else -math.inf for mass in lower_cdf.tolist()]
    )


def _to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    sorted_hits = hits[:, np.lexsort((hits[2], -hits[1], hits[0]))]
    return sorted_hits[:, concat_ranges(np.bincount(sorted_hits[0])) < k]
