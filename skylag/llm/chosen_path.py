"""Chosen-path splitting (Christiani, Pagh and Sivertsen, 2018): bucket sets so that similar ones are likely to collide.

A set's tokens are its MinHash values, so two sets share a token with probability equal to their Jaccard similarity.
Each bucket samples ``1 / threshold`` token positions on average, and is split by the token value at each of them. A
pair at the threshold therefore collides in one child bucket on average, while less similar pairs are eventually
separated. Splitting stops when a bucket is small, or when its sets are so similar that it would barely shrink.
Independent repetitions recover the pairs that a single one misses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.columns import union_all
from skylag.operators.joins import lookup_join
from skylag.session import materialize

N_TOKENS = 128
# Depths at which bucket sizes are checked. Each check costs a shuffle, and few sets go beyond the first.
DEPTHS = (2, 4, 8, 16)
# A bucket is dense if its mean pairwise similarity reaches this fraction of the similarity threshold.
DENSITY_THRESHOLD = 0.75


def repetitions_for_recall(recall: float, threshold: float, depth: int) -> int:
    """Return the repetitions needed to find a pair at the threshold with probability ``recall``, up to ``depth``."""
    n_branches, extra_branch_prob = divmod(1 / threshold, 1)

    def miss_probability(similarity: float) -> float:
        miss_prob = 0.0
        for _ in range(depth):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return miss_prob

    # The number of tokens the pair shares is binomially distributed, and is the same in every repetition.
    outcomes = [
        (
            math.comb(N_TOKENS, n) * threshold**n * (1 - threshold) ** (N_TOKENS - n),
            miss_probability(n / N_TOKENS),
        )
        for n in range(N_TOKENS + 1)
    ]
    for n_reps in range(1, 1000):
        if (
            sum(
                outcome_prob * miss_prob**n_reps for outcome_prob, miss_prob in outcomes
            )
            <= 1 - recall
        ):
            return n_reps
    raise ValueError(
        f"A recall of {recall} is out of reach at a threshold of {threshold}."
    )


def build_leaf_buckets(
    sets_df: DataFrame, threshold: float, recall: float, bucket_limit: int, seed: int
) -> DataFrame:
    """Return the distinct (``bucket``, ``set_id``, ``size``) rows of all leaf buckets with two or more sets.

    ``sets_df`` has ``set_id``, ``size``, ``tokens`` and ``sketch``, which holds one bit of each token. All sets get
    enough repetitions to reach ``recall`` at the second-to-last depth, and the few that go deeper get additional ones.
    Small buckets are keyed by a hash of their members and dense buckets by their centroid, so a bucket found by several
    repetitions is compared only once.
    """
    tokens_df = sets_df.select(
        "set_id", "size", F.col("sketch")[0].alias("bits"), "tokens"
    )
    n_base_reps, n_deep_reps = (
        repetitions_for_recall((1 + recall) / 2, threshold, depth)
        for depth in DEPTHS[-2:]
    )
    leaf_dfs, deep_sets_df = _run_repetitions(
        tokens_df, range(n_base_reps), threshold, bucket_limit, seed
    )
    if deep_sets_df is not None and n_deep_reps > n_base_reps:
        leaf_dfs += _run_repetitions(
            materialize(deep_sets_df),
            range(n_base_reps, n_deep_reps),
            threshold,
            bucket_limit,
            seed,
        )[0]
    return union_all(
        *(leaf_df.select("bucket", "set_id", "size") for leaf_df in leaf_dfs)
    ).distinct()


def _run_repetitions(
    sets_df: DataFrame,
    repetitions: range,
    threshold: float,
    bucket_limit: int,
    seed: int,
) -> tuple[list[DataFrame], DataFrame | None]:
    """Run ``repetitions`` together. Return their leaf bucket members and any sets that reached the maximum depth."""
    frontier_df = sets_df.withColumn(
        "paths", F.array(*(F.xxhash64(F.lit(seed), F.lit(rep)) for rep in repetitions))
    )
    leaf_dfs = []
    for prev_depth, depth in zip((0, *DEPTHS), DEPTHS):
        paths = F.col("paths")
        for _ in range(depth - prev_depth):
            paths = F.flatten(
                F.transform(paths, lambda path: _child_paths(path, threshold))
            )
        members_df = frontier_df.select(
            "set_id", "size", "bits", F.explode(paths).alias("path")
        )
        buckets_df = members_df.groupBy("path").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("bucket")
        )
        members_df = materialize(
            lookup_join(members_df, buckets_df.filter("n > 1"), ["path"], "inner")
        )
        leaf_dfs.append(members_df.filter(F.col("n") <= bucket_limit))
        oversized_df = members_df.filter(F.col("n") > bucket_limit)
        if oversized_df.isEmpty():
            break
        oversized_df = materialize(
            lookup_join(
                oversized_df,
                _find_dense_centroids(oversized_df, DENSITY_THRESHOLD * threshold),
                ["path"],
            )
        )
        leaf_dfs.append(
            oversized_df.filter("centre IS NOT NULL").withColumn(
                "bucket", F.col("centre")
            )
        )
        sparse_df = oversized_df.filter("centre IS NULL")
        if depth == DEPTHS[-1] or sparse_df.isEmpty():
            leaf_dfs.append(sparse_df)
            break
        active_paths_df = sparse_df.groupBy("set_id").agg(
            F.collect_list("path").alias("paths")
        )
        frontier_df = materialize(
            frontier_df.drop("paths").join(active_paths_df, "set_id")
        )
    return leaf_dfs, frontier_df.drop("paths") if depth == DEPTHS[-1] else None


def _child_paths(path: Column, threshold: float) -> Column:
    """Expand a path by one level. Sampling is seeded by the path, so all sets in a bucket agree without a shuffle."""

    def hash_child_path(branch: Column) -> Column:
        position = F.pmod(F.xxhash64(path, branch), F.lit(N_TOKENS)).cast("int")
        return F.xxhash64(path, branch, F.col("tokens")[position])

    uniform_sample = F.pmod(path, F.lit(1 << 20)) / (1 << 20)
    return F.transform(
        F.sequence(F.lit(1), F.ceil(1 / threshold - uniform_sample)), hash_child_path
    )


def _find_dense_centroids(members_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return each dense path with its centroid (``centre``), the bitwise majority of its members' sketches.

    Buckets with the same centroid represent the same cluster, so all count as dense if the mean similarity in any of
    them reaches ``min_similarity``. A pair differs in a given bit with probability (1 - similarity) / 2, and the number
    of differing pairs is derived from how many members have that bit set.
    """
    bit_counts = F.expr(
        f"array({', '.join(f'sum(getbit(bits, {bit}))' for bit in range(64))}) AS ones"
    )
    mismatch_rate_expr = "aggregate(ones, 0D, (total, count) -> total + 2D * count * (n - count) / n / (n - 1)) / 64"
    majority_expr = "aggregate(ones, 0L, (bits, count) -> shiftleft(bits, 1) | if(2 * count > n, 1L, 0L))"
    bit_counts_df = members_df.groupBy("path", "n").agg(bit_counts)
    centroids_df = bit_counts_df.selectExpr(
        "path",
        f"{majority_expr} AS centre",
        f"1 - 2 * {mismatch_rate_expr} AS similarity",
    )
    max_similarity_df = centroids_df.withColumn(
        "highest", F.max("similarity").over(Window.partitionBy("centre"))
    )
    return max_similarity_df.filter(F.col("highest") >= min_similarity).select(
        "path", "centre"
    )
