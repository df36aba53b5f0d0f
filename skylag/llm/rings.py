"""Count links in a large near-duplicate group from each set's distance to a pivot, avoiding pairwise comparisons.

Suppose a set is missing ``m`` of the pivot's ``p`` shingles and has ``e`` extra ones. Two sets have an intersection of
at least ``p - m1 - m2`` and a union of at most ``p + e1 + e2``, so they meet the Jaccard threshold ``t`` whenever their
costs ``m + t * e`` sum to at most ``(1 - t) * p``. A set's *ring* is its cost in units of ``1 / N_RINGS`` of that
budget, rounded up. Two sets whose rings sum to at most ``N_RINGS`` are therefore linked, and a histogram of the rings
is enough to count all such links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import lookup_join
from skylag.session import materialize

N_RINGS = 32
# Ring for sets too far from the pivot, which must be compared with every other set.
OUTSIDE_RING = N_RINGS + 1
# Approximate number of sets sampled per bucket to build its pivot. A poor pivot leaves more pairs to compare but does
# not affect the result.
_PIVOT_SAMPLE_SIZE = 24


def assign_rings(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set a ring, returning (``bucket``, ``set_id``, ``copies``, ``ring``).

    ``members`` must include ``shingles`` and the bucket size ``n``. The pivot consists of the shingles found in a
    majority of the sampled sets, so it recovers the common template even if no text matches that template exactly.
    """
    sampled = members.filter(F.pmod(F.xxhash64("set_id"), "n") < _PIVOT_SAMPLE_SIZE)
    shingle_counts = (
        sampled.select("bucket", F.explode("shingles").alias("shingle"))
        .groupBy("bucket", "shingle")
        .count()
    )
    with_sample_size = lookup_join(
        shingle_counts,
        sampled.groupBy("bucket").agg(F.count("*").alias("n_voters")),
        ["bucket"],
        "inner",
    )
    pivots = (
        with_sample_size.filter("2 * count > n_voters")
        .groupBy("bucket")
        .agg(F.collect_list("shingle").alias("pivot"))
    )
    with_overlap = lookup_join(
        members, materialize(pivots), ["bucket"], "inner"
    ).withColumn("shared", F.size(F.array_intersect("shingles", "pivot")))
    cost = (
        F.size("pivot")
        - F.col("shared")
        + threshold * (F.size("shingles") - F.col("shared"))
    )
    # The epsilon prevents floating-point error from assigning a set to a lower ring.
    ring = (
        F.floor(F.try_divide(cost * N_RINGS, (1 - threshold) * F.size("pivot")) + 1e-6)
        + 1
    )
    return with_overlap.select(
        "bucket",
        "set_id",
        "copies",
        F.least(ring, F.lit(OUTSIDE_RING)).cast("int").alias("ring"),
    )


def find_ring_links(rings: DataFrame) -> DataFrame:
    """Return (``set_id``, ``root``, ``n_links``) for each set whose ring links it to at least one other set.

    ``n_links`` is the total ``copies`` of those other sets. Every such set is also linked to the innermost set of its
    bucket, which is therefore used as its ``root``.
    """
    root = F.min(F.struct("ring", "set_id"))["set_id"].alias("root")
    bucket_stats = rings.groupBy("bucket").agg(
        cumulative_sum_by_ring("copies").alias("within"), root
    )
    n_links_expr = f"get(within, {N_RINGS} - ring) - if(2 * ring <= {N_RINGS}, copies, 0) AS n_links"
    return (
        lookup_join(rings, bucket_stats, ["bucket"])
        .selectExpr("set_id", "root", n_links_expr)
        .filter("n_links > 0")
    )


def cumulative_sum_by_ring(col_name: str) -> Column:
    """Aggregate ``col_name`` into an array of inclusive cumulative sums, indexed by ring from 0 to ``OUTSIDE_RING``."""
    return F.expr(
        f"array({', '.join(f'sum(if(ring <= {ring}, {col_name}, 0))' for ring in range(OUTSIDE_RING + 1))})"
    )
