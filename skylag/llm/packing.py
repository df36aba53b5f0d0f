"""Pack documents into training sequences of several allowed lengths, using variable-sized best-fit bin packing.

A document is split into pieces only if it exceeds the maximum length. Pieces are randomly assigned to equal-sized
pools, and each pool is packed with best-fit decreasing: a piece goes into the open sequence, of any length, that would
have the least capacity left. If it fits in none, a new sequence is opened at the length with the lowest cost per token.
Finally, each sequence is downsized to the cheapest length that holds its contents. Planning shuffles only token counts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.llm.documents import ROW_KEY, join_on_row_key, select_with_row_key, let
from skylag.llm.tokens import Tokenizer
from skylag.operators.joins import lookup_join
from skylag.operators.ordering import POSITION, ROW_COUNT, with_global_row_number
from skylag.session import materialize

DEFAULT_LENGTHS = (512, 1024, 2048, 4096, 8192)


def compute_training_costs(
    lengths: Sequence[int] = DEFAULT_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 49_152,
) -> dict[int, float]:
    """Return the cost of each sequence length in tokens: fixed overhead, token count and a quadratic attention term.

    ``attention_parity`` is the length at which attention costs as much as the rest of the model, about 12 times the
    model's hidden size.
    """
    return {
        length: overhead + length + length * length / attention_parity
        for length in lengths
    }


def plan_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pool_pieces: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Build a packing plan with one row per document piece, giving its source and its target sequence.

    ``doc_id``, ``row_hash``, ``token_start`` and ``n_tokens`` identify the piece; ``sequence_id``, ``offset`` and
    ``capacity`` describe its placement. ``costs`` maps each allowed length to its cost and defaults to
    :func:`compute_training_costs`. The plan does not depend on input order or partitioning. Sequence ids are unique but
    not contiguous.

    A null or empty text yields one piece containing the end-of-text token. A text over the maximum length is split into
    full-length pieces and a remainder, without dropping tokens. Pieces of equal length are packed in pool order.
    Duplicate rows and rows with a null id are each packed. Empty input produces an empty plan. Other columns are
    ignored.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one length must be permitted, and all must be positive."
        )
    max_length, total = max(costs), F.col("total")
    pieces = (
        select_with_row_key(docs)
        .select(*ROW_KEY, tokenizer.count(F.col("text")).alias("total"))
        .withColumn(
            "token_start", F.explode(F.sequence(F.lit(0), total - 1, F.lit(max_length)))
        )
        .select(
            *ROW_KEY,
            "token_start",
            F.least(total - F.col("token_start"), F.lit(max_length)).alias("n_tokens"),
        )
    )
    pieces_with_id = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    piece_key = (*ROW_KEY, "token_start")
    shuffled = with_global_row_number(
        pieces_with_id, [F.xxhash64(F.lit(seed), *piece_key), *piece_key, "serial"]
    )
    pools = shuffled.drop("serial", ROW_COUNT).withColumn(
        "pool", F.expr(f"({POSITION} - 1) div {pool_pieces}")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), (POSITION, "ascending")])
        local_ids, offsets, capacities = np.array(
            pack_best_fit(pool["n_tokens"].to_pylist(), costs), np.int64
        ).T
        sequence_ids = pool["pool"].to_numpy() * pool_pieces + local_ids
        for name, values in (
            ("sequence_id", sequence_ids),
            ("offset", offsets),
            ("capacity", capacities),
        ):
            pool = pool.append_column(name, pa.array(values))
        return pool

    schema = (
        StructType(list(pools.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
        .add("capacity", "long")
    )
    return pools.groupBy("pool").applyInArrow(pack_pool, schema).drop("pool", POSITION)


def fill_sequences(docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build one row per planned sequence, with its ``capacity``, unpadded ``tokens``, ``doc_ids`` and ``offsets``."""
    piece = F.struct("token_start", "n_tokens")
    doc_spans = plan.groupBy(*ROW_KEY).agg(F.collect_set(piece).alias("cuts"))
    texts = join_on_row_key(select_with_row_key(docs).distinct(), doc_spans, "inner")

    def split_into_pieces(tokens: Column) -> Column:
        def slice_tokens(span: Column) -> Column:
            positions = F.sequence(
                span["token_start"], span["token_start"] + span["n_tokens"] - 1
            )
            return F.transform(positions, lambda position: tokens[position]).alias(
                "tokens"
            )

        return F.transform(
            "cuts",
            lambda span: F.struct(
                span["token_start"].alias("token_start"), slice_tokens(span)
            ),
        )

    tokenized = texts.withColumn("all_tokens", tokenizer.tokens(F.col("text")))
    pieces = tokenized.select(
        *ROW_KEY, F.inline(let(F.col("all_tokens"), split_into_pieces))
    )
    return (
        lookup_join(plan, pieces, [*ROW_KEY, "token_start"], match_nulls=True)
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
                "pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(pieces.tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (sequence, offset, capacity) for each of ``sizes``, which must be sorted in descending order.

    The cost per token of a new sequence counts only the tokens still left to pack, so the last sequences are not
    oversized.
    """
    used: list[int] = []
    by_free_space: list[tuple[int, int]] = []
    placements, remaining = [], sum(sizes)
    for size in sizes:
        best_fit = bisect_left(by_free_space, (size, 0))
        if best_fit < len(by_free_space):
            free, sequence = by_free_space.pop(best_fit)
        else:
            _, free = min(
                (cost / min(length, remaining), length)
                for length, cost in costs.items()
                if length >= size
            )
            sequence = len(used)
            used.append(0)
        placements.append((sequence, used[sequence]))
        used[sequence] += size
        remaining -= size
        insort(by_free_space, (free - size, sequence))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= n)[1]
        for n in used
    ]
    return [(sequence, offset, capacities[sequence]) for sequence, offset in placements]
