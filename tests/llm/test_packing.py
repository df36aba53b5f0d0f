import base64
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from skylag.llm import queries
from skylag.llm.packing import (
    pack_best_fit,
    fill_sequences,
    plan_sequences,
    compute_training_costs,
)
from skylag.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN, Tokenizer
from skylag.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def encoding():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer, encoding):
    rng = Random(0)
    parts = (
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "a",
        "é",
        "'s",
        "1",
        "🙂",
        ".",
        "<|endoftext|>",
    )
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)]
    texts += [
        "abc" * 40_000,
        "漢字" * 20_000,
        "\n" * 90_000 + "x",
        base64.b64encode(rng.randbytes(9000)).decode(),
    ]
    text = F.col("text")
    for row in (
        make_documents_df(spark, make_document_rows(texts))
        .select(text, tokenizer.tokens(text), tokenizer.count(text))
        .collect()
    ):
        assert row[1] == [*encoding.encode_ordinary(row[0]), tokenizer.end_of_text]
        assert row[2] == len(row[1])


def test_encodes_whitespace_run_exceeding_tiktoken_regex_limit(
    spark, tokenizer, encoding
):
    (tokens,) = (
        spark.range(1)
        .select(tokenizer.tokens(F.repeat(F.lit("\n"), 1_200_000)))
        .first()
    )
    assert tokens == [
        *encoding.encode_ordinary("\n" * 1000) * 1200,
        tokenizer.end_of_text,
    ]


def test_best_fit_uses_tightest_bin_opens_cheapest_and_shrinks_capacity():
    assert pack_best_fit([7, 5, 4, 1, 1], {10: 10}) == [
        (0, 0, 10),
        (1, 0, 10),
        (1, 5, 10),
        (1, 9, 10),
        (0, 7, 10),
    ]
    assert pack_best_fit([6, 3, 3], {4: 4, 8: 100}) == [(0, 0, 8), (1, 0, 4), (2, 0, 4)]
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10}) == [(0, 0, 6), (1, 0, 6), (2, 0, 6)]
    assert pack_best_fit([5, 5, 5], {6: 7, 10: 10}) == [
        (0, 0, 10),
        (0, 5, 10),
        (1, 0, 6),
    ]


def test_mixed_length_packing_costs_less_than_fixed_max_length():
    rng, costs = Random(0), compute_training_costs()
    sizes = sorted(
        (min(int(rng.lognormvariate(6, 1)) + 1, 8192) for _ in range(4096)),
        reverse=True,
    )
    mixed, fixed = (
        {
            sequence_id: capacity
            for sequence_id, _, capacity in pack_best_fit(sizes, cost_table)
        }
        for cost_table in (costs, {8192: 1})
    )
    assert sum(sizes) / sum(mixed.values()) > 0.99
    assert sum(map(costs.get, mixed.values())) < 0.97 * sum(
        map(costs.get, fixed.values())
    )


def test_packing_round_trips_every_token_exactly_once(spark, tokenizer, encoding):
    texts = [
        *(generate_text(seed, seed) for seed in range(150)),
        "x" * 9000 + " " * 9000,
    ]
    rows = [*make_document_rows(texts), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows, "offset", "n_tokens")
    costs = compute_training_costs((64, 256, 1024), 8, 4096)
    plan_df = materialize(plan_sequences(docs_df, tokenizer, costs, pool_pieces=100))
    sequences = {
        row["sequence_id"]: row
        for row in fill_sequences(docs_df, plan_df, tokenizer).collect()
    }
    assert all(
        row["capacity"] == min(n for n in costs if n >= len(row["tokens"]))
        for row in sequences.values()
    )

    chunks = plan_df.orderBy("token_start").collect()
    tokens = defaultdict(dict)
    for chunk in chunks:
        chunk_tokens = sequences[chunk["sequence_id"]]["tokens"][
            chunk["offset"] : chunk["offset"] + chunk["n_tokens"]
        ]
        tokens[chunk["doc_id"], chunk["row_hash"]][chunk["token_start"]] = chunk_tokens
    assert sum(chunk["n_tokens"] for chunk in chunks) == sum(
        len(row["tokens"]) for row in sequences.values()
    )
    doc_keys = [
        (chunk["doc_id"], chunk["row_hash"])
        for chunk in chunks
        if chunk["token_start"] == 0
    ]
    decoded = Counter(
        (key[0], encoding.decode(sum(tokens[key].values(), [])[:-1]))
        for key in doc_keys
    )
    assert decoded == Counter((row[0], row[1] or "") for row in rows)

    reordered_plan_df = plan_sequences(
        make_documents_df(spark, rows[::-1]).repartition(4),
        tokenizer,
        costs,
        pool_pieces=100,
    )
    assert Counter(reordered_plan_df.collect()) == Counter(chunks)


def test_packed_sequences_query_matches_reference_best_fit(spark, encoding, small_data):
    token_counts = [
        len(encoding.encode_ordinary(row["text"])) + 1
        for row in read_stored_rows(small_data, "documents")
    ]
    sizes = sorted(
        (
            min(total - start, 8192)
            for total in token_counts
            for start in range(0, total, 8192)
        ),
        reverse=True,
    )
    costs, bins = compute_training_costs(), []
    for i, size in enumerate(sizes):
        if candidate_bins := [
            (length, chunk_sizes)
            for length, chunk_sizes in bins
            if sum(chunk_sizes) + size <= length
        ]:
            min(candidate_bins, key=lambda sequence: sequence[0] - sum(sequence[1]))[
                1
            ].append(size)
        else:
            remaining_tokens = sum(sizes[i:])
            cost_per_token = {
                length: cost / min(length, remaining_tokens)
                for length, cost in costs.items()
                if length >= size
            }
            bins.append((min(cost_per_token, key=cost_per_token.get), [size]))

    packed = defaultdict(list)
    for chunk in (
        queries.packed_sequences(spark, small_data)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        packed[chunk["sequence_id"], chunk["capacity"]].append(chunk["n_tokens"])
    expected = [
        (min(length for length in costs if length >= sum(chunk_sizes)), chunk_sizes)
        for _, chunk_sizes in bins
    ]
    assert [
        (capacity, chunk_sizes) for (_, capacity), chunk_sizes in packed.items()
    ] == expected


def test_empty_input_returns_no_rows(spark, tokenizer):
    empty_df = make_documents_df(spark, [])
    assert (
        fill_sequences(
            empty_df, plan_sequences(empty_df, tokenizer), tokenizer
        ).collect()
        == []
    )
