import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from skylag.llm import queries
from skylag.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    SCHEMA,
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    read_stored_rows,
)

ROWS = make_document_rows(f"text {i}" for i in range(1003))


def check_shards_and_get_ids(rows, n_shards):
    """Assert slots are contiguous and shard sizes differ by at most one, then return doc IDs in (shard, slot) order."""
    shard_sizes = [
        sum(row["shard"] == shard for row in rows) for shard in range(n_shards)
    ]
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert [row["slot"] for row in rows] == [
        slot for size in shard_sizes for slot in range(size)
    ]
    return [row["doc_id"] for row in rows]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(counts) == 6 and all(880 < count < 1120 for count in counts.values())


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(docs_df, seed):
        return check_shards_and_get_ids(
            collect_and_check_passthrough(
                shuffle_into_shards(docs_df, 7, seed, bucket_bytes=20_000)
            ),
            7,
        )

    baseline_ids = get_shuffled_ids(make_documents_df(spark, ROWS), 1)
    assert sorted(baseline_ids) == list(range(1003))
    assert abs(np.corrcoef(baseline_ids, range(1003))[0, 1]) < 0.12
    assert (
        get_shuffled_ids(make_documents_df(spark, ROWS[::-1]).repartition(5), 1)
        == baseline_ids
    )
    assert get_shuffled_ids(make_documents_df(spark, ROWS), 2) != baseline_ids


def test_preserves_edge_case_rows_and_spreads_duplicates_across_shards(spark, store):
    rows = [*ROWS, *make_edge_case_rows(), *[(-1, "again", "en", "web")] * 500]
    sharded_rows = collect_and_check_passthrough(
        write_shards(
            make_documents_df(spark, rows, "shard", "slot"),
            store,
            4,
            bucket_bytes=40_000,
        )
    )
    check_shards_and_get_ids(sharded_rows, 4)
    assert Counter(
        tuple(row[name] for name in SCHEMA.names) for row in sharded_rows
    ) == Counter(rows)
    assert all(
        90 < count < 160
        for count in Counter(
            row["shard"] for row in sharded_rows if row["doc_id"] == -1
        ).values()
    )
    assert len(list(Path(store).glob("shard=*"))) == 4
    with pytest.raises(Exception, match="already exists"):
        write_shards(make_documents_df(spark, ROWS), store)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, store, n_rows):
    assert sorted(
        check_shards_and_get_ids(
            collect_and_check_passthrough(
                write_shards(make_documents_df(spark, ROWS[:n_rows]), store)
            ),
            16,
        )
    ) == list(range(n_rows))


def test_shuffled_shards_query_reports_document_sizes_and_checksums(spark, small_data):
    sharded_rows = queries.shuffled_shards(spark, small_data).collect()
    check_shards_and_get_ids(sharded_rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(small_data, "documents")
    }
    assert sorted(row[:3] for row in sharded_rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
