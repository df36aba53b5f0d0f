import pytest
from pyspark.sql import functions as F

from skylag.llm import documents as joins
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_edge_case_rows,
)


@pytest.mark.parametrize(
    ("bound", "join"),
    [(joins.HASHED_PARTITION_BYTES, "ShuffledHashJoin"), (1, "SortMergeJoin")],
)
def test_attach_results_uses_shuffled_hash_join_only_for_small_partitions(
    spark, tmp_path, monkeypatch, bound, join
):
    monkeypatch.setattr(joins, "HASHED_PARTITION_BYTES", bound)
    make_documents_df(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    joined_df = joins.attach_results(
        docs_df,
        joins.select_with_row_key(docs_df)
        .select(*joins.ROW_KEY, F.length("text").alias("size"))
        .distinct(),
    )
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(
        row["size"] for row in collect_and_check_passthrough(joined_df)
    ) == sorted(len(row[1] or "") for row in make_edge_case_rows())
