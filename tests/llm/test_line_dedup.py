from collections import Counter
from pathlib import Path

import duckdb
import pytest

from skylag.llm import queries
from skylag.llm.definitions import load_query_sql
from skylag.llm.line_dedup import LineIndex, dedup_lines
from skylag.sources.journal import CommitLog
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, stopping


def remove_common_lines_reference(texts, min_documents):
    doc_lines = [(text or "").split("\n") for text in texts]
    keys = {
        line: line.encode().strip().lower() for lines in doc_lines for line in lines
    }
    doc_frequency = Counter(
        key for lines in doc_lines for key in set(map(keys.get, lines)) if key
    )
    return [
        "\n".join(line for line in lines if doc_frequency[keys[line]] < min_documents)
        for lines in doc_lines
    ]


def test_removes_lines_that_reach_document_frequency_threshold(spark):
    texts = [
        "Home\nfirst\n\nÉté\nhome\n",
        " HOME\t\r\nsecond\n\nété\ntwice\ntwice",
        "hOme",
        "\nÉté\n\xa0home\ntwice\nÄB",
        "Äb\n",
        "Äb",
    ]
    rows = [
        *make_document_rows(texts),
        *make_edge_case_rows(),
        (None, "home\nleft", None, None),
    ]
    actual = collect_and_check_passthrough(
        dedup_lines(make_documents_df(spark, rows, "n_lines"), min_documents=3)
    )
    expected = remove_common_lines_reference([row[1] for row in rows], 3)
    assert expected[:4] == [
        "first\n\nÉté\n",
        "second\n\nété\ntwice\ntwice",
        "",
        "\nÉté\n\xa0home\ntwice",
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"]) for row in actual
    ) == Counter(
        (row[0], text, (row[1] or "").count("\n") + 1)
        for row, text in zip(rows, expected)
    )
    assert [row["dropped_lines"] for row in actual if row["doc_id"] == 0] == [[0, 4]]


def test_counts_accumulate_across_batches_and_levels(spark):
    texts = [f"ten times {i // 10}\nnine times {i // 9}" for i in range(450)]
    actual = collect_and_check_passthrough(
        dedup_lines(make_documents_df(spark, make_document_rows(texts)))
    )
    assert all(row["text"] == f"nine times {row['doc_id'] // 9}" for row in actual)


def test_index_compacts_resumes_and_stops_counting_at_threshold(spark, store):
    batches = [
        ["menu\nrare", "menu\na"],
        ["menu\nb", "late\nc"],
        ["menu\nlate", "menu\nlate\nrare"],
    ]
    first_df, second_df, third_df = (
        make_documents_df(spark, make_document_rows(texts)) for texts in batches
    )
    index = LineIndex(spark, store, min_documents=3, fanout=2)
    index.add(first_df, 0)
    index.add(second_df, 1)
    assert [len(level) for level in index.levels] == [0, 1]
    assert {path.name for path in Path(store).iterdir()} == {
        "_journal",
        *index.levels[1],
    }
    with stopping(CommitLog, "publish"):
        index.add(third_df, 2)

    reopened = LineIndex(spark, store, min_documents=3, fanout=2)
    reopened.add(first_df, 0)
    reopened.add(third_df, 2)
    (latest_segment,) = reopened.levels[0]
    assert sorted(
        row["n_documents"]
        for row in spark.read.parquet(f"{store}/{latest_segment}").collect()
    ) == [1, 2]
    assert sorted(
        row["text"] for row in collect_and_check_passthrough(reopened.strip(third_df))
    ) == ["", "rare"]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="counts up to 3"):
        LineIndex(spark, store, min_documents=4)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, []), batches=2, fanout=2).count() == 0


def test_line_dedup_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_query_sql("line_dedup")).to_arrow_table()
    assert_same_rows(queries.line_dedup(spark, medium_data), expected)
