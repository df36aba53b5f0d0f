"""End-to-end CLI tests in which each command reads the previous one's output. The credential and email are fake."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from skylag.llm.cli import main
from skylag.llm.html_training_set import generate_training_pages
from skylag.llm.pii_training_set import generate_training_texts
from tests.llm.corpus import make_documents_df, make_document_rows, generate_text


@pytest.fixture
def run(tmp_path):
    def run_and_read_output(command, source, target, *options):
        main(
            [
                command,
                f"{tmp_path}/{source}",
                f"{tmp_path}/{target}",
                *map(str, options),
            ]
        )
        return pq.read_table(tmp_path / target).to_pylist()

    return run_and_read_output


def get_ordered_texts(rows):
    return [row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_saved_models_extract_and_redact(spark, tmp_path, run):
    article = generate_text(0, 40)
    html = f"<nav><a>Home</a></nav><article><p>{article} mail jo@example.com token=k3Jd9vQx7LmZ</p></article>"
    spark.createDataFrame(
        [(1, "web", html)], "page_id bigint, source string, html string"
    ).write.save(f"{tmp_path}/in")
    generate_training_pages(spark, 100).write.parquet(f"{tmp_path}/labelled_pages")
    generate_training_texts(spark, 300).write.parquet(f"{tmp_path}/labelled_texts")
    main(["train-extractor", f"{tmp_path}/labelled_pages", f"{tmp_path}/extractor"])
    main(["train-pii", f"{tmp_path}/labelled_texts", f"{tmp_path}/trees"])

    run("extract", "in", "articles", "--model", tmp_path / "extractor")
    run("pii", "articles", "impersonal", "--model", tmp_path / "trees")
    assert get_ordered_texts(run("secrets", "impersonal", "harmless")) == [
        f"{article} mail <EMAIL> <ASSIGN>"
    ]


def test_documents_are_filtered_shuffled_and_packed(spark, tmp_path, run):
    first = generate_text(0, 40)
    second = generate_text(1, 40)
    passage = generate_text("passage", 30)
    item = generate_text("item", 30)
    raw_texts = [
        f"Menu\n{first} ({passage})",
        f"Menu\n{second} [{passage}]",
        first.replace(" ", "  "),
        item,
        "too short",
    ]
    make_documents_df(spark, make_document_rows(raw_texts)).write.parquet(
        f"{tmp_path}/in"
    )
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )

    assert len(run("quality", "in", "usual")) == 4
    assert len(run("near-duplicates", "usual", "originals", "--threshold", 0.5)) == 3
    assert (
        len(
            run(
                "decontaminate",
                "originals",
                "clean",
                "--benchmark",
                tmp_path / "benchmark",
            )
        )
        == 2
    )
    run("lines", "clean", "own_lines", "--min-documents", 2)
    run("passages", "own_lines", "own", "--min-bytes", 100)
    assert get_ordered_texts(run("shard", "own", "shards", "--shards", 2)) == [
        f"{first} ()",
        f"{second} []",
    ]
    (sequence,) = run("pack", "shards", "sequences")
    assert (sequence["capacity"], sorted(sequence["doc_ids"])) == (512, [0, 1])


def test_line_index_persists_across_runs_and_output_is_not_overwritten(
    spark, tmp_path, run
):
    make_documents_df(spark, make_document_rows(["Menu\nfirst"])).write.parquet(
        f"{tmp_path}/monday"
    )
    make_documents_df(spark, make_document_rows(["Menu\nsecond"])).write.parquet(
        f"{tmp_path}/tuesday"
    )
    options = ("--index", tmp_path / "index", "--min-documents", 2, "--batch")
    assert get_ordered_texts(run("lines-batch", "monday", "first", *options, 1)) == [
        "Menu\nfirst"
    ]
    assert get_ordered_texts(run("lines-batch", "tuesday", "second", *options, 2)) == [
        "second"
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("lines-batch", "tuesday", "first", *options, 2)


def test_repetition_removal_encoding_round_trip_and_negative_mining(
    spark, tmp_path, run
):
    make_documents_df(
        spark, make_document_rows(["Go on" + " and on" * 9])
    ).write.parquet(f"{tmp_path}/in")
    run("loops", "in", "short")
    assert "text" not in run("encode", "short", "ids")[0]
    assert get_ordered_texts(run("decode", "ids", "back")) == ["Go on and"]
    rows = [(0, [1.0], "a"), (1, [1.0], "a"), (2, [0.5], "b")]
    spark.createDataFrame(
        rows, "vec_id int, embedding array<float>, label string"
    ).write.parquet(f"{tmp_path}/vectors")
    assert [
        row["negative_id"]
        for row in run("negatives", "vectors", "triples", "--anchors", "vec_id = 0")
    ] == [2]
