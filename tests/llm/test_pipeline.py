import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skylag.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    perturb_text,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

BENCHMARK_ITEM = generate_text("item", 30)


def make_corpus_folder(spark, path, rows):
    make_documents_df(spark, rows, "kept", "leaks").write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    texts = [
        *(
            f"All rights reserved\n{generate_text(seed, 100 + seed)}"
            for seed in range(40)
        ),
        # Deliberately corrupted synthetic text.
        generate_text("junk", 100).replace(" ", "### "),
        perturb_text(generate_text(30, 130), 150, seed=1),
        f"{generate_text('before', 50)} {BENCHMARK_ITEM} {generate_text('after', 50)}",
    ]
    corpus_dir = make_corpus_folder(
        spark, tmp_path, [*make_document_rows(texts), *make_edge_case_rows()]
    )
    docs_df, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs_df = docs_df.select("doc_id").collect(), materialize(
            stage(spark, docs_df, corpus_dir)
        )
        dropped_ids[name] = Counter(row[0] for row in input_rows) - Counter(
            row[0] for row in docs_df.select("doc_id").collect()
        )
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert dropped_ids == {
        "quality_rules": Counter([40, 9000, 9001, 9002, None]),
        "line_dedup": Counter(),
        "jaccard_join": Counter([41, 9004]),
        "decontamination": Counter([42]),
    }
    assert docs_df.filter("doc_id = 0").select("text", "n_chars").first() == (
        generate_text(0, 100),
        len(generate_text(0, 100)),
    )
    first_chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).filter(
        "token_start = 0"
    )
    assert Counter(first_chunks_df.select("doc_id").collect()) == Counter(
        docs_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("line_dedup", []),
        ("jaccard_join", [9001, 9002, None, 9004]),
        ("decontamination", []),
        ("packing", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, gone
):
    corpus_dir = make_corpus_folder(spark, tmp_path, make_edge_case_rows())
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    retained_ids = Counter(
        row["doc_id"]
        for row in result_df.toArrow().to_pylist()
        if not row.get("token_start")
    )
    assert retained_ids + Counter(gone) == Counter(
        row[0] for row in make_edge_case_rows()
    )


def test_written_sequences_decode_to_retained_documents(spark, tmp_path):
    bodies = [generate_text(seed, 100 + seed) for seed in range(12)]
    corpus_dir = make_corpus_folder(
        spark,
        tmp_path,
        make_document_rows(
            f"All rights reserved\n{body}" for body in (*bodies, bodies[0])
        ),
    )
    corpus_pipeline.write_training_set(spark, corpus_dir, f"{tmp_path}/out")
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    decoded = [
        chunk
        for row in read_stored_rows(tmp_path / "out", "sequences")
        for chunk in zip(
            row["doc_ids"],
            tokenizer.decode(row["tokens"], False).split("<|endoftext|>"),
        )
    ]
    retained_docs = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tmp_path / "out", "documents")
    ]
    assert sorted(decoded) == sorted(retained_docs) == list(enumerate(bodies))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_corpus_folder(spark, tmp_path, [])).collect()
        == []
    )
