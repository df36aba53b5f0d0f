"""Run text corpus preprocessing steps. Each command reads a Parquet table and writes to a path that must not exist."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.decontamination import find_leaks
from skylag.llm.hard_negatives import mine_hard_negatives
from skylag.llm.html_extraction import (
    extract_main_text,
    load_extractor,
    save_extractor,
    train_extractor,
)
from skylag.llm.html_training_set import generate_training_pages
from skylag.llm.jaccard_join import JaccardJoin
from skylag.llm.line_dedup import LineIndex, dedup_lines
from skylag.llm.packing import (
    DEFAULT_LENGTHS,
    fill_sequences,
    plan_sequences,
    compute_training_costs,
)
from skylag.llm.periodic_runs import collapse_runs
from skylag.llm.pii import PiiModel, train_pii_model
from skylag.llm.pii_training_set import generate_training_texts
from skylag.llm.quality import evaluate_quality
from skylag.llm.secret_scan import redact_secrets, scan_secrets
from skylag.llm.sentence_pieces import SentencePieceTokenizer
from skylag.llm.sharding import write_shards
from skylag.llm.substring_dedup import dedup_substrings
from skylag.llm.tokens import Tokenizer
from skylag.session import build_session, materialize, scratch_scope


def learn_extraction(labelled: DataFrame, args: Namespace) -> None:
    """Train and save the extractor on HTML pages labelled with their main text."""
    save_extractor(labelled.sparkSession, train_extractor(labelled), args.output)


def learn_personal_data(labelled: DataFrame, args: Namespace) -> None:
    """Train and save the PII model on texts labelled with PII spans."""
    train_pii_model(labelled).save(labelled.sparkSession, args.output)


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of each HTML page as a document."""
    spark = pages.sparkSession
    model = (
        load_extractor(spark, args.model)
        if args.model
        else train_extractor(generate_training_pages(spark))
    )
    return (
        extract_main_text(pages, model)
        .withColumn("doc_id", F.col("page_id"))
        .drop("page_id", "html")
    )


def keep_usual(docs: DataFrame, args: Namespace) -> DataFrame:
    """Filter out documents whose statistics are outliers for their language and source."""
    return evaluate_quality(docs).filter("kept").drop("kept", "base_failed")


def hide_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Redact credentials, ignoring placeholders and widely copied examples."""
    return redact_secrets(scan_secrets(docs, args.owner, args.repository))


def hide_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Redact personally identifiable information (PII)."""
    spark = docs.sparkSession
    return (
        PiiModel.load(spark, args.model)
        if args.model
        else train_pii_model(generate_training_texts(spark))
    ).redact(docs)


def strip_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove lines that are duplicated across many documents."""
    return dedup_lines(docs, args.min_documents)


def strip_batch(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add a batch to a persistent line index, then remove lines from the batch that meet the frequency threshold."""
    index = LineIndex(docs.sparkSession, args.index, args.min_documents)
    index.add(docs, args.batch)
    return index.strip(docs)


def strip_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove long substrings that occur more than once."""
    return dedup_substrings(docs, args.min_bytes).drop("kept_bytes")


def strip_loops(docs: DataFrame, args: Namespace) -> DataFrame:
    """Collapse consecutive repeats of a word sequence to the first occurrence."""
    return collapse_runs(docs, args.min_repeats, args.min_words)


def keep_originals(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return JaccardJoin(args.threshold).deduplicate(docs)


def keep_uncontaminated(docs: DataFrame, args: Namespace) -> DataFrame:
    """Filter out documents that contain a benchmark item."""
    return (
        find_leaks(docs, docs.sparkSession.read.parquet(args.benchmark))
        .filter(F.size("leaks") == 0)
        .drop("leaks")
    )


def shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle the documents into shards of equal row counts."""
    write_shards(docs, args.output, args.shards, args.seed)


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack the tokens into training sequences."""
    tokenizer = Tokenizer(docs.sparkSession, args.vocabulary)
    return fill_sequences(
        docs,
        materialize(
            plan_sequences(docs, tokenizer, compute_training_costs(args.lengths))
        ),
        tokenizer,
    )


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode each text as SentencePiece token IDs."""
    return SentencePieceTokenizer(docs.sparkSession, args.model).encode(docs)


def decode(encoded: DataFrame, args: Namespace) -> DataFrame:
    """Decode SentencePiece token IDs back to text."""
    return (
        SentencePieceTokenizer(encoded.sparkSession, args.model)
        .decode(encoded)
        .drop("ids")
    )


def mine_negatives(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from labelled embeddings."""
    return mine_hard_negatives(
        embeddings,
        F.expr(args.anchors),
        args.positives,
        args.negatives,
        tuple(args.window),
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m skylag.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[DataFrame, Namespace], DataFrame | None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output")
        subparser.set_defaults(action=action)
        return subparser

    add_command("train-extractor", learn_extraction)
    add_command("train-pii", learn_personal_data)
    for subparser in (
        add_command("extract", extract),
        add_command("pii", hide_personal_data),
    ):
        subparser.add_argument(
            "--model",
            help="a saved model; by default one is trained on made-up examples",
        )
    add_command("quality", keep_usual)

    secrets_parser = add_command("secrets", hide_secrets)
    secrets_parser.add_argument("--owner", default="source", metavar="COLUMN")
    secrets_parser.add_argument("--repository", default="doc_id", metavar="COLUMN")

    lines_parser = add_command("lines", strip_lines)
    batch_parser = add_command("lines-batch", strip_batch)
    for subparser in (lines_parser, batch_parser):
        subparser.add_argument("--min-documents", type=int, default=10)
    batch_parser.add_argument("--index", required=True, metavar="FOLDER")
    batch_parser.add_argument(
        "--batch",
        required=True,
        type=int,
        help="a rising number; a repeated one is not counted again",
    )

    add_command("passages", strip_passages).add_argument(
        "--min-bytes", type=int, default=400
    )
    add_command("near-duplicates", keep_originals).add_argument(
        "--threshold", type=float, default=JaccardJoin.threshold
    )
    add_command("decontaminate", keep_uncontaminated).add_argument(
        "--benchmark", required=True, metavar="TABLE"
    )

    shard_parser = add_command("shard", shard)
    shard_parser.add_argument("--shards", type=int, default=16)
    shard_parser.add_argument("--seed", type=int, default=0)

    pack_parser = add_command("pack", pack)
    pack_parser.add_argument(
        "--vocabulary",
        help="a file in tiktoken's rank format; by default from $TOKENIZER_DIR",
    )
    pack_parser.add_argument("--lengths", type=int, nargs="+", default=DEFAULT_LENGTHS)

    loops_parser = add_command("loops", strip_loops)
    loops_parser.add_argument("--min-repeats", type=int, default=4)
    loops_parser.add_argument("--min-words", type=int, default=6)

    for subparser in (add_command("encode", encode), add_command("decode", decode)):
        subparser.add_argument(
            "--model", help="a SentencePiece model file; by default from $TOKENIZER_DIR"
        )

    negatives_parser = add_command("negatives", mine_negatives)
    negatives_parser.add_argument(
        "--anchors",
        required=True,
        metavar="CONDITION",
        help='in SQL, such as "vec_id < 1000"',
    )
    negatives_parser.add_argument("--positives", type=int, default=5)
    negatives_parser.add_argument("--negatives", type=int, default=10)
    negatives_parser.add_argument(
        "--window",
        type=int,
        nargs=2,
        default=(30, 90),
        help="in percent of the positive's score",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result = args.action(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)
