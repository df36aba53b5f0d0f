from random import Random

from pyspark.sql import functions as F

from skylag.llm.spans import redact_spans

SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"


def redact_reference(text, spans):
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def text_with_spans(seed):
    rng = Random(seed)
    length = rng.choice((1, 9, 1023, 1024, 1025, 2048, 5000))
    starts = sorted(rng.choices(range(length), k=rng.randrange(8)))
    spans = [
        (rng.choice("ab"), start, min(start + rng.choice((1, 3, 40, 1500)), length))
        for start in starts
    ]
    return "".join(rng.choices("xé🙂\n ", k=length)), spans


def test_redaction_matches_reference_for_nested_adjacent_and_dense_spans(spark):
    dense_spans_row = (
        "key " * 20_000,
        [("a", start, start + 3) for start in range(0, 80_000, 4)],
    )
    df = spark.createDataFrame(
        [("", []), dense_spans_row, *map(text_with_spans, range(200))], SCHEMA
    )
    for text, spans, redacted in df.select(
        "*", redact_spans(F.col("text"), F.col("spans"))
    ).collect():
        assert redacted == redact_reference(text, spans)
