"""Synthetic training data for the PII model, for users without labelled texts of their own.

Every value is randomly generated to avoid storing real PII in a training set.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template placeholders: # is a digit, ~ is a hex digit and ? is a word.
# Formats that are PII regardless of context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "?@?.com",
        "?.?##@?.example.org",
        "?+?@mail#.?.net",
        "? [at] ? [dot] com",
        "?.?(at)?.org",
    ),
    "ip": (
        "1##.##.1##.#",
        "##.20#.#.##",
        "2~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~",
        "2001:~~~::~~~~:~~",
    ),
    "card": (
        "4###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+44 ## #### ####",
        "+49##########",
        "+1-###-###-####",
        "(2##) ###-####",
    ),
    "ssn": ("1##-##-####", "5##-##-####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00NWBK##############",
        "ES00######################",
    ),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "card": ("4### #### #### ####", "5###############"),
    "phone": (
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0### #######",
        "##########",
        "### ### ####",
    ),
}
# Formats of numbers that resemble PII but are not.
HARD_NEGATIVE_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "############",
    "##########",
    "#############",
    "978-#-###-#####-#",
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/20##",
    "1#:3#:0#",
    "~~:~~:~~:~~:~~:~~",
    "### ### ###",
    "#.##.4###.##",
    "19##-20##",
    "## ## ## ## ## ## ##",
    "3.##############",
    "#########",
    "AB## #### #### ####",
)
PII_PREFIXES = {
    "email": ("email ", "Write to ", "contact: ", "E-Mail: "),
    "ip": ("IP ", "connected from ", "client address ", "host="),
    "card": ("card ", "Visa ", "credit card number: ", "carte ", "Tarjeta: "),
    "phone": ("call ", "Phone: ", "Tel. ", "call me at ", "mobile ", "Telefon "),
    "ssn": ("SSN ", "social security number: "),
    "iban": ("IBAN ", "transfer to account "),
}
NON_PII_PREFIXES = (
    "order ",
    "Invoice #",
    "tracking number ",
    "serial ",
    "version ",
    "ISBN ",
    "ref: ",
    "total $",
    "id=",
)


def generate_training_texts(
    spark: SparkSession, n_texts: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate texts containing PII and hard negatives, as ``doc_id``, ``text`` and ``spans`` (kind, start, end)."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_labelled_text(Random(f"{seed}/{doc_id}"))
                    for doc_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "text": texts,
                    "spans": pa.array(spans, pa.list_(span_type)),
                }
            )

    schema = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return spark.range(n_texts).mapInArrow(generate_batches, schema)


def _generate_labelled_text(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, prefix, value = _generate_value(rng)
        text += _filled("? " * rng.choice((0, 3, 6, 9, 12)), rng) + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ". ", ", ", ".\n", "! "))
    return text, spans


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, prefix, value)`` tuple, where ``kind`` is None for a negative example."""
    draw = rng.random()
    if draw < 0.45:
        kind = rng.choice(list(UNAMBIGUOUS_FORMATS))
        value = _with_check_digits(
            kind, _filled(rng.choice(UNAMBIGUOUS_FORMATS[kind]), rng)
        )
        return kind, rng.choice(("", rng.choice(PII_PREFIXES[kind]))), value
    kind = rng.choice(list(AMBIGUOUS_FORMATS))
    if draw < 0.55:
        return (
            kind,
            rng.choice(PII_PREFIXES[kind]),
            _filled(rng.choice(AMBIGUOUS_FORMATS[kind]), rng),
        )
    if draw < 0.65:
        templates = (*AMBIGUOUS_FORMATS[kind], *UNAMBIGUOUS_FORMATS["ssn"])
        return None, rng.choice(NON_PII_PREFIXES), _filled(rng.choice(templates), rng)
    return (
        None,
        rng.choice(("", "", rng.choice(NON_PII_PREFIXES))),
        _filled(rng.choice(HARD_NEGATIVE_FORMATS), rng),
    )


def _filled(template: str, rng: Random) -> str:
    alphabets = {
        "#": string.digits,
        "~": "0123456789abcdef",
        "?": string.ascii_lowercase,
    }
    parts = (
        rng.choices(
            alphabets.get(char, char), k=rng.randint(4, 8) if char == "?" else 1
        )
        for char in template
    )
    return "".join(map("".join, parts))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"
    return value
