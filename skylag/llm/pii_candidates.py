"""Generate candidate PII spans and the features that distinguish them from order numbers, versions and the like."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.spans import find_matches


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex ``pattern`` whose matches are candidates of the given ``kind``.

    ``valid`` is a SQL predicate over the ``match`` and ``digits`` columns. Valid matches of a ``certain`` generator
    are treated as PII regardless of the model's score.
    """

    kind: str
    pattern: str
    valid: str = "true"
    certain: bool = False


_LUHN_SQL = """aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, value) -> total + if(value > 9, value - 9, value)) % 10 = 0"""
_MOD_97_SQL = """aggregate(
    split(replace(substr(match, 5) || left(match, 4), ' '), ''),
    0, (rest, symbol) -> (rest * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97) = 1"""
_AT = r"\x20?[\[({](?i:at)[\])}]\x20?"
_DOT = r"(?:\.|\x20?[\[({](?i:dot)[\])}]\x20?)"

# PII formats. Possessive quantifiers and lookbehinds keep matching linear-time on long character runs.
GENERATORS = {
    "email": CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
    ),
    "ip": CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(match, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        certain=True,
    ),
    "digit_run": CandidateGenerator(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        f"if(length(digits) BETWEEN 14 AND 19, {_LUHN_SQL}, false)",
        certain=True,
    ),
    "phone": CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(digits) BETWEEN 10 AND 15",
        certain=True,
    ),
    "spelled_email": CandidateGenerator(
        "email", rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
    ),
    "ip6": CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
    "grouped_card": CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}(?:[\x20.-]?[0-9]{4}){3}(?![0-9])",
        _LUHN_SQL,
    ),
    "grouped_phone": CandidateGenerator(
        "phone",
        r"\+[0-9]{1,3}[\x20.-]\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}\b",
    ),
    "national_phone": CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,11})(?:[\x20./-][0-9]{2,8}){0,4}+(?!\w)(?<=[0-9()\x20./-]{9})",
        "length(digits) BETWEEN 10 AND 11",
    ),
    "ssn": CandidateGenerator(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "match NOT RLIKE '^(000|666|9)'",
    ),
    "iban": CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?\b",
        _MOD_97_SQL,
    ),
}
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS.values()))
CERTAIN_KINDS = tuple(
    generator.kind for generator in GENERATORS.values() if generator.certain
)
# Prefilter: every generator requires one of these characters, so a text without any is scanned only once.
_TRIGGER_PATTERN = r"[0-9@:\[({]"

# Keywords that typically precede each kind of PII, and negative keywords that precede similar-looking non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|write|contact|reach",
    "ip": "ip|ipv6|host|client|login|connected|address",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
}
NEGATIVE_KEYWORDS = "order|invoice|tracking|serial|version|build|release|isbn|sku|part|ref|ticket|total|section|id|item"
CONTEXT_CHARS = 32


def generate_candidates(df: DataFrame) -> DataFrame:
    """Return one row per candidate in ``text``, with ``kind``, ``start``, ``end``, ``certain`` and ``features``.

    Candidates may overlap. All columns of ``df`` other than ``text``, including ``ROW_KEY``, are preserved.
    """

    def case_by_generator(build_expr) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("pattern") == name, build_expr(generator))
                for name, generator in GENERATORS.items()
            )
        )

    patterns = {name: generator.pattern for name, generator in GENERATORS.items()}
    matches = (
        find_matches(
            df.filter(F.col("text").rlike(_TRIGGER_PATTERN)), patterns, CONTEXT_CHARS
        )
        .withColumn("digits", F.regexp_replace("match", "[^0-9]+", ""))
        .withColumn("kind", case_by_generator(lambda generator: F.lit(generator.kind)))
        .withColumn(
            "valid", case_by_generator(lambda generator: F.expr(generator.valid))
        )
        .withColumn(
            "announced",
            case_by_generator(
                lambda generator: _is_preceded_by(CONTEXT_KEYWORDS[generator.kind])
            ),
        )
        .withColumn(
            "certain",
            F.col("valid")
            & case_by_generator(lambda generator: F.lit(generator.certain)),
        )
    )
    features = F.array(*(feature.cast("double") for feature in _features())).alias(
        "features"
    )
    return matches.select(
        *df.drop("text").columns, "kind", "start", "end", "certain", features
    )


def _is_preceded_by(keywords: str) -> Column:
    return F.col("before").rlike(rf"(?iU)\b(?:{keywords})\b[^\n0-9]*$")


def _features() -> list[Column]:
    match, digits, before, after = map(F.col, ("match", "digits", "before", "after"))
    format_features = [
        *(F.col("pattern") == name for name in GENERATORS),
        F.col("valid"),
        F.col("certain"),
        F.length(match),
        F.length(digits),
        F.ascii(digits),
        F.length(F.regexp_extract(match, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(match), "[0-9]+", 0)),
        *(
            F.regexp_count(match, F.lit(pattern))
            for pattern in (" ", "-", "[.]", ":", "[()]", "[A-Za-z]")
        ),
    ]
    context_features = [
        F.col("announced"),
        _is_preceded_by("|".join(CONTEXT_KEYWORDS.values())),
        _is_preceded_by(NEGATIVE_KEYWORDS),
        before.rlike(r"[0-9+)][\x20.-]?$"),
        before.rlike(r"[\w#$€£/]$"),
        after.rlike(r"^[\x20.,:-]?[0-9]"),
        after.rlike(r"^[\w%]"),
    ]
    return [*format_features, *context_features]
