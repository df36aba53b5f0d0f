"""Detect credentials and classify them by ownership.

An example key from documentation appears under many unrelated owners, whereas a leaked key appears only under the
owner who leaked it. Every candidate is therefore hashed, and distinct repositories and owners are counted per hash
across the whole corpus. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.documents import (
    ROW_KEY,
    attach_results,
    select_with_row_key,
    text_or_empty,
)
from skylag.llm.spans import find_matches, redact_spans, collect_spans_by_document
from skylag.operators.joins import lookup_join
from skylag.session import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one credential format.

    The secret is capture group ``group`` of ``pattern`` and must have at least ``min_length`` characters. Matches of
    ``certain`` rules are always reported.
    """

    pattern: str
    min_length: int
    group: int = 0
    certain: bool = False


# Credential formats by kind. Their order breaks ties between spans with the same start.
RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        certain=True,
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]+", min_length=16, certain=True),
    "hex": SecretRule(r"[0-9a-f]{32,}+", min_length=32, certain=True),
    "vendor": SecretRule(
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_)[\w-]+",
        20,
    ),
    "jwt": SecretRule(r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]+", min_length=40),
    "bearer": SecretRule(r"Bearer\x20++([\w.~+/=-]+)", min_length=16, group=1),
    "url_password": SecretRule(r"://[^\s:/@]++:([^\s/@]++)@", min_length=8, group=1),
    "private_key": SecretRule(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        min_length=40,
        group=1,
    ),
    "random": SecretRule(
        r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]{32})(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])[A-Za-z0-9]+",
        32,
    ),
}
CERTAIN_KINDS = tuple(kind for kind, rule in RULES.items() if rule.certain)

# Common placeholder values that readers are expected to replace with their own secret.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|123456789|^[$<{]"
MIN_ENTROPY_BITS = 2.75


def find_secret_candidates(
    docs: DataFrame, owner_col: str = "source", repository_col: str = "doc_id"
) -> DataFrame:
    """Return each match of ``RULES`` with its owner, repository, SHA-256 fingerprint and ``looks_live`` flag.

    A secret looks live if it has high entropy and is not a known placeholder. Plaintext secrets are excluded, so the
    result can be stored.
    """
    keyed_docs = select_with_row_key(
        docs, F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository")
    )
    matches = find_matches(
        keyed_docs, {kind: rule.pattern for kind, rule in RULES.items()}
    )
    secret = F.col("secret")
    return (
        matches.withColumn(
            "secret",
            F.coalesce(*(_extract_secret(kind, rule) for kind, rule in RULES.items())),
        )
        .filter(secret.isNotNull())
        .select(
            *ROW_KEY,
            "owner",
            "repository",
            F.col("pattern").alias("kind"),
            "start",
            "end",
            F.sha2(secret, 256).alias("fingerprint"),
            (
                (_entropy(secret) >= MIN_ENTROPY_BITS)
                & ~secret.rlike(PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )
    )


def classify_ownership(
    candidates: DataFrame, min_example_owners: int = 3, min_example_repos: int = 5
) -> DataFrame:
    """Count the distinct owners and repositories per fingerprint and assign a ``verdict``.

    The verdict is ``example`` if both counts reach their thresholds, ``placeholder`` if ``looks_live`` is false,
    ``live`` if there is a single owner, and ``shared`` otherwise. Counts use map-side aggregation, so a value that
    appears in every document does not cause skew.
    """
    occurrences = candidates.select(
        "fingerprint", "looks_live", "owner", "repository"
    ).distinct()
    by_owner = occurrences.groupBy("fingerprint", "looks_live", "owner").count()
    counts = by_owner.groupBy("fingerprint", "looks_live").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= min_example_owners)
            & (F.col("n_repositories") >= min_example_repos),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return counts.select(
        "fingerprint", "n_owners", "n_repositories", verdict.alias("verdict")
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Add ``secrets``, an array of spans (kind, start, end, fingerprint, n_owners, n_repositories, verdict) per text.

    Matches of ``CERTAIN_KINDS`` are reported regardless of verdict. Matches of the less precise rules are reported
    only if ``live`` or ``shared``; see :func:`classify_ownership`. ``owner_col`` and ``repository_col`` are columns
    of ``docs``.

    Null or empty text yields an empty array. Text is never truncated. All null owners count as one owner, and
    likewise for repositories. Duplicate rows get the same array and are counted once. Empty input yields empty
    output. Other columns pass through, and an existing ``secrets`` column is replaced.
    """
    candidates = materialize(find_secret_candidates(docs, owner_col, repository_col))
    classified = lookup_join(
        candidates,
        classify_ownership(candidates, min_example_owners, min_example_repos),
        ["fingerprint"],
    )
    reported = classified.filter(
        F.col("kind").isin(*CERTAIN_KINDS) | F.col("verdict").isin("live", "shared")
    )
    detail_cols = ("fingerprint", "n_owners", "n_repositories", "verdict")
    scanned_docs = attach_results(
        docs, collect_spans_by_document(reported, list(RULES), detail_cols, "secrets")
    )
    return scanned_docs.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    scanned_docs: DataFrame, verdicts: Collection[str] = ("live", "shared")
) -> DataFrame:
    """Replace spans with the given ``verdicts`` in the output of :func:`scan_secrets` with tags like ``<VENDOR>``.

    By default, examples and placeholders are not redacted. Null text becomes an empty string.
    """
    spans_to_redact = F.filter("secrets", lambda span: span["verdict"].isin(*verdicts))
    return scanned_docs.withColumn(
        "text", redact_spans(text_or_empty(), spans_to_redact)
    )


def _extract_secret(kind: str, rule: SecretRule) -> Column:
    secret = (
        F.regexp_extract("match", rule.pattern, rule.group)
        if rule.group
        else F.col("match")
    )
    return F.when(
        (F.col("pattern") == kind) & (F.length(secret) >= rule.min_length), secret
    )


def _entropy(secret: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""
    probabilities = F.transform(
        F.array_distinct(F.split(secret, "")),
        lambda character: 1 - F.length(F.replace(secret, character)) / F.length(secret),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
