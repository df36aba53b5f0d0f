"""Logging helpers for invalid input that jobs skip instead of failing on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_row_summary(df: DataFrame, description: str, max_examples: int = 10) -> int:
    """Return the row count of ``df``; if nonzero, log it with example rows sorted by the first two columns."""
    df = df.persist()
    try:
        example_rows = df.orderBy(*df.columns[:2]).take(max_examples)
        row_count = (
            df.count() if len(example_rows) == max_examples else len(example_rows)
        )
    finally:
        df.unpersist()
    if row_count:
        log.warning(
            "%s: %d, starting with %s",
            description,
            row_count,
            [tuple(row) for row in example_rows],
        )
    return row_count
