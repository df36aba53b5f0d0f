"""Find and redact regex match spans using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.documents import ROW_KEY, let

_PAGE_CHARS = 1024


def find_matches(
    df: DataFrame, patterns: Mapping[str, str], context_chars: int = 0
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each named pattern in ``text``.

    The result has the other columns of ``df``, which must include ``ROW_KEY``, plus ``pattern``, ``match``, ``start``
    and ``end`` (in code points, end exclusive). ``before`` and ``after`` hold up to ``context_chars`` characters of
    context, stopping at adjacent matches of the same pattern. Matches from duplicate rows are deduplicated. Patterns
    must not match the empty string.

    Spark does not report match positions, so they are computed as a running sum of match and gap lengths.
    """
    key_cols = [name for name in df.columns if name != "text"]
    matches = F.concat(
        *(
            _extract_matches(name, pattern, context_chars)
            for name, pattern in patterns.items()
        )
    )
    running_window = (
        Window.partitionBy(*key_cols, "pattern")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.select(*key_cols, F.inline(matches))
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(running_window))
        .withColumn("start", F.col("end") - F.length("match"))
        .drop("ordinal", "gap")
    )


def collect_spans_by_document(
    spans: DataFrame, kinds: Sequence[str], detail_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Collect an array of spans (kind, start, end, ``detail_cols``) per ``ROW_KEY``, sorted by start, then ``kinds``."""
    rank = F.array_position(F.lit(list(kinds)), F.col("kind")).alias("rank")
    span = F.struct("kind", "start", "end", *detail_cols).alias("span")
    return spans.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", rank, span)))["span"].alias(
            output_col
        )
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag for its kind, such as ``<EMAIL>``. ``spans`` must be sorted by start.

    Overlapping spans are merged under the first span's tag. Spark's ``substring`` scans from the start of the string,
    so the text is split into pages first to keep the cost linear regardless of the number of spans.
    """

    def build_redacted_text(pages: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            page_indices = F.sequence(
                *((offset / _PAGE_CHARS).cast("int") for offset in (start, end))
            )
            joined_pages = F.array_join(
                F.transform(page_indices, lambda page_idx: F.get(pages, page_idx)), ""
            )
            return F.substring(
                joined_pages,
                (start % _PAGE_CHARS + 1).cast("int"),
                (end - start).cast("int"),
            )

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            # The ends are sorted, so a span starts at or after ends[index] only if all earlier spans have ended.
            tag = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= ends[index],
                F.concat(slice_text(ends[index], span["start"]), tag),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""),
            slice_text(F.array_max(ends), F.length(text)),
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    redacted = let(
        text_pages,
        lambda pages: let(sorted_ends, lambda ends: build_redacted_text(pages, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _extract_matches(name: str, pattern: str, context_chars: int) -> Column:
    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, ordinal: F.struct(
                F.lit(name).alias("pattern"),
                ordinal.alias("ordinal"),
                F.length(gaps[ordinal]).alias("gap"),
                match.alias("match"),
                F.right(gaps[ordinal], F.lit(context_chars)).alias("before"),
                F.left(gaps[ordinal + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        match_structs = let(
            F.split("text", pattern), lambda gaps: build_match_structs(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), with_gaps)
