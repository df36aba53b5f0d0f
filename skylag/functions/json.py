"""Strict JSON parsing: a body is valid only if it is a single complete value of the declared type."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions import ColumnLike

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Envelope keys are random so that an input body cannot spoof them.
_CONTENT = uuid.uuid4().hex
_END = uuid.uuid4().hex


def parse_json_strict(body: ColumnLike, schema: str) -> Column:
    """Parse ``body`` as ``schema``. Returns null if it is truncated, has trailing text or does not match the schema.

    Plain ``from_json`` stops after the first value, returns partial results and treats a single object as a
    one-element array. Wrapping the body in an envelope object detects all three cases in a single pass: any trailing
    text either causes a syntax error or changes the envelope's keys.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"members":{{"{_CONTENT}":'), body, F.lit(f',"{_END}":null}}}}')
        ),
        f"members map<string, {schema}>, corrupt string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )

    def is_valid(parsed: Column) -> Column:
        return (F.map_keys(parsed["members"]) == F.lit([_CONTENT, _END])) & parsed[
            "corrupt"
        ].isNull()

    return F.get(F.filter(F.array(envelope), is_valid), 0)["members"][_CONTENT]


def parse_json_object_array(body: ColumnLike, schema: str) -> Column:
    """Parse a complete JSON array of objects, replacing non-object elements with null.

    Well-formed bodies are parsed once. The rest fall back to slower per-element parsing.
    """
    fallback = F.zip_with(
        *_extract_values_and_markers(body, "array<string>"),
        lambda text, marker: _parse_object(text, marker, schema),
    )
    return F.coalesce(parse_json_strict(body, f"array<{schema}>"), fallback)


def parse_json_entries(body: ColumnLike, schema: str) -> Column:
    """Parse a complete JSON object into an array of ``key``/``value`` structs. Non-object values become null."""

    def parse_entry(entry: Column, marker: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"),
            _parse_object(entry["value"], marker["value"], schema).alias("value"),
        )

    return F.zip_with(
        *map(F.map_entries, _extract_values_and_markers(body, "map<string,string>")),
        parse_entry,
    )


def _extract_values_and_markers(body: ColumnLike, schema: str) -> tuple[Column, Column]:
    """Return the values as strings, along with markers that distinguish objects from string values.

    Markers are the same values parsed with a space inserted after each quote, so only objects start with a brace.
    """
    return parse_json_strict(body, schema), parse_json_strict(
        F.replace(body, F.lit('"'), F.lit('" ')), schema
    )


def _parse_object(text: Column, marker: Column, schema: str) -> Column:
    """Parse ``text`` if ``marker`` identifies it as an object. Fields of the wrong type become null."""
    return F.when(
        marker.startswith("{"), F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
