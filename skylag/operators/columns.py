"""Column utilities: null handling, renaming, unions and casting to a stored table's schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skylag.functions.text import iso_timestamp, parse_number, whole_number

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Spark would otherwise sort NaN above all numbers."""
    double_cols = [name for name, data_type in rows.dtypes if data_type == "double"]
    return rows.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def filter_not_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet reader."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_columns_no_pushdown(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Like ``withColumns``, but a later filter on these columns does not re-evaluate their expensive expressions.

    Spark pushes a predicate through a projection by inlining the projection's expressions, but does not push it
    through a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in expressions]
    return rows.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in expressions.items()]))
        ),
    )


def order_timestamps_first(rows: DataFrame, keys: Iterable[str]) -> list[str]:
    """Return ``keys`` with timestamp columns first. Spark sorts fastest when the leading key has high cardinality."""
    dtypes = dict(rows.dtypes)
    return sorted(keys, key=lambda name: dtypes[name] != "timestamp")


def add_column_affixes(
    rows: DataFrame, columns: Iterable[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix and/or suffix to the names of ``columns``, e.g. to mark the departure side of a join."""
    return rows.withColumnsRenamed(
        {name: f"{prefix}{name}{suffix}" for name in columns}
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType | str, required: Sequence[str] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. Missing columns and unparseable values become null.

    Rows with a null in a ``required`` column are dropped; ``required`` defaults to the schema's timestamp columns.
    Columns typed as ``void`` in the schema keep their values and are passed through :func:`cast_numeric_strings`.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    source_types = {field.name: field.dataType for field in rows.schema}
    if required is None:
        required = [
            field.name
            for field in fields
            if isinstance(field.dataType, _TIMESTAMP_TYPES)
        ]
    typed_df = rows.select(
        *[
            _coerce(field, source_types.get(field.name)).alias(field.name)
            for field in fields
        ]
    )
    valid_df = typed_df.dropna(subset=list(required)) if required else typed_df
    return cast_numeric_strings(
        valid_df,
        [field.name for field in fields if isinstance(field.dataType, NullType)],
    )


def _coerce(field: StructField, source_type: DataType | None) -> Column:
    target_type = field.dataType
    if source_type is None:
        return F.lit(None).cast(target_type)
    if source_type == target_type or isinstance(target_type, NullType):
        return F.col(field.name)
    if isinstance(source_type, StringType):
        if isinstance(target_type, IntegralType):
            return whole_number(field.name).try_cast(target_type)
        if isinstance(target_type, FractionalType):
            return parse_number(field.name, target_type.simpleString())
        if isinstance(target_type, _TIMESTAMP_TYPES):
            return iso_timestamp(field.name).cast(target_type)
    return F.col(field.name).try_cast(target_type)


def cast_numeric_strings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string ``columns`` whose non-null values are all numeric: to bigint if all are integers, else to double."""
    string_cols = [
        name
        for name, data_type in rows.dtypes
        if name in columns and data_type == "string"
    ]
    if not string_cols:
        return rows
    counts_df = rows.agg(
        *[
            F.array(
                F.count(name), F.count(parse_number(name)), F.count(whole_number(name))
            )
            for name in string_cols
        ]
    )
    casts = {
        name: whole_number(name) if n_integer == n_non_null else parse_number(name)
        for name, (n_non_null, n_numeric, n_integer) in zip(
            string_cols, counts_df.first()
        )
        if n_numeric == n_non_null > 0
    }
    return rows.withColumns(casts)
