"""Column expressions that use only built-in Spark functions, so no rows are serialized to Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Coerce a column or column name to a ``Column``, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value
