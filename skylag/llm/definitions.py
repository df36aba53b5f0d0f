"""Independent DuckDB SQL reference implementations of the corpus queries that can be expressed in SQL."""

from __future__ import annotations

from importlib.resources import files


def load_query_sql(query: str) -> str:
    """Return the statement in ``sql/<query>.sql``, which expects views named after the input tables."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text("utf-8")
