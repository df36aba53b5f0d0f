"""Independent reference implementations of the deterministic queries, in DuckDB SQL over the input tables.

``sql/<query>.sql`` defines a query and ``sql/shared/<name>.sql`` defines a relation shared by several queries. A
first line of ``-- uses: a, b`` declares a file's dependencies. The macro ``@name(x)`` expands to the expression in
``sql/expressions/<name>.sql``, with ``x`` substituted for ``$1``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")
_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained statement for each query that has a SQL definition, keyed by query name."""
    names = sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )
    return {name: load_sql_definition(name) for name in names}


def load_sql_definition(name: str) -> str:
    """Return the SQL for a query or shared relation, with all of its dependencies included as CTEs."""
    relations: dict[str, str] = {}
    _collect_relations(name, relations)
    ctes = ",\n".join(
        f"{relation} AS (\n{body})" for relation, body in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_relations(name: str, relations: dict[str, str]) -> None:
    if name in relations:
        return
    path = _SQL_DIR / f"{name}.sql"
    sql = (path if path.is_file() else _SQL_DIR / "shared" / f"{name}.sql").read_text(
        "utf-8"
    )
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match[1].split(", "):
            _collect_relations(dependency, relations)
    relations[name] = _MACRO_PATTERN.sub(_expand_macro, _USES_PATTERN.sub("", sql))


def _expand_macro(call: re.Match) -> str:
    template = (_SQL_DIR / "expressions" / f"{call[1]}.sql").read_text("utf-8")
    return f"({template.strip().replace('$1', call[2])})"
