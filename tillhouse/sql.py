"""Reference SQL implementations of the jobs (DuckDB dialect), used to validate the Spark code independently.

Each query lives in the `sql` directory next to its job. It references raw tables and other
queries by name, and assumes the default reporting date.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of query `name` in topological order."""
    refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = (
        dep
        for ref in refs
        if ref in _load_sql_files()
        for dep in (*_resolve_dependencies(ref), ref)
    )
    return list(dict.fromkeys(dependencies))


def build_query(name: str) -> str:
    """Build a self-contained SELECT for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_query(name: str) -> bool:
    """Return whether a query with this name exists."""
    return name in _load_sql_files()
