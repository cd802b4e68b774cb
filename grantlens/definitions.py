"""Reference implementations of the jobs in DuckDB SQL, used to validate their results.

The files live in the `sql` directories next to the jobs. Each defines the relation it is named
after, and may select from the input tables and from other relations.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return each relation's SELECT statement, keyed by relation name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*/*.sql"))
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions()[name])
    dependencies = [
        dep
        for source in sources
        if source in definitions()
        for dep in resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_standalone_sql(name: str) -> str:
    """Build a single query that computes the relation `name` from the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{definitions()[dep]})"
        for dep in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
