"""Load the SQL statements stored alongside the query modules."""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether the named query has a SQL implementation."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Build SQL that needs only the input tables by prepending transitive ``-- uses:`` dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep
            for line in _USES_PATTERN.findall(_load_sql_files()[current])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
