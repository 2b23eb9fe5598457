"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

Each statement is a ``.sql`` file next to its job and reads the input tables by name. It is used to
cross-check the Spark job's results. A ``-- uses: a, b as c`` line includes other statements as
CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql``, keyed by CTE name in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name, alias in re.findall(r"(\w+)(?: as (\w+))?", line):
            body = _files()[name].read_text(encoding="utf-8")
            dependencies |= {**_resolve_dependencies(body), alias or name: body}
    return dependencies


def build_statement(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    dependencies = _resolve_dependencies(sql)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
