"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries are stored in ``jobs/sql`` and ``streaming/sql``. They favour clarity over scalability
and share no code with the jobs, so the tests use them as an independent oracle. A query can
reference another by its file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = [
        files("lakerecon") / package / "sql" for package in ("jobs", "streaming")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether the job has a reference query. Estimates and model scores have none."""
    return name in _load_sql_statements()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that returns the same rows as the named job."""
    statements = _load_sql_statements()
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        deps[current] = sorted(
            statements.keys() & _TABLE_REFERENCE_PATTERN.findall(statements[current])
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    cte_names = TopologicalSorter(deps).static_order()
    ctes = [f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
