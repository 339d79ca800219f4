"""Reference queries in DuckDB SQL that document the jobs' results and give the tests an independent check.

The files are in the `sql` folders next to the jobs. Each contains one query over the input tables and the results
of other SQL files, which it references by file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_duckdb_sql(name: str) -> str:
    """Build the named query with its dependencies inlined as CTEs, so it needs only views of the input tables."""
    queries = sql_files()
    dependencies = {}
    pending_names = [name]
    while pending_names:
        current = pending_names.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current]))
            & queries.keys()
        )
        pending_names += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
