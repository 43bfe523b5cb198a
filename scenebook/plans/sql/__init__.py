"""Reference implementations of the jobs in plain DuckDB SQL, over views named after the input tables.

The queries favor obvious correctness over speed, and the tests compare each job with its reference query. A file
declares its dependencies on other files in a `-- uses: a, b` header. Each result is named after its file unless a
`-- provides: c` header overrides the name, which lets the same logic run on different inputs.
"""

import re
from importlib.resources import files


def _text(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _parse_header(name: str, directive: str) -> list[str]:
    match = re.search(f"^-- {directive}: (.+)$", _text(name), re.MULTILINE)
    return match[1].split(", ") if match else []


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    return list(
        dict.fromkeys(
            dep
            for direct in _parse_header(name, "uses")
            for dep in (*_resolve_dependencies(direct), direct)
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query from the SQL file `name`, with its dependencies as CTEs."""
    ctes = []
    for query_name in (*_resolve_dependencies(name), name):
        [cte_name] = _parse_header(query_name, "provides") or [query_name]
        ctes.append(f"{cte_name} AS MATERIALIZED (\n{_text(query_name)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
