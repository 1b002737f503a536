"""DuckDB reference queries that define each job's expected output, written independently of its Spark plan.

The queries live in ``sql`` directories next to the jobs, and the tests compare each job's output with its query's.
They read the input tables by their default names. A ``-- uses: a, b`` line declares dependencies on other
queries, which can then be referenced as tables.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def has_statement(name: str) -> bool:
    """Return whether the job ``name`` has a reference query."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def load_statement(name: str) -> str:
    """Load the SQL for the job ``name`` as a single query, with all dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = _PACKAGE.glob(f"*/sql/{cte_name}.sql")
        query = path.read_text(encoding="utf-8")
        for dependency in ", ".join(
            re.findall(r"^-- uses: (.*)$", query, re.MULTILINE)
        ).split(", "):
            if dependency and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = query

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM {name}"
