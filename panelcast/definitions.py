"""Reference implementations of the jobs in DuckDB SQL.

Each ``sql/<name>.sql`` file in a job package holds one statement over the input tables. Tests
compare job output against these statements. A ``-- uses:`` line lists a statement's dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = ("plans", "streaming")


def _load_statements() -> dict[str, str]:
    paths = [
        path
        for name in _SQL_DIRS
        for path in (files("panelcast") / name / "sql").iterdir()
    ]
    return {path.name.removesuffix(".sql"): path.read_text("utf-8") for path in paths}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_statements())


def sql_definition(name: str) -> str:
    """Return the SQL for statement ``name``, with its dependencies prepended as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", statements[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        ctes.setdefault(cte_name, statements[cte_name])

    add_with_dependencies(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
