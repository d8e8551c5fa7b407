"""Reference SQL definitions of job results, run on DuckDB with the source tables as views.

The definitions favour clarity over performance, and the tests compare each job's output with its
definition. A ``-- uses: a, b`` directive declares the definitions that a file reads as tables.
``a = b`` overrides table ``a`` with file ``b``, including in the dependencies listed after it.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definition(name: str, *extra_dirs: Path) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path for sql_dir in search_dirs for path in sql_dir.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def load_definition(stem: str) -> str:
        sql = sql_files[stem].read_text(encoding="utf-8")
        for dependency in (
            dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
        ):
            table, _, override = dependency.partition(" = ")
            if table not in ctes:
                ctes[table] = load_definition(override or table)
        return sql

    query = load_definition(name)
    cte_clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{query})" if ctes else query
