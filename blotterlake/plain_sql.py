"""Reference implementations of the jobs, in plain DuckDB SQL over the landed tables.

Each ``.sql`` file in the package is a single SELECT, written for clarity rather than scale. A
``-- uses: a, b`` line declares dependencies on other SQL files, which the query references as tables.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the named SQL file and its dependencies as one self-contained statement."""
    return prepend_dependency_ctes(SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the query's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(query, ctes)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in line.split(", "):
            if name not in ctes:
                sql = SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(sql, ctes)
                ctes[name] = sql
