"""Reference DuckDB SQL for each query, used to validate the Spark jobs.

The statements live next to the jobs, in each package's ``sql`` directory. They are deliberately
naive: they join and rank individual rows where the jobs use aggregates. A ``-- uses: a, b as c``
directive exposes the statements in ``a.sql`` and ``b.sql`` as the CTEs ``a`` and ``c``. The first
definition of an alias takes precedence, so a statement's inputs can be overridden.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Load ``<name>.sql`` and its dependencies as a single executable statement."""
    return prepend_dependencies(_read(name))


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files())


def prepend_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(statement, ctes)
    if not ctes:
        return statement
    cte_clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM (\n{statement})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _collect_dependencies(statement: str, ctes: dict[str, str]) -> None:
    for directive in _USES_PATTERN.findall(statement):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" as ")
            if (alias or name) not in ctes:
                sql = _read(name)
                _collect_dependencies(sql, ctes)
                ctes[alias or name] = sql
