"""Simple, independent reference implementations of the queries in DuckDB SQL.

The tests compare each query with the statement of the same name, stored in the ``sql`` directory of
the query's package. A ``-- uses: a, b`` line lists files of common table expressions (CTEs) to
prepend to the statement.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(query_name: str) -> bool:
    """Return whether a query has reference SQL; approximations and fitted models have none."""
    return query_name in _SQL_FILES


def load_sql(query_name: str) -> str:
    """Load a query's complete statement, which reads views named after the stored tables."""
    return compose_sql(_SQL_FILES[query_name].read_text())


def compose_sql(statement: str) -> str:
    """Prepend the CTEs that a statement depends on."""
    ctes = [_SQL_FILES[name].read_text() for name in _find_dependencies(statement)]
    return f"WITH {','.join([*ctes, f'answer AS ({statement})'])} SELECT * FROM answer"


def _find_dependencies(sql: str) -> list[str]:
    dependencies = []
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            dependencies += [*_find_dependencies(_SQL_FILES[name].read_text()), name]
    return list(dict.fromkeys(dependencies))
