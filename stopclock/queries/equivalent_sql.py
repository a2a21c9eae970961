"""Reference DuckDB SQL for verifying query results on small datasets.

Each statement references the input tables by name and declares its dependencies on other
statements in a `-- uses:` line. Output timestamps are timezone-naive UTC.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            if dependency not in statements:
                _collect_statements(dependency, statements)
    statements[name] = sql


def build_sql(name: str) -> str:
    """Build the full SQL for a statement, including its transitive dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
