"""Reference DuckDB SQL that defines the expected output of the jobs.

A job with an exact result has a ``<name>.sql`` file next to its code. The SQL is written for clarity
rather than speed, and the tests compare each job against it. An ``{other}`` placeholder expands to the
query in ``other.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a query and expand its placeholders. The query reads views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
