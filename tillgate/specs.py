"""Reference SQL queries that specify each job's expected output.

A job's package has a ``sql`` folder with one DuckDB query per job. The queries favor clarity over
speed and read from views named after the input tables. The tests compare each job's output with
that of its query. A ``{{name}}`` placeholder expands to the contents of ``name.sql``.
"""

import re
from pathlib import Path


def spec_sql(name: str) -> str:
    """Return the library's ``<name>.sql`` query with its includes expanded."""
    for path in Path(__file__).parent.rglob(f"{name}.sql"):
        return read_sql(path)
    raise KeyError(f"no SQL statement is named {name}")


def read_sql(path: Path) -> str:
    """Read a SQL file, resolving each ``{{name}}`` from the same folder first, then the library."""

    def resolve_include(match: re.Match) -> str:
        sibling = path.with_stem(match[1])
        return read_sql(sibling) if sibling.exists() else spec_sql(match[1])

    return re.sub(
        r"\{\{(\w+)\}\}", resolve_include, path.read_text(encoding="utf-8")
    ).strip()
