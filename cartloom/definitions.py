"""Reference SQL definitions of the queries, for validating results against DuckDB.

Each query whose result can be specified exactly has a ``.sql`` file of the same name next to its module. The SQL
is written for clarity rather than scale and references the input tables by name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return the DuckDB statement equivalent to ``query``, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
