"""Load the reference SQL for a query.

Most queries have a SQL file of the same name in their package's ``sql`` directory. It is written
for DuckDB over the input tables and shares no code with the Spark job. The tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL that produces the same rows as ``query``, or None if it has no equivalent."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
