"""Reference SQL for the jobs and reports, run in DuckDB against a snapshot's tables.

The queries are written for clarity rather than scale, and the tests validate Spark results against them. Each
function's query is stored in the ``sql`` directory next to its module, in a file named after the function.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS = Path(__file__).parent / "sql" / "shared_relations.sql"


def _statement_file(function: Callable) -> Path:
    return Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"


def has_sql(function: Callable) -> bool:
    return _statement_file(function).exists()


def sql_for(function: Callable) -> str:
    return prepend_shared_relations(_statement_file(function).read_text())


def prepend_shared_relations(query: str) -> str:
    """Build a self-contained statement by prepending the shared relations to `query`."""
    return f"{_SHARED_RELATIONS.read_text()}SELECT * FROM (\n{query})"
