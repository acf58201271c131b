"""DuckDB reference SQL for the queries, written independently of the Spark code.

Each statement lives in the query's package, in a ``.sql`` file named after the query. It references
the dataset's tables by name and may use the CTEs in ``shared_tables.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_statement(query: Callable) -> bool:
    """Return whether the query has reference SQL. Samples and models, for example, have none."""
    return _statement_file(query).is_file()


def load_statement(query: Callable) -> str:
    """Load the full reference SQL for a query. The SQL omits columns with arbitrary values."""
    return prepend_shared_ctes(_statement_file(query).read_text(encoding="utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    shared_ctes = (
        files("tripmart").joinpath("shared_tables.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def _statement_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]).joinpath(f"{query.__name__}.sql")
