"""Reference DuckDB SQL that defines expected query results, independently of the Spark code.

Each ``<query>.sql`` file may use the views in ``shared_views.sql``. The tests compare each query
against its reference SQL, if it has any.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_VIEWS_NAME = "shared_views"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    stems = {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
    return sorted(stems - {_SHARED_VIEWS_NAME})


def load_query_sql(query_name: str) -> str:
    """Load a query's SQL, ready to run against views named after the input tables."""
    return with_shared_views(_read_sql_file(query_name))


def with_shared_views(sql: str) -> str:
    """Wrap a SQL statement so that it can reference the shared views."""
    return f"{_read_sql_file(_SHARED_VIEWS_NAME)}SELECT * FROM (\n{sql}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
