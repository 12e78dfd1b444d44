"""Reference implementations of the queries in DuckDB SQL over the same tables, used for testing.

The statements favour readability over performance. Each may use the views in `shared_views.sql`.
"""

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_VIEWS)


def get_query_sql(name: str) -> str:
    """Return self-contained SQL for the named query."""
    return with_shared_views(_read(name))


def with_shared_views(query: str) -> str:
    return f"{_read(_SHARED_VIEWS)}SELECT * FROM (\n{query})"


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
