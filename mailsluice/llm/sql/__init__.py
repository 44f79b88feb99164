"""Plain DuckDB SQL equivalents of selected queries, written against views named after the input tables."""

from importlib import resources


def get_duckdb_sql(name: str) -> str:
    """Return the SQL statement for the named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
