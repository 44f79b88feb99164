"""Some of the queries once more, as DuckDB SQL over views that are named like the input tables.

They are an independent statement of what those queries return, and the tests compare the two. A
file may start with ``-- uses: a, b`` to read the results of other files as tables.
"""

import re
from importlib import resources


def _with_dependencies(name: str) -> dict[str, str]:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    uses = re.match(r"-- uses: (.*)", text)
    parts = {}
    for other in uses[1].split(", ") if uses else ():
        parts |= _with_dependencies(other)
    return parts | {name: text}


def build_duckdb_sql(name: str) -> str:
    """One self-contained statement for the named query."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})"
        for step, text in _with_dependencies(name).items()
    )
    return f"WITH RECURSIVE {steps}\nSELECT * FROM {name}"
