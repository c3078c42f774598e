"""Reference queries in DuckDB SQL that specify each job's expected output.

The statements live in the ``sql`` folders next to the jobs. They favor readability over performance, and
the tests check each job against its statement.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements by name. A statement may reference another as if it were a table."""
    folders = (
        files(f"churnloom.{package}") / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def sql_spec(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return prepend_ctes(statements()[name])


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each named statement that the query references, directly or transitively."""
    dependencies: dict[str, str] = {}

    def visit(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements() and name not in dependencies:
                visit(statements()[name])
                dependencies[name] = statements()[name]

    visit(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
