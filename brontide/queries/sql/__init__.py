"""Independent DuckDB reference queries, over views named after the input tables.

The statements favour readability over performance. Each file contains one ``SELECT`` and may
reference any other file as a table.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def get_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies resolved."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(query: str) -> str:
    """Prepend the statements that ``query`` depends on as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]})"

    collect_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
