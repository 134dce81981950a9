"""Reference SQL implementations of the queries, used to validate their results on DuckDB.

Each is named after its query and stored in the ``sql`` directory of that query's package. They favor
clarity over performance. Shared CTEs, such as casting raw strings, are stored in this package's own
``sql`` directory and are prepended to any statement that references them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return list(_find_sql_files())


def load(query_name: str) -> str:
    """Return a query's reference SQL with its shared CTEs. Input tables must be registered under their names."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted((_PACKAGE_DIR / "sql").glob("*.sql"))
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, sql: str) -> None:
        for dependency in shared_ctes:
            if (
                dependency not in ctes
                and dependency != cte_name
                and re.search(rf"\b(FROM|JOIN) {dependency}\b", sql)
            ):
                add_cte(dependency, shared_ctes[dependency])
        ctes[cte_name] = sql

    add_cte("result", _find_sql_files()[query_name].read_text(encoding="utf-8"))
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
