"""Load the reference SQL files that define the expected query results.

A file may declare dependencies with a ``-- uses: a, b`` header; these are prepended as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _files()


def statement(name: str) -> str:
    """Build an executable SQL statement that reads from views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
