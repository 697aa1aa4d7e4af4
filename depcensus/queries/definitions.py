"""Reference implementations of the exact (non-approximate) queries in DuckDB SQL.

Each file in `sql/` is one SELECT, named for what it computes. It references the input tables and
other files' results by name. The tests compare every query against its SQL definition.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def defined_names() -> list[str]:
    """Return the names of all SQL definitions, including intermediate ones."""
    sql_dir = files(__package__) / "sql"
    return sorted(file.name.removesuffix(".sql") for file in sql_dir.iterdir())


def sql_definition(name: str) -> str:
    """Build a standalone statement for the named SELECT, with all its dependencies as CTEs."""
    known_names = set(defined_names())
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__package__) / "sql" / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in known_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
