"""Reference SQL implementations of the queries, in DuckDB's dialect, used to test the Spark jobs.

Each `sql/<name>.sql` file next to a job's code defines one relation, written for simplicity rather than
scalability. It may reference the input tables and the relations defined in other files.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def build_statement(name: str, **table_overrides: str) -> str:
    """Build a SQL statement that computes the named relation from the input tables, with its dependencies as CTEs.

    Each keyword argument replaces an input table with a relation, as in `bronze_orders="raw_orders"`.
    """
    definitions = _load_sql_definitions() | {
        table: f"SELECT * FROM {source}" for table, source in table_overrides.items()
    }
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions[relation]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = f"{relation} AS (\n{definitions[relation].strip()}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
