"""Reference implementations of the tables and reports in DuckDB SQL, for cross-checking results.

Each package keeps one statement per result in its ``sql`` folder. The statements share no code
with the Spark plans and favour simplicity over scalability, so matching results are evidence that
both are correct. They read an extract's tables through views of the same names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_CTE_PATTERN = re.compile(r"(\w+) AS MATERIALIZED")


def build_statement(name: str, roots: Sequence[Path] = (), **overrides: str) -> str:
    """Build the SQL statement ``name`` with its dependencies as common table expressions (CTEs).

    ``overrides`` replaces the SQL of individual CTEs; ``roots`` lists extra packages to search.
    """
    sql_files = {
        path.stem: path
        for root in (_SQL_DIR, *roots)
        for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = overrides[table] if table in overrides else sql_files[table].read_text()
        dependencies = set(_TABLE_REFERENCE_PATTERN.findall(sql)) - set(
            _CTE_PATTERN.findall(sql)
        )
        for dependency in sorted(dependencies & {*sql_files, *overrides}):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[table] = f"{table} AS MATERIALIZED (\n{sql}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
