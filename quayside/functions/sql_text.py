"""Helpers for SQL expression strings generated from the catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Each generator becomes one Java method, and the JVM does not JIT-compile methods over 8000 bytes.
_EXPRESSIONS_PER_METHOD = 14


def to_sql_list(names: Iterable[str]) -> str:
    """Format catalog names as comma-separated SQL literals. Nothing is escaped: never pass data."""
    return ", ".join(f"'{name}'" for name in names)


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive SQL expressions as columns that downstream filters will not recompute.

    When Catalyst pushes a filter through a projection, it inlines the projected expressions once
    per reference. It does not inline generator output, so a single-row generator prevents this.
    """
    fields = [f"{sql} AS {name}" for name, sql in expressions.items()]
    for start in range(0, len(fields), _EXPRESSIONS_PER_METHOD):
        batch_sql = ", ".join(fields[start : start + _EXPRESSIONS_PER_METHOD])
        rows = rows.selectExpr("*", f"inline(array(struct({batch_sql})))")
    return rows
