"""Upserts and change detection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(
    stored: DataFrame,
    fresh: DataFrame,
    key: Sequence[str],
    updated: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``fresh`` into ``stored``. The key must be unique in both DataFrames.

    New keys are inserted with all columns. Matched keys take the ``updated`` columns (all by
    default) from ``fresh``, including nulls. Unmatched rows in ``stored`` are left unchanged.
    """
    value_cols = [name for name in stored.columns if name not in key]
    updated = value_cols if updated is None else updated
    struct_sql = f"struct({', '.join(value_cols)})"
    joined_df = stored.selectExpr(*key, f"{struct_sql} AS stored").join(
        fresh.selectExpr(*key, f"{struct_sql} AS fresh"), list(key), "full"
    )

    def merge_column_sql(name: str) -> str:
        if name in key:
            return name
        preferred, fallback = (
            ("fresh", "stored") if name in updated else ("stored", "fresh")
        )
        return (
            f"IF({preferred} IS NULL, {fallback}.{name}, {preferred}.{name}) AS {name}"
        )

    return joined_df.selectExpr(*map(merge_column_sql, stored.columns))


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key that differs between two DataFrames. The key must be unique in both.

    Each row has the key, the ``change_type`` (``insert``, ``update`` or ``delete``), the sorted
    ``changed_columns`` for updates, and the ``new`` row (null for deletes). Comparisons are
    null-safe.
    """
    joined_df = old.selectExpr(*key, "struct(*) AS old").join(
        new.selectExpr(*key, "struct(*) AS new"), list(key), "full"
    )
    checks_sql = ", ".join(
        f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in sorted(new.columns)
    )
    changed_sql = (
        f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({checks_sql})))"
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        *key,
        "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update')) AS change_type",
        f"{changed_sql} AS changed_columns",
        "new",
    )
