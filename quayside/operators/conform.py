"""Conform rows to a declared table schema and separate valid rows from rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.catalog.model import Field, Table

# Column holding the reason a row was rejected; null for valid rows.
REJECT_REASON_COLUMN = "reject_reason"


def conform_field_sql(field: Field, value_sql: str | None = None) -> str:
    """Build SQL that applies the field's default and type to its column, or to ``value_sql``."""
    return (
        f"CAST({field.with_default(value_sql or field.name)} AS {field.kind.sql_type})"
    )


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` to the table's exact columns and types, using defaults for missing values."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"{conform_field_sql(field, None if field.name in input_cols else 'NULL')} AS {field.name}"
            for field in table.fields
        )
    )


def flag_invalid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and add a reject reason to invalid rows.

    A row is invalid if a required value is null or a value is out of range for its type. An
    existing reject reason in ``df`` takes precedence.
    """
    dtypes = dict(df.dtypes)
    reasons = [REJECT_REASON_COLUMN] if REJECT_REASON_COLUMN in dtypes else []
    for field in table.fields:
        name, sql_type = field.name, field.kind.sql_type
        if table.requires(field):
            reasons.append(f"IF({name} IS NULL, '{name}: missing', NULL)")
        if dtypes[name] != sql_type:
            is_out_of_range = (
                f"{name} IS NOT NULL AND try_cast({name} AS {sql_type}) IS NULL"
            )
            reasons.append(f"IF({is_out_of_range}, '{name}: out_of_range', NULL)")
    return df.selectExpr(
        *table.columns, f"coalesce({', '.join(reasons)}) AS {REJECT_REASON_COLUMN}"
    )


def get_valid_rows(flagged_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows without a reject reason, conformed to the table schema."""
    return apply_defaults(flagged_df.filter(f"{REJECT_REASON_COLUMN} IS NULL"), table)


def get_rejected_rows(flagged_df: DataFrame) -> DataFrame:
    """Return each rejected row as a JSON ``record`` with its reject reason."""
    rejected_df = flagged_df.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL")
    return rejected_df.selectExpr(
        REJECT_REASON_COLUMN, f"{record_json_sql(flagged_df)} AS record"
    )


def record_json_sql(flagged_df: DataFrame) -> str:
    """Build SQL that serialises a row to JSON, using the raw ``record`` struct if there is one."""
    if "record" in flagged_df.columns:
        return "to_json(record)"
    return f"to_json(struct({', '.join(name for name in flagged_df.columns if name != REJECT_REASON_COLUMN)}))"
