"""Helpers for building test DataFrames and inspecting results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from quayside.catalog.facts import FACT_EVENTS
from quayside.catalog.model import Table
from quayside.plans.extract import Extract
from quayside.sources.warehouse import Warehouse
from tests.made_up import Event, make_arrow_table, make_log_rows, write_extract


def log(spark: SparkSession, events: Iterable[Event], first_id: int = 1) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("event_log", make_log_rows(events, first_id))
    )


def extract_of(
    spark: SparkSession, folder: Path, events: Iterable[Event], **raw_tables
) -> Extract:
    return Extract(
        spark,
        write_extract(
            folder / "extract", event_log=make_log_rows(events), **raw_tables
        ),
    )


def append_events(
    warehouse: Warehouse, events: Iterable[Event], first_id: int = 1
) -> None:
    with warehouse.update() as txn:
        txn.append(FACT_EVENTS, log(warehouse.spark, events, first_id))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows or selected SQL expressions, sorted nulls first. Timestamps are naive UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    records = zip(*(map(_to_hashable, column.to_pylist()) for column in table.columns))
    return sorted(records, key=_nulls_first_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def run_duckdb_query(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a reference query in DuckDB against an extract's Parquet files."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(sql)


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, json_column: str | None = None
) -> None:
    """Assert that a DataFrame matches a DuckDB query, up to float tolerance and JSON formatting."""
    cursor = run_duckdb_query(folder, sql)
    assert df.columns == [column[0] for column in cursor.description]
    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def split_exact_and_doubles(row: tuple) -> tuple[tuple, tuple]:
        fields = zip(df.columns, row)
        row = [
            _normalize_json(value) if name == json_column else _to_hashable(value)
            for name, value in fields
        ]
        exact = tuple(
            value for value, is_double in zip(row, double_mask) if not is_double
        )
        return exact, tuple(
            value for value, is_double in zip(row, double_mask) if is_double
        )

    actual, expected = (
        sorted(
            map(split_exact_and_doubles, records),
            key=lambda parts: _nulls_first_key(parts[0] + parts[1]),
        )
        for records in (rows(df), cursor.fetchall())
    )
    assert Counter(exact for exact, _ in actual) == Counter(
        exact for exact, _ in expected
    )
    for (key, actual_doubles), (_, expected_doubles) in zip(actual, expected):
        assert actual_doubles == tuple(map(_approx, expected_doubles)), key


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _approx(number: float | None) -> object:
    return None if number is None else pytest.approx(number, rel=1e-9, abs=1e-9)


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
