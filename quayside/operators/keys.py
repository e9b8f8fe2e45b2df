"""Deduplication and duplicate detection by key. Rows are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from quayside.operators.joins import sieve


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``, which must have no ties.

    Spark applies the row number limit within each task before the shuffle, so even a heavily
    skewed key shuffles only one row per task.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_col})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], holder: str | None = None
) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``occurrences``.

    If a ``holder`` column is given, ``kept_id`` and ``last_id`` are its minimum and maximum.
    """
    id_bounds = (
        [F.min(holder).alias("kept_id"), F.max(holder).alias("last_id")]
        if holder
        else []
    )
    return (
        df.groupBy(*key)
        .agg(count("*").alias("occurrences"), *id_bounds)
        .filter("occurrences > 1")
    )


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus some false positives. Only hashes are shuffled."""
    hashed_df = df.withColumn("_key_hash", xxhash64(*key))
    return sieve(
        hashed_df, find_duplicate_keys(hashed_df, ["_key_hash"]), col("_key_hash")
    ).drop("_key_hash")
