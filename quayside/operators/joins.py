"""Join and union helpers used by the query plans.

Inputs that grow with the data are never forced into a broadcast. Spark broadcasts a side that is
under its size threshold and otherwise shuffles both, splitting skewed partitions at run time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 21


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on a key that may be heavily skewed in ``rows``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A ``lookup_df`` that was just grouped by the join key does not, so the key is wrapped
    in a no-op expression that hides its partitioning from the planner.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    opaque_key = expr(f"IF({join_keys[0]} IS NULL, NULL, {join_keys[0]})")
    return rows.join(lookup_df.withColumn(join_keys[0], opaque_key), join_keys, how)


def sieve(rows: DataFrame, keys_df: DataFrame, number: Column) -> DataFrame:
    """Filter out most rows whose ``number`` is not in ``keys_df``, without shuffling ``rows``.

    Use before an exact join to avoid shuffling unmatched rows. This is a single-hash Bloom filter:
    ``number`` is the hash of a key or, preferably, a sequential id.
    """
    bitmap_df, is_bit_set = _build_bitmap_filter(keys_df, number)
    # Avoid a semi join: Catalyst would duplicate it and its upstream plan for each union branch.
    return rows.join(bitmap_df, is_bit_set).drop(*bitmap_df.columns)


def sieved_out(rows: DataFrame, keys_df: DataFrame, number: Column) -> DataFrame:
    """Return the rows that :func:`sieve` filters out, none of which has a match in ``keys_df``."""
    return rows.join(*_build_bitmap_filter(keys_df, number), "left_anti")


def split_by_id(
    rows: DataFrame,
    ids_df: DataFrame,
    id_col: str,
    keep: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by exact lookup of their integer id in ``ids_df``.

    The ids are packed into a bitmap of 64 consecutive ids per word, which ``keep`` materializes.
    If it has at most ``SIEVE_WORDS`` words, it is broadcast and ``rows`` is not shuffled.
    """
    bitmap_df, is_bit_set = _build_bitmap_words(
        ids_df, col(id_col), shiftright(id_col, 6)
    )
    bitmap_df = keep(bitmap_df)
    if bitmap_df.count() <= SIEVE_WORDS:
        bitmap_df = broadcast(bitmap_df)
    return rows.join(bitmap_df, is_bit_set, "left_semi"), rows.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the intermediate plans that Spark has to analyse small.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def _build_bitmap_filter(
    keys_df: DataFrame, key_expr: Column
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter bitmap and the join condition that tests a row's bit."""
    bitmap_df, is_bit_set = _build_bitmap_words(
        keys_df, key_expr, pmod(shiftright(key_expr, 6), lit(SIEVE_WORDS))
    )
    return broadcast(bitmap_df), is_bit_set


def _build_bitmap_words(
    keys_df: DataFrame, key_expr: Column, word_index: Column
) -> tuple[DataFrame, Column]:
    index_col, bits_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_expr.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    return bitmap_df, (word_index == col(index_col)) & (
        col(bits_col).bitwiseAND(bit_mask) != 0
    )
