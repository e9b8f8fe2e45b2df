"""DataFrame helpers for corpus operators: text sanitization, result columns and shuffle cleanup."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    make_valid_utf8,
    md5,
    struct,
    substring,
    unhex,
    xxhash64,
)

from quayside.operators.joins import sieve, sieved_out, union_all

ROW_KEY_BYTES = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and malformed UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return :func:`sanitized_text` as UTF-8 bytes."""
    return sanitized_text().cast("binary")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that works even with null or duplicate ids."""
    content = concat_ws(":", xxhash64("doc_id"), sanitized_text())
    return substring(unhex(md5(content)), 1, ROW_KEY_BYTES)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Catalyst inlines projected expressions into every downstream filter. Wrapping the expression in
    a generator prevents this.
    """
    temp_col = temp_column_name()
    struct_df = docs.withColumn(temp_col, explode_outer(array(struct_expr)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_by_row_key(
    docs: DataFrame, results: DataFrame, sparse: bool = False
) -> DataFrame:
    """Left-join ``results`` to ``docs``. Its ``key`` column must hold unique :func:`row_key` values.

    With ``sparse=True``, the documents are scanned twice to avoid shuffling most of them.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    fields = [name for name in results.columns if name != "key"]
    packed_df = results.select(
        col("key").alias(key_col), struct(*fields).alias(result_col)
    )
    keyed_df = docs.withColumn(key_col, row_key())
    if sparse:
        candidates_df, unmatched_df = (
            prefilter(keyed_df, packed_df, xxhash64(key_col))
            for prefilter in (sieve, sieved_out)
        )
        joined_df = union_all(
            [candidates_df.join(packed_df, key_col, "left"), unmatched_df]
        )
    else:
        joined_df = keyed_df.join(packed_df, key_col, "left")
    return joined_df.withColumns({name: col(result_col)[name] for name in fields}).drop(
        key_col, result_col
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each step's shuffle files as soon as its output is written.

    Peak shuffle disk usage is then that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
