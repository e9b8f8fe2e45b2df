"""Running totals, medians and as-of joins over groups of any size.

A plain window sends a whole group to one task. Here rows are first range-partitioned by
``(key, order_by)`` into slices of similar size, so a skewed group spans many tasks. Windows run
within each slice, and the carry-over from earlier slices comes from a summary with one row per
group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    desc_nulls_first,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from quayside.functions.measures import coalesce_zero
from quayside.operators.joins import union_all
from quayside.runtime import truncate_lineage

_GROUP, _SLICE = "_group", "_slice"


def running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``running_x`` and group sum ``total_x`` per value column ``x``.

    ``order_by`` must have no ties within a group. An empty ``key`` treats all rows as one group,
    and null keys form their own group.
    """
    return _accumulate(
        df,
        key,
        order_by,
        value_cols,
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b),
    )


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of non-null values per key; an even count averages the middle two."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*key, value_col)
        .agg(count("*").alias("n"))
    )
    ranked_df = running_totals(counts_df, key, [value_col], ["n"])
    # A middle value has at most half of the rows strictly below it and at most half above it.
    middle_df = ranked_df.filter(
        "2 * (running_n - n) <= total_n AND 2 * running_n >= total_n"
    )
    return middle_df.groupBy(*key).agg(avg(value_col).alias("median"))


def as_of_join(
    left_df: DataFrame,
    left_time: Column,
    right_df: DataFrame,
    rank_cols: Sequence[str],
    key: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the right row nearest in time with the same key, or to nulls if none.

    ``rank_cols`` lists the time column of ``right_df``, followed by columns that break all ties.
    By default the match is the last row in that order at or before ``left_time``; with ``forward``
    it is the first row at or after it. Candidate pairs are never materialised.
    """
    right_cols = [
        *rank_cols,
        *(name for name in right_df.columns if name not in (key, *rank_cols)),
    ]
    candidates = right_df.dropna(subset=[key, rank_cols[0]]).select(
        key, col(rank_cols[0]).alias("_at"), struct(*right_cols).alias("_offer")
    )
    timeline = union_all([left_df.withColumn("_at", left_time), candidates])
    # Left rows with the same key and timestamp get the same match, so their order is irrelevant.
    # Salting with a row hash lets range partitioning split them across slices.
    is_left = col("_offer").isNull()
    salt = xxhash64(*timeline.columns)
    if forward:
        order_by = [desc_nulls_first("_at"), is_left, salt]
        aggregate = F.min
        combine = least
    else:
        order_by = [asc_nulls_first("_at"), is_left, salt]
        aggregate = F.max
        combine = greatest
    filled_df = _accumulate(timeline, [key], order_by, ["_offer"], aggregate, combine)
    return filled_df.filter(is_left).select(*left_df.columns, "running__offer.*")


def _accumulate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialise the slices to keep both reads consistent.
    sliced_df = truncate_lineage(
        df.repartitionByRange(*key, *order_by).withColumns(
            {_GROUP: struct(lit(0), *key), _SLICE: spark_partition_id()}
        )
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            _GROUP,
            _SLICE,
            *(
                aggregate(name).over(preceding_window).alias(f"running_{name}")
                for name in columns
            ),
            *(
                aggregate(name).over(group_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    slice_window = (
        Window.partitionBy(_GROUP, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{name}": combine(
            col(f"running_{name}"), aggregate(name).over(slice_window)
        )
        for name in columns
    }
    return (
        sliced_df.join(summary_df, [_GROUP, _SLICE])
        .withColumns(running_cols)
        .drop(_GROUP, _SLICE)
    )
