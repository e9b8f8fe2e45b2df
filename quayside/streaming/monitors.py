"""Live views of demand, stock and freight, backed by Spark's streaming state store."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.catalog.facts import (
    IN_TRANSIT,
    LIVE_DAILY_DEMAND,
    LIVE_LOAD_TRANSIT,
    LIVE_STOCK_LEVELS,
)
from quayside.catalog.model import SOURCE_EVENT_ID, Table, Tables, partition_by_month
from quayside.catalog.staging import (
    DELIVERY,
    PICKUP,
    STG_DELIVERY_EVENTS,
    STG_ORDERS,
    STG_PO_RECEIPTS,
    STG_REORDERS,
)
from quayside.functions.measures import hours_between, total
from quayside.jobs.writing import merge_into
from quayside.operators.joins import union_all
from quayside.operators.merge import upsert
from quayside.plans import common
from quayside.plans.staging import parse_valid_rows
from quayside.runtime import ScratchSpace
from quayside.sources.warehouse import Transaction, Warehouse
from quayside.streaming.runner import (
    add_new_key_markers,
    deduplicate_stream,
    first_per_new_key,
    start_stream,
)

# A load is overdue if it is still undelivered two weeks after its pickup.
OVERDUE_HOURS = 336


def stream_daily_demand(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_daily_demand``: totals of deduplicated orders per product and day.

    Late orders count toward their order date, with no lateness limit. State holds only order IDs.
    """
    orders = parse_valid_rows(events, STG_ORDERS).selectExpr(
        "order_id",
        SOURCE_EVENT_ID,
        "product_id",
        "to_date(order_date) AS order_day",
        "qty AS total_qty",
        "line_total AS total_amount",
    )

    def sum_demand(*dfs: DataFrame) -> DataFrame:
        sums = [
            total(name).alias(name) for name in ("orders", "total_qty", "total_amount")
        ]
        return union_all(dfs).groupBy(*LIVE_DAILY_DEMAND.key).agg(*sums)

    def apply_batch(update: Transaction, batch: DataFrame) -> None:
        new_orders = first_per_new_key(batch, "order_id").withColumn("orders", lit(1))
        _merge_changed_partitions(
            update, sum_demand(new_orders), LIVE_DAILY_DEMAND, sum_demand
        )

    orders_with_markers = add_new_key_markers(orders, "order_id")
    return start_stream(
        warehouse, "daily_demand", orders_with_markers, apply_batch, every
    )


def stream_stock_levels(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_stock_levels``: each part's latest level, for :func:`classify_stock_levels`.

    Events may arrive out of order; a late reading never overwrites a newer one.
    """
    sources = {
        table.name: parse_valid_rows(events, table)
        for table in (STG_REORDERS, STG_PO_RECEIPTS)
    }
    levels = (
        common.get_stock_readings(sources)
        .groupBy("part_id")
        .agg(common.latest_reading().alias("latest"), count("*").alias("readings"))
        .select("part_id", "latest.*", "readings")
    )
    table = LIVE_STOCK_LEVELS
    upsert_batch = partial(
        _merge_changed_partitions, table=table, combine=partial(upsert, key=table.key)
    )
    return start_stream(
        warehouse, "stock_levels", levels, upsert_batch, every, "update"
    )


def classify_stock_levels(tables: Tables) -> DataFrame:
    """Return each known part's live stock level with a ``status`` based on current thresholds."""
    status = (
        when(col("qty_on_hand") < col("safety_stock"), "critical")
        .when(col("qty_on_hand") <= col("reorder_point"), "reorder")
        .otherwise("ok")
    )
    levels_with_thresholds = tables[LIVE_STOCK_LEVELS.name].join(
        tables["dim_parts"], "part_id"
    )
    return levels_with_thresholds.select(
        *LIVE_STOCK_LEVELS.columns, status.alias("status")
    )


def stream_load_transit(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_load_transit``: each load's earliest pickup and delivery, and its status.

    Overdue status is evaluated against the maximum event time seen so far, across all event types.
    """
    stops = parse_valid_rows(events, STG_DELIVERY_EVENTS).selectExpr(
        "event_id AS stop_id",
        SOURCE_EVENT_ID,
        "load_id",
        f"IF(event_type = '{PICKUP}', actual_datetime, NULL) AS picked_up_at",
        f"IF(event_type = '{DELIVERY}', actual_datetime, NULL) AS delivered_at",
    )
    # The query allows only one aggregation, so it also tracks the maximum event time (under a null
    # stop ID) and the months of each load's stops, i.e. the partitions that may contain the load.
    event_times = events.selectExpr("event_time AS tick")
    month_expr = partition_by_month("coalesce(picked_up_at, delivered_at)").value
    load_months = stops.selectExpr(
        "load_id || ' load' AS stop_id", f"{month_expr} AS month"
    ).dropna()
    states = deduplicate_stream(
        union_all([stops, event_times, load_months]),
        "stop_id",
        F.max("tick").alias("clock"),
        collect_set("month").alias("months"),
    )
    return start_stream(
        warehouse, "load_transit", states, _update_load_states, every, "update"
    )


def _merge_changed_partitions(
    update: Transaction,
    changes: DataFrame,
    table: Table,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge changes, reading only affected partitions. A row's key must determine its partition."""
    with ScratchSpace(update.spark) as scratch:
        changes = scratch.table(changes)
        merge_into(
            update, table, changes, combine, changes.selectExpr(table.layout.value)
        )


def _update_load_states(update: Transaction, batch: DataFrame) -> None:
    time_cols = ("picked_up_at", "delivered_at")
    with ScratchSpace(update.spark) as scratch:
        batch = scratch.table(batch)
        max_event_time = timestamp_micros(
            lit(batch.agg(unix_micros(F.max("clock"))).first()[0])
        )
        new_stops = batch.filter("is_new AND load_id IS NOT NULL").dropna(
            how="all", subset=time_cols
        )
        in_transit_loads = update.base.partitions(LIVE_LOAD_TRANSIT.name, [IN_TRANSIT])
        overdue_loads = in_transit_loads.filter(_is_overdue(max_event_time))

        def merge_loads(stored: DataFrame, changes: DataFrame) -> DataFrame:
            status = (
                when(col("delivered_at").isNotNull(), "delivered")
                .when(_is_overdue(max_event_time), "overdue")
                .otherwise(IN_TRANSIT)
            )
            return (
                union_all([stored, changes])
                .groupBy("load_id")
                .agg(*(F.min(name).alias(name) for name in time_cols))
                .withColumns(
                    {"transit_hours": hours_between(*time_cols), "status": status}
                )
            )

        changes = union_all([new_stops, overdue_loads]).select("load_id", *time_cols)
        affected_partitions = batch.select(explode(array_append("months", IN_TRANSIT)))
        merge_into(update, LIVE_LOAD_TRANSIT, changes, merge_loads, affected_partitions)


def _is_overdue(as_of: Column) -> Column:
    return hours_between("picked_up_at", as_of) > OVERDUE_HOURS
