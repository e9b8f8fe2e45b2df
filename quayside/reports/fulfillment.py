"""Reports that track sales orders from intake to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    sequence,
    to_date,
    when,
)

from quayside.catalog.model import Tables
from quayside.catalog.staging import DELIVERY
from quayside.functions.measures import (
    days_between,
    coalesce_zero,
    period_start,
    safe_divide,
    total,
)
from quayside.operators.joins import skew_join, union_all
from quayside.operators.ordered import running_totals
from quayside.plans import common
from quayside.runtime import truncate_lineage


def order_to_cash(tables: Tables) -> DataFrame:
    """Return each order's first dispatch, delivery and invoice times, and its settlement time."""
    invoices = truncate_lineage(
        tables["stg_invoices"].select(
            "invoice_id", "order_id", "amount", "invoice_timestamp"
        )
    )
    invoice_totals = invoices.groupBy("order_id").agg(
        F.min("invoice_timestamp").alias("first_invoice"),
        F.sum("amount").alias("invoiced"),
    )
    settlements = _get_settlement_times(
        common.payments_to_match(tables), invoices, invoice_totals
    )
    return (
        tables["stg_orders"]
        .join(common.aggregate_dispatches_by_order(tables), "order_id", "left")
        .join(_get_first_deliveries(tables), "order_id", "left")
        .join(invoice_totals, "order_id", "left")
        .join(settlements, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "first_dispatch",
            "first_delivery",
            "first_invoice",
            coalesce_zero("invoiced").alias("invoiced"),
            "settled_at",
            days_between("order_date", "settled_at").alias("days_to_cash"),
        )
    )


def on_time_in_full(tables: Tables) -> DataFrame:
    """Compute on-time in-full (OTIF) counts and rate per customer and order month.

    An order is in full if its entire quantity was dispatched. It is on time if it has at least
    one load and all its loads arrived on time.
    """
    on_time_by_order = (
        tables["stg_loads"]
        .join(common.get_deliveries(tables), "load_id", "left")
        .select(explode(common.load_order_ids()).alias("order_id"), "on_time_flag")
        .groupBy("order_id")
        .agg(bool_and(col("on_time_flag").eqNullSafe(True)).alias("punctual"))
    )
    in_full = coalesce_zero("dispatched_qty") >= col("qty")
    on_time = col("punctual")
    return (
        tables["stg_orders"]
        .join(common.aggregate_dispatches_by_order(tables), "order_id", "left")
        .join(on_time_by_order, "order_id", "left")
        .groupBy(
            "customer_id", period_start("order_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("orders"),
            count_if(in_full).alias("in_full"),
            count_if(on_time).alias("on_time"),
            count_if(in_full & on_time).alias("otif"),
        )
        .withColumn("otif_rate", safe_divide("otif", "orders"))
    )


def reconcile_order_quantities(tables: Tables) -> DataFrame:
    """Find and classify mismatches in ordered, dispatched and invoiced quantities by order ID."""
    quantities = union_all(
        [
            tables["stg_orders"].selectExpr(
                "order_id", "qty AS ordered", "true AS is_order"
            ),
            common.get_dispatches(tables).selectExpr("order_id", "qty AS dispatched"),
            tables["stg_invoices"].selectExpr("order_id", "qty AS invoiced"),
        ]
    )
    ordered = F.max("ordered")
    dispatched = total("dispatched")
    invoiced = total("invoiced")
    finding = (
        when(count("is_order") == 0, "no_order")
        .when(dispatched > ordered, "over_dispatched")
        .when(invoiced > dispatched, "over_invoiced")
        .when(invoiced < dispatched, "under_invoiced")
    )
    return (
        quantities.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            ordered.alias("ordered_qty"),
            dispatched.alias("dispatched_qty"),
            invoiced.alias("invoiced_qty"),
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )


def backorder_backlog_daily(tables: Tables) -> DataFrame:
    """Compute each product's daily backorder backlog from its first movement to its last.

    A fulfillment counts against the product on its order's backorder; its own product is ignored.
    """
    backorders = (
        tables["stg_backorders"]
        .filter("product_id IS NOT NULL")
        .withColumn("day", to_date("backorder_timestamp"))
    )
    fulfillments = tables["stg_backorder_fulfillments"].selectExpr(
        "order_id", "to_date(event_timestamp) AS day", "qty_shipped"
    )
    products = backorders.select("order_id", "product_id")
    matched_fulfillments = skew_join(fulfillments, products, "order_id", "inner")
    # With one row per product and day, window partition size is bounded by the date range.
    product_window = Window.partitionBy("product_id").orderBy("day")
    movements = (
        union_all([backorders, matched_fulfillments])
        .groupBy("product_id", "day")
        .agg(
            total("qty_backordered").alias("added"),
            total("qty_shipped").alias("cleared"),
        )
        .withColumn(
            "backlog", F.sum(col("added") - col("cleared")).over(product_window)
        )
        .withColumn(
            "holds_until",
            coalesce(date_sub(lead("day").over(product_window), 1), "day"),
        )
    )
    backlog_day = explode(sequence("day", "holds_until"))
    return movements.withColumn("backlog_day", backlog_day).selectExpr(
        "product_id",
        "backlog_day",
        "IF(backlog_day = day, added, 0) AS added",
        "IF(backlog_day = day, cleared, 0) AS cleared",
        "backlog",
    )


def _get_first_deliveries(tables: Tables) -> DataFrame:
    arrivals = (
        tables["stg_delivery_events"]
        .filter(col("event_type") == DELIVERY)
        .groupBy("load_id")
        .agg(F.min("actual_datetime").alias("arrived_at"))
    )
    return (
        tables["stg_loads"]
        .join(arrivals, "load_id")
        .select(explode(common.load_order_ids()).alias("order_id"), "arrived_at")
        .groupBy("order_id")
        .agg(F.min("arrived_at").alias("first_delivery"))
    )


def _get_settlement_times(
    payments: DataFrame, invoices: DataFrame, invoice_totals: DataFrame
) -> DataFrame:
    """Return when each order's payments, net of refunds, first reach its invoiced total."""
    non_null_payments = payments.select("invoice_id", "paid_at", "amount").dropna()
    paid_by_timestamp = (
        skew_join(
            non_null_payments,
            invoices.select("invoice_id", "order_id").dropna(),
            "invoice_id",
            "inner",
        )
        .groupBy("order_id", "paid_at")
        .agg(F.sum("amount").alias("paid"))
    )
    cumulative_payments = running_totals(
        paid_by_timestamp, ["order_id"], ["paid_at"], ["paid"]
    )
    return (
        skew_join(
            cumulative_payments,
            invoice_totals.filter("invoiced > 0"),
            "order_id",
            "inner",
        )
        .filter("running_paid >= invoiced")
        .groupBy("order_id")
        .agg(F.min("paid_at").alias("settled_at"))
    )
