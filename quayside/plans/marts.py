"""Builders for the nine reporting marts and the two derived fact tables.

Each builder returns unvalidated rows, with sums still in their widened types. Child tables are
always aggregated to the parent's grain before joining, to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    month,
    struct,
    when,
    year,
)

from quayside.catalog.model import Table, Tables
from quayside.functions.measures import coalesce_zero, period_start, total
from quayside.operators.conform import (
    REJECT_REASON_COLUMN,
    get_valid_rows,
    flag_invalid_rows,
)
from quayside.operators.joins import skew_join, union_all
from quayside.plans import common

PERIOD_TYPES = ("week", "month")
# Revenue mart columns that are updated by a payment.
PAYMENT_COLUMNS = ("amount_paid", "paid_at", "on_time_payment")


def build_flagged_rows(tables: Tables, table: Table) -> DataFrame:
    """Build all rows of a mart or fact table, flagging invalid rows with a reject reason."""
    return flag_invalid_rows(MART_BUILDERS[table.name](tables), table)


def build_mart(tables: Tables, table: Table) -> DataFrame:
    """Build a mart or fact table, keeping only valid rows."""
    return get_valid_rows(build_flagged_rows(tables, table), table)


def mart_sales_revenue(tables: Tables) -> DataFrame:
    """Return invoices that match an order, with customer, product and aggregated payments."""
    payments = (
        common.payments_to_match(tables)
        .groupBy("invoice_id")
        .agg(
            F.sum("amount").alias("amount_paid"),
            F.max("paid_at").alias("paid_at"),
            bool_and("on_time").alias("on_time_payment"),
        )
    )
    invoices = tables["stg_invoices"].withColumnRenamed(
        "invoice_timestamp", "invoice_date"
    )
    orders = tables["stg_orders"].select("order_id", "order_date", "unit_price")
    joined = skew_join(
        invoices.join(payments, "invoice_id", "left"), orders, "order_id", "inner"
    )
    return _join_products(_join_customers(joined, tables), tables)


def mart_orders_fulfillment(tables: Tables) -> DataFrame:
    """Join orders to their backorder and shipment totals, which exclude backorder fulfillments."""
    backorders = tables["stg_backorders"].selectExpr(
        "order_id", "qty_backordered AS backorder_qty", "backorder_timestamp"
    )
    shipments = (
        tables["stg_shipments"]
        .groupBy("order_id")
        .agg(
            F.sum("qty").alias("shipped_qty"),
            F.min("event_timestamp").alias("ship_date"),
            F.sum("amount").alias("fulfillment_amount"),
        )
    )
    orders = tables["stg_orders"].withColumnRenamed("qty", "order_qty")
    joined = orders.join(backorders, "order_id", "left").join(
        shipments, "order_id", "left"
    )
    return _join_products(_join_customers(joined, tables), tables)


def mart_logistics(tables: Tables) -> DataFrame:
    """Return each load as created, with its origin, destination and on-time delivery flag."""
    deliveries = common.get_deliveries(tables).selectExpr(
        "load_id", "on_time_flag AS delivery_on_time"
    )
    facility_columns = ("origin_facility_id", "destination_facility_id")
    routes = tables["dim_routes"].select("route_id", *facility_columns)
    joined = skew_join(
        tables["stg_loads"].join(deliveries, "load_id", "left"), routes, "route_id"
    )
    return _join_products(joined, tables)


def mart_procurement(tables: Tables) -> DataFrame:
    """Join each purchase order to its part, supplier and receipt totals to date."""
    receipts = (
        tables["stg_po_receipts"]
        .groupBy("purchase_order_id")
        .agg(
            F.sum("qty_received").alias("qty_received"),
            F.sum("qty_rejected").alias("qty_rejected"),
            F.max("received_timestamp").alias("actual_receipt_time"),
        )
    )
    parts = tables["dim_parts"].selectExpr("part_id", "name AS part_name")
    suppliers = tables["dim_suppliers"].withColumnRenamed("name", "supplier_name")
    orders = tables["stg_purchase_orders"].withColumnRenamed(
        "event_timestamp", "order_date"
    )
    joined = orders.join(receipts, "purchase_order_id", "left")
    joined = skew_join(skew_join(joined, parts, "part_id"), suppliers, "supplier_id")
    return joined.withColumn(
        "supplier_country", coalesce("supplier_country", "country")
    )


def mart_production(tables: Tables) -> DataFrame:
    """Return each production job with its start, completion and latest status.

    Jobs with multiple start or completion events are ambiguous and are flagged for rejection.
    """

    def aggregate_milestone(name: str, *columns: str) -> DataFrame:
        # The values are only used when there is exactly one event, so max() is an arbitrary pick.
        values = struct("status", "event_timestamp", *columns)
        events_by_job = tables[f"stg_production_{name}s"].groupBy("job_id")
        return events_by_job.agg(
            count("*").alias(f"{name}s"), F.max(values).alias(name)
        )

    jobs = (
        tables["stg_production_jobs"]
        .join(aggregate_milestone("start"), "job_id", "left")
        .join(
            aggregate_milestone("completion", "qty_produced", "new_qty_on_hand"),
            "job_id",
            "left",
        )
    )
    reject_reason = """CASE WHEN starts > 1 THEN 'job_id: several starts'
                        WHEN completions > 1 THEN 'job_id: several completions' END"""
    return _join_products(jobs, tables).withColumns(
        {
            "status": coalesce("completion.status", "start.status", "status"),
            "start_timestamp": col("start.event_timestamp"),
            "completion_timestamp": col("completion.event_timestamp"),
            "qty_produced": col("completion.qty_produced"),
            "new_qty_on_hand": col("completion.new_qty_on_hand"),
            REJECT_REASON_COLUMN: expr(reject_reason),
        }
    )


def mart_demand_forecasts(tables: Tables) -> DataFrame:
    """Return the full history of forecast snapshots with product names."""
    return _join_products(tables["stg_demand_forecasts"], tables)


def mart_sop_snapshots(tables: Tables) -> DataFrame:
    """Return all sales and operations plans for finished products, with product names."""
    return _join_products(tables["stg_sop_snapshots"], tables)


def mart_orders_by_customer_month(tables: Tables) -> DataFrame:
    """Aggregate order count, quantity and amount by customer and month, omitting empty months."""
    monthly_totals = (
        tables["stg_orders"]
        .groupBy(
            "customer_id", period_start("order_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("qty").alias("total_qty"),
            F.sum("line_total").alias("total_amount"),
        )
        .withColumns({"year": year("month_start"), "month": month("month_start")})
    )
    return _join_customers(monthly_totals, tables)


def mart_forecast_vs_actual(tables: Tables) -> DataFrame:
    """Compare forecast and ordered demand per product at weekly and monthly grain.

    The inputs are unioned and both grains computed in one aggregation, so each input is read once.
    """
    forecasts = tables["stg_demand_forecasts"].selectExpr(
        "product_id", "forecast_date AS day", "forecast_qty"
    )
    orders = tables["stg_orders"].selectExpr(
        "product_id", "to_date(order_date) AS day", "qty", "line_total"
    )
    periods = [
        struct(
            lit(name).alias("period_type"),
            period_start("day", name).alias("period_start"),
        )
        for name in PERIOD_TYPES
    ]
    # Reduce operand precision so the quotient keeps 17 decimal places, enough for exact rounding.
    variance_pct = """round(try_divide(try_cast(variance_qty AS decimal(14,2)) * 100,
                                     try_cast(forecast_qty AS decimal(14,2))), 2)"""
    totals = (
        union_all([forecasts, orders])
        .select("*", inline(array(*periods)))
        .groupBy("product_id", "period_type", "period_start")
        .agg(
            total("forecast_qty").alias("forecast_qty"),
            total("qty").alias("actual_qty"),
            total("line_total").alias("actual_amount"),
        )
        .withColumn("variance_qty", col("actual_qty") - col("forecast_qty"))
        .withColumn("variance_pct", expr(variance_pct))
    )
    return _join_products(totals, tables)


def fact_orders(tables: Tables) -> DataFrame:
    """Return each order with its amount and status: fulfilled, backordered, partial or open."""
    backorders = tables["stg_backorders"].select(
        "order_id", lit(True).alias("backordered")
    )
    dispatched = coalesce_zero("dispatched_qty")
    status = (
        when(dispatched >= col("qty"), "fulfilled")
        .when(col("backordered"), "backordered")
        .when(dispatched > 0, "partial")
        .otherwise("open")
    )
    return (
        tables["stg_orders"]
        .join(common.aggregate_dispatches_by_order(tables), "order_id", "left")
        .join(backorders, "order_id", "left")
        .withColumns({"total_amount": col("line_total"), "status": status})
    )


def fact_inventory_snapshots(tables: Tables) -> DataFrame:
    """Return the closing stock level of each known part for each day with a reading."""
    parts = tables["dim_parts"].select("part_id")
    readings = skew_join(
        common.get_closing_stock_readings(tables), parts, "part_id", "left_semi"
    )
    return readings.withColumnsRenamed(
        {"source_event_id": "snapshot_id", "reported_at": "snapshot_time"}
    )


def _join_customers(df: DataFrame, tables: Tables) -> DataFrame:
    customers = tables["dim_customers"].selectExpr(
        "customer_id",
        "company_name AS customer_name",
        "segment AS customer_segment",
        "region AS customer_region",
    )
    return skew_join(df, customers, "customer_id")


def _join_products(df: DataFrame, tables: Tables) -> DataFrame:
    products = tables["dim_products"].selectExpr(
        "product_id", "name AS product_name", "type AS product_type"
    )
    return skew_join(df, products, "product_id")


MART_BUILDERS = {
    builder.__name__: builder
    for builder in (
        mart_sales_revenue,
        mart_orders_fulfillment,
        mart_logistics,
        mart_procurement,
        mart_production,
        mart_demand_forecasts,
        mart_sop_snapshots,
        mart_orders_by_customer_month,
        mart_forecast_vs_actual,
        fact_orders,
        fact_inventory_snapshots,
    )
}
