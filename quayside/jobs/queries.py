"""End-to-end runs of the warehouse jobs on the extract in ``folder``.

Each function writes its tables to the warehouse at ``location``, by default a new one in the
session's shared folder, then reads the result back and returns it.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quayside.catalog import DIMENSIONS, TABLES
from quayside.catalog.marts import (
    MART_FORECAST_VS_ACTUAL,
    MART_ORDERS_BY_CUSTOMER_MONTH,
)
from quayside.catalog.staging import STG_ORDERS
from quayside.functions.measures import period_start
from quayside.jobs import adhoc, bootstrap, marts, tables
from quayside.operators.joins import union_all
from quayside.plans.extract import Extract
from quayside.sources.warehouse import Warehouse

LARGE_INVOICES_BY_SEGMENT = """
    SELECT customer_segment, product_type,
           count(*) AS invoices,
           count(DISTINCT customer_id) AS customers,
           sum(amount) AS amount,
           sum(amount_paid) AS amount_paid
    FROM mart_sales_revenue
    WHERE currency = :currency AND amount >= :min_amount
    GROUP BY customer_segment, product_type
"""
LARGE_DOLLAR_INVOICES = {"currency": "USD", "min_amount": Decimal("500.00")}

DAILY_ORDERS = """
    SELECT :range_name AS range_name,
           to_date(order_date) AS order_day,
           count(*) AS orders,
           coalesce(sum(qty), 0) AS total_qty,
           coalesce(sum(line_total), 0) AS total_amount
    FROM stg_orders
    WHERE order_date >= :start AND order_date < date_add(:end, 1)
    GROUP BY order_day
"""
# Inclusive date ranges for the daily order report; an end date of None means today.
ORDER_RANGES = {
    "closed": (date(2024, 11, 15), date(2025, 1, 15)),
    "open": (date(2025, 1, 1), None),
}


def create_tables(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Attach the extract's event log and create the remaining tables idempotently."""
    warehouse = _create_warehouse_with_log(Extract(spark, folder), location)
    tables.create_tables(warehouse)
    tables.create_tables(warehouse)
    return tables.describe_tables(warehouse)


def route_events(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Partition the log by destination staging table and count events per destination and month."""
    warehouse = _create_warehouse_with_log(Extract(spark, folder), location)
    tables.route_events(warehouse)
    return (
        warehouse["routed_events"]
        .groupBy(
            "destination", period_start("event_time", "month").alias("month_start")
        )
        .agg(
            count("*").alias("events"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
        )
    )


def mart_sales_revenue(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each invoice with its order, customer, product and payments."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "mart_sales_revenue"
    )


def mart_orders_fulfillment(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each order with its backorder and shipments."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "mart_orders_fulfillment"
    )


def mart_logistics(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each freight load with its origin, destination and on-time status."""
    return _rebuild_and_read_table(Extract(spark, folder), location, "mart_logistics")


def mart_procurement(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each purchase order with its part, supplier and receipts."""
    return _rebuild_and_read_table(Extract(spark, folder), location, "mart_procurement")


def mart_production(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each production job with its start, completion and status."""
    return _rebuild_and_read_table(Extract(spark, folder), location, "mart_production")


def mart_demand_forecasts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each demand forecast with its product name."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "mart_demand_forecasts"
    )


def mart_sop_snapshots(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each sales and operations (S&OP) plan with its product name."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "mart_sop_snapshots"
    )


def mart_orders_by_customer_month(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return order count, quantity and value per customer and month."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "mart_orders_by_customer_month"
    )


def mart_forecast_vs_actual(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return forecast versus actual order demand per product, by week and by month."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "mart_forecast_vs_actual"
    )


def fact_orders(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return each order with its value and current status."""
    return _rebuild_and_read_table(Extract(spark, folder), location, "fact_orders")


def fact_inventory_snapshots(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return the latest reported stock level per part and day."""
    return _rebuild_and_read_table(
        Extract(spark, folder), location, "fact_inventory_snapshots"
    )


def write_by_period(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the two period marts, partitioned by year and by grain, and return totals per period."""
    warehouse = Warehouse(spark, location)
    customer_mart = MART_ORDERS_BY_CUSTOMER_MONTH
    forecast_mart = MART_FORECAST_VS_ACTUAL
    marts.refresh_marts(
        warehouse, [customer_mart, forecast_mart], source=Extract(spark, folder)
    )
    actuals_df = warehouse[forecast_mart.name].selectExpr(
        f"'{forecast_mart.name}' AS mart_name",
        "period_type",
        "period_start",
        "actual_qty AS quantity",
    )
    monthly_orders_df = warehouse[customer_mart.name].selectExpr(
        f"'{customer_mart.name}'", "'month'", "month_start", "total_qty"
    )
    return (
        actuals_df.union(monthly_orders_df)
        .groupBy("mart_name", "period_type", "period_start")
        .agg(count("*").alias("row_count"), F.sum("quantity").alias("quantity"))
    )


def run_query(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Summarize the revenue mart's large USD invoices by segment using a parameterized query."""
    warehouse = Warehouse(spark, location)
    marts.refresh_marts(
        warehouse, [TABLES["mart_sales_revenue"]], source=Extract(spark, folder)
    )
    return adhoc.run_query(warehouse, LARGE_INVOICES_BY_SEGMENT, LARGE_DOLLAR_INVOICES)


def query_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order totals for each of ``ORDER_RANGES`` using one parameterized query."""
    warehouse = Warehouse(spark)
    table_name = STG_ORDERS.name
    min_start_date = lit(min(start for start, _ in ORDER_RANGES.values()))
    with warehouse.update() as update:
        orders_df = Extract(spark, folder)[table_name].filter(
            col("order_date") >= min_start_date
        )
        update.replace(STG_ORDERS, orders_df)
    return union_all(
        adhoc.query_date_range(
            warehouse,
            DAILY_ORDERS,
            *bounds,
            {"range_name": range_name},
            bounded=[table_name],
        )
        for range_name, bounds in ORDER_RANGES.items()
    )


def _create_warehouse_with_log(extract: Extract, location: str | None) -> Warehouse:
    warehouse = Warehouse(extract.spark, location)
    tables.attach_log(warehouse, extract.log_path)
    return warehouse


def _rebuild_and_read_table(
    extract: Extract, location: str | None, table_name: str
) -> DataFrame:
    warehouse = Warehouse(extract.spark, location)
    marts.refresh_marts(warehouse, [TABLES[table_name]], source=extract)
    return warehouse[table_name]
