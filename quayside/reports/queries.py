"""Run reports directly on the extract in ``folder``, without a persisted warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.extract import Extract
from quayside.reports import (
    fulfillment,
    logistics,
    planning,
    procurement,
    production,
    sales,
)

_DISPATCH_TABLES = ("stg_shipments", "stg_backorder_fulfillments")
_FREIGHT_TABLES = ("stg_loads", "stg_delivery_events")
_BILLING_TABLES = ("stg_invoices", "stg_payments")
_PURCHASE_TABLES = ("stg_purchase_orders", "stg_po_receipts")


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return unpaid balances per customer and currency, bucketed by days overdue."""
    return sales.receivables_aging(Extract(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoiced revenue with subtotals and prior-month amounts."""
    return sales.revenue_rollup(Extract(spark, folder))


def customer_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by order value and classify them as A, B or C."""
    return sales.customer_abc_classes(Extract(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and rolling three-month active customers per product."""
    return sales.approx_active_customers(Extract(spark, folder))


def customer_statements(
    spark: SparkSession,
    folder: str,
    start: str = "2024-10-01 12:00:00",
    end: str = "2025-01-15T18:30:00+02:00",
) -> DataFrame:
    """Return each account's invoices and payments in a time range, with a running balance."""
    return sales.customer_statements(
        Extract(spark, folder).in_one_pass(*_BILLING_TABLES), start, end
    )


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly margin per product using purchase prices as of each order's timestamp."""
    tables = Extract(spark, folder).in_one_pass("stg_orders", "stg_purchase_orders")
    return sales.product_margin(tables)


def order_to_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the milestones of each order from intake to full payment."""
    tables = Extract(spark, folder).in_one_pass(
        "stg_orders", *_DISPATCH_TABLES, *_FREIGHT_TABLES, *_BILLING_TABLES
    )
    return fulfillment.order_to_cash(tables)


def on_time_in_full(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the on-time, in-full (OTIF) delivery rate per customer and month."""
    tables = Extract(spark, folder).in_one_pass(
        "stg_orders", *_DISPATCH_TABLES, *_FREIGHT_TABLES
    )
    return fulfillment.on_time_in_full(tables)


def reconcile_order_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose ordered, dispatched and invoiced quantities do not match."""
    tables = Extract(spark, folder).in_one_pass(
        "stg_orders", "stg_invoices", *_DISPATCH_TABLES
    )
    return fulfillment.reconcile_order_quantities(tables)


def backorder_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the open backorder quantity per product and day."""
    tables = Extract(spark, folder).in_one_pass(
        "stg_backorders", "stg_backorder_fulfillments"
    )
    return fulfillment.backorder_backlog_daily(tables)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spend, lead time and on-time, fill and reject rates per supplier and quarter."""
    return procurement.supplier_scorecard(Extract(spark, folder))


def approx_lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time for each supplier."""
    return procurement.approx_lead_time_percentiles(Extract(spark, folder))


def reorder_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reorder trigger to the subsequent purchase order and receipt."""
    tables = Extract(spark, folder).in_one_pass("stg_reorders", *_PURCHASE_TABLES)
    return procurement.reorder_follow_up(tables)


def review_reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each part's reorder point with its actual lead-time demand."""
    tables = Extract(spark, folder).in_one_pass("stg_orders", *_PURCHASE_TABLES)
    return procurement.review_reorder_points(tables)


def flag_unusual_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase orders with an outlier unit cost or an unapproved supplier."""
    return procurement.flag_unusual_purchases(Extract(spark, folder))


def route_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute on-time performance, delay and detention per route and month."""
    return logistics.route_performance(Extract(spark, folder))


def freight_cost_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate load costs to orders, exact to the cent."""
    return logistics.freight_cost_by_order(Extract(spark, folder))


def fastest_transit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest path by transit time between each pair of facilities."""
    return logistics.fastest_transit_paths(Extract(spark, folder))


def order_consolidation_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of orders linked by shared loads."""
    return logistics.order_consolidation_groups(Extract(spark, folder))


def production_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute plan adherence and peak concurrent runs for each product."""
    return production.production_adherence(Extract(spark, folder))


def production_job_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each job's output to orders, customers and loads."""
    tables = Extract(spark, folder).in_one_pass(
        "stg_orders", "stg_loads", *_DISPATCH_TABLES
    )
    return production.production_job_trace(tables)


def material_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily part requirements with the stock level as of the previous day."""
    return production.material_shortages(Extract(spark, folder))


def part_demand_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly demand and cost per part using the bill of materials."""
    return production.part_demand_from_orders(Extract(spark, folder))


def forecast_accuracy_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast error and bias per product and horizon."""
    return planning.forecast_accuracy_by_horizon(Extract(spark, folder))


def plan_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's latest plan with actual orders and production."""
    return planning.plan_vs_actual(Extract(spark, folder))
