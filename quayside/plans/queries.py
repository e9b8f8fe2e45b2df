"""Staging tables and data quality reports computed directly from the extract in ``folder``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import staging
from quayside.plans.extract import Extract
from quayside.runtime import truncate_lineage

logger = logging.getLogger(__name__)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales orders, one row per order."""
    return Extract(spark, folder)["stg_orders"]


def stg_backorders(spark: SparkSession, folder: str) -> DataFrame:
    """Return backorders and their reasons, at most one row per order."""
    return Extract(spark, folder)["stg_backorders"]


def stg_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight loads and their orders, one row per load."""
    return Extract(spark, folder)["stg_loads"]


def stg_delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickup and delivery stops, one row per stop."""
    return Extract(spark, folder)["stg_delivery_events"]


def stg_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices, one row per invoice."""
    return Extract(spark, folder)["stg_invoices"]


def stg_demand_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all demand forecasts by product, snapshot date and forecast date."""
    return Extract(spark, folder)["stg_demand_forecasts"]


def stg_production_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned production jobs, one row per job."""
    return Extract(spark, folder)["stg_production_jobs"]


def stg_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase orders without their diagnostic fields, one row per order."""
    return Extract(spark, folder)["stg_purchase_orders"]


def stg_po_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return goods receipts, with defaults for rejected quantity and the partial-shipment flag."""
    return Extract(spark, folder)["stg_po_receipts"]


def stg_backorder_fulfillments(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipments made against backorders."""
    return Extract(spark, folder)["stg_backorder_fulfillments"]


def stg_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipments with their stock allocation source."""
    return Extract(spark, folder)["stg_shipments"]


def stg_material_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parts required by orders, keeping each list as a JSON string."""
    return Extract(spark, folder)["stg_material_requirements"]


def stg_production_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return production job starts with their expected completion."""
    return Extract(spark, folder)["stg_production_starts"]


def stg_production_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Return production job completions with quantity produced and resulting stock on hand."""
    return Extract(spark, folder)["stg_production_completions"]


def stg_sop_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales and operations plans for finished products, excluding plans for parts."""
    return Extract(spark, folder)["stg_sop_snapshots"]


def stg_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Return reorder triggers with the stock position at trigger time."""
    return Extract(spark, folder)["stg_reorders"]


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with a matching invoice and log the number of unmatched payments."""
    payments = truncate_lineage(
        staging.match_payments(Extract(spark, folder)["fact_events"])
    )
    if unmatched_count := payments.filter("NOT has_invoice").count():
        logger.warning(
            "%d payments are held back until their invoice arrives", unmatched_count
        )
    return payments.filter("has_invoice").drop("has_invoice")
