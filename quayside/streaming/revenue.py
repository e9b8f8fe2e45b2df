"""Incremental updates to the revenue mart from the event stream.

Orders, invoices and payments may arrive out of order with unbounded delay, so a watermarked join
would drop matches. Instead, the state store holds each order, and each invoice with a running
aggregate of its payments. Each micro-batch rebuilds only the affected mart rows, using the same
logic as the full refresh, and reads only those invoices' monthly partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quayside.catalog.audit import rejects_of
from quayside.catalog.facts import LIVE_ORDERS, LIVE_WAITING_INVOICES
from quayside.catalog.marts import MART_SALES_REVENUE
from quayside.catalog.model import SOURCE_EVENT_ID, Tables
from quayside.catalog.staging import STG_INVOICES, STG_ORDERS, STG_PAYMENTS
from quayside.functions.measures import period_start
from quayside.jobs.writing import merge_into
from quayside.operators.conform import (
    REJECT_REASON_COLUMN,
    get_valid_rows,
    apply_defaults,
    get_rejected_rows,
)
from quayside.operators.joins import skew_join, sieve, union_all
from quayside.operators.merge import upsert
from quayside.plans import marts
from quayside.plans.staging import parse_valid_rows
from quayside.runtime import ScratchSpace, run_concurrently
from quayside.sources.warehouse import Transaction, Warehouse
from quayside.streaming.runner import deduplicate_stream, start_stream

_ORDER_COLUMNS = ("order_id", "order_date", "unit_price")


def stream_sales_revenue(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert an invoice once it and its order have arrived, and update it with each payment."""
    # The query allows only one aggregation, so orders and invoices share it under distinct keys.
    orders = parse_valid_rows(events, STG_ORDERS).selectExpr(
        "order_id || ' order' AS subject", SOURCE_EVENT_ID, *_ORDER_COLUMNS
    )
    invoices = parse_valid_rows(events, STG_INVOICES).selectExpr(
        "invoice_id AS subject", "*"
    )
    payments = parse_valid_rows(events, STG_PAYMENTS).selectExpr(
        "invoice_id AS subject", "struct(amount, paid_at, on_time) AS payment"
    )
    # Emit each invoice's order key so the order is re-emitted from state, regardless of its age.
    order_lookups = invoices.selectExpr("order_id || ' order' AS subject").dropna()
    states = deduplicate_stream(
        union_all([orders, invoices, payments, order_lookups]),
        "subject",
        F.sum("payment.amount").alias("amount_paid"),
        F.max("payment.paid_at").alias("paid_at"),
        bool_and("payment.on_time").alias("on_time"),
    )
    return start_stream(
        warehouse, "sales_revenue", states, _apply_batch, every, "update"
    )


def _apply_batch(update: Transaction, states: DataFrame) -> None:
    snapshot = update.base
    with ScratchSpace(update.spark) as scratch:
        states = scratch.table(states)
        changed_invoices = apply_defaults(
            states.filter("invoice_id IS NOT NULL"), LIVE_WAITING_INVOICES
        )
        invoices = upsert(
            snapshot[LIVE_WAITING_INVOICES.name], changed_invoices, ["invoice_id"]
        )
        month = period_start("invoice_timestamp", "month").alias("invoice_month")
        months = (
            changed_invoices.select(month)
            .selectExpr(LIVE_ORDERS.layout.value)
            .distinct()
            .collect()
        )
        stored_orders = snapshot.partitions(
            LIVE_ORDERS.name, [value for (value,) in months]
        )
        available_orders = union_all(
            [states.filter("order_date IS NOT NULL"), stored_orders]
        ).select(*_ORDER_COLUMNS)
        order_ids = invoices.select("order_id").distinct()
        candidate_orders = sieve(available_orders, order_ids, xxhash64("order_id"))
        orders = scratch.table(candidate_orders.join(order_ids, "order_id").distinct())

        revenue_rows = scratch.table(_build_revenue_rows(invoices, orders, snapshot))
        affected_partitions = revenue_rows.selectExpr(MART_SALES_REVENUE.layout.value)
        invoiced_orders = (
            invoices.select("order_id", month).distinct().join(orders, "order_id")
        )
        new_orders = invoiced_orders.join(
            stored_orders, list(LIVE_ORDERS.key), "left_anti"
        )
        unmatched_invoices = skew_join(invoices, orders, "order_id", "left_anti")
        writes = [
            partial(
                merge_into,
                update,
                MART_SALES_REVENUE,
                revenue_rows,
                _upsert_revenue_rows,
                affected_partitions,
            ),
            partial(_append_rejects, update, revenue_rows),
            partial(update.append, LIVE_ORDERS, new_orders),
            partial(update.replace, LIVE_WAITING_INVOICES, unmatched_invoices),
        ]
        run_concurrently(update.spark, writes)


def _build_revenue_rows(
    invoices: DataFrame, orders: DataFrame, dimensions: Tables
) -> DataFrame:
    # Treat each invoice's aggregated payments as a single payment.
    payments = invoices.selectExpr(
        "invoice_id", "amount_paid AS amount", "paid_at", "on_time"
    )
    inputs = {
        "stg_invoices": invoices.selectExpr(*STG_INVOICES.columns),
        "stg_payments": payments,
        "stg_orders": orders,
        "dim_customers": dimensions["dim_customers"],
        "dim_products": dimensions["dim_products"],
    }
    return marts.build_flagged_rows(inputs, MART_SALES_REVENUE)


def _upsert_revenue_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    mart = MART_SALES_REVENUE
    # Remove invoices whose payment total overflows its column, as a full refresh would.
    retained_rows = stored.join(
        fresh.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL"), "invoice_id", "left_anti"
    )
    return upsert(
        retained_rows, get_valid_rows(fresh, mart), mart.key, marts.PAYMENT_COLUMNS
    )


def _append_rejects(update: Transaction, fresh: DataFrame) -> None:
    if not (rejected_rows := get_rejected_rows(fresh)).isEmpty():
        update.append(rejects_of(MART_SALES_REVENUE), rejected_rows)
