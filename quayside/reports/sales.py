"""Reports on revenue, receivables and customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    lag,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from quayside.catalog.model import SOURCE_EVENT_ID, Tables
from quayside.functions.measures import (
    to_utc_datetime,
    coalesce_zero,
    period_start,
    safe_divide,
    total,
)
from quayside.operators.joins import skew_join
from quayside.operators.ordered import as_of_join, running_totals
from quayside.plans.common import max_event_time, payments_to_match

MONEY, COST = "decimal(22,2)", "decimal(36,2)"
# A customer qualifies for a class if higher-ranked customers total less than this revenue share.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
# Theta sketches are exact up to 2**14 distinct hashes, with about 0.8% error beyond that.
SKETCH_SIZE_LOG2 = 14


def receivables_aging(tables: Tables) -> DataFrame:
    """Return unpaid balances per customer and currency, bucketed by days overdue.

    Overpayments do not offset other invoices. An invoice without a due date counts as not due.
    """
    balance = col("amount") - col("amount_paid")
    age = col("age")
    buckets = {
        "not_due": age <= 0,
        "days_1_30": age.between(1, 30),
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
    }
    return (
        tables["mart_sales_revenue"]
        .filter(balance > 0)
        .withColumn("age", coalesce_zero(datediff(max_event_time(tables), "due_date")))
        .groupBy("customer_id", "currency", "customer_name")
        .agg(
            count("*").alias("open_invoices"),
            _sum_money(balance).alias("open_amount"),
            *(
                _sum_money(when(in_bucket, balance)).alias(name)
                for name, in_bucket in buckets.items()
            ),
        )
    )


def revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up invoiced revenue per currency with subtotals by month, region and product type.

    ``depth`` is how many of those three dimensions a row is grouped by. ``previous_amount`` is the
    same group's amount in the previous calendar month. Amounts are never summed across currencies.
    """
    group_cols = ["currency", "month_start", "customer_region", "product_type"]
    amount_aggs = [_sum_money(name).alias(name) for name in ("amount", "amount_paid")]
    # Pre-aggregate at the finest grain so the grouping sets do not expand every invoice fourfold.
    subtotals = (
        tables["mart_sales_revenue"]
        .withColumn("month_start", period_start("invoice_date", "month"))
        .groupBy(*group_cols)
        .agg(count("*").alias("invoices"), *amount_aggs)
        .groupingSets(
            [group_cols[: depth + 1] for depth in range(len(group_cols))], *group_cols
        )
        .agg(
            (len(group_cols) - 1 - bit_count(grouping_id())).alias("depth"),
            F.sum("invoices").alias("invoices"),
            *amount_aggs,
        )
    )
    group_window = Window.partitionBy(
        "depth", "currency", "customer_region", "product_type"
    )
    prev_row = lag(struct("month_start", "amount")).over(
        group_window.orderBy("month_start")
    )
    prev_amount = when(
        add_months(prev_row.month_start, 1) == col("month_start"), prev_row.amount
    )
    return subtotals.select(
        "depth",
        *group_cols,
        "invoices",
        "amount",
        "amount_paid",
        prev_amount.alias("previous_amount"),
    )


def customer_abc_classes(tables: Tables) -> DataFrame:
    """Rank customers with positive order value and assign ABC classes by cumulative share."""
    customers = (
        tables["stg_orders"]
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.sum("line_total").alias("revenue"), lit(1).alias("customers"))
        .filter("revenue > 0")
    )
    order_cols = [desc("revenue"), "customer_id"]
    ranked = running_totals(customers, [], order_cols, ["revenue", "customers"])
    preceding_revenue = col("running_revenue") - col("revenue")
    total_revenue = col("total_revenue")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "revenue",
        col("running_customers").alias("revenue_rank"),
        safe_divide("running_revenue", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def approx_active_customers(tables: Tables) -> DataFrame:
    """Estimate monthly and rolling three-month distinct ordering customers per product.

    Rows with a null ``product_id`` are totals across all products. Orders are scanned once; totals
    and rolling counts come from theta sketch unions, so repeat customers are not double-counted.
    """
    monthly_sketches = (
        tables["stg_orders"]
        .dropna(subset=["product_id", "customer_id"])
        .groupBy("product_id", period_start("order_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            theta_sketch_agg(xxhash64("customer_id"), SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("product_id", explode(array("product_id", lit(None))))
        .groupBy("product_id", "month")
        .agg(F.sum("orders").alias("orders"), _union_sketches("sketch").alias("sketch"))
    )
    is_order_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(lit([0, 1, 2])))
        .groupBy("product_id", add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_order_month, col("orders"))).alias("orders"),
            F.max(when(is_order_month, theta_sketch_estimate("sketch"))).alias(
                "customers"
            ),
            theta_sketch_estimate(_union_sketches("sketch")).alias("customers_3m"),
        )
        .filter("orders IS NOT NULL")
    )


def customer_statements(
    tables: Tables,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Return invoices and payments from ``start`` through ``end`` with running account balances.

    Accounts are keyed by customer and currency. Payments are negative entries timestamped at
    ``paid_at``, falling back to the event timestamp. Balances include all entries before the
    range. A bound of ``None`` leaves that side of the range unbounded.
    """
    account_keys = ["customer_id", "currency"]
    invoices = tables["stg_invoices"].filter("customer_id IS NOT NULL")
    invoice_accounts = invoices.select("invoice_id", *account_keys)
    payments = skew_join(
        payments_to_match(tables), invoice_accounts, "invoice_id", "inner"
    )
    common_cols = [SOURCE_EVENT_ID, *account_keys, "invoice_id"]
    debit_entries = invoices.selectExpr(
        *common_cols,
        "'invoice' AS entry_type",
        "invoice_timestamp AS entry_time",
        "amount",
    )
    credit_entries = payments.selectExpr(
        *common_cols, "'payment'", "ifnull(paid_at, event_timestamp)", "-amount"
    )
    entries = debit_entries.union(credit_entries).filter("amount IS NOT NULL")
    if end is not None:
        entries = entries.filter(col("entry_time") <= to_utc_datetime(end))
    ledger = running_totals(
        entries, account_keys, ["entry_time", SOURCE_EVENT_ID], ["amount"]
    )
    if start is not None:
        ledger = ledger.filter(col("entry_time") >= to_utc_datetime(start))
    return ledger.select(
        *entries.columns, col("running_amount").cast(MONEY).alias("balance")
    )


def product_margin(tables: Tables) -> DataFrame:
    """Compute revenue minus material cost per product and order month.

    Each part is priced from its latest purchase order as of the sales order, falling back to its
    standard cost. Only orders with a quantity, a line total and a price for every part are costed.
    """
    orders = tables["stg_orders"].filter("product_id IS NOT NULL")
    cost = col("qty") * col("unit_cost")
    is_costed = cost.isNotNull() & col("line_total").isNotNull()
    return (
        skew_join(
            orders, _compute_unit_costs(tables, orders), ["product_id", "order_date"]
        )
        .groupBy("product_id", period_start("order_date", "month").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            count_if(is_costed).alias("costed_orders"),
            _sum_money(when(is_costed, col("line_total"))).alias("revenue"),
            total(when(is_costed, cost)).cast(COST).alias("material_cost"),
        )
        .withColumn("margin", (col("revenue") - col("material_cost")).cast(COST))
        .withColumn("margin_rate", safe_divide("margin", "revenue"))
    )


def _compute_unit_costs(tables: Tables, orders: DataFrame) -> DataFrame:
    """Compute each product's unit cost as of each order timestamp, or null if unknown."""
    prices = tables["stg_purchase_orders"].filter("unit_cost IS NOT NULL")
    order_cols = ["event_timestamp", SOURCE_EVENT_ID]
    standard_costs = tables["dim_parts"].select("part_id", "standard_cost")
    components = skew_join(tables["product_components"], standard_costs, "part_id")
    required_parts = (
        orders.select("product_id", "order_date")
        .distinct()
        .join(components, "product_id")
    )
    priced_parts = as_of_join(
        required_parts,
        col("order_date"),
        prices.select("part_id", "unit_cost", *order_cols),
        order_cols,
        "part_id",
    )
    price = coalesce("unit_cost", "standard_cost")
    cost = when(count(price) == count("*"), F.sum(col("qty_per_unit") * price))
    return priced_parts.groupBy("product_id", "order_date").agg(cost.alias("unit_cost"))


def _sum_money(amount: Column | str) -> Column:
    return total(amount).cast(MONEY)


def _union_sketches(sketch_col: str) -> Column:
    return theta_union_agg(sketch_col, SKETCH_SIZE_LOG2)
