"""Reports on suppliers, purchase orders and reorder triggers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    percentile_approx,
    row_number,
    sequence,
    to_date,
    when,
)

from quayside.catalog.model import SOURCE_EVENT_ID, Tables
from quayside.functions.measures import (
    MICROS_PER_HOUR,
    hours_between,
    period_start,
    safe_divide,
    total,
)
from quayside.operators.joins import skew_join
from quayside.operators.ordered import as_of_join, exact_median
from quayside.plans.common import aggregate_part_demand
from quayside.runtime import truncate_lineage

# A purchase order matches a reorder trigger if it is placed within the following week.
FOLLOW_UP_HOURS = 168
# A unit cost is an outlier if it differs from the part's median by more than this factor.
PRICE_TOLERANCE = 2
# Limits the rank error of approximate quantiles to 1/1000 of a group's row count.
QUANTILE_ACCURACY = 1000
# Percentage of lead-time windows whose demand the suggested reorder point must cover.
SERVICE_LEVEL_PERCENT = 95


def supplier_scorecard(tables: Tables) -> DataFrame:
    """Compute spend, lead time and on-time, fill and reject rates per supplier and order quarter.

    The rates and lead time only include orders with at least one receipt.
    """
    received_at = col("actual_receipt_time")
    is_on_time = received_at <= col("eta")

    def sum_for_received_orders(qty_col: str) -> Column:
        return F.sum(
            when(received_at.isNotNull() & col("qty").isNotNull(), col(qty_col))
        )

    quarter = period_start("order_date", "quarter").alias("quarter_start")
    inspected_qty = F.sum("qty_received") + F.sum("qty_rejected")
    return (
        tables["mart_procurement"]
        .groupBy("supplier_id", quarter, "supplier_name")
        .agg(
            count("*").alias("purchase_orders"),
            total("total_cost").alias("spend"),
            count(received_at).alias("received_orders"),
            safe_divide(count_if(is_on_time), count(is_on_time)).alias("on_time_rate"),
            safe_divide(
                sum_for_received_orders("qty_received"), sum_for_received_orders("qty")
            ).alias("fill_rate"),
            safe_divide(F.sum("qty_rejected"), inspected_qty).alias("reject_rate"),
            avg(hours_between("order_date", received_at)).alias("mean_lead_hours"),
        )
    )


def approx_lead_time_percentiles(tables: Tables) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from purchase order to receipt for each supplier."""
    orders = tables["stg_purchase_orders"]
    receipts = tables["stg_po_receipts"].select(
        "purchase_order_id", "received_timestamp"
    )
    lead_time = hours_between("event_timestamp", "received_timestamp")
    return (
        skew_join(receipts, orders, "purchase_order_id", "inner")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("receipts"),
            percentile_approx(lead_time, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "hours"
            ),
        )
        .selectExpr(
            "supplier_id",
            "receipts",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def reorder_follow_up(tables: Tables) -> DataFrame:
    """Match each trigger to the part's next reorder within a week and its first receipt."""
    reorders = (
        tables["stg_purchase_orders"]
        .filter("is_reorder")
        .selectExpr(
            "purchase_order_id",
            "part_id",
            "event_timestamp AS ordered_at",
            f"{SOURCE_EVENT_ID} AS seq",
        )
        .join(_get_first_receipts(tables), "purchase_order_id", "left")
    )
    triggers = tables["stg_reorders"].selectExpr(
        SOURCE_EVENT_ID, "part_id", "event_timestamp AS triggered_at"
    )
    hours_to_order = hours_between("triggered_at", "ordered_at")
    is_follow_up = hours_to_order <= FOLLOW_UP_HOURS
    return as_of_join(
        triggers,
        col("triggered_at"),
        reorders,
        ["ordered_at", "seq"],
        "part_id",
        forward=True,
    ).select(
        *triggers.columns,
        when(is_follow_up, col("purchase_order_id")).alias("purchase_order_id"),
        when(is_follow_up, hours_to_order).alias("hours_to_order"),
        when(is_follow_up, col("first_receipt")).alias("first_receipt"),
    )


def flag_unusual_purchases(tables: Tables) -> DataFrame:
    """Return purchase orders with an outlier unit cost or an unapproved supplier.

    Outliers are relative to the part's median. Parts with no approved suppliers allow any supplier.
    """
    orders = truncate_lineage(
        tables["stg_purchase_orders"]
        .filter("part_id IS NOT NULL")
        .select("purchase_order_id", "part_id", "supplier_id", "unit_cost")
    )
    approvals = tables["approved_suppliers"].withColumn("approved", lit(True))
    restricted_parts = approvals.select(
        "part_id", lit(True).alias("restricted")
    ).distinct()

    enriched_orders = skew_join(
        orders, exact_median(orders, ["part_id"], "unit_cost"), "part_id"
    )
    enriched_orders = skew_join(enriched_orders, approvals, ["part_id", "supplier_id"])
    enriched_orders = skew_join(enriched_orders, restricted_parts, "part_id")
    outlier_sql = f"unit_cost > median * {PRICE_TOLERANCE} OR unit_cost * {PRICE_TOLERANCE} < median"
    return enriched_orders.selectExpr(
        *orders.columns,
        "double(median) AS median_cost",
        f"({outlier_sql}) IS TRUE AS price_outlier",
        "supplier_id IS NOT NULL AND restricted IS TRUE AND approved IS NULL AS unapproved",
    ).filter("price_outlier OR unapproved")


def review_reorder_points(tables: Tables) -> DataFrame:
    """Compare each part's reorder point with its actual lead-time demand.

    ``lead_days`` is the mean positive time from purchase order to first receipt, rounded up. Demand
    is summed over every sliding window of that length within the event log's date range.
    ``service_level`` is the fraction of windows whose demand the reorder point covers;
    ``suggested_reorder_point`` would cover 95% of them.
    """
    first_day, last_day = (
        tables["fact_events"]
        .agg(to_date(F.min("event_time")), to_date(F.max("event_time")))
        .first()
    )
    max_day_offset = (last_day - first_day).days if first_day else 0
    reorder_points = tables["dim_parts"].select("part_id", "reorder_point")
    parts = truncate_lineage(
        reorder_points.join(_compute_lead_time_days(tables), "part_id")
    )
    demand = aggregate_part_demand(
        tables, datediff("order_date", lit(first_day)), "day"
    )

    # With one row per part and day, window partition size is bounded by the date range.
    part_window = Window.partitionBy("part_id")
    date_spine = parts.withColumn("day", explode(sequence(lit(0), lit(max_day_offset))))
    demand_deltas = demand.join(parts, "part_id").selectExpr(
        "part_id",
        "stack(2, day, required_qty, day + lead_days, -required_qty) AS (day, step)",
    )
    daily_deltas = demand_deltas.groupBy("part_id", "day").agg(
        F.sum("step").alias("step")
    )
    meets_service_level = 100 * row_number().over(part_window.orderBy("demand")) >= (
        SERVICE_LEVEL_PERCENT * count("*").over(part_window)
    )
    service_levels = (
        date_spine.join(daily_deltas, ["part_id", "day"], "left")
        .withColumn(
            "demand", coalesce(F.sum("step").over(part_window.orderBy("day")), lit(0))
        )
        .filter("day + 1 >= lead_days")
        .withColumn("is_enough", meets_service_level)
        .groupBy("part_id")
        .agg(
            count("*").cast("int").alias("windows"),
            expr("avg(IF(demand <= reorder_point, 1, 0)) AS service_level"),
            expr("min(demand) FILTER (WHERE is_enough) AS suggested_reorder_point"),
        )
    )
    return parts.join(service_levels, "part_id", "left").fillna(0, "windows")


def _get_first_receipts(tables: Tables) -> DataFrame:
    return (
        tables["stg_po_receipts"]
        .groupBy("purchase_order_id")
        .agg(F.min("received_timestamp").alias("first_receipt"))
    )


def _compute_lead_time_days(tables: Tables) -> DataFrame:
    micros_sql = (
        "CAST(unix_micros(first_receipt) - unix_micros(event_timestamp) AS decimal(20))"
    )
    # Use integer ceiling division so that a mean of exactly n days is not rounded up.
    lead_days_sql = (
        f"int((sum(micros) - 1) DIV count(*) DIV {24 * MICROS_PER_HOUR} + 1)"
    )
    return (
        tables["stg_purchase_orders"]
        .join(_get_first_receipts(tables), "purchase_order_id")
        .selectExpr("part_id", f"{micros_sql} AS micros")
        .filter("micros > 0")
        .groupBy("part_id")
        .agg(expr(f"{lead_days_sql} AS lead_days"))
    )
