"""Reports that compare forecasts and plans with actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from quayside.catalog.model import SOURCE_EVENT_ID, Tables
from quayside.functions.measures import coalesce_zero, period_start, safe_divide
from quayside.operators.joins import skew_join, union_all
from quayside.plans.common import max_event_time

_PRODUCT_MONTH_KEY = ["product_id", "month_start"]


def forecast_accuracy_by_horizon(tables: Tables) -> DataFrame:
    """Compute forecast error and bias per product and horizon over completed months.

    ``wape`` is the sum of absolute monthly errors divided by the total ordered quantity.
    """
    forecasts = (
        tables["stg_demand_forecasts"]
        .dropna(subset=["product_id", "horizon_days", "forecast_qty"])
        .filter(col("forecast_date") < period_start(max_event_time(tables), "month"))
        .groupBy("product_id", _month_start("forecast_date"), "horizon_days")
        .agg(F.sum("forecast_qty").alias("forecast"))
    )
    orders = (
        tables["stg_orders"]
        .groupBy("product_id", _month_start("order_date"))
        .agg(F.sum("qty").alias("qty"))
    )
    forecast = col("forecast")
    actual = coalesce_zero("qty")
    return (
        skew_join(forecasts, orders, _PRODUCT_MONTH_KEY)
        .groupBy("product_id", "horizon_days")
        .agg(
            count("*").cast("int").alias("months"),
            F.sum(forecast).cast("decimal(22,2)").alias("forecast_qty"),
            F.sum(actual).alias("actual_qty"),
            safe_divide(F.sum(F.abs(forecast - actual)), F.sum(actual)).alias("wape"),
            safe_divide(F.sum(forecast - actual), F.sum(actual)).alias("bias"),
        )
    )


def plan_vs_actual(tables: Tables) -> DataFrame:
    """Compare the latest plan per product, scenario and month with actual orders and production."""
    version = struct(
        "event_timestamp", SOURCE_EVENT_ID, "demand_forecast_qty", "supply_plan_qty"
    )
    plans = (
        tables["stg_sop_snapshots"]
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", _month_start("plan_date"), "scenario")
        .agg(count("*").alias("versions"), F.max(version).alias("latest"))
    )
    orders = tables["stg_orders"].select(
        "product_id", _month_start("order_date"), "qty"
    )
    completions = tables["stg_production_completions"].select(
        "product_id", _month_start("event_timestamp"), "qty_produced"
    )
    actuals = (
        union_all([orders, completions])
        .groupBy(_PRODUCT_MONTH_KEY)
        .agg(
            F.sum("qty").alias("ordered_qty"),
            F.sum("qty_produced").alias("produced_qty"),
        )
    )
    return (
        skew_join(plans, actuals, _PRODUCT_MONTH_KEY)
        .fillna(0, ["ordered_qty", "produced_qty"])
        .selectExpr(
            "product_id",
            "scenario",
            "month_start",
            "versions",
            "latest.demand_forecast_qty",
            "latest.supply_plan_qty",
            "ordered_qty",
            "produced_qty",
            "CAST(ordered_qty - latest.demand_forecast_qty AS decimal(24,2)) AS demand_gap",
            "CAST(produced_qty - latest.supply_plan_qty AS decimal(24,2)) AS supply_gap",
        )
    )


def _month_start(time_column: str) -> Column:
    return period_start(time_column, "month").alias("month_start")
