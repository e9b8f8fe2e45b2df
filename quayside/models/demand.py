"""Monthly demand forecast per product, based only on its order history."""

from __future__ import annotations

import itertools
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    count,
    explode,
    expr,
    lit,
    months_between,
)

from quayside.catalog.model import Tables
from quayside.functions.measures import coalesce_zero, period_start, total
from quayside.plans.extract import derive_tables_before
from quayside.runtime import truncate_lineage

HORIZON_MONTHS = 3
# Weight of a month relative to the following month; 1 gives an unweighted mean.
DECAYS = (0.9, 1.0, 0.75, 0.5)
# Demand is lumpy, so the monthly median is below the mean by a fraction of the average order size.
ORDER_SIZE_CUTOFFS = (0.25, 0.0, 0.5)


def forecast_monthly_demand(tables: Tables, cutoff: date) -> DataFrame:
    """Forecast each product's ordered quantity for the month of ``cutoff`` and the two after it.

    The forecast is an exponentially weighted mean of the earlier months, adjusted down towards
    their median. Its two hyperparameters are shared by all products and tuned by absolute error on
    a holdout: the last three months before the cutoff, or the later half of a shorter history.
    """
    first_month = cutoff.replace(day=1)
    age = months_between(lit(first_month), "month_start").cast("int")
    training_tables = derive_tables_before(tables, first_month)
    history = truncate_lineage(
        _aggregate_monthly_demand(training_tables).withColumn("age", age)
    )
    num_months = history.agg(F.max("age")).first()[0] or 1

    params = _tune_hyperparameters(history, num_months)
    levels = history.groupBy("product_id").agg(
        expr(_forecast_level_sql(*params, 1, num_months)).alias("level")
    )
    forecast_months = array(
        *(add_months(lit(first_month), n) for n in range(HORIZON_MONTHS))
    )
    return (
        tables["dim_products"]
        .join(levels, "product_id", "left")
        .select("product_id", "level", explode(forecast_months).alias("month_start"))
        .join(_aggregate_monthly_demand(tables), ["product_id", "month_start"], "left")
        .select(
            "product_id",
            "month_start",
            coalesce_zero("qty").alias("actual_qty"),
            F.round(coalesce_zero("level"), 4).alias("predicted_qty"),
        )
    )


def _aggregate_monthly_demand(tables: Tables) -> DataFrame:
    return (
        tables["stg_orders"]
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", period_start("order_date", "month").alias("month_start"))
        .agg(total("qty").alias("qty"), count("qty").alias("orders"))
    )


def _tune_hyperparameters(history: DataFrame, num_months: int) -> tuple[float, float]:
    """Grid search in one pass, holding out the latest months. Ties go to the first candidate."""
    param_grid = list(itertools.product(DECAYS, ORDER_SIZE_CUTOFFS))
    holdout_months = min(HORIZON_MONTHS, num_months // 2)
    levels = [
        _forecast_level_sql(*params, holdout_months + 1, num_months)
        for params in param_grid
    ]
    actuals = [f"sum(IF(age = {age}, qty, 0))" for age in range(1, holdout_months + 1)]
    errors = (
        history.groupBy("product_id")
        .agg(
            expr(f"array({', '.join(levels)}) AS levels"),
            expr(f"array({', '.join(actuals)}) AS actuals"),
        )
        .selectExpr("levels", "explode(actuals) AS actual")
        .selectExpr(
            *(f"round(sum(abs(levels[{i}] - actual)), 3)" for i in range(len(levels)))
        )
        .fillna(0)
        .first()
    )
    return param_grid[errors.index(min(errors))]


def _forecast_level_sql(
    decay: float, order_fraction: float, min_age: int, max_age: int
) -> str:
    """Build SQL for a product's forecast from months in the age range. Missing months count as 0."""
    total_weight = sum(decay**age for age in range(min_age, max_age + 1))
    age_filter = f"FILTER (WHERE age >= {min_age})"
    mean = f"sum(qty * pow({decay}D, age)) {age_filter} / {total_weight}D"
    order_size = f"try_divide(sum(qty) {age_filter}, sum(orders) {age_filter})"
    return f"greatest({mean} - {order_fraction}D * abs({order_size}), 0D)"
