"""Reports on production jobs and their material requirements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from quayside.catalog.model import Tables
from quayside.functions.json_objects import object_elements, parse_json_object, value_of
from quayside.functions.kinds import INT
from quayside.functions.measures import (
    hours_between,
    coalesce_zero,
    period_start,
    safe_divide,
    total,
)
from quayside.functions.sql_text import evaluate_once
from quayside.operators.joins import skew_join
from quayside.operators.ordered import as_of_join, running_totals
from quayside.plans import common
from quayside.runtime import truncate_lineage


def production_adherence(tables: Tables) -> DataFrame:
    """Compute plan adherence and peak concurrent runs for each product.

    A run is a job that completed after it started. Its interval is half-open, [start, completion),
    so back-to-back runs do not overlap.
    """
    hours = hours_between("start_timestamp", "completion_timestamp")
    jobs = truncate_lineage(
        tables["mart_production"]
        .drop("job_id", "product_name", "status", "new_qty_on_hand")
        .withColumns(
            {"product": struct("product_id"), "run_hours": when(hours > 0, hours)}
        )
    )
    is_run = col("run_hours").isNotNull()

    def sum_for_measured_runs(qty_col: str) -> Column:
        has_quantities = (
            col("qty_produced").isNotNull() & col("qty_per_job").isNotNull()
        )
        return F.sum(when(is_run & has_quantities, col(qty_col)))

    totals = jobs.groupBy("product").agg(
        count("*").alias("jobs"),
        count("run_hours").alias("runs"),
        count_if(col("run_hours") > col("production_duration_hours")).alias("overruns"),
        avg("run_hours").alias("mean_run_hours"),
        safe_divide(
            sum_for_measured_runs("qty_produced"), sum_for_measured_runs("qty_per_job")
        ).alias("yield_rate"),
    )
    concurrency_deltas = (
        jobs.filter(is_run)
        .selectExpr(
            "product",
            "stack(2, start_timestamp, 1, completion_timestamp, -1) (at, step)",
        )
        .groupBy("product", "at")
        .agg(F.sum("step").alias("runs"))
    )
    peak_concurrency = (
        running_totals(concurrency_deltas, ["product"], ["at"], ["runs"])
        .groupBy("product")
        .agg(F.max("running_runs").alias("peak"))
    )
    return totals.join(peak_concurrency, "product", "left").select(
        "product.product_id",
        *totals.columns[1:],
        coalesce_zero("peak").alias("peak_running"),
    )


def production_job_trace(tables: Tables) -> DataFrame:
    """Trace each job's output to orders, customers and loads to support product recalls."""
    allocations = (
        common.get_dispatches(tables)
        .dropna(subset=["job_id", "order_id"])
        .groupBy("job_id", "order_id")
        .agg(
            total("qty").alias("qty"), F.min("event_timestamp").alias("first_dispatch")
        )
    )
    allocations = truncate_lineage(allocations)
    traced_order_ids = allocations.select("order_id").distinct()
    # Semi-join first so that load IDs are only collected for orders in the result.
    loads = (
        skew_join(
            common.explode_load_orders(tables),
            traced_order_ids,
            "order_id",
            "left_semi",
        )
        .groupBy("order_id")
        .agg(sort_array(collect_list("load_id")).alias("load_ids"))
    )
    orders = (
        tables["stg_orders"]
        .select("order_id", "customer_id")
        .join(loads, "order_id", "full")
    )
    return skew_join(allocations, orders, "order_id").selectExpr(
        "job_id",
        "order_id",
        "customer_id",
        "qty",
        "first_dispatch",
        "coalesce(load_ids, array()) AS load_ids",
    )


def material_shortages(tables: Tables) -> DataFrame:
    """Compare daily part requirements with the latest stock level reported before that day."""
    requirements = (
        _explode_material_requirements(tables)
        .groupBy("part_id", "required_by_date")
        .agg(
            F.sum("qty").alias("required_qty"),
            count_distinct("order_id").alias("orders"),
        )
    )
    prior_day_end = expr("timestamp(required_by_date) - INTERVAL 1 MICROSECOND")
    readings = common.get_closing_stock_readings(tables)
    return as_of_join(
        requirements, prior_day_end, readings, ["reported_at"], "part_id"
    ).selectExpr(
        *requirements.columns,
        "qty_on_hand",
        "IF(required_qty < qty_on_hand, 0, required_qty - qty_on_hand) AS shortage",
    )


def part_demand_from_orders(tables: Tables) -> DataFrame:
    """Compute the weekly quantity and cost of the parts required by sales orders."""
    demand = common.aggregate_part_demand(
        tables, period_start("order_date", "week"), "week_start"
    )
    costs = tables["dim_parts"].select("part_id", "standard_cost")
    return skew_join(demand, costs, "part_id").selectExpr(
        *demand.columns,
        "CAST(required_qty * standard_cost AS decimal(30,2)) AS required_cost",
    )


def _explode_material_requirements(tables: Tables) -> DataFrame:
    """Explode the requirements JSON, keeping rows with a date, part ID and integer quantity."""
    array_sql = (
        r"IF(requirements RLIKE r'\A\s*\{', '[' || requirements || ']', requirements)"
    )
    elements = (
        tables["stg_material_requirements"]
        .filter("required_by_date IS NOT NULL")
        .selectExpr(
            "order_id",
            "required_by_date",
            f"explode({object_elements(array_sql)}) element",
        )
    )
    requirements = evaluate_once(
        parse_json_object(elements, "element"),
        part_id=value_of("part_id"),
        qty=INT.read(value_of("qty")),
    )
    return requirements.dropna(subset=["part_id", "qty"])
