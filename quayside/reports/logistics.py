"""Reports on freight loads and the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from quayside.catalog.model import SOURCE_EVENT_ID, Tables
from quayside.catalog.staging import DELIVERY
from quayside.functions.measures import hours_between, period_start, safe_divide, total
from quayside.operators.graphs import connected_components, shortest_paths
from quayside.operators.joins import skew_join
from quayside.operators.ordered import exact_median
from quayside.plans import common
from quayside.runtime import truncate_lineage


def route_performance(tables: Tables) -> DataFrame:
    """Compute on-time rate, median delay and detention per route and scheduled delivery month.

    Delivery metrics use each load's first logged delivery stop; detention sums over all its stops.
    """
    delivery_event_id = when(col("event_type") == DELIVERY, col(SOURCE_EVENT_ID))
    stops = (
        tables["stg_delivery_events"]
        .groupBy("load_id")
        .agg(
            F.min(delivery_event_id).alias("delivery"),
            min_by("on_time_flag", delivery_event_id).alias("on_time"),
            min_by("actual_datetime", delivery_event_id).alias("arrived_at"),
            F.sum("detention_minutes").alias("detention"),
        )
    )
    month = period_start("scheduled_delivery", "month").alias("month_start")
    loads = truncate_lineage(
        tables["stg_loads"]
        .join(stops, "load_id", "left")
        .select(
            # A struct join key lets groups with a null route or month still match.
            struct("route_id", month).alias("route_month"),
            hours_between("scheduled_delivery", "arrived_at").alias("delay"),
            "delivery",
            "on_time",
            "detention",
        )
    )
    totals = loads.groupBy("route_month").agg(
        count("*").alias("loads"),
        count("delivery").alias("delivered"),
        safe_divide(count_if("on_time"), count("on_time")).alias("on_time_rate"),
        total("detention").alias("detention_minutes"),
    )
    medians = exact_median(loads, ["route_month"], "delay")
    return totals.join(medians, "route_month", "left").selectExpr(
        "route_month.*",
        "loads",
        "delivered",
        "on_time_rate",
        "median AS median_delay_hours",
        "detention_minutes",
    )


def freight_cost_by_order(tables: Tables) -> DataFrame:
    """Allocate the freight cost of each load to its orders and sum it per order.

    Load cost is distance times the route's rate. It is split evenly in whole cents, with the
    remainder assigned to the lowest order IDs, so the shares sum exactly to the cost.
    """
    rates = tables["dim_routes"].select("route_id", "base_rate_per_mile")
    cost_cents = expr(
        "CAST(distance_miles * base_rate_per_mile * 100 AS decimal(22,0))"
    )
    return (
        skew_join(tables["stg_loads"], rates, "route_id", "inner")
        .select(cost_cents.alias("cents"), common.load_order_ids().alias("orders"))
        .filter("cents >= 0")
        .selectExpr(
            "cents", "size(orders) AS n", "posexplode(orders) AS (place, order_id)"
        )
        .selectExpr(
            "order_id", "(cents - cents % n) / n + IF(place < cents % n, 1, 0) AS share"
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("loads"),
            (F.sum("share") / 100).cast("decimal(24,2)").alias("freight_cost"),
        )
    )


def fastest_transit_paths(tables: Tables) -> DataFrame:
    """Compare the shortest path by transit time with the fastest direct route per facility pair.

    ``slower_loads`` counts the loads on direct routes that take longer than the shortest path.
    """
    edges = truncate_lineage(
        tables["dim_routes"]
        .selectExpr(
            "route_id",
            "origin_facility_id AS origin",
            "destination_facility_id AS destination",
            "typical_transit_days AS days",
        )
        .filter("days >= 0")
    )
    load_counts = tables["stg_loads"].groupBy("route_id").agg(count("*").alias("loads"))
    return (
        shortest_paths(edges.withColumnRenamed("days", "cost"))
        .join(
            edges.join(load_counts, "route_id", "left"),
            ["origin", "destination"],
            "left",
        )
        .groupBy(
            col("origin").alias("origin_facility_id"),
            col("destination").alias("destination_facility_id"),
            col("cost").alias("transit_days"),
            "legs",
        )
        .agg(
            F.min("days").alias("direct_days"),
            total(when(col("days") > col("cost"), col("loads"))).alias("slower_loads"),
        )
    )


def order_consolidation_groups(tables: Tables) -> DataFrame:
    """Group orders that share loads, directly or transitively, into connected components.

    Each group is identified by its lowest order ID.
    """
    # Linking each order to the lowest ID on its load gives the same components as linking all pairs.
    edges = truncate_lineage(
        tables["stg_loads"]
        .select(common.load_order_ids().alias("orders"))
        .selectExpr("get(orders, 0) AS lead_order", "orders")
        .selectExpr("explode(orders) AS order_id", "lead_order")
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "order_id"
    )
    members = (
        edges.groupBy("order_id")
        .agg(count_if(col("order_id") == col("lead_order")).alias("loads_led"))
        .join(components, "order_id", "left")
        .withColumn("component", coalesce("component", "order_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("order_id").alias("group_id"),
        count("*").alias("group_orders"),
        F.sum("loads_led").alias("group_loads"),
    )
    return skew_join(members.select("order_id", "component"), groups, "component").drop(
        "component"
    )
