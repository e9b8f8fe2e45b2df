"""Report registry. Each report is a function of the tables in a warehouse snapshot or extract."""

from quayside.models.segments import segment_customers
from quayside.reports import (
    fulfillment,
    logistics,
    planning,
    procurement,
    production,
    sales,
)

REPORTS = {
    report.__name__: report
    for report in (
        sales.receivables_aging,
        sales.revenue_rollup,
        sales.customer_abc_classes,
        sales.approx_active_customers,
        sales.customer_statements,
        sales.product_margin,
        segment_customers,
        fulfillment.order_to_cash,
        fulfillment.on_time_in_full,
        fulfillment.reconcile_order_quantities,
        fulfillment.backorder_backlog_daily,
        procurement.supplier_scorecard,
        procurement.approx_lead_time_percentiles,
        procurement.reorder_follow_up,
        procurement.review_reorder_points,
        procurement.flag_unusual_purchases,
        logistics.route_performance,
        logistics.freight_cost_by_order,
        logistics.fastest_transit_paths,
        logistics.order_consolidation_groups,
        production.production_adherence,
        production.production_job_trace,
        production.material_shortages,
        production.part_demand_from_orders,
        planning.forecast_accuracy_by_horizon,
        planning.plan_vs_actual,
    )
}
