"""Structured Streaming jobs that update warehouse tables exactly once, even across restarts."""

from quayside.streaming import monitors, revenue

# Streaming jobs that consume the event log. Each takes a warehouse and a stream of events.
LOG_STREAMS = {
    "sales_revenue": revenue.stream_sales_revenue,
    "daily_demand": monitors.stream_daily_demand,
    "stock_levels": monitors.stream_stock_levels,
    "load_transit": monitors.stream_load_transit,
}
