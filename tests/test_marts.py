"""Tests for mart results (with hand-computed expectations), overwrites and merges."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.catalog import TABLES
from quayside.jobs import marts
from tests.made_up import NOON, event, invoice, order, payment, uid
from tests.support import extract_of, rows, values
from tests.test_unpacking import RECEIPT_PAYLOAD


@pytest.fixture
def build(spark, warehouse, tmp_path):
    def build_mart(name, events, **raw_tables):
        marts.refresh_marts(
            warehouse, [TABLES[name]], extract_of(spark, tmp_path, events, **raw_tables)
        )
        return warehouse[name]

    return build_mart


def forecast(product_id, quantity, forecast_date="2024-01-01"):
    date_fields = {"snapshot_date": "2023-12-01", "forecast_date": forecast_date}
    return event(
        "DemandForecastCreated",
        product_id=product_id,
        forecast_qty=quantity,
        **date_fields
    )


def test_aggregates_payments_per_invoice(build):
    events = [order(1), invoice(1, 1), invoice(2, 1), invoice(3, 1), invoice(4, 404)]
    events += [payment(1, 40, on_time=True), payment(1, 60, on_time=False)]
    events += [payment(2, 10, on_time=True), payment(2, 5)]
    mart_df = build("mart_sales_revenue", events)
    assert rows(mart_df, "invoice_id", "amount_paid", "on_time_payment") == [
        (uid(1), 100, False),
        (uid(2), 15, True),
        (uid(3), 0, None),
    ]


def test_backorder_fulfilments_do_not_count_as_shipped(build):
    events = [
        order(1),
        event("ShipmentCreated", "2024-01-05", order_id=uid(1), qty=3),
        event("ShipmentCreated", "2024-01-03", order_id=uid(1), qty=4),
        event("BackorderFulfilled", order_id=uid(1), qty_shipped=3),
    ]
    mart_df = build("mart_orders_fulfillment", events)
    assert rows(mart_df, "shipped_qty", "ship_date", "backorder_qty") == [
        (7, datetime(2024, 1, 3), None)
    ]


def test_on_time_flag_comes_from_first_logged_delivery(build):
    stops = [("Pickup", True), ("Delivery", False), ("Delivery", True)]
    events = [event("LoadCreated", load_id=uid(1))] + [
        event(
            "DeliveryEvent",
            event_id=uid(n),
            load_id=uid(1),
            event_type=stop_type,
            on_time_flag=on_time,
        )
        for n, (stop_type, on_time) in enumerate(stops)
    ]
    assert values(build("mart_logistics", events), "delivery_on_time") == [False]


def test_receipt_uses_event_time_and_country_falls_back_to_master_data(build):
    events = [
        event("PurchaseOrderCreated", purchase_order_id=uid(1), supplier_id="SUP-1"),
        event(
            "PurchaseOrderReceived",
            NOON,
            actual_receipt_time="2024-01-01T11:00:00",
            **RECEIPT_PAYLOAD
        ),
    ]
    suppliers = [{"record_no": 1, "id": "SUP-1", "country": "Chile"}]
    mart_df = build("mart_procurement", events, raw_suppliers=suppliers)
    assert rows(mart_df, "actual_receipt_time", "supplier_country") == [(NOON, "Chile")]


def test_rejects_production_job_with_multiple_start_events(build, warehouse):
    events = [
        event("ProductionJobCreated", job_id=uid(n), status="queued") for n in (1, 2)
    ]
    events += [
        event("ProductionStarted", job_id=uid(n), status="running") for n in (1, 1, 2)
    ]
    events += [event("ProductionCompleted", job_id=uid(2))]
    assert rows(build("mart_production", events), "job_id", "status") == [
        (uid(2), "running")
    ]
    rejects_df = warehouse["mart_production_rejects"]
    assert values(rejects_df, "reject_reason") == ["job_id: several starts"]


def test_variance_is_rounded_exactly_and_overflow_is_reported(build, warehouse):
    events = [forecast("tie", 100), forecast("tie", 60)]
    events += [forecast("unsold", 10), forecast("tiny", 0.01)]
    qty_sold = {"tie": 183, "unplanned": 5, "tiny": 200, None: 1}
    events += [
        order(n, product_id=product_id, qty=qty)
        for n, (product_id, qty) in enumerate(qty_sold.items())
    ]
    monthly_df = build("mart_forecast_vs_actual", events).filter(
        "period_type = 'month'"
    )
    assert rows(monthly_df, "product_id", "variance_pct") == [
        ("tie", Decimal("14.38")),
        ("unplanned", None),
        ("unsold", -100),
    ]
    assert set(
        values(warehouse["mart_forecast_vs_actual_rejects"], "reject_reason")
    ) == {
        "product_id: missing",
        "variance_pct: out_of_range",
    }


def test_weeks_start_on_monday_in_utc(spark, build):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    events = [
        order(1, "2024-01-07 23:30", product_id="D"),
        order(2, "2025-01-01", product_id="D"),
    ]
    weekly_df = build("mart_forecast_vs_actual", events).filter("period_type = 'week'")
    assert values(weekly_df, "period_start") == [date(2024, 1, 1), date(2024, 12, 30)]


def test_change_capture_diffs_only_changed_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    mart = TABLES["mart_demand_forecasts"]
    original_differences = marts.differences
    row_counts = []

    def spy_differences(old_df, new_df, key):
        row_counts.extend([old_df.count(), new_df.count()])
        return original_differences(old_df, new_df, key)

    unchanged_events = [forecast("D", 1)] * 100
    old_extract = extract_of(
        spark, tmp_path / "old", [*unchanged_events, forecast("D", 1), forecast("D", 2)]
    )
    changed_events = [forecast("D", None), event("Note"), forecast("D", 3)]
    marts.refresh_marts(warehouse, [mart], old_extract)
    monkeypatch.setattr(marts, "differences", spy_differences)
    new_extract = extract_of(
        spark, tmp_path / "new", [*unchanged_events, *changed_events]
    )
    marts.refresh_marts(warehouse, [mart], new_extract, record_changes=True)
    assert rows(
        warehouse["mart_changes"], "row_key", "change_type", "changed_columns"
    ) == [
        ("101", "update", ("forecast_qty",)),
        ("102", "delete", ()),
        ("103", "insert", ()),
    ]
    assert row_counts == [2, 2]
