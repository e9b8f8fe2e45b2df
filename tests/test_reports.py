"""Test each report on a small set of synthetic events against hand-calculated expected rows."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from quayside.reports import (
    fulfillment,
    logistics,
    planning,
    procurement,
    production,
    sales,
)
from tests.made_up import (
    NOON,
    backorder,
    event,
    fulfilment,
    invoice,
    load,
    order,
    payment,
    purchase,
    receipt,
    make_master_records,
    shipment,
    stop,
    trigger,
    uid,
)
from tests.support import extract_of, rows

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def tables(spark, tmp_path):
    return partial(extract_of, spark, tmp_path)


def day(day_of_month, hours=0):
    """Return a timestamp for the given day of January 2024, offset by `hours`."""
    return datetime(2024, 1, day_of_month) + timedelta(hours=hours)


def bill(product_id, *groups):
    components = [
        [{"component_id": part, "qty": qty} for part, qty in group] for group in groups
    ]
    return {
        "product_id": product_id,
        "bom": [{"components": group} for group in components],
    }


def test_receivables_aging_bucket_boundaries(tables):
    age_by_amount = {1: 0, 2: 1, 4: 30, 8: 31, 16: 60, 32: 61, 64: 90, 128: 91}
    events = [
        invoice(
            amount,
            1,
            amount=amount,
            due_date=f"{NOON.date() - timedelta(age)} 23:59:59",
        )
        for amount, age in age_by_amount.items()
    ]
    events += [order(1), invoice(300, 1, amount=300), payment(300, 44)]
    events += [invoice(301, 1, amount=5), payment(301, 9), invoice(302, 1)]
    assert rows(sales.receivables_aging(tables(events))) == [
        (None, None, None, 9, 511, 257, 6, 24, 96, 128)
    ]


def test_revenue_rollup_distinguishes_null_region_from_subtotal(tables):
    events = [
        order(1),
        invoice(1, 1, JAN, amount=1),
        invoice(2, 1, FEB, amount=2),
        payment(2, 1),
    ]
    events += [
        invoice(3, 1, FEB, amount=4, customer_id="C"),
        invoice(4, 1, APR, amount=8),
    ]
    rollup_df = sales.revenue_rollup(
        tables(
            events, raw_customers=make_master_records(customer_id="C", region=["EU"])
        )
    )
    assert [row[:1] + row[2:4] + row[5:] for row in rows(rollup_df) if row[0] < 3] == [
        (0, None, None, 4, 15, 1, None),
        (1, JAN, None, 1, 1, 0, None),
        (1, FEB, None, 2, 6, 1, 1),
        (1, APR, None, 1, 8, 0, None),
        (2, JAN, None, 1, 1, 0, None),
        (2, FEB, None, 1, 2, 1, 1),
        (2, FEB, "EU", 1, 4, 0, None),
        (2, APR, None, 1, 8, 0, None),
    ]


def test_abc_class_boundaries_are_inclusive_at_80_and_95_percent(tables):
    revenue = {"a": 40, "b": 40, "c": 15, "d": 5, "e": 0, None: 99}
    events = [
        order(n, customer_id=c, line_total=revenue[c]) for n, c in enumerate(revenue)
    ]
    assert rows(sales.customer_abc_classes(tables(events))) == [
        ("a", 40, 1, 0.4, "A"),
        ("b", 40, 2, 0.8, "A"),
        ("c", 15, 3, 0.95, "B"),
        ("d", 5, 4, 1.0, "C"),
    ]


def test_active_customers_use_rolling_window_of_three_calendar_months(tables):
    orders = [
        (JAN, "a", "D"),
        (JAN, "a", "D"),
        (JAN, "a", "E"),
        (MAR, "b", "D"),
        (APR, "c", "D"),
    ]
    events = [
        order(n, ts, customer_id=c, product_id=p) for n, (ts, c, p) in enumerate(orders)
    ]
    assert rows(sales.approx_active_customers(tables(events))) == [
        (None, JAN, 3, 1, 1),
        (None, MAR, 1, 1, 2),
        (None, APR, 1, 1, 2),
        ("D", JAN, 2, 1, 1),
        ("D", MAR, 1, 1, 2),
        ("D", APR, 1, 1, 2),
        ("E", JAN, 1, 1, 1),
    ]


def test_customer_statement_includes_both_bounds_and_opening_balance(tables):
    events = [
        payment(1, 10, day(1)),
        invoice(1, 1, day(2, 12), customer_id="C", amount=100),
        payment(1, 50, day(9), paid_at="2024-01-02 12:00:00"),
        payment(1, -5, day(3, 10)),
        payment(1, 1, day(3, 10.001)),
        payment(1, None, day(3)),
        invoice(2, 1, day(3), customer_id="C", amount=7, currency="EUR"),
        invoice(3, 1, day(3), amount=9),
    ]
    statements_df = sales.customer_statements(
        tables(events), "2024-01-02 12:00:00", "2024-01-03T12:00+02:00"
    )
    assert rows(
        statements_df, "source_event_id", "entry_type", "amount", "balance"
    ) == [
        (2, "invoice", 100, 90),
        (3, "payment", -50, 40),
        (4, "payment", 5, 45),
        (7, "invoice", 7, 7),
    ]


def test_margin_uses_effective_price_with_standard_cost_fallback(tables):
    events = [
        purchase(n, day(5), unit_cost=cost) for n, cost in enumerate([9, 3, None])
    ]
    events += [order(n, day(n), product_id="D", qty=2, line_total=50) for n in (4, 5)]
    events += [
        order(6, product_id="D", qty=1),
        order(7, product_id="E", qty=1, line_total=5),
    ]
    boms = [
        bill("D", [("P", 1)], [("P", 1), (None, 9)]),
        bill("E", [("P", 1), ("unpriced", 1)]),
    ]
    extract = tables(
        events,
        raw_bom=boms,
        raw_parts=make_master_records(part_id="P", standard_cost=[1.0]),
    )
    assert rows(sales.product_margin(extract)) == [
        ("D", JAN, 3, 2, 100, 16, 84, 0.84),
        ("E", JAN, 1, 0, 0, 0, 0, None),
    ]


def test_order_to_cash_nets_payments_and_refunds_with_same_timestamp(tables):
    payments = [
        (100, day(5)),
        (-30, day(5)),
        (15, day(7, 12)),
        (15, day(7, 12)),
        (-100, day(9)),
    ]
    events = [
        order(1, day(1)),
        shipment(1, 1, day(3)),
        fulfilment(1, 1, day(2)),
        order(2, day(1)),
    ]
    events += [
        invoice(1, 1, day(4), amount=60),
        invoice(2, 1, day(3), amount=40),
        payment(1, 500),
    ]
    events += [payment(1, amount, paid_at=str(ts)) for amount, ts in payments]
    events += [
        load(1, 9, 1),
        stop(1, 1, "Pickup", day(2)),
        stop(2, 1, "Delivery", day(6)),
    ]
    assert rows(fulfillment.order_to_cash(tables(events))) == [
        (uid(1), day(1), day(2), day(6), day(3), 100, day(7, 12), 6.5),
        (uid(2), day(1), None, None, None, 0, None, None),
    ]


def test_order_is_on_time_only_if_all_loads_are_on_time(tables):
    events = [order(1, qty=5), shipment(1, 2), shipment(1, 2), fulfilment(1, 1)]
    events += [
        order(2, qty=5),
        shipment(2, 5),
        order(3),
        shipment(3, 5),
        order(4, qty=5),
    ]
    events += [load(1, 1, 2, 3), load(2, 2), stop(1, 1, "Delivery", on_time_flag=True)]
    events += [stop(2, 1, "Delivery", on_time_flag=False), stop(3, 2, "Delivery")]
    assert rows(fulfillment.on_time_in_full(tables(events))) == [
        (None, JAN, 4, 2, 2, 1, 0.25)
    ]


def test_reconciliation_reports_first_quantity_mismatch(tables):
    quantities = [(None, 1, 0), (5, 6, 9), (5, 4, 5), (5, 5, 4), (5, 3, 3)]
    events = [order(n, qty=row[0]) for n, row in enumerate(quantities) if n]
    for n, (_, dispatched, invoiced) in enumerate(quantities):
        events += [
            shipment(n, dispatched - 1),
            fulfilment(n, 1),
            invoice(n, n, qty=invoiced),
        ]
    assert rows(fulfillment.reconcile_order_quantities(tables(events))) == [
        (uid(0), None, 1, 0, "no_order"),
        (uid(1), 5, 6, 9, "over_dispatched"),
        (uid(2), 5, 4, 5, "over_invoiced"),
        (uid(3), 5, 5, 4, "under_invoiced"),
    ]


def test_backlog_fills_date_gaps_and_can_be_negative(tables):
    events = [
        backorder(1, day(1), product_id="D", qty_backordered=5),
        fulfilment(2, 9, day(2)),
    ]
    events += [fulfilment(1, 3, day(3), product_id="other")] * 2 + [
        fulfilment(1, None, day(4))
    ]
    assert rows(fulfillment.backorder_backlog_daily(tables(events))) == [
        ("D", date(2024, 1, 1), 5, 0, 5),
        ("D", date(2024, 1, 2), 0, 0, 5),
        ("D", date(2024, 1, 3), 0, 6, -1),
        ("D", date(2024, 1, 4), 0, 0, -1),
    ]


def test_supplier_scorecard_is_based_on_receipts(tables):
    events = [
        purchase(n, day(1), eta=str(day(2)), qty=10, total_cost=5) for n in (1, 2, 3)
    ]
    events += [purchase(4, day(1)), receipt(1, day(2), qty_received=6, qty_rejected=5)]
    events += [
        receipt(2, day(1, 1), qty_received=2),
        receipt(2, day(3), qty_received=2),
    ]
    events += [receipt(4, day(4), qty_received=5)]
    assert rows(procurement.supplier_scorecard(tables(events))) == [
        (None, JAN, None, 4, 15, 3, 0.5, 0.5, 0.25, 48)
    ]


def test_lead_time_percentiles_count_every_receipt(tables):
    events = [purchase(1, day(2), supplier_id="S"), receipt(2, day(9))]
    events += [
        receipt(1, day(2, hours)) for hours in (-2, 1, 1, 1.5, 3, 4, 5, 6, 7, 8, 99)
    ]
    assert rows(procurement.approx_lead_time_percentiles(tables(events))) == [
        ("S", 11, 4, 8, 99)
    ]


def test_reorder_follow_up_uses_inclusive_168_hour_window(tables):
    trigger_times = [day(3) - timedelta(microseconds=1), day(3), day(10), day(10, 1)]
    events = [trigger(ts) for ts in trigger_times] + [
        purchase(1, day(4), is_reorder=False)
    ]
    events += [purchase(n, day(10), is_reorder=True) for n in (3, 2)]
    events += [receipt(3, day(20)), receipt(3, day(15))]
    assert [row[3:] for row in rows(procurement.reorder_follow_up(tables(events)))] == [
        (None, None, None),
        (uid(3), 168, day(15)),
        (uid(3), 0, day(15)),
        (None, None, None),
    ]


def test_reorder_points_are_checked_against_every_lead_time_window(tables):
    lead_hours = {1: ("P", 24), 2: ("P", 72), 3: ("P", 0), 4: ("Q", 24.001)}
    events = [
        order(n, day(n), product_id="D", qty=qty) for n, qty in ((1, 1), (2, 2), (5, 1))
    ]
    for n, (part, hours) in lead_hours.items():
        events += [
            purchase(n, day(1), part_id=part),
            receipt(n, day(1, hours)),
            receipt(n, day(5)),
        ]
    extract = tables(
        events,
        raw_bom=[bill("D", [("P", 3)])],
        raw_parts=make_master_records(part_id="PQR"),
        raw_inventory=[{"item_id": "P", "reorder_point": 6}],
    )
    assert rows(procurement.review_reorder_points(extract)) == [
        ("P", 6, 2, 4, 0.75, 9),
        ("Q", 0, 2, 4, 1.0, 0),
    ]


def test_price_is_flagged_only_above_twice_or_below_half_the_median(tables):
    events = [
        purchase(n, unit_cost=cost)
        for n, cost in enumerate([4.99, 5, 9, 11, 20, 20.01])
    ]
    events += [purchase(6, supplier_id="s"), purchase(7, supplier_id="S")]
    events += [purchase(8, part_id="Q", supplier_id="any")]
    parts = make_master_records(part_id="PQ", valid_supplier_ids=[["S"], []])
    assert rows(
        procurement.flag_unusual_purchases(tables(events, raw_parts=parts))
    ) == [
        (uid(0), "P", None, Decimal("4.99"), 10, True, False),
        (uid(5), "P", None, Decimal("20.01"), 10, True, False),
        (uid(6), "P", "s", None, 10, False, True),
    ]


def test_route_performance_uses_first_deliveries_and_total_detention(tables):
    events = [
        load(n, route_id="R", scheduled_delivery=str(day(2))) for n in (1, 2, 3)
    ] + [load(4)]
    events += [
        stop(1, 1, "Delivery", day(2, -1), on_time_flag=True),
        stop(2, 2, "Delivery", day(2, 4)),
    ]
    events += [stop(3, 1, "Delivery", day(9), on_time_flag=False, detention_minutes=5)]
    events += [stop(4, 3, "Pickup", detention_minutes=10)]
    assert rows(logistics.route_performance(tables(events))) == [
        (None, None, 1, 0, None, None, 0),
        ("R", JAN, 3, 2, 1.0, 1.5, 15),
    ]


def test_freight_remainder_cents_are_allocated_to_lowest_order_ids(tables):
    loads = [((3, 2, 1, 1), 101), ((3,), 0), ((4,), -1), ((5,), None)]
    events = [
        load(n, *ids, route_id="R", distance_miles=miles)
        for n, (ids, miles) in enumerate(loads)
    ]
    routes = make_master_records(
        route_id="R", list_name=["inbound"], base_rate_per_mile=[0.01]
    )
    assert rows(logistics.freight_cost_by_order(tables(events, raw_routes=routes))) == [
        (uid(1), 1, Decimal("0.34")),
        (uid(2), 1, Decimal("0.34")),
        (uid(3), 2, Decimal("0.33")),
    ]


def test_fastest_transit_path_breaks_ties_by_fewest_legs(tables):
    routes = make_master_records(
        route_id="12345",
        origin_facility_id="abacb",
        destination_facility_id="bccaa",
        typical_transit_days=[1, 1, 5, 0, 1],
        list_name=["outbound"] * 5,
    )
    events = [load(1, route_id="3"), load(2, route_id="3"), load(3, route_id="1")]
    extract = tables(
        events, raw_routes=routes, raw_facilities=make_master_records(facility_id="abc")
    )
    assert rows(logistics.fastest_transit_paths(extract)) == [
        ("a", "b", 1, 1, 1, 0),
        ("a", "c", 2, 2, 5, 2),
        ("b", "a", 1, 1, 1, 0),
        ("b", "c", 1, 1, 1, 0),
        ("c", "a", 0, 1, 0, 0),
        ("c", "b", 1, 2, None, 0),
    ]


def test_orders_sharing_loads_are_grouped_transitively(tables):
    events = [load(1, 4, 3), load(2, 3, 2, 2), load(3, 4), load(4, 9), load(5)]
    assert rows(logistics.order_consolidation_groups(tables(events))) == [
        *((uid(n), uid(2), 3, 3) for n in (2, 3, 4)),
        (uid(9), uid(9), 1, 1),
    ]


def test_back_to_back_production_runs_do_not_overlap(tables):
    events = []
    for n, (start, end, produced) in enumerate(
        [(0, 2, 9), (2, 5, 6), (1, 5, None), (3, 3, 10)]
    ):
        events += [
            event(
                "ProductionJobCreated",
                job_id=uid(n),
                production_duration_hours=3,
                qty_per_job=10,
            ),
            event("ProductionStarted", day(1, start), job_id=uid(n)),
            event(
                "ProductionCompleted", day(1, end), job_id=uid(n), qty_produced=produced
            ),
        ]
    assert rows(production.production_adherence(tables(events))) == [
        (None, 4, 3, 1, 3, 0.75, 2)
    ]


def test_job_trace_includes_known_and_unknown_orders(tables):
    job = {"allocated_from_production_job_id": uid(7)}
    events = [order(1, customer_id="C"), load(2, 1, 1), load(1, 9, 1), shipment(1, 50)]
    events += [
        shipment(1, 2, day(3), **job),
        fulfilment(1, 3, day(2), **job),
        shipment(2, None, **job),
    ]
    assert rows(production.production_job_trace(tables(events))) == [
        (uid(7), uid(1), "C", 5, day(2), (uid(1), uid(2))),
        (uid(7), uid(2), None, 0, NOON, ()),
    ]


def test_material_shortages_use_only_object_requirements_and_stock_from_prior_days(
    tables,
):
    req = {"part_id": "P", "qty": 4}
    variants = [
        [req, req, json.dumps(req), 7, {}, [req], {"part_id": "Q", "qty": "2.5"}],
        req,
    ]
    events = [
        event(
            "MaterialRequirementsCreated",
            required_by_date="2024-01-03",
            requirements=variant,
        )
        for variant in variants
    ]
    events += [
        trigger(day(2, 23), 1),
        receipt(1, day(2, 23), new_qty_on_hand=5),
        trigger(day(3), 99),
    ]
    assert rows(production.material_shortages(tables(events))) == [
        ("P", date(2024, 1, 3), 12, 0, 5, 7),
        ("Q", date(2024, 1, 3), 3, 0, None, None),
    ]


def test_part_demand_sums_repeated_components_by_week_starting_monday(tables):
    events = [order(n, day(n, 23), product_id="D", qty=n) for n in (1, 7, 8)]
    events += [order(9, product_id="D"), order(10, product_id="unlisted", qty=1)]
    boms = [bill("D", [("P", 1), ("Q", None)], [("P", 2)])]
    extract = tables(
        events,
        raw_bom=boms,
        raw_parts=make_master_records(part_id="P", standard_cost=[0.5]),
    )
    assert rows(production.part_demand_from_orders(extract)) == [
        ("P", date(2024, 1, 1), 2, 24, 12),
        ("P", date(2024, 1, 8), 1, 24, 12),
    ]


def test_forecast_errors_are_computed_per_completed_month(tables):
    forecast = partial(
        event, "DemandForecastCreated", snapshot_date="2023-12-01", horizon_days=30
    )
    specs = [("D", JAN, 6), ("D", JAN, 6), ("D", FEB, 4), ("D", MAR, 99), ("E", JAN, 1)]
    events = [
        forecast(product_id=p, forecast_date=str(dt), forecast_qty=n)
        for p, dt, n in specs
    ]
    events += [
        order(n, dt, product_id="D", qty=10) for n, dt in enumerate([JAN, FEB, MAR])
    ]
    assert rows(planning.forecast_accuracy_by_horizon(tables(events))) == [
        ("D", 30, 2, 16, 20, 0.4, -0.2),
        ("E", 30, 1, 1, 0, None, None),
    ]


def test_plan_vs_actual_uses_latest_plan_including_nulls(tables):
    plan = partial(event, "SOPSnapshotCreated", plan_date="2024-01-20", product_id="D")
    events = [
        plan(day(5), demand_forecast_qty=1, supply_plan_qty=1),
        plan(day(5), supply_plan_qty=8),
    ]
    events += [
        plan(day(4), demand_forecast_qty=2),
        plan(scenario="low", demand_forecast_qty=1.5),
    ]
    events += [order(1, product_id="D", qty=3), order(2, FEB, product_id="D", qty=9)]
    events += [event("ProductionCompleted", product_id="D", qty_produced=5)]
    assert rows(planning.plan_vs_actual(tables(events))) == [
        ("D", None, JAN, 3, None, 8, 3, 5, None, -3),
        ("D", "low", JAN, 1, 1.5, None, 3, 5, 1.5, None),
    ]
