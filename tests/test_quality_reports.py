"""Tests for data-quality reports, fact tables and routing, with hand-computed expected rows."""

from datetime import date, datetime

import pytest

from quayside.jobs import queries as jobs
from quayside.plans import queries
from quayside.plans.extract import Extract
from tests.made_up import (
    NOON,
    backorder,
    event,
    fulfilment,
    invoice,
    load,
    make_log_rows,
    order,
    payment,
    receipt,
    make_master_records,
    shipment,
    trigger,
    write_extract,
)
from tests.support import rows, values


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, events, **master_data):
        return rows(
            query(
                spark,
                write_extract(tmp_path, event_log=make_log_rows(events), **master_data),
            )
        )

    return run_query


def test_order_status_uses_first_matching_rule(run):
    events = [order(n, qty=5, line_total=n) for n in (1, 2, 3, 4)] + [
        order(5),
        shipment(5, 9),
    ]
    events += [shipment(1, 2), shipment(1, 2), fulfilment(1, 1), backorder(1)]
    events += [shipment(2, 4), backorder(2), shipment(3, 4)]
    assert [row[3:] for row in run(jobs.fact_orders, events)] == [
        (1, "fulfilled"),
        (2, "backordered"),
        (3, "partial"),
        (4, "open"),
        (None, "partial"),
    ]


def test_daily_inventory_snapshot_uses_latest_reading_by_event_time(run):
    end_of_day = datetime(2024, 1, 1, 23, 59)
    next_day = datetime(2024, 1, 2)
    events = [
        trigger(end_of_day, 1),
        receipt(1, end_of_day, new_qty_on_hand=2),
        trigger(NOON, 3),
    ]
    events += [trigger(next_day, 4), trigger(next_day, 5, part="p")]
    assert run(
        jobs.fact_inventory_snapshots,
        events,
        raw_parts=make_master_records(part_id="P"),
    ) == [
        (2, end_of_day, "P", 2),
        (4, next_day, "P", 4),
    ]


def test_routes_events_by_exact_event_type_only(run):
    events = [order(1), ("SalesOrderCreated", "junk", NOON), order(1, "2024-02-01")]
    events += [event("salesordercreated"), event("SalesOrderCreated ")]
    assert run(jobs.route_events, events) == [
        ("stg_orders", date(2024, 1, 1), 2, 1, 2),
        ("stg_orders", date(2024, 2, 1), 1, 3, 3),
        ("unrouted", date(2024, 1, 1), 2, 4, 5),
    ]


def test_defers_and_counts_payments_without_matching_invoice(spark, tmp_path, caplog):
    events = [
        payment(1, 5),
        invoice(1, 1),
        payment(2, 5),
        payment(2, 5),
        payment(3, "unfit"),
    ]
    folder = write_extract(tmp_path, event_log=make_log_rows(events))
    assert values(queries.stg_payments(spark, folder), "source_event_id") == [1]
    assert "2 payments are held back" in caplog.text
    assert values(Extract(spark, folder)["stg_payments"], "source_event_id") == [1]
