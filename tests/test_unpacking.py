"""Test parsing of event payloads into typed rows."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from quayside.catalog import STAGING, TABLES
from quayside.operators.conform import REJECT_REASON_COLUMN
from quayside.plans import staging
from quayside.plans.extract import Extract
from tests.made_up import NOON, event, invoice, order, payment, uid
from tests.support import log, rows, values

SOURCE_ID_COLUMN = "source_event_id"
RECEIPT_PAYLOAD = {
    "purchase_order_id": uid(1),
    "part_id": "P-1",
    "qty_ordered": 5,
    "qty_received": 5,
    "supplier_id": "SUP-1",
    "new_qty_on_hand": 9,
}


def unpack_test_events(spark, table_name, events):
    return staging.build_unchecked_table(log(spark, events), TABLES[table_name])


def test_order_fields_are_cast_and_envelope_timestamp_takes_precedence(spark):
    events = [
        order(
            1, qty="2.5", unit_price=1.005, order_date="1999-01-01", source_event_id=7
        )
    ]
    assert rows(unpack_test_events(spark, "stg_orders", events)) == [
        (uid(1), None, None, NOON, 3, Decimal("1.01"), None, None, 1)
    ]


def test_string_field_preserves_json_values_verbatim(spark):
    literals = ["1.50", "1e7", "12", "true", '"1.50"', '"Co. Ltd."', '"1.0, 2"']
    events = [
        ("ShipmentCreated", f'{{"customer_id" : {text} }}', NOON) for text in literals
    ]
    actual = rows(
        unpack_test_events(spark, "stg_shipments", events),
        "source_event_id",
        "customer_id",
    )
    assert actual == list(enumerate((text.strip('"') for text in literals), start=1))


def test_deduplication_keeps_first_valid_event_per_key(spark):
    events = [
        order(10, qty="many"),
        order(10, "2024-06-01", qty=2),
        event("SalesOrderCreated", "2023-01-01", order_id=uid(10).upper(), qty=3),
    ]
    assert rows(
        unpack_test_events(spark, "stg_orders", events), "qty", "order_date"
    ) == [(2, datetime(2024, 6, 1))]


def test_each_invalid_event_has_reject_reason(spark):
    events = [
        order(1, colour=None),
        order(1, qty=2**31),
        event("SalesOrderCreated", order_id=None),
        event("DeliveryEvent", event_id=uid(1), event_type="Detour"),
        ("ShipmentCreated", "[]", NOON),
        ("ShipmentCreated", None, NOON),
        event("ShipmentCreated"),
        invoice(1, 1, timestamp={"any": "thing"}),
        event("shipmentcreated"),
    ]
    assert rows(
        staging.unpack(log(spark, events)), "source_event_id", REJECT_REASON_COLUMN
    ) == [
        (1, "colour: unknown_key"),
        (2, "qty: unfit"),
        (3, "order_id: missing"),
        (4, "event_type: unfit"),
        (5, "payload: not_object"),
        (6, "payload: not_object"),
        (7, None),
        (8, None),
    ]


def test_defaults_replace_nulls_but_not_invalid_values(spark):
    variants = [
        {},
        {"qty_rejected": None},
        {"qty_rejected": 2},
        {"qty_rejected": "two"},
    ]
    events = [
        event("PurchaseOrderReceived", **RECEIPT_PAYLOAD, **variant)
        for variant in variants
    ]
    receipts_df = unpack_test_events(spark, "stg_po_receipts", events)
    assert rows(
        receipts_df, "source_event_id", "qty_rejected", "was_partial_shipment"
    ) == [
        (1, 0, False),
        (2, 0, False),
        (3, 2, False),
    ]


def test_sop_snapshots_exclude_parts(spark):
    product_ids = ["P-1", "p-1", "D-1", None]
    events = [
        event("SOPSnapshotCreated", plan_date="2024-01-01", product_id=p)
        for p in product_ids
    ]
    snapshots_df = unpack_test_events(spark, "stg_sop_snapshots", events)
    assert values(snapshots_df, "product_id") == [None, "D-1", "p-1"]


def test_payment_matches_invoice_once_regardless_of_event_order(spark):
    events = [
        payment(1, 5),
        invoice(1, 1),
        invoice(1, 1),
        payment(2, 5),
        invoice(2, 1, qty="x"),
    ]
    matched_df = staging.match_payments(log(spark, events))
    assert rows(matched_df, "source_event_id", "has_invoice") == [(1, True), (4, False)]


def test_single_pass_unpack_matches_per_table_parsing(spark, messy_extract):
    events_df = Extract(spark, messy_extract)["fact_events"]
    unpacked_df = staging.unpack(events_df).checkpoint()
    for table in STAGING:
        assert rows(staging.select_valid_rows(unpacked_df, table)) == rows(
            staging.parse_valid_rows(events_df, table)
        )


@pytest.mark.parametrize(
    ("fields", "customer"),
    [
        ('"customer_id":"A.B","timestamp":{"customer_id":7}', "A.B"),
        ('"customer_id":7,"customer_id":"A.B"', "A.B"),
        (
            '"customer_id":"A.B","customer_id":7.50,"timestamp":{"customer_id":0.93}',
            "7.50",
        ),
        ('"customer_id":[1.10, {"a": -0, "b": "2.0,"}]', '[1.10,{"a":-0,"b":"2.0,"}]'),
        (r'"customer_id":"\\\": 1.50,"', '\\": 1.50,'),
    ],
)
def test_field_uses_last_top_level_value_for_its_key(spark, fields, customer):
    events = [("InvoiceCreated", f'{{"invoice_id":"{uid(1)}",{fields}}}', NOON)]
    assert values(unpack_test_events(spark, "stg_invoices", events), "customer_id") == [
        customer
    ]


def test_rounding_is_consistent_across_numeric_formats(spark):
    literals = [
        "2.49999999999999999999",
        "249999999999999999999e-20",
        f"2.4{'9' * 1200}",
    ]
    literals += ['1,"qty":2.49999999999999999999', '"2.49999999999999999999"']
    events = [("ShipmentCreated", f'{{"qty":{text}}}', NOON) for text in literals]
    assert values(unpack_test_events(spark, "stg_shipments", events), "qty") == [
        2
    ] * len(literals)
