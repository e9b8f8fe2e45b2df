"""Synthetic events and master data for tests. No data is real, and the defects are intentional."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.catalog import STAGING, dimensions
from quayside.catalog.model import Field, StagingTable

NOON = datetime(2024, 1, 1, 12)

# (event type, JSON payload, event time)
Event = tuple[str, str | None, datetime]

_COMPONENTS_TYPE = pa.list_(pa.struct({"component_id": pa.string(), "qty": pa.int32()}))
_COLUMN_TYPES = {
    **dict.fromkeys(["event_id", "line_id", "record_no"], pa.int64()),
    **dict.fromkeys(["typical_distance_miles", "typical_transit_days"], pa.int32()),
    **dict.fromkeys(["qty_on_hand", "reorder_point", "safety_stock"], pa.int32()),
    **dict.fromkeys(["reliability_score", "price_multiplier"], pa.float64()),
    **dict.fromkeys(["standard_cost", "base_rate_per_mile"], pa.float64()),
    "event_time": pa.timestamp("us", "UTC"),
    "valid_supplier_ids": pa.list_(pa.string()),
    "bom": pa.list_(pa.struct({"components": _COMPONENTS_TYPE})),
}
_TABLE_COLUMNS = {
    "event_log": ["event_id", "event_time", "event_type", "payload"],
    "event_lines": ["line_id", "file_name", "line_text"],
    "raw_suppliers": ["record_no", "id", *dimensions.DIM_SUPPLIERS.columns[1:]],
    "raw_customers": ["record_no", *dimensions.DIM_CUSTOMERS.columns],
    "raw_parts": ["record_no", *dimensions.DIM_PARTS.columns[:5], "valid_supplier_ids"],
    "raw_facilities": ["record_no", *dimensions.DIM_FACILITIES.columns],
    "raw_products": ["record_no", *dimensions.DIM_PRODUCTS.columns],
    "raw_routes": ["record_no", *dimensions.DIM_ROUTES.columns, "list_name"],
    "raw_inventory": ["item_id", "qty_on_hand", "reorder_point", "safety_stock"],
    "raw_bom": ["product_id", "bom"],
}
_ID_PREFIXES = {
    "suppliers": "SUP",
    "customers": "CUST",
    "parts": "P",
    "facilities": "FAC",
    "products": "D",
    "routes": "RT",
}


def uid(number: int) -> str:
    """Return a deterministic UUID that sorts in the same order as ``number``."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def event(event_type: str, at: datetime | str = NOON, /, **payload) -> Event:
    return event_type, json.dumps(payload), datetime.fromisoformat(str(at))


def order(number: int, at: datetime | str = NOON, **payload) -> Event:
    return event("SalesOrderCreated", at, order_id=uid(number), **payload)


def invoice(number: int, order_num: int, at: datetime | str = NOON, **payload) -> Event:
    return event(
        "InvoiceCreated", at, invoice_id=uid(number), order_id=uid(order_num), **payload
    )


def payment(
    invoice_num: int, amount: float, at: datetime | str = NOON, **payload
) -> Event:
    return event(
        "PaymentReceived", at, invoice_id=uid(invoice_num), amount=amount, **payload
    )


def shipment(order_num: int, qty: int | None, at: datetime = NOON, **payload) -> Event:
    return event("ShipmentCreated", at, order_id=uid(order_num), qty=qty, **payload)


def backorder(order_num: int, at: datetime = NOON, **payload) -> Event:
    return event("BackorderCreated", at, order_id=uid(order_num), **payload)


def fulfilment(
    order_num: int, qty: int | None, at: datetime = NOON, **payload
) -> Event:
    return event(
        "BackorderFulfilled", at, order_id=uid(order_num), qty_shipped=qty, **payload
    )


def load(number: int, *order_nums: int, **payload) -> Event:
    """Build a load event with the first order in ``order_id`` and the rest in ``order_ids``."""
    first_order_id, *other_order_ids = [uid(order_num) for order_num in order_nums] or [
        None
    ]
    return event(
        "LoadCreated",
        load_id=uid(number),
        order_id=first_order_id,
        order_ids=other_order_ids,
        **payload,
    )


def stop(
    number: int, load_num: int, kind: str, at: datetime | str = NOON, **payload
) -> Event:
    ids = {"event_id": uid(number), "load_id": uid(load_num)}
    return event(
        "DeliveryEvent", at, **ids, event_type=kind, actual_datetime=str(at), **payload
    )


def purchase(number: int, at: datetime = NOON, part_id: str = "P", **payload) -> Event:
    return event(
        "PurchaseOrderCreated",
        at,
        purchase_order_id=uid(number),
        part_id=part_id,
        **payload,
    )


def receipt(purchase_num: int, at: datetime = NOON, **payload) -> Event:
    required_fields = {
        "purchase_order_id": uid(purchase_num),
        "part_id": "P",
        "supplier_id": "S",
    }
    required_fields |= {"qty_ordered": 0, "qty_received": 0, "new_qty_on_hand": 0}
    return event("PurchaseOrderReceived", at, **required_fields | payload)


def trigger(at: datetime | str, qty_on_hand: int = 0, part: str = "P") -> Event:
    inventory_position = {
        "qty_on_hand": qty_on_hand,
        "reorder_point": 0,
        "net_position": 0,
        "order_qty": 0,
    }
    return event("ReorderTriggered", at, part_id=part, **inventory_position)


def make_master_records(**columns: Sequence) -> list[dict]:
    """Build master records from columns, numbered from 1. A string yields one character per row."""
    rows = enumerate(zip(*columns.values(), strict=True), start=1)
    return [
        {"record_no": record_no, **dict(zip(columns, row))} for record_no, row in rows
    ]


def make_log_rows(events: Iterable[Event], first_id: int = 1) -> list[dict]:
    """Convert events to event log rows, assigning sequential IDs in input order."""
    return [
        {
            "event_id": event_id,
            "event_time": at.replace(tzinfo=timezone.utc),
            "event_type": event_type,
            "payload": payload,
        }
        for event_id, (event_type, payload, at) in enumerate(events, first_id)
    ]


def line(event_tuple: Event) -> str:
    """Serialize an event as one JSON line of a landing file."""
    event_type, payload, at = event_tuple
    envelope = f'"timestamp": "{at.isoformat()}Z", "event_type": "{event_type}"'
    return f'{{{envelope}, "payload": {payload or "null"}}}'


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _COLUMN_TYPES.get(column, pa.string())
            for column in _TABLE_COLUMNS[name]
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_extract(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a Parquet extract with the given rows. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in _TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_fuzzed_extract(
    output_dir: Path, seed: int = 1, num_events: int = 5000
) -> str:
    """Write a random extract with a high rate of edge cases.

    Covers duplicate keys, timestamp ties, sum overflows, missing parents and nulls in any field.
    """
    generator = _FuzzDataGenerator(seed)
    return write_extract(
        output_dir,
        event_log=make_log_rows(
            generator.events(num_events, datetime(2024, 1, 1), days=439), first_id=-5
        ),
        event_lines=generator.lines(num_events // 5),
        raw_inventory=[
            generator.record("raw_inventory") | {"item_id": f"P-{n}"} for n in range(6)
        ],
        raw_bom=[{"product_id": f"D-{n}", "bom": generator.bill()} for n in range(7)],
        **{f"raw_{name}": generator.master_records(name) for name in _ID_PREFIXES},
    )


class _FuzzDataGenerator(random.Random):
    def events(self, count: int, start: datetime, days: int) -> list[Event]:
        generated: list[Event] = []
        for _ in range(count):
            table = self.choice(STAGING)
            at = self.time(start, days)
            payload = json.dumps(
                self.payload(table, at), ensure_ascii=self.random() < 0.5
            )
            payload = self.mostly(
                payload, None, "[]", f"[{payload}]", "{}", "7", "null", odds=0.03
            )
            event_type = self.mostly(
                table.event_type, "Note", table.event_type + " ", odds=0.02
            )
            generated.append(
                self.mostly(
                    (event_type, payload, at),
                    *generated[-3:],
                    odds=0.05 * bool(generated),
                )
            )
        return generated

    def lines(self, count: int) -> list[dict]:
        rows = []
        for line_id, event_tuple in enumerate(
            self.events(count, datetime(2025, 3, 11), days=46)
        ):
            text = line(event_tuple)
            file_date = event_tuple[2].date() + timedelta(days=self.mostly(0, 1, 9))
            mutated_lines = (
                "",
                " \t",
                text[:-2],
                text + text,
                text + " x",
                f"[{text}]",
                f" {text}\r",
            )
            mutated_lines += (
                text.replace("Z", "+05:30", 1),
                text.replace("timestamp", "time", 1),
            )
            mutated_lines += (
                text.replace('"', "'"),
                text.replace("event_type", "type", 1),
            )
            nonstandard_names = (
                "2025-02-30.jsonl",
                f"{file_date}.JSONL",
                "notes: 50% [draft] ü+.txt",
                "_hidden",
            )
            file_name = self.mostly(
                self.mostly(f"{file_date}.jsonl", *nonstandard_names),
                "history.jsonl",
                odds=0.3,
            )
            text = self.mostly(text, *mutated_lines, odds=0.2)
            rows.append(
                {"line_id": 3 * line_id, "file_name": file_name, "line_text": text}
            )
        return self.sample(rows, len(rows))

    def payload(self, table: StagingTable, at: datetime) -> dict:
        payload = {}
        for field in table.payload_fields:
            if self.random() > 0.02:
                value = self.mostly(self.value(field, at), None, odds=0.05)
                invalid_values = ("", " 1", "x" * 101, [1], 1e15)
                payload[field.name] = self.mostly(value, *invalid_values, odds=0.01)
        if self.random() < 0.04:
            payload[self.choice(["note", "", *table.ignored_keys])] = self.choice(
                [None, {"a": 1}]
            )
        return payload

    def value(self, field: Field, at: datetime) -> object:
        kind = field.kind.name
        if kind == "uuid":
            return self.uuid()
        if kind == "uuid_list":
            return [self.uuid() for _ in range(self.choice([0, 0, 0, 0, 1, 3]))]
        if field.parent or field.name == "supplier_id":
            return self.master_id((field.parent or "suppliers").removeprefix("dim_"))
        if field.name == "requirements":
            requirement = {
                "part_id": self.master_id("parts"),
                "qty": self.choice([4, "2.5", None, "few"]),
            }
            return self.choice(
                [
                    [requirement, requirement],
                    requirement,
                    [7, None, requirement],
                    json.dumps([requirement]),
                    "no",
                    [],
                ]
            )
        if kind == "int":
            return self.mostly(self.randrange(9), -3, 2.5, "-2.5", "7", 1e3, 2**31 - 1)
        if kind.startswith("decimal"):
            return self.mostly(
                self.choice([10, 20, 40.5]), 0, 0.01, -10, 1.005, "9999999999.99"
            )
        if kind == "date":
            return self.mostly(
                str(self.time(at, 40).date()), "2024-02-30", "9999-12-01", odds=0.02
            )
        if kind == "timestamp":
            timestamp = self.time(at, 20)
            variants = (
                str(timestamp),
                str(timestamp.date()),
                f"{timestamp.isoformat()}.5-08:00",
                "1500-01-01",
            )
            return self.mostly(f"{timestamp.isoformat()}Z", *variants)
        if kind == "boolean":
            return self.choice([True, False, "true"])
        return self.choice(
            ["Pickup", "Delivery"] if kind == "stop" else ["USD", "EUR", "", "😀", 5]
        )

    def master_records(self, entity: str) -> list[dict]:
        key_column = _TABLE_COLUMNS[f"raw_{entity}"][1]
        return [
            self.record(f"raw_{entity}")
            | {"record_no": n, key_column: self.mostly(self.master_id(entity), None)}
            for n in self.sample(range(-100, 9000), 40)
        ]

    def record(self, table: str) -> dict:
        record = {
            name: self.mostly(self.master_value(name), None)
            for name in _TABLE_COLUMNS[table]
        }
        return record | {
            "list_name": self.choice(["inbound", "outbound", "outbound", "Inbound"])
        }

    def master_value(self, column: str) -> object:
        if column == "valid_supplier_ids":
            count = self.randrange(4)
            return [
                self.mostly(self.master_id("suppliers"), None) for _ in range(count)
            ]
        if column.endswith("facility_id"):
            return self.master_id("facilities")
        if _COLUMN_TYPES.get(column) == pa.float64():
            edge_values = (-1.0, 9.995, 1e-7, 99999999.99, 1e9)
            return self.mostly(self.choice([0.625, 1.005, 3.0]), *edge_values)
        if column in _COLUMN_TYPES:
            return self.mostly(self.randrange(6), -1, 2**31 - 1)
        text = self.choice(["NA", "00000", "", 'é "\n', "😀" * 50])
        return self.mostly(text, "x" * 256, odds=0.02)

    def bill(self) -> list | None:
        def make_component() -> dict:
            return {
                "component_id": self.master_id("parts"),
                "qty": self.choice([1, 2, 0, None]),
            }

        groups = [
            {"components": [make_component() for _ in range(4)]},
            {"components": None},
            None,
        ]
        return self.mostly(
            [*groups, {"components": [make_component(), None]}], None, []
        )

    def master_id(self, entity: str) -> str:
        valid_id = f"{_ID_PREFIXES[entity]}-{self.randrange(8)}"
        return self.mostly(
            valid_id, valid_id.lower(), valid_id + " ", "P-1", "unknown", odds=0.04
        )

    def uuid(self) -> str:
        value = uid(self.mostly(self.randrange(300), 0))
        return self.mostly(value, value.upper())

    def time(self, start: datetime, days: int) -> datetime:
        return start + timedelta(hours=12 * self.randrange(2 * days))

    def mostly(
        self, default: object, *alternatives: object, odds: float = 0.1
    ) -> object:
        return self.choice(alternatives) if self.random() < odds else default
