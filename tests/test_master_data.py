"""Tests for loading dimension tables from manually maintained JSON files."""

import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quayside.catalog import TABLES
from quayside.jobs.bootstrap import load_master_data
from quayside.sources.master_files import MasterFiles
from tests.support import rows, values


@pytest.fixture
def load(warehouse, tmp_path):
    def load_table(name, **files):
        for file_stem, content in files.items():
            (tmp_path / f"{file_stem}.json").write_text(
                json.dumps(content, indent=2), "utf-8-sig"
            )
        load_master_data(
            warehouse, MasterFiles(warehouse.spark, str(tmp_path)), [TABLES[name]]
        )
        return warehouse[name]

    return load_table


def test_keeps_first_valid_record_per_key_and_rejects_others_with_reason(
    load, warehouse
):
    suppliers = [
        {"id": "S", "reliability_score": 9.995},
        {"id": "S", "reliability_score": 0.625},
        {"id": "S", "reliability_score": 0.1},
        {"id": "s", "reliability_score": "high"},
        {"name": "nameless"},
    ]
    suppliers_df = load("dim_suppliers", suppliers=suppliers)
    assert rows(suppliers_df, "supplier_id", "reliability_score") == [
        ("S", Decimal("0.63"))
    ]
    assert rows(warehouse["dim_suppliers_rejects"]) == [
        (
            "reliability_score: bad_value",
            '{"supplier_id":"s","reliability_score":"high"}',
        ),
        (
            "reliability_score: out_of_range",
            '{"supplier_id":"S","reliability_score":"9.995"}',
        ),
        ("supplier_id: missing", '{"name":"nameless"}'),
        ("supplier_id: repeated", '{"supplier_id":"S","reliability_score":"0.1"}'),
    ]


def test_preserves_string_values_verbatim(load):
    customer = {
        "customer_id": "C ",
        "postal_code": "00000",
        "region": "NA",
        "state": "",
    }
    customers_df = load("dim_customers", customers=[customer])
    assert rows(customers_df, *customer) == [("C ", "00000", "NA", "")]


def test_enriches_parts_with_inventory_thresholds(load):
    parts = [{"part_id": "P-1", "valid_supplier_ids": ["S", "S"]}, {"part_id": "P-2"}]
    inventory = {
        "P-1": {"reorder_point": 7, "safety_stock": None},
        "D-1": {"reorder_point": 1},
    }
    parts_df = load("dim_parts", parts=parts, inventory=inventory)
    thresholds = rows(parts_df, "part_id", "reorder_point", "safety_stock")
    assert thresholds == [("P-1", 7, 0), ("P-2", 0, 0)]
    assert rows(load("approved_suppliers")) == [("P-1", "S")]


def test_logs_missing_inventory_file(load, caplog):
    assert values(load("dim_parts", parts=[{"part_id": "P-1"}]), "reorder_point") == [0]
    assert "no inventory" in caplog.text


def test_routes_derive_direction_from_parent_key_and_require_known_facilities(load):
    routes = {
        "outbound": [
            {"route_id": "R-1", "direction": "sideways", "origin_facility_id": "F"}
        ],
        "inbound": [
            {"route_id": "R-1"},
            {"route_id": "R-2", "destination_facility_id": "nowhere"},
        ],
        "planned": [{"route_id": "R-3"}],
    }
    routes_df = load("dim_routes", routes=routes, facilities=[{"facility_id": "F"}])
    assert rows(routes_df, "route_id", "direction") == [("R-1", "outbound")]
    routes_df = load("dim_routes", routes={"inbound": [{"route_id": "R-4"}]})
    assert rows(routes_df, "route_id", "direction") == [("R-4", "inbound")]


def test_sums_quantities_of_duplicate_components(load):
    group = {"components": [{"component_id": "P-1", "qty": 2}, {"component_id": "P-2"}]}
    bom = {"products": {"D-1": {"bom": [group, group]}, "D-2": {"bom": None}}}
    assert rows(load("product_components", bom=bom)) == [("D-1", "P-1", 4)]


def test_loads_dimension_from_directory_of_part_files(load, tmp_path):
    (tmp_path / "products.json").mkdir()
    for part_index, name in enumerate(["first", "second"]):
        records = [
            {"product_id": "D", "name": name},
            {"product_id": name, "name": name},
        ]
        (tmp_path / "products.json" / f"part-{part_index}").write_text(
            json.dumps(records)
        )
    assert values(load("dim_products"), "name") == ["first", "first", "second"]


@pytest.mark.parametrize("text", ['[{"product_id": "D-2"}, {"produ', ""])
def test_corrupt_file_leaves_dimension_unchanged(load, warehouse, tmp_path, text):
    load("dim_products", products=[{"product_id": "D-1"}])
    # The JSON is deliberately truncated for this test.
    (tmp_path / "products.json").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError, ValueError)):
        load("dim_products")
    assert values(warehouse["dim_products"], "product_id") == ["D-1"]


def test_facility_ids_match_exactly_and_length_limits_are_enforced(load):
    facilities = [
        {"facility_id": "F", "city": "x" * 101},
        {"facility_id": "F", "facility_name": "x" * 255, "city": ""},
        {"facility_id": "F", "city": "later"},
        {"facility_id": "f"},
        {"facility_id": "F ", "facility_name": "x" * 256},
    ]
    facilities_df = load("dim_facilities", facilities=facilities)
    assert rows(facilities_df, "facility_id", "length(facility_name)", "city") == [
        ("F", 255, ""),
        ("f", None, None),
    ]
