"""Master data: six dimension tables and two bridge tables for parts and products."""

from quayside.catalog.model import Field, Table
from quayside.functions.kinds import ANY_TEXT, BIGINT, INT, decimal, text

DIM_SUPPLIERS = Table(
    name="dim_suppliers",
    key=("supplier_id",),
    fields=(
        Field("supplier_id", text(100)),
        Field("name", text(255)),
        Field("country", text(100)),
        Field("reliability_score", decimal(3)),
        Field("risk_factor", text(50)),
        Field("price_multiplier", decimal(4)),
    ),
)

DIM_CUSTOMERS = Table(
    name="dim_customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", text(100)),
        Field("company_name", text(255)),
        Field("segment", text(100)),
        Field("region", text(100)),
        Field("country", text(100)),
        Field("street", text(255)),
        Field("city", text(100)),
        Field("state", text(100)),
        Field("postal_code", text(50)),
        Field("destination_facility_id", text(100)),
        Field("delivery_location_code", text(100)),
        Field("contract_priority", text(50)),
    ),
)

DIM_PARTS = Table(
    name="dim_parts",
    key=("part_id",),
    fields=(
        Field("part_id", text(50)),
        Field("name", text(255)),
        Field("category", text(100)),
        Field("standard_cost", decimal(10)),
        Field("unit_of_measure", text(50)),
        Field("reorder_point", INT, default="0"),
        Field("safety_stock", INT, default="0"),
    ),
)

DIM_FACILITIES = Table(
    name="dim_facilities",
    key=("facility_id",),
    fields=(
        Field("facility_id", text(100)),
        Field("facility_name", text(255)),
        Field("city", text(100)),
        Field("state", text(100)),
        Field("country", text(100)),
        Field("facility_type", text(100)),
        Field("region", text(100)),
        Field("location_code", text(100)),
    ),
)

DIM_PRODUCTS = Table(
    name="dim_products",
    key=("product_id",),
    fields=(
        Field("product_id", text(100)),
        Field("name", text(255)),
        Field("type", text(100)),
        Field("key_features", ANY_TEXT),
    ),
)

DIM_ROUTES = Table(
    name="dim_routes",
    key=("route_id",),
    fields=(
        Field("route_id", text(100)),
        Field("origin_facility_id", text(100), parent="dim_facilities"),
        Field("origin_location_code", text(100)),
        Field("destination_country", text(100)),
        Field("typical_distance_miles", INT),
        Field("typical_transit_days", INT),
        Field("base_rate_per_mile", decimal(10)),
        Field("direction", text(50)),
        Field("destination_facility_id", text(100), parent="dim_facilities"),
        Field("destination_location_code", text(100)),
    ),
)

DIMENSIONS = (
    DIM_SUPPLIERS,
    DIM_CUSTOMERS,
    DIM_PARTS,
    DIM_FACILITIES,
    DIM_PRODUCTS,
    DIM_ROUTES,
)

APPROVED_SUPPLIERS = Table(
    name="approved_suppliers",
    key=("part_id", "supplier_id"),
    fields=(Field("part_id", text(50)), Field("supplier_id", ANY_TEXT)),
)

PRODUCT_COMPONENTS = Table(
    name="product_components",
    key=("product_id", "part_id"),
    fields=(
        Field("product_id", ANY_TEXT),
        Field("part_id", ANY_TEXT),
        Field("qty_per_unit", BIGINT),
    ),
)

MASTER_TABLES = (*DIMENSIONS, APPROVED_SUPPLIERS, PRODUCT_COMPONENTS)

# Record schema for each master-data file.
RECORD_SCHEMAS = {
    "raw_suppliers": "id string, name string, country string, reliability_score double,"
    " risk_factor string, price_multiplier double",
    "raw_customers": DIM_CUSTOMERS.ddl,
    "raw_parts": "part_id string, name string, category string, standard_cost double,"
    " unit_of_measure string, valid_supplier_ids array<string>",
    "raw_facilities": DIM_FACILITIES.ddl,
    "raw_products": DIM_PRODUCTS.ddl,
    "raw_routes": DIM_ROUTES.ddl.replace("decimal(10,2)", "double"),
    "raw_inventory": "qty_on_hand int, reorder_point int, safety_stock int",
    "raw_bom": "bom array<struct<components array<struct<component_id string, qty int>>>>",
}

# Arrays to load from the routes file. The array name is used as the route direction.
ROUTE_LISTS = ("inbound", "outbound")
