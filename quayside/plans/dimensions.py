"""Build dimension tables from master data records.

A record is valid if it has an id and all its values conform to the schema. Dimensions are
deduplicated to the first valid record per id; later records never update it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
)

from quayside.catalog import TABLES
from quayside.catalog.dimensions import (
    APPROVED_SUPPLIERS,
    DIM_PARTS,
    DIM_ROUTES,
    DIM_SUPPLIERS,
    MASTER_TABLES,
    PRODUCT_COMPONENTS,
    ROUTE_LISTS,
)
from quayside.catalog.model import Table, Tables
from quayside.functions.kinds import INT
from quayside.operators.conform import REJECT_REASON_COLUMN, apply_defaults
from quayside.operators.joins import skew_join
from quayside.operators.keys import first_per_key, find_duplicate_keys

_STOCK_THRESHOLDS = ("reorder_point", "safety_stock")

logger = logging.getLogger(__name__)


class MasterData:
    """Provides the master tables as lazy plans over the ``raw_`` tables in ``sources``."""

    def __init__(self, sources: Tables):
        self._sources = sources

    def __contains__(self, name: str) -> bool:
        if name == PRODUCT_COMPONENTS.name:
            return "raw_bom" in self._sources
        return TABLES.get(name) in MASTER_TABLES

    def __getitem__(self, name: str) -> DataFrame:
        if name == APPROVED_SUPPLIERS.name:
            return approved_suppliers(self._sources)
        if name == PRODUCT_COMPONENTS.name:
            return product_components(self._sources)
        return build_dimension(self._sources, TABLES[name])


def build_dimension(sources: Tables, table: Table) -> DataFrame:
    """Build one of the six dimensions from the ``raw_`` tables in ``sources``."""
    deduplicated_df = first_per_key(
        get_valid_records(validate_dimension_records(sources, table)),
        table.key,
        "record_no",
    )
    return apply_defaults(_enrich_records(deduplicated_df, sources, table), table)


def flag_dimension_records(sources: Tables, table: Table) -> DataFrame:
    """Return a dimension's source records, with a reject reason on invalid and duplicate ones."""
    (key,) = table.key
    validated_df = validate_dimension_records(sources, table)
    duplicate_keys = find_duplicate_keys(
        get_valid_records(validated_df), [key], holder="record_no"
    )
    reason = coalesce(
        REJECT_REASON_COLUMN, expr(f"IF(record_no <> kept_id, '{key}: repeated', NULL)")
    )
    return _enrich_records(
        skew_join(validated_df, duplicate_keys, key).withColumn(
            REJECT_REASON_COLUMN, reason
        ),
        sources,
        table,
    )


def validate_dimension_records(sources: Tables, table: Table) -> DataFrame:
    """Cast and validate a dimension's records, adding the raw ``record`` and a reject reason."""
    records = _get_source_records(sources, table)
    source_cols = [name for name in records.columns if name != "record_no"]
    fields = [field for field in table.fields if field.name in source_cols]
    reasons = [f"IF({name} IS NULL, '{name}: missing', NULL)" for name in table.key]
    reasons += [f"'{f.name}: ' || {f.kind.fault(f'string({f.name})')}" for f in fields]
    validated_df = records.selectExpr(
        *(name for name in records.columns if name not in table.columns),
        *(
            f"{field.kind.read(f'string({field.name})')} AS {field.name}"
            for field in fields
        ),
        f"struct({', '.join(source_cols)}) AS record",
        f"coalesce({', '.join(reasons)}) AS {REJECT_REASON_COLUMN}",
    )
    for field in table.references:
        parent = TABLES[field.parent]
        parent_keys = build_dimension(sources, parent).selectExpr(
            f"{parent.key[0]} AS {field.name}", "1 AS _ok"
        )
        reason = f"IF({field.name} IS NOT NULL AND _ok IS NULL, '{field.name}: unknown', NULL)"
        validated_df = skew_join(validated_df, parent_keys, field.name)
        validated_df = validated_df.withColumn(
            REJECT_REASON_COLUMN, coalesce(REJECT_REASON_COLUMN, expr(reason))
        ).drop("_ok")
    return validated_df


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, including those with duplicate ids."""
    return validated_df.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        REJECT_REASON_COLUMN
    )


def approved_suppliers(sources: Tables) -> DataFrame:
    """Return one row per part and approved supplier, from each part's first valid record."""
    parts = get_valid_records(validate_dimension_records(sources, DIM_PARTS))
    return first_per_key(parts, DIM_PARTS.key, "record_no").select(
        "part_id", explode(array_distinct("valid_supplier_ids")).alias("supplier_id")
    )


def product_components(sources: Tables) -> DataFrame:
    """Flatten the bill of materials into the quantity of each part per unit of product."""
    return (
        sources["raw_bom"]
        .select("product_id", inline("bom"))
        .select("product_id", inline("components"))
        .selectExpr(
            "product_id", "component_id AS part_id", f"{INT.read('string(qty)')} AS qty"
        )
        .dropna()
        .groupBy("product_id", "part_id")
        .agg(F.sum("qty").alias("qty_per_unit"))
    )


def _get_source_records(sources: Tables, table: Table) -> DataFrame:
    records = sources[table.name.replace("dim_", "raw_")]
    if table is DIM_SUPPLIERS:
        return records.withColumnRenamed("id", "supplier_id")
    if table is DIM_ROUTES:
        # A route's direction comes from its source list, overriding the value in the record.
        routes = records.filter(col("list_name").isin(*ROUTE_LISTS))
        return routes.drop("direction").withColumnRenamed("list_name", "direction")
    return records


def _enrich_records(records: DataFrame, sources: Tables, table: Table) -> DataFrame:
    """Add inventory stock thresholds to part records. Other records are returned unchanged."""
    if table is not DIM_PARTS:
        return records
    if "raw_inventory" not in sources:
        logger.warning(
            "There is no inventory, so all parts get the default stock thresholds"
        )
        return records.withColumns(dict.fromkeys(_STOCK_THRESHOLDS, lit(None)))
    return skew_join(
        records, _get_stock_thresholds(sources["raw_inventory"]), "part_id"
    )


def _get_stock_thresholds(inventory: DataFrame) -> DataFrame:
    def threshold_sql(name: str) -> str:
        error_sql = (
            f"raise_error('Inventory of ' || item_id || ': {name} is no whole number')"
        )
        value_sql = f"coalesce({INT.read(f'string({name})')}, IF({name} IS NULL, NULL, {error_sql}))"
        return f"max({value_sql}) AS {name}"

    # Grouping tells Catalyst that ids are unique, so it can drop the join if no threshold is read.
    thresholds = [expr(threshold_sql(name)) for name in _STOCK_THRESHOLDS]
    return inventory.groupBy(col("item_id").alias("part_id")).agg(*thresholds)
