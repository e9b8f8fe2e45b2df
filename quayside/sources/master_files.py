"""Readers for manually maintained JSON master data files.

Every scalar is read as a string, so ``"00000"`` keeps its leading zeros and a value that cannot be
cast rejects one record rather than the file. A file that is not the expected JSON fails the read.

JSON documents are not splittable, so each file is read by a single task. A large dataset is
therefore delivered as a directory with the file's name, holding many documents of the same schema.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    json_object_keys,
    lit,
    max_by,
    posexplode,
    raise_error,
    struct,
)

from quayside.catalog.dimensions import RECORD_SCHEMAS, ROUTE_LISTS
from quayside.functions.json_objects import STRICT_JSON_OPTIONS
from quayside.sources.files import FileSystem, escape_glob_path

_BYTE_ORDER_MARK = "\ufeff"


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a top-level JSON array, one row per element. ``record_no`` gives the source order."""
    documents = _read_documents(spark, path, f"array<struct<{schema}>>")
    records = documents.selectExpr("file", "posexplode(document) AS (place, record)")
    return records.selectExpr("struct(file, place) AS record_no", "record.*")


def read_json_sections(
    spark: SparkSession, path: str, sections: Sequence[str], schema: str
) -> DataFrame:
    """Read the named arrays of a JSON object, one row per element, tagged with ``list_name``.

    Missing arrays are treated as empty and other arrays are ignored. ``record_no`` gives the source
    order, unless records supply their own ``record_no`` to define an order across the arrays.
    """
    array_fields = ", ".join(
        f"{name} array<struct<record_no bigint, {schema}>>" for name in sections
    )
    section_structs = ", ".join(
        f"struct('{name}' AS list_name, array_position(keys, '{name}') AS list_no,"
        f" document.{name} AS records)"
        for name in sections
    )
    return (
        _read_documents(spark, path, f"struct<{array_fields}>")
        .selectExpr("file", f"inline(array({section_structs}))")
        .selectExpr(
            "file", "list_name", "list_no", "posexplode(records) AS (place, record)"
        )
        .selectExpr("list_name", "record.*", "struct(file, list_no, place) AS position")
        .withColumn("record_no", struct("record_no", "position"))
        .drop("position")
    )


def read_keyed_json(
    spark: SparkSession, path: str, key: str, schema: str, section: str | None = None
) -> DataFrame:
    """Read an ``{id: record}`` object, optionally nested under ``section``, one row per entry."""
    document_schema = f"map<string, struct<{schema}>>"
    entries = col("document")
    if section:
        document_schema = f"struct<{section} {document_schema}>"
        entries = entries[section]
    documents = _read_documents(spark, path, document_schema)
    records = documents.select(
        "file", posexplode(entries).alias("place", key, "record")
    )
    # Keep the last value of a duplicate key, following the usual JSON convention.
    last_record = max_by("record", struct("file", "place"))
    return records.groupBy(key).agg(last_record.alias("record")).select(key, "record.*")


class MasterFiles:
    """Exposes a directory of master data files as tables: ``raw_parts`` reads ``parts.json``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return FileSystem(self._spark, self._folder).exists(self._path(name))

    def __getitem__(self, name: str) -> DataFrame:
        spark, path = self._spark, self._path(name)
        schema = re.sub(r"\b(int|double)\b", "string", RECORD_SCHEMAS[name])
        if name == "raw_routes":
            return read_json_sections(spark, path, ROUTE_LISTS, schema)
        if name == "raw_inventory":
            return read_keyed_json(spark, path, "item_id", schema)
        if name == "raw_bom":
            return read_keyed_json(
                spark, path, "product_id", schema, section="products"
            )
        return read_json_array(spark, path, schema)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name.removeprefix('raw_')}.json"


def _read_documents(spark: SparkSession, path: str, document_schema: str) -> DataFrame:
    # Spark skips empty files, which would silently truncate the dimension.
    fs = FileSystem(spark, path)
    if fs.is_file(path) and fs.size(path) == 0:
        raise ValueError(f"No JSON document in {path}")
    file_path = col("_metadata.file_path")
    text = expr(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM value)")
    parsed = from_json(
        text, document_schema, STRICT_JSON_OPTIONS | {"mode": "FAILFAST"}
    )
    parse_error = raise_error(concat(lit("No JSON document in "), file_path))
    reader = spark.read.schema("value string")
    return reader.text(
        escape_glob_path(path), wholetext=True, recursiveFileLookup=True
    ).select(
        file_path.alias("file"),
        json_object_keys(text).alias("keys"),
        # Wrap in a generator so inferred filters cannot make Spark parse the document again.
        explode(array(coalesce(parsed, parse_error))).alias("document"),
    )
