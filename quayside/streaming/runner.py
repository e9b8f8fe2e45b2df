"""Shared streaming helpers for reading the event log and applying micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, current_timestamp, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.catalog.facts import FACT_EVENTS
from quayside.catalog.model import SOURCE_EVENT_ID
from quayside.runtime import configure, apply_default_settings
from quayside.sources.files import NO_FILE_AGE_LIMIT_OPTIONS
from quayside.sources.warehouse import Transaction, Warehouse

# These streams accept arbitrarily late events, so state never expires and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_log_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files as they arrive under ``path``.

    To consume a warehouse's own log, pass ``warehouse.published_files(FACT_EVENTS)``. Each batch
    reads all new files, so batches preserve event ID order if the files arrive in that order.

    ``bytes_per_batch`` splits a backlog into several batches, oldest files first, without skipping
    any. Files written together by one job are unordered, so if they contain conflicting duplicates
    of an event, either copy may then be treated as the first.
    """
    reader = (
        configure(spark)
        .readStream.schema(FACT_EVENTS.ddl)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, storing its checkpoint inside the warehouse.

    It processes all available data and stops, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``. Each batch ID is committed atomically with its data, so a batch that Spark
    replays after a crash is skipped if it has already been applied.
    """
    progress_key = f"stream:{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.update() as transaction:
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            last_commit = transaction.base.notes.get(
                progress_key, {"query": query_id, "batch": -1}
            )
            if last_commit["query"] != query_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is lost; its tables would double."
                )
            if batch_id <= last_commit["batch"]:
                # Spark commits a batch's state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            apply_batch(transaction, batch)
            transaction.note(progress_key, {"query": query_id, "batch": batch_id})

    apply_default_settings(df.sparkSession, STATE_SETTINGS)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def deduplicate_stream(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Keep the row with the lowest event ID for each key, for use in update output mode.

    ``is_new`` is true in a key's first batch. ``dropDuplicates`` is unsuitable because it keeps an
    arbitrary row among duplicates in the same batch. A row with a null event ID never replaces the
    retained row, but causes its key's state to be emitted in the batch.
    """
    value_cols = [name for name in df.columns if name != key]
    return (
        # In a stream, current_timestamp is the batch timestamp and is stable across replays.
        df.withColumn("batch_time", current_timestamp())
        .groupBy(key)
        .agg(
            min_by(struct(*value_cols), SOURCE_EVENT_ID).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *aggregates,
        )
        .select("*", "first.*")
        .drop("first")
    )


def add_new_key_markers(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` plus an ``is_new`` marker row for each key not seen in an earlier batch.

    Use instead of :func:`deduplicate_stream` when a key's first row is needed only once: this reads
    each batch twice but stores only keys in state. Pass each batch to :func:`first_per_new_key`.
    """
    new_keys = df.select(key).dropDuplicates().withColumn("is_new", lit(True))
    return df.unionByName(new_keys, allowMissingColumns=True)


def first_per_new_key(batch: DataFrame, key: str) -> DataFrame:
    """Return the row with the lowest event ID for each key marked as new in the batch."""
    first_row = min_by(struct(*batch.drop(key, "is_new").columns), SOURCE_EVENT_ID)
    deduplicated = batch.groupBy(key).agg(
        first_row.alias("first"), bool_or("is_new").alias("is_new")
    )
    return deduplicated.filter("is_new").select(key, "first.*")
