"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import FileSystem, escape_glob_path

Result = TypeVar("Result")

# These affect correctness, so they are always applied.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# These only affect performance, so existing session values take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile generated methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default INT96, this type has the statistics needed for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One megabyte of compressed JSON is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run compiles several hundred classes, and every streaming micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 20


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session configured for the library's jobs. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("quayside")
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    apply_default_settings(spark, PREFERRED_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which all executors must be able to access.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_aside(rows: DataFrame, *split_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read the result back.

    Unlike :func:`truncate_lineage`, this gives readers column pruning and accurate size statistics.
    The output is partitioned by ``split_by``, so filters on those columns prune partitions.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_shared_path(spark, "aside"), split_by)


class ScratchSpace:
    """Context manager that stores intermediate results and deletes them on exit.

    ``options`` are passed to Spark's Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: str):
        self._spark = spark
        self._options = options
        self._places: dict[DataFrame, tuple[str, Sequence[str]]] = {}
        self._folder = new_shared_path(spark, "scratch")

    def table(self, rows: DataFrame, *split_by: str) -> DataFrame:
        """Materialize ``rows`` like :func:`write_aside`, as a table that is deleted on exit."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        materialized = _write_and_read(
            self._spark, rows, path, split_by, **self._options
        )
        self._places[materialized] = (path, split_by)
        return materialized

    def extend(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a :meth:`table` result and return one scan using the new schema."""
        return _write_and_read(self._spark, rows, *self._places[table], **self._options)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        FileSystem(self._spark, self._folder).remove(self._folder)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs can use idle task slots.

    Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    split_by: Sequence[str],
    **options: str,
) -> DataFrame:
    rows.write.options(**options).partitionBy(*split_by).parquet(path, mode="append")
    materialized = spark.read.schema(rows.schema).parquet(escape_glob_path(path))
    return materialized.selectExpr(*rows.columns) if split_by else materialized


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
