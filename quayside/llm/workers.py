"""Executor setup for operators that run Python UDFs."""

from __future__ import annotations

import io
import os
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quayside.runtime import new_shared_path, apply_default_settings
from quayside.sources.files import FileSystem

# Intermediate arrays are tens of times larger than a batch's input text.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_PACKAGE_DIR = Path(__file__).parents[1]
_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> SparkContext:
    """Limit the Arrow batch size and ship this package to executors in case it is not installed."""
    apply_default_settings(spark, WORKER_SETTINGS)
    sc = spark.sparkContext
    # A package running from an archive was submitted with the job, so executors already have it.
    if sc not in _PREPARED_CONTEXTS and _PACKAGE_DIR.is_dir():
        path = f"{new_shared_path(spark, 'library')}.zip"
        FileSystem(spark, path).write_bytes(path, _build_package_archive())
        sc.addPyFile(path)
        _PREPARED_CONTEXTS.add(sc)
    return sc


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
