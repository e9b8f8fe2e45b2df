"""Read JSON Lines event files from the landing folder.

The folder holds ``history.jsonl`` and one ``YYYY-MM-DD.jsonl`` per day; other names are not
recognized. A large file may also arrive as a folder of the same name containing part files,
ordered by name.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    split,
    struct,
    url_decode,
)

from quayside.functions.kinds import DATE, DATE_PATTERN
from quayside.operators.joins import union_all
from quayside.runtime import new_shared_path
from quayside.sources.files import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    FileSystem,
    is_hidden,
    escape_glob_path,
)

HISTORY_FILE = "history.jsonl"

_DAILY_FILE_PATTERN = rf"({DATE_PATTERN})\.jsonl"
_DAILY_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].jsonl"


def parse_file_date(name: str) -> date | None:
    """Parse the date from a daily file name. Return ``None`` for other names or invalid dates."""
    match = re.fullmatch(_DAILY_FILE_PATTERN, name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of all entries in the landing folder."""
    return FileSystem(spark, folder).names(folder)


def prune_daily_files(names: Sequence[str], start_date: date | None) -> list[str]:
    """Return the daily files dated on or after ``start_date``, or all of them if it is ``None``."""
    return [
        name
        for name in names
        if (file_date := parse_file_date(name))
        and file_date >= (start_date or date.min)
    ]


def read_lines(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named files as rows of ``file_name``, ``file_split`` and ``line_text``.

    ``file_split`` identifies the input split read by one task and sorts in file order. Files are
    ordered by ``file_no`` (always 0 here), then by name. Files that Spark treats as hidden are
    read from a copy in the shared folder.
    """
    fs = FileSystem(spark, folder)
    hidden_names = {
        name for name in names if is_hidden(name) and fs.is_file(f"{folder}/{name}")
    }
    lines = _read_visible_files(
        spark, folder, [name for name in names if name not in hidden_names]
    )
    if not hidden_names:
        return lines
    staging_folder = new_shared_path(spark, "unhidden")
    for name in hidden_names:
        fs.copy_to(f"{folder}/{name}", f"{staging_folder}/{name}/part")
    return lines.union(_read_visible_files(spark, staging_folder, sorted(hidden_names)))


def read_named_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each distinct path with :func:`read_lines`, assigning ``file_no`` in input order."""
    indices_by_folder: dict[str, dict[str, int]] = defaultdict(dict)
    for index, path in enumerate(paths):
        fs = FileSystem(spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        folder, name = posixpath.split(fs.absolute(path))
        indices_by_folder[folder].setdefault(name, index)
    dfs = []
    for folder, index_by_name in indices_by_folder.items():
        file_no = map_from_arrays(
            lit([*index_by_name]), lit([*index_by_name.values()])
        )[col("file_name")]
        dfs.append(
            read_lines(spark, folder, [*index_by_name]).withColumn("file_no", file_no)
        )
    return union_all(dfs)


def scan_daily_files(
    spark: SparkSession, folder: str, start_date: date | None = None
) -> DataFrame:
    """Read lines from daily files dated on or after ``start_date``. No other file is opened."""
    return read_lines(
        spark, folder, prune_daily_files(list_files(spark, folder), start_date)
    )


def stream_daily_files(
    spark: SparkSession,
    folder: str,
    start_date: date | None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from daily files, like :func:`scan_daily_files`.

    Each file is read only once, so it must be complete when it arrives.
    """
    reader = spark.readStream.schema("value string").options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = _add_file_metadata(
        reader.text(f"{escape_glob_path(folder)}/{_DAILY_FILE_GLOB}", lineSep="\n"),
        folder,
    )
    file_date = expr(DATE.read("left(file_name, 10)"))
    return lines.filter(
        file_date >= lit(start_date) if start_date else file_date.isNotNull()
    )


def _read_visible_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    paths = [escape_glob_path(f"{folder}/{name}") for name in names]
    return _add_file_metadata(
        spark.read.schema("value string").text(paths, lineSep="\n"), folder
    )


def _add_file_metadata(lines: DataFrame, folder: str) -> DataFrame:
    depth = FileSystem(lines.sparkSession, folder).depth(folder)
    uri = col("_metadata.file_path")
    path_segments = split(regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""), "/")
    return lines.select(
        lit(0).alias("file_no"),
        url_decode(replace(path_segments[depth], lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        # Sort by length first so that part-100000 follows part-99999.
        struct(
            length(uri).alias("name_length"),
            uri.alias("part"),
            col("_metadata.file_block_start").alias("first_byte"),
        ).alias("file_split"),
        col("value").alias("line_text"),
    )
