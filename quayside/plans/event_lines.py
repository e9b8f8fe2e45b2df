"""Parse and classify raw event lines and assign sequential event IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    when,
)

from quayside.catalog.facts import ENVELOPE
from quayside.functions.json_objects import (
    IS_OBJECT,
    KEYS_COLUMN,
    parse_json_object,
    value_of,
)
from quayside.functions.sql_text import evaluate_once
from quayside.operators.joins import skew_join
from quayside.plans.common import content_hash_sql

GOOD, LATE = "good", "late"
SKIPPED_CLASSES = ("blank", "malformed", "bad_time", "bad_type")
LINE_CLASSES = (GOOD, LATE, *SKIPPED_CLASSES)

_SPLIT_KEY = ["file_no", "file_name", "file_split"]

# Matches an envelope of unescaped string fields and captures its trailing payload object.
_STANDARD_LINE_PATTERN = r'(?s)\A\s*\{(?:\s*"\w+"\s*:\s*"[^"\\]*"\s*,)*+\s*"payload"\s*:\s*(\{.*\})\s*\}\s*\z'


def classify_lines(lines: DataFrame, watermark_micros: int | None = None) -> DataFrame:
    """Parse lines taken directly from a file reader and add a ``line_class`` column.

    The first matching class applies: ``blank``; ``malformed`` (not exactly one strict JSON
    object); ``bad_time``; ``bad_type``; ``late`` (event time at or before the watermark);
    otherwise ``good``. Within each file split, ``line_no`` is consecutive over all lines and
    ``event_no`` over the good lines. This requires a sort within each partition.
    """
    parsed = parse_json_object(
        lines.withColumn("line_no", monotonically_increasing_id()), "line_text"
    )
    envelopes = evaluate_once(
        parsed,
        event_time=ENVELOPE["timestamp"].read(value_of("timestamp")),
        event_type=ENVELOPE["event_type"].read(value_of("event_type")),
    )
    is_late = (
        "false"
        if watermark_micros is None
        else f"unix_micros(event_time) <= {watermark_micros:d}"
    )
    line_class = rf"""CASE
        WHEN NOT {IS_OBJECT} THEN IF(line_text RLIKE r'(?U)\S', 'malformed', 'blank')
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN event_type IS NULL THEN 'bad_type'
        WHEN {is_late} THEN '{LATE}'
        ELSE '{GOOD}'
    END"""
    is_event = f"line_class IN ('{GOOD}', '{LATE}')"
    classified = envelopes.withColumn("line_class", expr(line_class)).selectExpr(
        *_SPLIT_KEY,
        "line_no",
        "line_class",
        "event_time",
        "event_type",
        f"IF({is_event}, {ENVELOPE['payload'].read(_payload_sql())}, NULL) AS payload",
        f"IF({is_event}, NULL, line_text) AS line_text",
    )
    sorted_lines = classified.sortWithinPartitions("line_class", "line_no")
    return sorted_lines.withColumn("event_no", monotonically_increasing_id())


def exclude_logged_lines(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate lines against the event log by time, type and normalized JSON payload."""
    content_hash = content_hash_sql(
        "coalesce(to_json(try_parse_json(payload)), payload)"
    )
    # Prune older events, and parse only those whose timestamp matches an incoming line.
    recent_events = events.filter(
        col("event_time") >= lines.select(F.min("event_time")).scalar()
    )
    candidates = skew_join(
        recent_events, lines.select("event_time").distinct(), "event_time", "left_semi"
    )
    logged_hashes = (
        evaluate_once(candidates, content=content_hash).select("content").distinct()
    )
    unmatched = skew_join(
        evaluate_once(lines, content=content_hash),
        logged_hashes,
        "content",
        "left_anti",
    )
    return unmatched.drop("content")


def compute_split_offsets(classified: DataFrame) -> DataFrame:
    """Return each file split's line counts by class and its line and event number offsets.

    The offsets make numbering consecutive across splits. The windows run only over these
    aggregates, which avoids sorting the lines regardless of file size.
    """
    split_stats = classified.groupBy(_SPLIT_KEY).agg(
        *(count_if(col("line_class") == name).alias(name) for name in LINE_CLASSES),
        count("*").alias("lines"),
        F.max("line_no").alias("last_line"),
        F.max(when(col("line_class") == GOOD, col("event_no"))).alias("last_event"),
    )
    cumulative_lines = (
        "sum(lines) OVER (PARTITION BY file_no, file_name ORDER BY file_split)"
    )
    return split_stats.selectExpr(
        *_SPLIT_KEY,
        *LINE_CLASSES,
        f"{cumulative_lines} - last_line AS line_shift",
        f"sum({GOOD}) OVER (ORDER BY {', '.join(_SPLIT_KEY)}) - last_event AS event_shift",
    )


def number_lines(classified: DataFrame, offsets: DataFrame) -> DataFrame:
    """Renumber ``line_no`` from 1 within each file and ``event_no`` from 1 across all files.

    ``classified`` must be the same materialized DataFrame passed to :func:`compute_split_offsets`.
    """
    renumbered = classified.join(offsets, _SPLIT_KEY).withColumns(
        {
            "line_no": expr("line_no + line_shift"),
            "event_no": expr("event_no + event_shift"),
        }
    )
    return renumbered.select(classified.columns)


def assign_event_ids(numbered: DataFrame, last_id: int) -> DataFrame:
    """Return the good lines with a sequential ``event_id`` starting after ``last_id``.

    IDs are assigned by file, then line, and do not depend on how the files were split.
    """
    good_lines = numbered.filter(col("line_class") == GOOD)
    return good_lines.withColumn("event_id", col("event_no") + last_id)


def summarize_lines_by_file(classified: DataFrame) -> DataFrame:
    """Return each file's line counts by class and the event time range of its good lines."""
    good_times = f"(event_time) FILTER (WHERE line_class = '{GOOD}')"
    return classified.groupBy("file_name").agg(
        count("line_class").alias("line_count"),
        *(
            expr(f"count_if(line_class = '{c}') AS {c}")
            for c in (GOOD, *SKIPPED_CLASSES)
        ),
        expr(f"min{good_times} AS first_time"),
        expr(f"max{good_times} AS last_time"),
    )


def _payload_sql() -> str:
    """Build SQL to extract the payload, preferring raw text as the JSON parser reformats numbers."""
    payload_is_last = (
        f"array_position(reverse({KEYS_COLUMN}), 'payload') = size({KEYS_COLUMN})"
    )
    raw_matches = f"IF({payload_is_last}, regexp_extract_all(line_text, r'{_STANDARD_LINE_PATTERN}'), NULL)"
    return f"coalesce(get({raw_matches}, 0), {value_of('payload')})"
