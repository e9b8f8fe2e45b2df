"""Ingestion of JSON Lines files from the landing folder into the event log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    to_date,
    unix_micros,
)

from quayside.catalog.audit import EVENT_ORIGINS, SKIPPED_LINES
from quayside.catalog.facts import FACT_EVENTS
from quayside.functions.measures import to_utc_datetime, total
from quayside.operators.joins import union_all
from quayside.operators.ordered import running_totals
from quayside.operators.summaries import literal_rows
from quayside.plans import event_lines
from quayside.plans.event_lines import GOOD, LATE, LINE_CLASSES, SKIPPED_CLASSES
from quayside.runtime import ScratchSpace, run_concurrently, truncate_lineage
from quayside.sources import landing
from quayside.sources.warehouse import Snapshot, Transaction, Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_LOG_END_NOTE = "log_end"
_HISTORY_NOTE = "history_loaded"
# Offsets for this many file splits (about 25 TB of input) take under 100 MB and can be broadcast.
_MAX_BROADCAST_SPLITS = 200_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogWatermark:
    """The maximum event time and maximum event id in the log; both ``None`` if it is empty."""

    mark_micros: int | None = None
    last_id: int | None = None

    @property
    def mark(self) -> datetime | None:
        if self.mark_micros is None:
            return None
        return _EPOCH + timedelta(microseconds=self.mark_micros)

    @property
    def day(self) -> date | None:
        return self.mark and self.mark.date()


@dataclass(frozen=True)
class IngestReport:
    """The starting watermark of an ingestion run and its line counts by outcome."""

    mark: datetime | None = None
    appended: int = 0
    late: int = 0
    skipped: int = 0


def ingest_history(warehouse: Warehouse, landing_folder: str) -> IngestReport:
    """Backfill the log with every good line of ``history.jsonl``.

    Once a run has appended any, later ones do nothing. Skipped lines are kept in any case.
    """
    with warehouse.update() as update:
        return append_history(update, landing_folder)


def ingest_incremental(warehouse: Warehouse, landing_folder: str) -> IngestReport:
    """Append events from the daily files with an event time after the log's watermark.

    The file for the watermark date is reread, as it may have grown; older files are not read.
    Lines at or before the watermark are dropped and counted as late, even if they are new;
    use :func:`recover_late_lines` to backfill them.
    """
    with warehouse.update() as update:
        watermark = get_log_watermark(update.base)
        lines_df = landing.scan_daily_files(update.spark, landing_folder, watermark.day)
        return append_lines(update, lines_df, watermark, cutoff=watermark)


def ingest_files(
    warehouse: Warehouse, paths: Sequence[str], watermark: datetime | str | None = None
) -> IngestReport:
    """Append valid lines with an event time after ``watermark`` from the given files, in order.

    Without a watermark, all valid lines are appended, even those already in the log. The log's own
    watermark and dates in file names are ignored. A missing file fails the call before any write.
    """
    cutoff = LogWatermark(
        None
        if watermark is None
        else (to_utc_datetime(watermark) - _EPOCH) // timedelta.resolution
    )
    if not paths:
        return IngestReport(cutoff.mark)
    with warehouse.update() as update:
        lines_df = landing.read_named_files(update.spark, paths)
        return append_lines(update, lines_df, get_log_watermark(update.base), cutoff)


def recover_late_lines(
    warehouse: Warehouse, landing_folder: str, since: date | None = None
) -> int:
    """Append late-arriving lines that are missing from the log and return their count.

    Reads the daily files dated ``since`` or later, or all of them by default. Reruns are no-ops.
    """
    with warehouse.update() as update, ScratchSpace(warehouse.spark) as scratch:
        watermark = get_log_watermark(update.base)
        lines_df = landing.scan_daily_files(update.spark, landing_folder, since)
        classified_df = scratch.table(
            event_lines.classify_lines(lines_df, watermark.mark_micros)
        )
        numbered_df, _ = _number_lines(classified_df, scratch)
        late_df = numbered_df.filter(col("line_class") == LATE)
        missing_df = scratch.table(
            event_lines.exclude_logged_lines(late_df, update.base[FACT_EVENTS.name])
        )
        if recovered_count := missing_df.count():
            unit_counts_df = missing_df.withColumn("lines", lit(1))
            ranked_df = running_totals(
                unit_counts_df, [], ["file_name", "line_no"], ["lines"]
            )
            events = ranked_df.withColumn(
                "event_id", col("running_lines") + watermark.last_id
            )
            _append_events(update, events, watermark)
            update.append(EVENT_ORIGINS, events)
    logger.info("%d late lines recovered", recovered_count)
    return recovered_count


def read_event_lines(warehouse: Warehouse, landing_folder: str) -> DataFrame:
    """Summarize the lines of every landing file, including unexpected files, without ingesting them.

    Lines that cannot be parsed as events are recorded in ``skipped_lines``.
    """
    spark = warehouse.spark
    file_names = landing.list_files(spark, landing_folder)
    lines_df = landing.read_lines(spark, landing_folder, file_names)
    files_df = literal_rows(
        spark, [{"file_name": name} for name in file_names], "file_name string"
    )
    with warehouse.update() as update, ScratchSpace(spark) as scratch:
        classified_df = scratch.table(
            event_lines.classify_lines(lines_df).drop("payload")
        )
        numbered_df, _ = _number_lines(classified_df, scratch)
        _append_skipped_lines(update, numbered_df)
        return truncate_lineage(
            event_lines.summarize_lines_by_file(union_all([classified_df, files_df]))
        )


def files_to_ingest(warehouse: Warehouse, landing_folder: str) -> DataFrame:
    """Report per landing file whether the next incremental run will read it, and how many lines.

    Only the ``selected`` files are opened to count their lines.
    """
    spark = warehouse.spark
    file_names = landing.list_files(spark, landing_folder)
    selected_files = landing.prune_daily_files(
        file_names, get_log_watermark(warehouse.snapshot()).day
    )
    file_records = [
        {
            "file_name": name,
            "file_date": landing.parse_file_date(name),
            "selected": name in selected_files,
        }
        for name in file_names
    ]
    lines_df = landing.read_lines(spark, landing_folder, selected_files)
    return (
        literal_rows(
            spark, file_records, "file_name string, file_date date, selected boolean"
        )
        .join(
            lines_df.groupBy("file_name").agg(count("*").alias("lines_read")),
            "file_name",
            "left",
        )
        .fillna(0, "lines_read")
    )


def count_events_by_day(snapshot: Snapshot) -> DataFrame:
    """Count events per day, split into ``adopted`` from an attached log and ``appended`` from files."""
    return (
        snapshot[FACT_EVENTS.name]
        .join(snapshot[EVENT_ORIGINS.name], "event_id", "left")
        .groupBy(to_date("event_time").alias("event_day"))
        .agg(
            count_if(isnull("line_no")).alias("adopted"),
            count("line_no").alias("appended"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
            F.max("event_time").alias("last_time"),
        )
    )


def get_log_watermark(snapshot: Snapshot) -> LogWatermark:
    """Return the log's watermark, scanning only data added since the last ingestion began."""
    checkpoint = snapshot.notes.get(
        _LOG_END_NOTE, {"version": 0, **asdict(LogWatermark())}
    )
    watermark_df = snapshot.added_since(FACT_EVENTS.name, checkpoint["version"]).agg(
        greatest(unix_micros(F.max("event_time")), lit(checkpoint["mark_micros"])),
        greatest(F.max("event_id"), lit(checkpoint["last_id"])),
    )
    return LogWatermark(*watermark_df.first())


def append_history(update: Transaction, landing_folder: str) -> IngestReport:
    """Append the history file within a transaction, unless it has already been loaded."""
    if update.base.notes.get(_HISTORY_NOTE):
        return IngestReport()
    lines_df = landing.read_lines(update.spark, landing_folder, [landing.HISTORY_FILE])
    with ScratchSpace(update.spark) as scratch:
        numbered_df, report = _number_lines(
            scratch.table(event_lines.classify_lines(lines_df)), scratch
        )
        if report.appended:
            run_concurrently(
                update.spark,
                _build_event_writers(
                    update, numbered_df, get_log_watermark(update.base)
                ),
            )
            update.note(_HISTORY_NOTE, True)
        # Replace this file's skipped lines, as they may have been fixed since an earlier attempt.
        other_skipped_df = update.base[SKIPPED_LINES.name].filter(
            col("file_name") != landing.HISTORY_FILE
        )
        update.replace(
            SKIPPED_LINES,
            union_all([other_skipped_df, _filter_skipped_lines(numbered_df)]),
        )
    return report


def append_lines(
    update: Transaction,
    lines_df: DataFrame,
    end: LogWatermark,
    cutoff: LogWatermark,
    *,
    only_once: bool = False,
) -> IngestReport:
    """Append valid lines later than ``cutoff`` to the log, whose current watermark is ``end``.

    Nothing is written if no lines qualify. With ``only_once``, lines that were already ingested
    are counted as late, and the event ids they would have received stay unused.
    """
    with ScratchSpace(update.spark) as scratch:
        classified_df = scratch.table(
            event_lines.classify_lines(lines_df, cutoff.mark_micros)
        )
        numbered_df, report = _number_lines(classified_df, scratch)
        if only_once and report.appended:
            origins_df = update.base[EVENT_ORIGINS.name].select(*SKIPPED_LINES.key)
            file_names = [
                row.file_name
                for row in classified_df.select("file_name").distinct().collect()
            ]
            if not (
                ingested_df := origins_df.filter(col("file_name").isin(file_names))
            ).isEmpty():
                numbered_df = scratch.table(
                    numbered_df.join(ingested_df, ingested_df.columns, "left_anti")
                )
                new_count = numbered_df.filter(col("line_class") == GOOD).count()
                report = replace(
                    report,
                    appended=new_count,
                    late=report.late + report.appended - new_count,
                )
        if report.appended:
            writers = _build_event_writers(update, numbered_df, end)
            if report.skipped:
                writers.append(partial(_append_skipped_lines, update, numbered_df))
            run_concurrently(update.spark, writers)
    logger.info(
        "%(appended)d lines appended, %(late)d late, %(skipped)d skipped",
        asdict(report),
    )
    return replace(report, mark=cutoff.mark)


def _number_lines(
    classified_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, IngestReport]:
    """Number materialized lines and count them by class, avoiding a shuffle of them if possible."""
    offsets_df = scratch.table(event_lines.compute_split_offsets(classified_df))
    split_count, valid_count, late_count, *skipped_counts = offsets_df.agg(
        count("*"), *map(total, LINE_CLASSES)
    ).first()
    if split_count <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    report = IngestReport(
        appended=valid_count, late=late_count, skipped=sum(skipped_counts)
    )
    return event_lines.number_lines(classified_df, offsets_df), report


def _build_event_writers(
    update: Transaction, numbered_df: DataFrame, end: LogWatermark
) -> list[Callable[[], None]]:
    events = event_lines.assign_event_ids(numbered_df, end.last_id or 0)
    return [
        partial(_append_events, update, events, end),
        partial(update.append, EVENT_ORIGINS, events),
    ]


def _append_events(update: Transaction, events: DataFrame, end: LogWatermark) -> None:
    # Sort by event type so that readers filtering on it can skip Parquet pages.
    update.append(FACT_EVENTS, events.sortWithinPartitions("event_type", "event_id"))
    update.note(_LOG_END_NOTE, {"version": update.base.version, **asdict(end)})


def _append_skipped_lines(update: Transaction, numbered_df: DataFrame) -> None:
    existing_df = update.base[SKIPPED_LINES.name]
    update.append(
        SKIPPED_LINES,
        _filter_skipped_lines(numbered_df).join(
            existing_df, [*SKIPPED_LINES.key], "left_anti"
        ),
    )


def _filter_skipped_lines(numbered_df: DataFrame) -> DataFrame:
    return numbered_df.filter(col("line_class").isin(*SKIPPED_CLASSES))
