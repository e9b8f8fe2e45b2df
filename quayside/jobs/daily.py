"""The daily pipeline: ingest events, load staging tables and refresh marts."""

from __future__ import annotations

from dataclasses import dataclass

from quayside.jobs.ingest import IngestReport, ingest_incremental
from quayside.jobs.marts import marts_are_stale, refresh_marts
from quayside.jobs.staging import Tally, load_staging
from quayside.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyReport:
    """Results of each stage of a daily run."""

    ingested: IngestReport
    staged: Tally
    marts_refreshed: bool


def daily_run(
    warehouse: Warehouse,
    landing_folder: str,
    strict: bool = False,
    record_changes: bool = False,
) -> DailyReport:
    """Ingest new daily files, stage pending events and refresh the marts if they are stale.

    Each stage commits independently and derives its pending work from stored state. Rerunning after
    a failure in any stage produces the same tables, and a run with no new data is a no-op.
    ``record_changes`` also appends row-level mart changes to ``mart_changes``.
    """
    ingest_report = ingest_incremental(warehouse, landing_folder)
    staging_counts = load_staging(warehouse, strict=strict)
    needs_refresh = marts_are_stale(warehouse)
    if needs_refresh:
        refresh_marts(warehouse, record_changes=record_changes)
    return DailyReport(ingest_report, staging_counts, needs_refresh)
