"""The command line: one command per job, each working on the warehouse at a given location."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.catalog import MARTS, TABLES
from quayside.catalog.facts import FACT_EVENTS
from quayside.jobs import (
    adhoc,
    bootstrap,
    daily,
    ingest,
    marts,
    publish,
    staging,
    tables,
)
from quayside.models import PREDICTORS
from quayside.plans.marts import MART_BUILDERS
from quayside.reports import REPORTS
from quayside.reports.sales import customer_statements
from quayside.runtime import start_session
from quayside.sources.database import Database
from quayside.sources.master_files import MasterFiles
from quayside.sources.warehouse import Warehouse
from quayside.streaming import LOG_STREAMS
from quayside.streaming.loading import stream_ingest
from quayside.streaming.monitors import classify_stock_levels
from quayside.streaming.runner import read_log_stream

PASSWORD_ENV_VAR = "QUAYSIDE_DATABASE_PASSWORD"

Arguments = argparse.Namespace

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 1 if a strict load refused its batch."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    warehouse = Warehouse(spark or start_session(dict(args.conf)), args.warehouse)
    try:
        result = args.run(warehouse, args)
    except staging.BatchRejected as rejection:
        logger.error("%s", rejection)
        rejection.violations.show(truncate=False)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _create_tables(warehouse: Warehouse, args: Arguments) -> None:
    """Create the tables that are missing."""
    if args.log:
        tables.attach_log(warehouse, args.log)
    tables.create_tables(warehouse)


def _bootstrap(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load master data and event history into a new warehouse."""
    return bootstrap.bootstrap_warehouse(warehouse, args.master_data, args.landing)


def _load_master_data(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the dimensions from the master-data files."""
    bootstrap.load_master_data(
        warehouse, MasterFiles(warehouse.spark, args.master_data)
    )


def _add_master_data(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Add new master records, and stage the events that were waiting for them."""
    return bootstrap.load_late_master_data(warehouse, args.master_data)


def _check_landing(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Account for every landed line without ingesting any."""
    return ingest.read_event_lines(warehouse, args.landing)


def _ingest(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Append the new events of the daily files to the log."""
    if args.dry_run:
        return ingest.files_to_ingest(warehouse, args.landing)
    ingest.ingest_incremental(warehouse, args.landing)
    return None


def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Append the events of exactly the given files to the log."""
    ingest.ingest_files(warehouse, args.files, args.after)


def _recover_late(warehouse: Warehouse, args: Arguments) -> None:
    """Append the lines that ingest dropped as late although they were new."""
    ingest.recover_late_lines(warehouse, args.landing, args.since)


def _stage(warehouse: Warehouse, args: Arguments) -> None:
    """Unpack pending events into the staging tables."""
    staging.load_staging(warehouse, strict=args.strict, retry_all=args.retry_all)


def _refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the nine marts, or the given marts and fact tables."""
    chosen = [TABLES[name] for name in args.table] or MARTS
    marts.refresh_marts(warehouse, chosen, record_changes=args.record_changes)


def _daily(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest, stage and refresh."""
    daily.daily_run(warehouse, args.landing, args.strict, args.record_changes)


def _publish(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace the marts in a reporting database in one commit."""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {name: value for name, value in login.items() if value}
    return publish.publish_marts(
        warehouse, Database(warehouse.spark, args.url, options)
    )


def _query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Answer SQL over the warehouse's tables."""
    if args.start is None and args.end is None:
        return adhoc.run_query(warehouse, args.sql, dict(args.param))
    return adhoc.query_date_range(
        warehouse, args.sql, args.start, args.end, dict(args.param)
    )


def _report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Compute a business or data-quality report."""
    return REPORTS[args.name](warehouse.snapshot())


def _statements(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """List the customers' invoices and payments between two instants, with their balances."""
    return customer_statements(warehouse.snapshot(), args.start, args.end)


def _stock(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rate the live stock levels against the parts' current thresholds."""
    return classify_stock_levels(warehouse.snapshot())


def _predict(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Train a model on the events before a day and apply it to the later ones."""
    return PREDICTORS[args.name](warehouse.snapshot(), args.cutoff)


def _watch(warehouse: Warehouse, args: Arguments) -> None:
    """Append daily files to the log as they land."""
    stream_ingest(warehouse, args.landing, args.every).awaitTermination()


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Keep tables current by following the log."""
    path = args.log or warehouse.published_files(FACT_EVENTS)
    events = read_log_stream(warehouse.spark, path, args.batch_bytes)
    LOG_STREAMS[args.name](warehouse, events, args.every).awaitTermination()


def _status(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Count the rows of every table, or the outcomes of staging."""
    if args.staging:
        return staging.staging_summary(warehouse.snapshot())
    return tables.describe_tables(warehouse)


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Merge the small folders that many short runs leave behind."""
    tables.compact_tables(warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="A supply-chain event warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "NAME=VALUE"}
    options = {
        "--conf": {**pairs, "help": "a Spark setting"},
        "--landing": {
            "required": True,
            "help": "the folder where JSON Lines files land",
        },
        "--master-data": {
            "required": True,
            "help": "the folder of master-data JSON files",
        },
        "--log": {"help": "an event log that exists as Parquet outside the warehouse"},
        "--strict": {
            "action": "store_true",
            "help": "stage nothing if any event is faulty",
        },
        "--retry-all": {
            "action": "store_true",
            "help": "check every unstaged event anew",
        },
        "--dry-run": {
            "action": "store_true",
            "help": "only list the files that would be read",
        },
        "--since": {
            "type": date.fromisoformat,
            "help": "the day of the first file to read",
        },
        "--staging": {"action": "store_true", "help": "count events by outcome"},
        "--table": {"action": "append", "default": [], "choices": MART_BUILDERS},
        "--url": {"required": True, "help": "the JDBC URL"},
        "--user": {
            "help": f"the database user; the password is read from {PASSWORD_ENV_VAR}"
        },
        "--param": {**pairs, "help": "the value of a :NAME marker"},
        "--start": {"help": "the first day or instant; :start in SQL"},
        "--end": {
            "help": "the last day or instant; :end in SQL, where it defaults to today"
        },
        "--after": {"help": "take only events timed after this instant"},
        "--record-changes": {
            "action": "store_true",
            "help": "append changed rows to mart_changes",
        },
        "--batch-bytes": {
            "type": int,
            "help": "work off a backlog in batches of about this size",
        },
        "--cutoff": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the first unseen day",
        },
        "--every": {"help": "keep running at an interval such as '5 minutes'"},
        "--output": {"help": "write the whole result as Parquet to this new folder"},
        "--rows": {
            "type": int,
            "default": 40,
            "help": "how many rows to print without --output",
        },
    }

    def command(run: Callable, *accepted: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("warehouse", help="the warehouse's folder")
        for option in (*accepted, "--conf"):
            sub.add_argument(option, **options[option])
        return sub

    result = ("--output", "--rows")
    command(_create_tables, "--log")
    command(_bootstrap, "--master-data", "--landing", *result)
    command(_load_master_data, "--master-data")
    command(_add_master_data, "--master-data", *result)
    command(_check_landing, "--landing", *result)
    command(_ingest, "--landing", "--dry-run", *result)
    command(_backfill, "--after").add_argument("files", nargs="+")
    command(_recover_late, "--landing", "--since")
    command(_stage, "--strict", "--retry-all")
    command(_refresh, "--table", "--record-changes")
    command(_daily, "--landing", "--strict", "--record-changes")
    command(_publish, "--url", "--user", *result)
    command(_query, "--param", "--start", "--end", *result).add_argument("sql")
    command(_report, *result).add_argument("name", choices=REPORTS)
    command(_statements, "--start", "--end", *result)
    command(_stock, *result)
    command(_predict, "--cutoff", *result).add_argument("name", choices=PREDICTORS)
    command(_watch, "--landing", "--every")
    command(_stream, "--log", "--every", "--batch-bytes").add_argument(
        "name", choices=LOG_STREAMS
    )
    command(_status, "--staging", *result)
    command(_compact)
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
