"""End-to-end CLI tests, from file ingestion to reporting."""

import json

import pytest

from quayside.cli import main
from tests.made_up import invoice, line, order, payment
from tests.support import rows

MASTER_DATA = {
    "suppliers": [],
    "customers": [{"customer_id": "C", "company_name": "Made-up Mills"}],
    "parts": [],
    "inventory": {},
    "facilities": [],
    "products": [{"product_id": "D"}],
    "routes": {},
}


@pytest.fixture
def run(spark, warehouse):
    return lambda command, *args: main(
        [command, warehouse.location, *map(str, args)], spark
    )


@pytest.fixture
def land(tmp_path):
    """Write master data to tmp_path and return a function that writes event files there."""
    for name, content in MASTER_DATA.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content))
    return lambda name, *events: (tmp_path / name).write_text(
        "\n".join(map(line, events))
    )


def test_pipeline_runs_end_to_end(spark, warehouse, run, land, tmp_path, capsys):
    land("history.jsonl", order(1), payment(1, 30))
    for attempt in ("first", "second"):
        input_args = ("--master-data", tmp_path, "--landing", tmp_path)
        assert run("bootstrap", *input_args, "--output", tmp_path / attempt) == 0
        summary_df = spark.read.parquet(str(tmp_path / attempt)).filter(
            "records_read > 0"
        )
        assert rows(summary_df) == [
            ("dim_customers", 1, 1, 0),
            ("dim_products", 1, 1, 0),
            ("fact_events", 2, 2, 0),
        ]

    land("2024-01-02.jsonl", invoice(1, 1, "2024-01-02", customer_id="C", amount=100))
    land("2024-01-03.jsonl", order(2, "2024-01-03", colour="red"))
    assert run("daily", "--landing", tmp_path, "--strict") == 1
    assert "colour: unknown_key" in capsys.readouterr().out
    assert warehouse["stg_orders"].count() == 0

    assert run("daily", "--landing", tmp_path) == 0
    version = warehouse.snapshot().version
    assert run("daily", "--landing", tmp_path) == 0
    assert warehouse.snapshot().version == version

    sql = "SELECT amount_paid FROM mart_sales_revenue WHERE invoice_date BETWEEN :start AND :end"
    run("query", sql, "--start", "2024-01-01")
    assert "30.00" in capsys.readouterr().out
    run("report", "receivables_aging", "--output", tmp_path / "aging")
    aging_df = spark.read.parquet(str(tmp_path / "aging"))
    assert rows(aging_df, "customer_name", "open_amount") == [("Made-up Mills", 70)]
    assert run("status") == run("compact") == 0


def test_pipeline_steps_run_individually(warehouse, run, land, tmp_path, capsys):
    landing_args = ("--landing", tmp_path)
    land(
        "2024-01-02.jsonl",
        order(1, "2024-01-02", customer_id="C", product_id="D", qty=4),
    )
    run("create-tables")
    run("load-master-data", "--master-data", tmp_path)
    run("ingest", *landing_args, "--dry-run")
    assert warehouse["fact_events"].count() == 0

    run("ingest", *landing_args)
    land("2024-01-03.jsonl", order(2, "2024-01-01"), order(3, "2024-01-03"))
    run("watch", *landing_args)
    run("recover-late", *landing_args, "--since", "2024-01-03")
    run("stage")
    run("refresh", "--table", "fact_orders")
    run("stream", "daily_demand")
    assert (
        warehouse["fact_orders"].count() == warehouse["live_daily_demand"].count() == 3
    )

    run("predict", "monthly_demand", "--cutoff", "2024-02-01")
    assert "2024-04-01" in capsys.readouterr().out


def test_rejects_malformed_option_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["query", "somewhere", "SELECT 1", "--param", "nameless"])
    assert "expected NAME=VALUE" in capsys.readouterr().err


def test_late_arriving_master_data_reprocesses_events_and_refresh_records_changes(
    spark, warehouse, run, land, tmp_path, capsys
):
    def get_mart_changes():
        return rows(
            warehouse["mart_changes"], "mart_name", "change_type", "changed_columns"
        )

    master_data_args = ("--master-data", tmp_path)
    events = [
        order(1, customer_id="late"),
        invoice(1, 1, customer_id="C", amount=9),
        payment(1, 4),
    ]
    land("a.jsonl", *events)
    run("backfill", tmp_path / "a.jsonl")
    run("add-master-data", *master_data_args)
    customers = [
        {"customer_id": "C", "company_name": "Renamed"},
        {"customer_id": "late"},
    ]
    (tmp_path / "customers.json").write_text(json.dumps(customers))
    run("add-master-data", *master_data_args, "--output", tmp_path / "released")
    assert rows(spark.read.parquet(str(tmp_path / "released"))) == [
        (1, "stg_orders", "orphan"),
        (2, "stg_invoices", "orphan"),
        (3, "stg_payments", "deferred"),
    ]
    assert rows(warehouse["dim_customers"], "company_name") == [
        (None,),
        ("Made-up Mills",),
    ]
    version = warehouse.snapshot().version
    run("add-master-data", *master_data_args)
    assert warehouse.snapshot().version == version

    refresh_command = ("refresh", "--table", "mart_sales_revenue", "--record-changes")
    run(*refresh_command)
    land("b.jsonl", payment(1, 2, "2024-01-02", on_time=True))
    run("backfill", tmp_path / "b.jsonl", "--after", "2024-01-01 12:00:00")
    run("stage")
    run(*refresh_command)
    run(*refresh_command)
    assert get_mart_changes() == [
        ("mart_sales_revenue", "insert", ()),
        ("mart_sales_revenue", "update", ("amount_paid", "on_time_payment")),
    ]
    _, latest_row = max(rows(warehouse["mart_changes"], "as_of_version", "new_row"))
    assert json.loads(latest_row)["amount_paid"] == 6

    capsys.readouterr()
    run("statements", "--start", "2024-01-02")
    assert "3.00" in capsys.readouterr().out and run("stock") == 0


def test_bootstrap_reports_counts_when_history_has_no_valid_lines(
    spark, run, land, tmp_path
):
    (tmp_path / "history.jsonl").write_text("deliberately\n\ncorrupted")
    run(
        "bootstrap",
        "--master-data",
        tmp_path,
        "--landing",
        tmp_path,
        "--output",
        tmp_path / "out",
    )
    assert ("fact_events", 3, 0, 3) in rows(spark.read.parquet(str(tmp_path / "out")))
