"""Test streaming with late and duplicate events, restarts, and batch replay after a crash."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quayside.catalog.dimensions import DIM_PARTS
from quayside.catalog.facts import FACT_EVENTS
from quayside.streaming import LOG_STREAMS
from quayside.streaming.monitors import classify_stock_levels
from quayside.streaming.runner import read_log_stream
from tests.made_up import event, invoice, order, payment, stop, trigger, uid
from tests.support import append_events, rows, values


@pytest.fixture
def feed(spark, warehouse):
    """Return a helper that appends events to the log and runs a stream until it has caught up."""
    logged_events = []

    def append_and_run(stream_name, *events):
        if events:
            append_events(warehouse, events, first_id=len(logged_events) + 1)
            logged_events.extend(events)
        stream_df = read_log_stream(spark, warehouse.published_files(FACT_EVENTS))
        LOG_STREAMS[stream_name](warehouse, stream_df).awaitTermination()

    return append_and_run


def delete_last_commit(tmp_path, stream_name):
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    last_commit = max(
        (tmp_path / "warehouse" / "_streams" / stream_name / "commits").glob("[0-9]*")
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def stock_reading(timestamp, stock_level, part_id="P-1"):
    return trigger(timestamp, stock_level, part_id)


def test_daily_demand_counts_each_order_once_by_order_date(feed, warehouse, tmp_path):
    feed("daily_demand", order(1, "2024-06-01", qty=1), order(1, "2024-06-02", qty=100))
    feed(
        "daily_demand",
        order(1, qty=100),
        order(2, "2024-06-01", qty=2),
        order(3, "2020-01-01"),
    )
    delete_last_commit(tmp_path, "daily_demand")
    feed("daily_demand", order(2, qty=100))
    assert rows(warehouse["live_daily_demand"]) == [
        (None, date(2020, 1, 1), 1, 0, 0),
        (None, date(2024, 6, 1), 2, 3, 0),
    ]


def test_daily_demand_state_store_contains_only_order_ids(spark, feed, warehouse):
    feed("daily_demand", order(1, qty=1), order(1, qty=100), order(2, qty=2))
    state_df = spark.read.format("statestore").load(
        f"{warehouse.location}/_streams/daily_demand"
    )
    assert rows(state_df.select("key.*")) == [(uid(1),), (uid(2),)]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"void"}


def test_lost_checkpoint_fails_stream_without_double_counting(
    feed, warehouse, tmp_path
):
    feed("daily_demand", order(1))
    (tmp_path / "warehouse" / "_streams").rename(tmp_path / "mislaid")
    with pytest.raises(
        StreamingQueryException, match="checkpoint of daily_demand is lost"
    ):
        feed("daily_demand")
    assert values(warehouse["live_daily_demand"], "orders") == [1]


def test_load_becomes_overdue_as_event_time_advances(feed, warehouse):
    def get_load_states():
        return rows(
            warehouse["live_load_transit"], "load_id", "transit_hours", "status"
        )

    feed(
        "load_transit",
        stop(1, 1, "Pickup", "2024-02-01"),
        stop(2, 2, "Delivery", "2024-02-01"),
    )
    assert get_load_states() == [
        (uid(1), None, "in_transit"),
        (uid(2), None, "delivered"),
    ]
    duplicate = stop(1, 1, "Delivery", "2024-02-02")
    feed(
        "load_transit",
        stop(3, 2, "Pickup", "2024-01-31"),
        duplicate,
        event("Note", "2024-02-16"),
    )
    assert get_load_states() == [(uid(1), None, "overdue"), (uid(2), 24, "delivered")]


def test_revenue_is_deferred_until_order_arrives_and_includes_early_payments(
    feed, warehouse
):
    feed("sales_revenue", payment(1, 5), invoice(1, 1, amount=20))
    assert warehouse["mart_sales_revenue"].count() == 0
    feed("sales_revenue", order(1), invoice(1, 1, amount=99))
    assert rows(warehouse["mart_sales_revenue"], "amount", "amount_paid") == [(20, 5)]
    feed("sales_revenue", payment(1, 15))
    assert rows(warehouse["mart_sales_revenue"], "amount", "amount_paid") == [(20, 20)]


def test_child_rows_are_staged_in_same_batch_as_parent(feed, warehouse):
    feed("staging", payment(1, 5), invoice(1, 1))
    assert values(warehouse["quarantine_waiting"], "outcome") == ["deferred", "orphan"]
    feed("staging", order(1))
    assert values(warehouse["stg_payments"], "source_event_id") == [1]
    assert warehouse["quarantine_waiting"].count() == 0


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("daily_demand", "live_daily_demand"),
        ("sales_revenue", "mart_sales_revenue"),
        ("load_transit", "live_load_transit"),
    ],
)
def test_batch_reads_only_affected_month_partitions(
    feed, warehouse, tmp_path, name, table
):
    def make_events(n, day):
        return order(n, day), invoice(n, 1, day), stop(n, n, "Delivery", day)

    feed(name, *make_events(1, "2024-01-15"))
    january_files = list(tmp_path.rglob("*=2024-01/*.parquet"))
    for file in january_files:
        file.write_text("deliberately corrupted for this test")
    feed(name, *make_events(2, "2024-02-15"))
    assert (
        january_files
        and warehouse.snapshot().partitions(table, ["2024-02"]).count() == 1
    )


def test_backlog_is_processed_in_multiple_batches(spark, warehouse):
    for n in range(3):
        append_events(warehouse, [order(n % 2, qty=10**n)], first_id=n)
    stream_df = read_log_stream(
        spark, warehouse.published_files(FACT_EVENTS), bytes_per_batch=1
    )
    LOG_STREAMS["daily_demand"](warehouse, stream_df).awaitTermination()
    assert warehouse.snapshot().notes["stream:daily_demand"]["batch"] >= 2
    assert rows(warehouse["live_daily_demand"], "orders", "total_qty") == [(2, 11)]
