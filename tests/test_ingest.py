"""Tests for ingesting JSON Lines files from the landing zone into the event log."""

from datetime import date, datetime, timedelta

import pytest

from quayside.jobs import ingest
from quayside.jobs.tables import attach_log
from quayside.sources.landing import prune_daily_files
from quayside.sources.warehouse import Transaction
from tests.made_up import NOON, event, line
from tests.support import append_events, get_executed_plan, log, rows, settings, values


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder


def write_landing_file(folder, name, *lines):
    (folder / name).write_text("\n".join(lines))


def note(event_time, text="x"):
    return line(event("Note", event_time, text=text))


def test_selects_only_daily_files_on_or_after_watermark_date():
    daily_files = ["2024-01-01.jsonl", "2024-01-02.jsonl", "2024-01-03.jsonl"]
    invalid_names = [
        "2024-13-45.jsonl",
        "2024-1-4.jsonl",
        "2024-01-04.JSONL",
        "2024-01-04.jsonl.tmp",
    ]
    file_names = [*daily_files, *invalid_names, "history.jsonl"]
    assert prune_daily_files(file_names, date(2024, 1, 2)) == daily_files[1:]
    assert prune_daily_files(file_names, None) == daily_files


def test_classifies_and_counts_every_line(warehouse, landing):
    # Synthetic lines, most of them deliberately corrupted.
    valid_line = note(NOON)
    lines_by_class = {
        "blank": ["", " \t"],
        "malformed": [
            valid_line[:-1],
            f"{valid_line} x",
            valid_line + valid_line,
            f"[{valid_line}]",
            "42",
            "{'a':1}",
        ],
        "bad_time": ['{"timestamp": "12:30:00", "event_type": "Note"}', "{}"],
        "bad_type": [
            '{"timestamp": "2024-01-01"}',
            valid_line.replace("Note", "N" * 101),
        ],
    }
    skipped = [
        (line_class, text)
        for line_class, texts in lines_by_class.items()
        for text in texts
    ]
    write_landing_file(
        landing, "any name+1%.txt", f"  {valid_line}\r", *(text for _, text in skipped)
    )
    assert rows(ingest.read_event_lines(warehouse, str(landing))) == [
        ("any name+1%.txt", 13, 1, 2, 6, 2, 2, NOON, NOON)
    ]
    ingest.read_event_lines(warehouse, str(landing))
    assert rows(warehouse["skipped_lines"], "line_no", "line_class", "line_text") == [
        (line_no, *entry) for line_no, entry in enumerate(skipped, start=2)
    ]


def test_history_load_preserves_raw_payloads_and_is_idempotent(warehouse, landing):
    envelope = '{"timestamp": "2024-01-01T01:00:00+02:00", "event_type": "Note"%s}'
    expected_payloads = {
        ', "payload": {"a": 1.50}': '{"a": 1.50}',
        ', "payload": {"a": 1}, "payload": {"b": 2}': '{"b":2}',
        ', "payload": {"a": 1}, "host": {"b": 2}': '{"a":1}',
        ', "payload": "{\\"a\\": 1}"': '{"a": 1}',
        ', "payload": null': None,
        "": None,
    }
    write_landing_file(
        landing,
        "history.jsonl",
        *(envelope % fragment for fragment in expected_payloads),
        "junk",
    )
    report = ingest.ingest_history(warehouse, str(landing))
    assert (report.appended, report.skipped) == (6, 1)
    assert ingest.ingest_history(warehouse, str(landing)).appended == 0
    assert rows(warehouse["fact_events"]) == [
        (event_id, datetime(2023, 12, 31, 23), "Note", payload)
        for event_id, payload in enumerate(expected_payloads.values(), start=1)
    ]


def test_appends_only_events_after_watermark(warehouse, landing):
    append_events(warehouse, [event("Note", "2024-01-02 10:00:00")], first_id=100)
    times = ["09:59:59", "10:00:00", "10:00:01", "10:00:01"]
    daily_lines = [note(f"2024-01-02 {time}") for time in times]
    write_landing_file(
        landing, "2024-01-01.jsonl", note("2024-05-05", "in a file that is too old")
    )
    write_landing_file(landing, "2024-01-02.jsonl", *daily_lines)
    assert rows(
        ingest.files_to_ingest(warehouse, str(landing)), "selected", "lines_read"
    ) == [
        (False, 0),
        (True, 4),
    ]
    report = ingest.ingest_incremental(warehouse, str(landing))
    assert (report.appended, report.late, report.skipped) == (2, 2, 0)

    version = warehouse.snapshot().version
    assert ingest.ingest_incremental(warehouse, str(landing)).appended == 0
    assert warehouse.snapshot().version == version

    write_landing_file(
        landing, "2024-01-02.jsonl", *daily_lines, note("2024-01-02 11:00:00")
    )
    assert ingest.ingest_incremental(warehouse, str(landing)).appended == 1
    assert values(warehouse["fact_events"], "event_id") == [100, 101, 102, 103]
    assert rows(warehouse["event_origins"], "event_id", "line_no") == [
        (101, 3),
        (102, 4),
        (103, 5),
    ]


def test_recovers_missing_late_events_without_duplicates(warehouse, landing):
    append_events(warehouse, [event("Note", "2024-01-02", a=1.5, b=2)], first_id=7)
    reformatted_duplicate = ("Note", '{"b":2,  "a":1.50}', datetime(2024, 1, 2))
    lines = [
        line(reformatted_duplicate),
        note("2024-01-01", "lost"),
        note("2024-01-03", "not late"),
        "junk",
    ]
    write_landing_file(landing, "2024-01-03.jsonl", *lines)
    assert [ingest.recover_late_lines(warehouse, str(landing)) for _ in range(2)] == [
        1,
        0,
    ]
    assert rows(warehouse["fact_events"], "event_id", "payload")[1:] == [
        (8, '{"text": "lost"}')
    ]
    assert rows(warehouse["event_origins"]) == [(8, "2024-01-03.jsonl", 2)]


@pytest.mark.parametrize("split_bytes", ["2k", "128m"])
def test_event_ids_follow_file_and_line_order_regardless_of_partitioning(
    spark, warehouse, landing, split_bytes
):
    def make_lines(numbers):
        return [
            note(NOON - timedelta(minutes=n), n) if n % 7 else "junk" for n in numbers
        ]

    write_landing_file(landing, "2024-01-01.jsonl", *make_lines(range(150)))
    (landing / "2024-01-02.jsonl").mkdir()
    write_landing_file(
        landing / "2024-01-02.jsonl", "part-9", *make_lines(range(150, 200))
    )
    write_landing_file(
        landing / "2024-01-02.jsonl", "part-10", *make_lines(range(200, 400))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        ingest.ingest_incremental(warehouse, str(landing))
    actual = rows(
        warehouse["fact_events"], "event_id", "int(get_json_object(payload, '$.text'))"
    )
    assert actual == list(enumerate((n for n in range(400) if n % 7), start=1))


def test_reports_all_files_including_hidden_and_empty(warehouse, landing):
    file_names = [".c.jsonl", "2025-01-01.jsonl._COPYING_", "_b.jsonl", "a.jsonl"]
    for name in file_names:
        write_landing_file(landing, name, note(NOON), "junk")
    write_landing_file(landing, "empty.jsonl")
    actual = rows(
        ingest.read_event_lines(warehouse, str(landing)),
        "file_name",
        "line_count",
        "good",
    )
    assert actual == [*((name, 2, 1) for name in file_names), ("empty.jsonl", 0, 0)]


def test_history_with_no_valid_lines_is_reported_and_can_be_reloaded(
    warehouse, landing
):
    # Synthetic lines with an unsupported date format.
    write_landing_file(
        landing, "history.jsonl", *[note(NOON).replace("2024-01-01", "01/01/2024")] * 3
    )
    assert ingest.ingest_history(warehouse, str(landing)).skipped == 3
    assert values(warehouse["skipped_lines"], "line_class") == ["bad_time"] * 3
    write_landing_file(landing, "history.jsonl", note(NOON), "", note(NOON))
    assert ingest.ingest_history(warehouse, str(landing)).appended == 2
    assert rows(warehouse["skipped_lines"], "line_no", "line_class") == [(2, "blank")]


def test_ingest_does_not_shuffle_payloads(spark, warehouse, landing, monkeypatch):
    plans = {}
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda _, table, df: plans.update({table.name: get_executed_plan(df)}),
    )
    write_landing_file(landing, "2024-01-01.jsonl", note(NOON))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest.ingest_incremental(warehouse, str(landing))
    assert "Shuffle" not in plans["fact_events"] + plans["event_origins"]


def test_ingest_files_respects_path_order_and_explicit_watermark(
    warehouse, landing, tmp_path
):
    append_events(warehouse, [event("Note", "2030-01-01", text=0)], first_id=10)
    write_landing_file(
        landing,
        "a.jsonl",
        note("2024-01-01 12:00:00", "at the mark"),
        note("2024-01-02", 3),
    )
    write_landing_file(landing, "b.jsonl", note("2024-01-02", 1))
    write_landing_file(landing, "unnamed.jsonl", note("2024-01-02"))
    write_landing_file(tmp_path, "a.jsonl", "junk", note("2024-01-02", 2))
    paths = [
        str(path)
        for path in (landing / "b.jsonl", tmp_path / "a.jsonl", landing / "a.jsonl")
    ]
    report = ingest.ingest_files(warehouse, paths, "2024-01-01T14:00:00+02:00")
    assert (report.appended, report.late, report.skipped) == (3, 1, 1)

    version = warehouse.snapshot().version
    assert ingest.ingest_files(warehouse, paths, "2025-01-01").appended == 0
    assert ingest.ingest_files(warehouse, []).appended == 0
    with pytest.raises(FileNotFoundError, match="lost.jsonl"):
        ingest.ingest_files(warehouse, [*paths, str(landing / "lost.jsonl")])
    assert warehouse.snapshot().version == version

    assert ingest.ingest_files(warehouse, paths[:1]).appended == 1
    actual = rows(
        warehouse["fact_events"], "event_id", "int(get_json_object(payload, '$.text'))"
    )
    assert actual == [(10, 0), (11, 1), (12, 2), (13, 3), (14, 1)]


def test_attach_log_requires_and_preserves_event_time(spark, warehouse, tmp_path):
    legacy_df = log(spark, [event("Note", NOON)], first_id=7).withColumnRenamed(
        "event_time", "timestamp"
    )
    legacy_df.write.parquet(str(tmp_path / "whole"))
    legacy_df.drop("timestamp").write.parquet(str(tmp_path / "timeless"))
    with pytest.raises(ValueError, match="lacks event_time"):
        attach_log(warehouse, str(tmp_path / "timeless"))
    assert warehouse.snapshot().version == 0
    for _ in range(2):
        attach_log(warehouse, str(tmp_path / "whole"))
    assert rows(warehouse["fact_events"]) == [(7, NOON, "Note", "{}")]
    assert (
        ingest.get_log_watermark(warehouse.snapshot()).mark.replace(tzinfo=None) == NOON
    )
