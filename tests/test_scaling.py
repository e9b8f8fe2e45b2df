"""Test scalability properties of query plans that small datasets would not otherwise expose."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from quayside.catalog import STAGING
from quayside.catalog.facts import FACT_EVENTS
from quayside.operators import joins
from quayside.operators.joins import skew_join, sieve, split_by_id
from quayside.operators.keys import find_duplicate_candidates
from quayside.plans import staging
from quayside.plans.extract import Extract
from quayside.plans.marts import MART_BUILDERS
from quayside.reports import queries as reports
from quayside.runtime import (
    ScratchSpace,
    new_shared_path,
    get_shared_folder,
    write_aside,
)
from quayside.sources.files import FileSystem
from quayside.sources.master_files import MasterFiles
from tests.made_up import make_log_rows, order, write_extract
from tests.support import get_executed_plan, settings, values

# Thresholds that make Spark treat a few thousand rows like terabyte-scale data.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def capture_explain_output(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", MART_BUILDERS)
def test_mart_plan_avoids_unscalable_operators(spark, messy_extract, capsys, name):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = capture_explain_output(Extract(spark, messy_extract)[name], capsys)
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_event_type_filter_is_pushed_down_and_payload_is_parsed_once(
    spark, messy_extract, capsys
):
    orders_df = Extract(spark, messy_extract)["stg_orders"].filter(
        "qty > 1 AND order_id LIKE 'a%'"
    )
    plan = capture_explain_output(orders_df, capsys)
    assert "EqualTo(event_type,SalesOrderCreated)" in plan
    assert plan.count("from_json") == 1


def test_master_document_is_parsed_once(spark, tmp_path, capsys):
    (tmp_path / "products.json").write_text("[]")
    products_df = MasterFiles(spark, str(tmp_path))["raw_products"].filter(
        "product_id = 'D'"
    )
    assert capture_explain_output(products_df, capsys).count("from_json") == 1


def test_duplicate_keys_are_dropped_before_shuffle(spark, messy_extract, capsys):
    plan = capture_explain_output(
        Extract(spark, messy_extract)["stg_orders"], capsys, "simple"
    )
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_unpack_codegen_methods_stay_below_jit_size_limit(spark, messy_extract, capsys):
    unpacked_df = staging.unpack(Extract(spark, messy_extract)["fact_events"], STAGING)
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        capture_explain_output(unpacked_df, capsys, "codegen"),
    )
    assert 0 < max(map(int, sizes)) < 8000


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skewed_join_key_is_split_across_tasks(spark, how):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key").groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_executed_plan(
            skew_join(fact_df, lookup_df, "key", how)
        )


@pytest.mark.parametrize("number", ["id", "xxhash64(id)"])
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, number):
    events_df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 11)
    with settings(spark, LARGE_SCALE_SETTINGS):
        filtered_df = sieve(events_df, keys_df, expr(number))
        assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert set(values(keys_df, "id")) <= set(values(filtered_df, "id"))
    assert filtered_df.count() < 1.01 * keys_df.count()


@pytest.mark.parametrize(("most_words", "moves_rows"), [(5, False), (4, True)])
def test_split_by_id_is_exact_and_shuffles_only_when_required(
    spark, monkeypatch, most_words, moves_rows
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", most_words)
    ids_df = spark.sql(
        f"SELECT explode(array(-1, 0, 63, 63, 64, {2**40 + 1}, NULL)) AS id"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        matched_df, unmatched_df = split_by_id(
            spark.range(-500, 500), ids_df, "id", keep=write_aside
        )
        assert (
            "Exchange hashpartitioning"
            in get_executed_plan(matched_df.union(unmatched_df))
        ) == moves_rows
        assert values(matched_df, "id") == [-1, 0, 63, 64]
        assert values(unmatched_df, "id") == sorted(
            set(range(-500, 500)) - {-1, 0, 63, 64}
        )


def test_log_appended_by_single_task_is_read_in_parallel(spark, warehouse):
    events_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id AS event_id", "sha2(string(id), 512) AS payload"
    )
    with warehouse.update() as update:
        update.append(FACT_EVENTS, events_df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        partition_counts_df = (
            warehouse[FACT_EVENTS.name].groupBy(spark_partition_id()).count()
        )
        assert max(values(partition_counts_df, "count")) < 200_000


def test_multi_table_report_scans_log_once(spark, tmp_path, monkeypatch):
    unpack, calls = staging.unpack, []
    monkeypatch.setattr(
        staging, "unpack", lambda *args: calls.append(args) or unpack(*args)
    )
    report_df = reports.order_to_cash(
        spark, write_extract(tmp_path, event_log=make_log_rows([order(1)]))
    )
    assert len(calls) == report_df.count() == 1
    assert not any("event_log" in file for file in report_df.inputFiles())


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_shared_path(spark, "test").startswith(checkpoint_dir)
    with ScratchSpace(spark) as scratch:
        file = scratch.table(spark.range(1)).inputFiles()[0]
        assert checkpoint_dir in file
    assert not FileSystem(spark, file).exists(file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_duplicate_candidates_are_found_without_shuffling_by_key(spark):
    keys_df = spark.range(5000).selectExpr(
        "id", "IF(id < 2, NULL, string(id % 4997)) AS name"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        candidates_df = find_duplicate_candidates(keys_df, ["name"])
        assert "hashpartitioning(name" not in get_executed_plan(candidates_df)
    assert values(candidates_df, "id") == [0, 1, 2, 4999]


def test_stored_uuids_compress_below_two_thirds_of_text_size(spark, warehouse):
    with warehouse.update() as update:
        update.append(
            FACT_EVENTS, spark.range(0, 50_000, 1, 1).selectExpr("uuid() AS payload")
        )
    assert warehouse.files.size(warehouse.location) < 50_000 * 24
