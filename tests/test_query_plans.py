"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from billstrata import RunLog, Warehouse
from billstrata.audits.gold import gold_change_plan
from billstrata.audits.labels import enrich_change_feed
from billstrata.audits.lineage import layer_reconciliation
from billstrata.audits.sketches import (
    approx_arrival_lag,
    approx_distinct_by_load_month,
    approx_frequent_keys,
)
from billstrata.functions.dates import timestamp_literal
from billstrata.operators.upsert import (
    compare_with_target,
    plan_upsert,
    read_target_rows_for_keys,
    written_rows,
)
from billstrata.plans.steps import silver_build
from billstrata.rules.silver import (
    SILVER_OVERWRITE_RULE,
    FiscalCodes,
    build_silver_upsert_source,
)
from billstrata.session import BROADCAST_ROWS_KEY
from billstrata.sources.schemas import BRONZE, SILVER
from tests.builders import key


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_silver_change_detection_prunes_columns_and_pushes_down_load_time_filter(
    spark, awkward, plan_of
):
    warehouse = Warehouse(spark, awkward)
    recent_df = warehouse.read(BRONZE).filter(
        col("dt_carga") >= timestamp_literal(datetime(2025, 1, 1))
    )
    source = build_silver_upsert_source(recent_df, FiscalCodes.read(warehouse))
    plan = plan_of(
        compare_with_target(source, warehouse.read(SILVER), SILVER_OVERWRITE_RULE)
    )
    assert max(map(len, get_scanned_columns(plan))) == 8
    assert "GreaterThanOrEqual(dt_carga," in plan


def get_plan_lines_to_first_shuffle(plan, column):
    """Return the plan tree lines from the scan that reads `column` up to the first shuffle above that scan."""
    lines = plan.splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan" in line and column in line
    )
    shuffle_index = max(
        i
        for i, line in enumerate(lines[:scan_index])
        if "Exchange hashpartitioning" in line
    )
    return "\n".join(lines[shuffle_index : scan_index + 1])


def test_rejected_and_superseded_records_are_filtered_before_full_row_shuffle(
    spark, awkward, as_if_large, plan_of
):
    warehouse = Warehouse(spark, awkward)
    spark.conf.set(BROADCAST_ROWS_KEY, "10")
    source = build_silver_upsert_source(
        warehouse.read(BRONZE), FiscalCodes.read(warehouse)
    )
    written_df = written_rows(
        plan_upsert(warehouse.snapshot(SILVER), source, SILVER_OVERWRITE_RULE)
    )
    before_shuffle = get_plan_lines_to_first_shuffle(
        plan_of(written_df, "simple"), "material"
    )
    assert re.search(r"Filter .*cfop", before_shuffle) and re.search(
        r"BroadcastHashJoin .*LeftSemi", before_shuffle
    )


def test_incremental_load_shuffles_only_candidate_target_keys(
    spark, awkward, as_if_large, plan_of
):
    keys_df = spark.range(1).select(lit(key(70)).alias("key"))
    target_df, _ = read_target_rows_for_keys(
        Warehouse(spark, awkward).snapshot(SILVER), SILVER_OVERWRITE_RULE, keys_df
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi",
        get_plan_lines_to_first_shuffle(plan_of(target_df, "simple"), "id_bronze"),
    )
    assert "Or(IsNull(_key_period),EqualTo(_key_period,0000))" in plan_of(target_df)


def test_run_log_read_shuffles_only_appended_rows(spark, awkward, plan_of):
    log = RunLog(Warehouse(spark, awkward).branch())
    with log.run("job", BRONZE, SILVER):
        assert re.search(r"Union\s+:- FileScan", plan_of(log.read(), "simple"))


def test_gold_change_detection_uses_one_shuffle_on_pruned_columns(
    spark, awkward, plan_of
):
    plan = plan_of(gold_change_plan(spark, awkward))
    assert (
        count_plan_nodes(plan, "Exchange"),
        max(map(len, get_scanned_columns(plan))),
    ) == (1, 7)
    assert "partial_max" in plan


def test_label_change_feed_scans_only_code_and_label_columns(spark, awkward, plan_of):
    assert list(
        map(len, get_scanned_columns(plan_of(enrich_change_feed(spark, awkward))))
    ) == [12]


def test_deduplication_applies_partial_window_limit_before_shuffle(
    spark, awkward, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(silver_build(spark, awkward))
    )


def test_lookup_tables_above_threshold_are_not_broadcast(
    spark, awkward, as_if_large, plan_of
):
    assert count_plan_nodes(plan_of(silver_build(spark, awkward)), "SortMergeJoin") == 2


def test_three_layers_are_reconciled_without_a_join(spark, awkward, plan_of):
    plan = plan_of(layer_reconciliation(spark, awkward))
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        "Join" in plan,
    ) == (3, 2, False)


@pytest.mark.parametrize(
    "query", [approx_arrival_lag, approx_distinct_by_load_month, approx_frequent_keys]
)
def test_approximate_queries_scan_three_columns_once(spark, awkward, plan_of, query):
    assert list(map(len, get_scanned_columns(plan_of(query(spark, awkward))))) == [3]
