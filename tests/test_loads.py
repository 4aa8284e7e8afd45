"""Tests for the three pipeline stages on hand-written rows: one row per rule, reruns, and failures."""

from datetime import date, datetime

import pytest

from billstrata import LoadAborted, MissingTable, RunLog, Warehouse
from billstrata.operators.upsert import LoadMetrics
from billstrata.plans import trials
from billstrata.plans.loads import (
    enrich_gold,
    load_gold,
    load_recent_silver,
    load_silver,
    process_all,
)
from billstrata.sources.schemas import BRONZE, GOLD, LABEL_COLUMNS, PLANTS, SILVER
from tests.builders import (
    index_by,
    make_chassis_number,
    make_bronze_row,
    make_silver_row,
    key,
    make_gold_row,
    write_tables,
)

A = make_chassis_number(1)
C = make_chassis_number(9, "9")
D = make_chassis_number(13, "M")

DELIVERIES = [
    make_bronze_row(1),
    make_bronze_row(
        2,
        chassis_serial_number=A,
        chave_de_acesso=f" {key(1)} ",
        dt_carga=datetime(2024, 1, 12),
    ),
    make_bronze_row(
        3,
        chassis_serial_number=f" {A.lower()} ",
        issuance_date=date(2024, 2, 1),
        item_categoy=" ZVEI ",
    ),
    make_bronze_row(
        4,
        chassis_serial_number=A,
        issuance_date=date(2024, 3, 1),
        ship_to_party_code="CBYDBR08",
    ),
    make_bronze_row(5, ship_to_party_code="  "),
    make_bronze_row(6, cfop=None),
    make_bronze_row(7, ncm="9999.99.99"),
    make_bronze_row(8, chave_de_acesso=key(8)[1:]),
    make_bronze_row(
        9, chassis_serial_number=C, model_year="0099", ncm=" 8703.80.00", cfop=" 5102/A"
    ),
    make_bronze_row(10, chassis_serial_number="SHORT01"),
    make_bronze_row(11, chassis_serial_number="   "),
    make_bronze_row(12, issuance_date=None),
    make_bronze_row(13, chassis_serial_number=D, invoice_number="99"),
    make_bronze_row(14, chassis_serial_number=D, invoice_number="100"),
    make_bronze_row(15, cfop="5405", description="too wide, but never written" * 3),
    make_bronze_row(16, chave_de_acesso=f"\t{key(16)}"),
    make_bronze_row(17, chave_de_acesso=key(1), dt_carga=None),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Run the full pipeline once on a Bronze-only warehouse and return the warehouse and the run."""
    warehouse = Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("loaded"), {BRONZE: DELIVERIES})
    )
    return warehouse, process_all(warehouse)


def test_silver_keeps_latest_valid_records_with_ids_in_load_order(loaded):
    warehouse, run = loaded
    silver_df = warehouse.table(SILVER).read()
    assert silver_df.schema == SILVER.schema
    assert index_by(silver_df, "id_bronze", "id") == {
        3: 1,
        4: 2,
        5: 3,
        9: 4,
        10: 5,
        13: 6,
        14: 7,
        2: 8,
    }
    assert run.stages["load_silver"].counters == LoadMetrics(17, 8, 8, 0, 7)

    cleaned = index_by(
        silver_df, "id_bronze", "chave_de_acesso", "ncm", "model_year", "item_category"
    )
    assert cleaned[2] == (key(1), "87038000", None, None)
    assert cleaned[3] == (key(3), "87038000", None, "ZVEI")
    assert cleaned[9] == (key(9), "87038000", 99, None)


def test_gold_keeps_latest_external_invoice_per_vehicle(loaded):
    warehouse, run = loaded
    gold_df = warehouse.table(GOLD).read()
    assert gold_df.schema == GOLD.schema
    assert index_by(
        gold_df,
        "chassis_serial_number",
        "invoice_number",
        "model_year",
        "origem_chassi",
    ) == {
        A.lower(): ("3", None, "Importado"),
        C: ("9", None, "Nacional"),
        D: ("99", None, "Importado"),
    }
    assert run.stages["load_gold"].counters == LoadMetrics(8, 3, 3, 0, 1)


def test_audit_columns_match_run_log(loaded):
    warehouse, run = loaded
    log = index_by(
        RunLog(warehouse).read(),
        "id_execution",
        "procedure_name",
        "execution_status",
        "updated_rows",
    )
    assert log == {
        1: ("process_all", "SUCCESS", 0),
        2: ("load_silver", "SUCCESS", 0),
        3: ("load_gold", "SUCCESS", 0),
        4: ("enrich_gold", "SUCCESS", 6),
    }
    gold_audit_values = (3, run.executed_by, run.stages["load_gold"].started_at)
    assert set(
        index_by(warehouse.read(SILVER), "id", "id_execucao", "usuario").values()
    ) == {(2, run.executed_by)}
    assert set(
        index_by(
            warehouse.read(GOLD), "id", "id_execucao", "usuario", "dt_carga_gold"
        ).values()
    ) == {gold_audit_values}


def test_rerun_updates_silver_run_id_and_leaves_gold_unchanged(loaded):
    original = loaded[0]
    branch = original.branch()
    stages = process_all(branch).stages

    metrics = [stage.counters for stage in stages.values()]
    assert metrics == [
        LoadMetrics(17, 8, 0, 8, 7),
        LoadMetrics(8, 3, 0, 0, 1),
        LoadMetrics(3, 3),
    ]
    assert branch.table(GOLD).snapshot().files == original.table(GOLD).snapshot().files
    before, after = (
        set(warehouse.read(SILVER).drop("id_execucao").collect())
        for warehouse in (original, branch)
    )
    assert before == after


def test_aborted_stage_stops_pipeline_and_leaves_data_unchanged(spark, tmp_path):
    bronze_rows = [
        make_bronze_row(1, material="new"),
        make_bronze_row(2, chassis_serial_number="X" * 18),
        make_bronze_row(3, cfop=None),
    ]
    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, {BRONZE: bronze_rows, SILVER: [make_silver_row(1)]}),
    )
    with pytest.raises(
        LoadAborted, match="silver_billing.chassis_serial_number"
    ) as exc_info:
        process_all(warehouse)

    assert exc_info.value.run.stages["load_silver"].counters == LoadMetrics(
        3, 2, 1, 1, 1
    )
    assert index_by(warehouse.read(SILVER), "id", "material") == {1: None}
    assert not warehouse.table(GOLD).snapshot().exists
    failures_df = (
        RunLog(warehouse)
        .read()
        .filter("error_message IS NOT NULL AND execution_duration_seconds >= 0")
    )
    assert index_by(
        failures_df, "procedure_name", "execution_status", "error_code", "selected_rows"
    ) == {
        "process_all": ("ERROR", "1406", 0),
        "load_silver": ("ERROR", "MYSQL 1406 | SQLSTATE 22001", 2),
    }


def test_length_violation_is_reported_before_null_violation_and_rolls_back_load(
    spark, tmp_path
):
    bronze_rows = [
        make_bronze_row(1, material="new"),
        make_bronze_row(2, dt_carga=None),
        make_bronze_row(3),
    ]
    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, {BRONZE: bronze_rows, SILVER: [make_silver_row(1)]}),
    )
    before = warehouse.read(SILVER).collect()
    with pytest.raises(LoadAborted) as exc_info:
        load_silver(
            warehouse, warehouse.read(BRONZE).replace(make_chassis_number(3), "X" * 18)
        )
    assert exc_info.value.run.error_code == "MYSQL 1406 | SQLSTATE 22001"
    assert exc_info.value.run.counters == LoadMetrics(3, 3, 2, 1, 0)
    assert warehouse.read(SILVER).collect() == before


@pytest.mark.parametrize(
    ("material", "actions"),
    [
        ("fits", {1: "updated", 2: "kept", 3: "inserted"}),
        ("x" * 13, {1: "kept", 2: "kept"}),
    ],
    ids=["success", "abort"],
)
def test_upsert_actions_are_correct_when_existing_rows_share_new_run_audit_values(
    spark, tmp_path, material, actions
):
    silver_rows = [
        make_silver_row(row_id, id_execucao=1, usuario=spark.sparkContext.sparkUser())
        for row_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            BRONZE: [make_bronze_row(1), make_bronze_row(7, material=material)],
            SILVER: silver_rows,
        },
    )
    assert index_by(trials.silver_load(spark, data_dir), "id", "action") == actions


def test_missing_source_table_raises_and_is_logged(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, {}))
    for job in (load_gold, enrich_gold):
        with pytest.raises(MissingTable):
            job(warehouse)
    assert index_by(RunLog(warehouse).read(), "id_execution", "error_code") == {
        1: "MissingTable",
        2: "MissingTable",
    }


def test_incremental_load_applies_lookback_window_without_overwriting_newer_rows(
    spark, tmp_path
):
    latest_load_time = datetime(2024, 3, 31)
    window_start = datetime(2024, 3, 1)
    silver_rows = [
        make_silver_row(1, dt_carga=latest_load_time),
        make_silver_row(2, dt_carga=window_start),
    ]
    bronze_rows = [
        make_bronze_row(
            11,
            chave_de_acesso=key(1),
            dt_carga=window_start,
            description="too wide, but never written" * 3,
        ),
        make_bronze_row(12, chave_de_acesso=key(2), dt_carga=window_start),
        make_bronze_row(13, dt_carga=window_start),
        make_bronze_row(14, dt_carga=datetime(2024, 2, 29, 23, 59, 59)),
        make_bronze_row(15, dt_carga=None),
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, {BRONZE: bronze_rows, SILVER: silver_rows})
    )

    assert load_recent_silver(warehouse).counters == LoadMetrics(3, 3, 1, 1, 0)
    assert index_by(warehouse.read(SILVER), "id", "id_bronze") == {1: 1, 2: 12, 3: 13}
    assert load_recent_silver(warehouse).counters.written_rows == 0


def test_gold_detects_changes_by_lineage_not_content(spark, tmp_path):
    silver_rows = [
        make_silver_row(1, material="edited"),
        make_silver_row(2, material="reloaded"),
        make_silver_row(
            13,
            material="older",
            chassis_serial_number=make_chassis_number(3),
            issuance_date=date(2023, 1, 1),
        ),
        make_silver_row(4, material="internal", ship_to_party_code="cbydbr70"),
        make_silver_row(5, material="new", ship_to_party_code=""),
    ]
    gold_rows = [
        make_gold_row(1),
        make_gold_row(2, dt_carga_silver=None),
        make_gold_row(3, store_name_crm="Old"),
        make_gold_row(4),
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, {SILVER: silver_rows, GOLD: gold_rows})
    )

    assert load_gold(warehouse).counters == LoadMetrics(5, 4, 1, 2, 0)
    assert index_by(
        warehouse.read(GOLD), "id", "id_silver", "material", "store_name_crm"
    ) == {
        1: (1, None, None),
        2: (2, "reloaded", None),
        3: (13, "older", "Old"),
        4: (4, None, None),
        5: (5, "new", None),
    }


def test_enrichment_sets_keeps_and_clears_labels(spark, tmp_path):
    gold_rows = [
        make_gold_row(1, payment_condition="-", plant_code=" p1", division="AB"),
        make_gold_row(
            2,
            ship_to_party_code="0000000088",
            store_name_crm="Old",
            payment_condition="Z001",
            division="-",
        ),
        make_gold_row(
            3,
            ship_to_party_code="0000000099",
            store_name_crm="Old",
            plant_code="P2",
            plant_description="Old",
        ),
        make_gold_row(
            4,
            ship_to_party_code="1234567890",
            payment_condition="Z002",
            payment_condition_description_dim="30 days",
        ),
        make_gold_row(
            5,
            ship_to_party_code="0000000066",
            chassis_serial_number=make_chassis_number(5, "-"),
            division="CD",
        ),
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, {GOLD: gold_rows}))
    run = enrich_gold(warehouse)

    assert run.step_rows == {
        "dealer": 3,
        "payment": 0,
        "plant": 1,
        "origem_chassi": 4,
        "division": 2,
    }
    assert run.counters == LoadMetrics(5, 5, 0, 10, 0)
    assert warehouse.table(GOLD).snapshot().schema == GOLD.schema
    assert index_by(warehouse.read(GOLD), "id", *LABEL_COLUMNS) == {
        1: ("Store 77", "Group A", None, "x", "Importado", "-"),
        2: ("Old", None, None, None, "Importado", "Not given"),
        3: (None, "Group Z", None, "Old", "Importado", None),
        4: ("Long Code", "Group L", "30 days", None, "Importado", None),
        5: (None, None, None, None, None, None),
    }


def test_label_exceeding_max_length_aborts_all_enrichment_steps(spark, tmp_path):
    tables = {
        GOLD: [make_gold_row(1), make_gold_row(2, plant_code="P1")],
        PLANTS: [("P1", "x" * 101)],
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, tables))
    with pytest.raises(LoadAborted, match="plant_description") as exc_info:
        enrich_gold(warehouse)
    assert (
        exc_info.value.run.counters,
        set(exc_info.value.run.step_rows.values()),
    ) == (LoadMetrics(2, 2), {0})
    assert warehouse.is_plain(GOLD)
