"""Check that each stream, run in micro-batches and restarted after a mid-batch crash, matches SQL over its full input."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from billstrata import RunLog, Warehouse, load_gold
from billstrata.plans.ingest import FILE_RECEIPTS, LINE_QUARANTINE
from billstrata.sources.schemas import (
    BRONZE,
    EXTRACT_LINES,
    GOLD,
    OPERATION_CODES,
    SILVER,
)
from billstrata.streaming import duckdb_sql as sql
from billstrata.streaming import loads, monitors, trials
from billstrata.streaming.batches import read_file_stream
from tests.builders import (
    generate_edge_case_rows,
    index_by,
    make_chassis_number,
    make_bronze_row,
    make_silver_row,
    key,
    write_parquet_file,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.failures import crash_before_commit


def write_feed_batches(feed_dir, spec, batches):
    for batch_index, rows in enumerate(
        batches, start=len(list(feed_dir.glob("*.parquet")))
    ):
        write_parquet_file(feed_dir / f"{batch_index}.parquet", spec, rows)
        os.utime(feed_dir / f"{batch_index}.parquet", (0, 1_700_000_000 + batch_index))


def run_stream_to_completion(start_stream, warehouse, feed_dir, spec):
    start_stream(
        warehouse,
        read_file_stream(warehouse.spark, str(feed_dir), spec, files_per_batch=1),
    ).awaitTermination()


def make_unordered_batches(spec):
    rows = generate_edge_case_rows()[spec]
    random.Random(4).shuffle(rows)
    return [rows[::2], rows[1::2]]


def crash_and_resume_stream(
    spark, data_dir, feed_dir, start_stream, spec, batches, crash_table, without=()
):
    """Stream the batches into a branch, crash before the second commit to `crash_table`, then restart the stream."""
    write_feed_batches(feed_dir, spec, batches)
    failing_warehouse = Warehouse(spark, data_dir).branch(
        without=without, gate=crash_before_commit(crash_table, commit=2)
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_stream_to_completion(start_stream, failing_warehouse, feed_dir, spec)
    resumed_warehouse = Warehouse(spark, data_dir).branch(
        failing_warehouse.folder, without=without
    )
    run_stream_to_completion(start_stream, resumed_warehouse, feed_dir, spec)
    return resumed_warehouse


def test_bronze_ingests_lines_exactly_once(spark, awkward, tmp_path):
    lines = generate_edge_case_rows()[EXTRACT_LINES]
    batches = [lines[:7], lines[7:]]
    warehouse = crash_and_resume_stream(
        spark,
        awkward,
        tmp_path,
        loads.stream_lines_to_bronze,
        EXTRACT_LINES,
        batches,
        LINE_QUARANTINE,
    )
    receipts_df = warehouse.read(FILE_RECEIPTS)
    assert_matches_sql(receipts_df, sql.STREAM_BRONZE_INGEST_SQL, awkward)
    loaded_count, rejected_count = receipts_df.selectExpr(
        "sum(loaded_lines)", "sum(bad_field_count_lines + bad_value_lines)"
    ).first()
    assert (
        len(index_by(warehouse.read(BRONZE), "id", "source_file"))
        == len(generate_edge_case_rows()[BRONZE]) + loaded_count
    )
    assert warehouse.read(LINE_QUARANTINE).count() == rejected_count


def test_silver_keeps_latest_record_per_key(spark, awkward, tmp_path):
    warehouse = crash_and_resume_stream(
        spark,
        awkward,
        tmp_path,
        loads.stream_deliveries_to_silver,
        BRONZE,
        make_unordered_batches(BRONZE),
        SILVER,
    )
    silver_df = warehouse.read(SILVER).drop("id_execucao", "usuario")
    assert_matches_sql(
        silver_df, sql.STREAM_SILVER_UPSERT_SQL, awkward, ignoring=["id"]
    )

    initial_keys = {
        row["id"]: row["chave_de_acesso"] for row in generate_edge_case_rows()[SILVER]
    }
    final_keys = index_by(silver_df, "id", "chave_de_acesso")
    assert {
        row_id: access_key
        for row_id, access_key in final_keys.items()
        if row_id <= max(initial_keys)
    } == initial_keys

    successful_runs_df = (
        RunLog(warehouse)
        .read()
        .filter("procedure_name = 'stream_silver' AND execution_status = 'SUCCESS'")
    )
    quarantined = index_by(warehouse.read(loads.STREAM_QUARANTINE), "id", "violation")
    totals = successful_runs_df.selectExpr(
        "count(*)", "sum(source_rows)", "sum(rejected_rows)"
    ).first()
    assert tuple(totals) == (
        2,
        len(generate_edge_case_rows()[BRONZE]),
        len(quarantined),
    )


def test_silver_quarantines_constraint_violations_and_ignores_duplicates(
    spark, tmp_path
):
    warehouse = Warehouse(spark, write_tables(tmp_path, {SILVER: [make_silver_row(1)]}))
    feed_dir = tmp_path / "feed"
    too_long_row = make_bronze_row(3, chave_de_acesso=key(2), material="x" * 13)
    write_feed_batches(
        feed_dir,
        BRONZE,
        [
            [
                make_bronze_row(1, material="tie"),
                make_bronze_row(2),
                make_bronze_row(2),
                too_long_row,
                make_bronze_row(4, dt_carga=None),
            ]
        ],
    )
    run_stream_to_completion(
        loads.stream_deliveries_to_silver, warehouse, feed_dir, BRONZE
    )

    assert index_by(warehouse.read(SILVER), "id", "id_bronze", "material") == {
        1: (1, None),
        2: (2, None),
    }
    quarantined = index_by(warehouse.read(loads.STREAM_QUARANTINE), "id", "violation")
    assert quarantined == {3: "too_long:material", 4: "missing:dt_carga"}


def test_gold_keeps_latest_invoice_with_matching_labels(spark, awkward, tmp_path):
    warehouse = crash_and_resume_stream(
        spark,
        awkward,
        tmp_path,
        loads.stream_invoices_to_gold,
        SILVER,
        make_unordered_batches(SILVER),
        GOLD,
        without=[GOLD],
    )
    assert_matches_sql(
        trials.read_comparable_gold(warehouse), sql.STREAM_GOLD_UPSERT_SQL, awkward
    )


def test_interleaved_batch_and_stream_loads_keep_latest_invoice(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, {}))
    feed_dir = tmp_path / "feed"
    invoice_history = []
    for row_id, (invoice_number, is_streamed) in enumerate(
        [("5", False), ("1", True), ("6", True), ("9", False), ("7", True)]
    ):
        rows = [
            make_silver_row(
                row_id,
                chassis_serial_number=make_chassis_number(1),
                invoice_number=invoice_number,
            )
        ]
        write_feed_batches(tmp_path / f"{SILVER.name}.parquet", SILVER, [rows])
        if is_streamed:
            write_feed_batches(feed_dir, SILVER, [rows])
            run_stream_to_completion(
                loads.stream_invoices_to_gold, warehouse, feed_dir, SILVER
            )
        else:
            load_gold(warehouse)
        invoice_history += index_by(
            warehouse.read(GOLD), "id", "invoice_number"
        ).values()
    assert invoice_history == ["5", "5", "6", "9", "9"]


def test_gold_catches_up_with_silver_after_crash_between_commits(
    spark, awkward, tmp_path
):
    warehouse = crash_and_resume_stream(
        spark,
        awkward,
        tmp_path,
        loads.stream_deliveries_to_gold,
        BRONZE,
        make_unordered_batches(BRONZE),
        GOLD,
        [SILVER, GOLD],
    )
    assert_matches_sql(
        trials.get_current_deliveries(warehouse), sql.STREAM_BRONZE_TO_GOLD_SQL, awkward
    )


def test_correction_retracts_previous_invoice_version(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, {}))
    feed_dir = tmp_path / "feed"
    original_rows = [
        make_bronze_row(1),
        make_bronze_row(
            2,
            chassis_serial_number=make_chassis_number(1),
            issuance_date=date(2024, 2, 1),
        ),
    ]
    corrections = [
        make_bronze_row(12, chave_de_acesso=key(2), dt_carga=datetime(2024, 3, 1)),
        make_bronze_row(
            13,
            chave_de_acesso=key(3),
            chassis_serial_number=make_chassis_number(3),
            ship_to_party_code="CBYDBR0K",
        ),
        make_bronze_row(
            14,
            chave_de_acesso=key(4),
            chassis_serial_number=make_chassis_number(4),
            invoice_number="4",
        ),
    ]
    write_feed_batches(
        feed_dir,
        BRONZE,
        [[*original_rows, make_bronze_row(3), make_bronze_row(4)], corrections],
    )
    run_stream_to_completion(
        loads.stream_deliveries_to_gold, warehouse, feed_dir, BRONZE
    )
    bronze_id_by_chassis = index_by(
        trials.get_current_deliveries(warehouse), "chassis", "id_bronze"
    )
    assert bronze_id_by_chassis == {
        make_chassis_number(1): 1,
        make_chassis_number(12): 12,
        make_chassis_number(4): 14,
    }


def test_daily_quality_counts_each_row_exactly_once(spark, awkward, tmp_path):
    table = monitors.DAILY_QUALITY
    warehouse = crash_and_resume_stream(
        spark,
        awkward,
        tmp_path,
        monitors.monitor_daily_quality,
        BRONZE,
        make_unordered_batches(BRONZE),
        table,
    )
    assert_matches_sql(warehouse.read(table), sql.STREAM_DAILY_QUALITY_SQL, awkward)


@pytest.mark.parametrize("long_list", [False, True])
def test_daily_quality_uses_operation_codes_from_stream_start(
    spark, tmp_path, request, long_list
):
    if long_list:
        request.getfixturevalue("as_if_large")

    def deactivate_all_codes(table_name, candidate):
        write_parquet_file(
            tmp_path / f"{OPERATION_CODES.name}.parquet",
            OPERATION_CODES,
            [("6102", 0, "Yes")],
        )

    warehouse = Warehouse(spark, write_tables(tmp_path, {}), deactivate_all_codes)
    feed_dir = tmp_path / "feed"
    write_feed_batches(
        feed_dir,
        BRONZE,
        [[make_bronze_row(1)], [make_bronze_row(2), make_bronze_row(3, cfop="5405")]],
    )
    run_stream_to_completion(
        monitors.monitor_daily_quality, warehouse, feed_dir, BRONZE
    )
    assert index_by(
        warehouse.read(monitors.DAILY_QUALITY),
        "plant_code",
        "received_rows",
        "rejected_rows",
    ) == {None: (3, 1)}


def test_reads_late_file_with_old_modification_time(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, {}))
    feed_dir = tmp_path / "feed"
    write_parquet_file(feed_dir / "today.parquet", BRONZE, [make_bronze_row(1)])
    run_stream_to_completion(
        monitors.monitor_daily_quality, warehouse, feed_dir, BRONZE
    )
    write_feed_batches(feed_dir, BRONZE, [[make_bronze_row(2)]])
    run_stream_to_completion(
        monitors.monitor_daily_quality, warehouse, feed_dir, BRONZE
    )
    assert index_by(
        warehouse.read(monitors.DAILY_QUALITY), "plant_code", "received_rows"
    ) == {None: 2}


def test_detects_double_billing_across_batches(spark, awkward, tmp_path):
    table = monitors.DOUBLE_BILLING_ALERTS
    batches = [
        *make_unordered_batches(BRONZE),
        [make_bronze_row(5000, issuance_date=None)],
    ]
    warehouse = crash_and_resume_stream(
        spark,
        awkward,
        tmp_path,
        monitors.monitor_double_billing,
        BRONZE,
        batches,
        table,
    )
    assert_matches_sql(warehouse.read(table), sql.STREAM_DOUBLE_BILLING_SQL, awkward)
