"""End-to-end CLI tests, from ingesting landing files to generating reports."""

import json

import pyarrow.parquet as pq
import pytest

from billstrata.cli import main
from billstrata.sources.schemas import BRONZE
from tests.builders import (
    make_chassis_number,
    make_bronze_row,
    make_extract_line,
    key,
    write_tables,
)


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_cli


def test_pipeline_from_landing_files_to_reports(call, tmp_path):
    warehouse_dir = write_tables(tmp_path / "warehouse", {})
    landing_dir = tmp_path / "landing"
    # Synthetic invoice.
    line = make_extract_line(
        chassis_serial_number=make_chassis_number(1),
        invoice_number="1",
        issuance_date="05.01.2026",
        total_amount="99,9",
        ship_to_party_code="0000000077",
        chave_de_acesso=key(1),
        ncm="87038000",
        cfop="6102",
    )
    landing_dir.mkdir()
    (landing_dir / "monday.txt").write_text(f"{line}\ntotal: 1\n")

    assert call("ingest", warehouse_dir, "--landing", landing_dir) == (
        0,
        {"loaded": 1, "bad_field_count": 1},
    )
    exit_code, run = call("run", warehouse_dir)
    assert (exit_code, [stage["selected_rows"] for stage in run["stages"]]) == (
        0,
        [1, 1, 1],
    )
    assert run["stages"][2]["dealer_updated_rows"] == 1
    assert [
        (partition["month"], partition["action"])
        for partition in call("export", warehouse_dir)[1]
    ] == [("2026-01-01", "created")]
    assert call("compact", warehouse_dir, "etl_execution_log") == (0, {"files": 1})

    call(
        "sql",
        warehouse_dir,
        "SELECT count(*) AS runs FROM etl_execution_log",
        "--output",
        tmp_path / "runs",
    )
    assert pq.read_table(tmp_path / "runs").to_pylist() == [{"runs": 4}]

    call("report", warehouse_dir, "lineage_trace", "--output", tmp_path / "trace")
    (trace,) = pq.read_table(tmp_path / "trace").to_pylist()
    assert (trace["lineage"], trace["bronze_file"]) == ("complete", "monday.txt")
    assert str(trace["gold_run_started"]) == run["stages"][1]["started_at"]


def test_aborted_load_prints_run_summary_and_exits_nonzero(call, tmp_path):
    exit_code, run = call(
        "load-silver",
        write_tables(tmp_path, {BRONZE: [make_bronze_row(1, dt_carga=None)]}),
    )
    assert (exit_code, run["execution_status"], run["selected_rows"]) == (1, "ERROR", 1)
    assert run["error_code"] == "MYSQL 1048 | SQLSTATE 23000"


def test_recall_refreshes_published_tables_and_archive_reports_row_count(
    spark, call, tmp_path
):
    warehouse_dir = write_tables(
        tmp_path,
        {BRONZE: [make_bronze_row(1), make_bronze_row(2, source_file="bad.txt")]},
    )
    assert call("recall", warehouse_dir, "bad.txt", "--publish-to", "from_cli")[0] == 0
    assert [
        row.id_bronze for row in spark.table("from_cli.silver_billing").collect()
    ] == [1]
    assert call("archive", warehouse_dir, "--loaded-before", "2025-01-01") == (
        0,
        {"archived_rows": 1},
    )
