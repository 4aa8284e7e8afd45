"""Tests for the run log lifecycle."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from billstrata import RunLog, Warehouse
from billstrata.operators.upsert import LoadMetrics
from billstrata.plans.maintenance import compact_table
from billstrata.sources.schemas import BRONZE, RUN_LOG, SILVER
from tests.builders import index_by, make_run_log_row, write_tables


def test_run_is_visible_while_in_progress_and_gets_next_id(spark, tmp_path):
    log = RunLog(
        Warehouse(spark, write_tables(tmp_path, {RUN_LOG: [make_run_log_row(41)]}))
    )
    with log.run("job", BRONZE, SILVER) as run:
        assert index_by(log.read(), "id_execution", "execution_status") == {
            41: "SUCCESS",
            42: "RUNNING",
        }
        run.counters = LoadMetrics(source_rows=7)
    assert log.read().filter("id_execution = 42").toArrow().to_pylist() == [
        run.log_row()
    ]
    assert (run.execution_status, run.log_row()["source_rows"]) == ("SUCCESS", 7)


def test_spark_error_is_logged_with_error_condition_and_reraised(spark, tmp_path):
    log = RunLog(Warehouse(spark, tmp_path))
    with pytest.raises(AnalysisException), log.run("job", BRONZE, SILVER):
        spark.range(1).select("absent")
    expected = ("ERROR", "UNRESOLVED_COLUMN.WITH_SUGGESTION | SQLSTATE 42703")
    assert index_by(log.read(), "id_execution", "execution_status", "error_code") == {
        1: expected
    }


def test_concurrent_runs_get_unique_ids_during_log_compaction(spark, tmp_path):
    def run_job(job_number):
        with RunLog(Warehouse(spark, tmp_path), fold_after=9).run(
            f"job {job_number}", BRONZE, SILVER
        ) as run:
            return run

    with ThreadPoolExecutor(3) as pool:
        runs = list(pool.map(run_job, range(9)))

    warehouse = Warehouse(spark, tmp_path)
    expected = {run.id_execution: (run.procedure_name, "SUCCESS") for run in runs}
    assert sorted(expected) == list(range(1, 10))
    assert (
        index_by(
            RunLog(warehouse).read(),
            "id_execution",
            "procedure_name",
            "execution_status",
        )
        == expected
    )
    assert len(warehouse.table(RUN_LOG).snapshot().files) < 18


def test_log_and_table_compaction_keep_one_row_per_run(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_tables(tmp_path, {RUN_LOG: [make_run_log_row(1)]})
    )
    log = RunLog(warehouse)
    table = warehouse.table(RUN_LOG)
    (existing_file,) = table.snapshot().files
    with log.run("job", BRONZE, SILVER):
        assert existing_file in log.folded().files
        compact_table(table)
    assert index_by(log.read(), "id_execution", "execution_status") == {
        1: "SUCCESS",
        2: "SUCCESS",
    }
    assert log.folded().read().count() == 2


def test_close_abandoned_only_closes_runs_older_than_one_day_and_is_idempotent(
    spark, tmp_path
):
    now = datetime(2024, 3, 10, 12)
    day = timedelta(hours=24)
    runs = [
        make_run_log_row(
            1, now - day - timedelta(seconds=1), execution_status="RUNNING"
        ),
        make_run_log_row(2, now - day, execution_status="RUNNING"),
        make_run_log_row(3, now - 9 * day),
        make_run_log_row(4, now),
    ]
    log = RunLog(Warehouse(spark, write_tables(tmp_path, {RUN_LOG: runs})))
    closed_df = log.close_abandoned().filter("closed")
    assert index_by(closed_df, "id_execution", "error_code", "finished_at") == {
        1: ("ABANDONED", None)
    }
    assert index_by(log.read(), "id_execution", "execution_status") == {
        1: "ERROR",
        2: "RUNNING",
        3: "SUCCESS",
        4: "SUCCESS",
    }
    assert log.close_abandoned().filter("closed").isEmpty()
