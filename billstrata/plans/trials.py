"""Dry runs: execute each job on a branch of the warehouse and return the resulting data.

Use them to preview the nightly run or verify that a restart is safe without modifying stored tables. Each dry run
takes a SparkSession and the warehouse folder. A load aborted by bad data is reported as a result, not raised.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trim, upper, when, zeroifnull
from pyspark.sql.types import StructType

from billstrata.errors import LoadAborted
from billstrata.functions.dates import truncate_to_month
from billstrata.functions.money import to_money_total, money_sum
from billstrata.operators.constraints import conform_to_schema
from billstrata.operators.joins import prevent_broadcast, salted_join
from billstrata.operators.upsert import with_upsert_actions
from billstrata.plans.archive import (
    BRONZE_ARCHIVE,
    HELD,
    RECENT,
    archive_bronze,
    is_loaded_before,
)
from billstrata.plans.backfill import BACKFILL_WRITES, backfill, write_history
from billstrata.plans.export import GOLD_EXPORT, export_gold
from billstrata.plans.ingest import ingest_lines
from billstrata.plans.loads import (
    enrich_gold,
    load_gold,
    load_recent_silver,
    load_silver,
    process_all,
)
from billstrata.plans.publish import refreshing_views
from billstrata.plans.quarantine import quarantine_rejects
from billstrata.plans.recall import (
    RECALLED_ROWS,
    get_files_loaded_in_month,
    recall_files,
)
from billstrata.plans.run_log import GOLD_LOAD, RUNNING, Run, RunLog
from billstrata.rules.identifiers import chassis_key
from billstrata.rules.silver import RULE_FLAGS
from billstrata.sources.extracts import parse_lines
from billstrata.sources.schemas import (
    BRONZE,
    COUNTER_COLUMNS,
    EXTRACT_LINES,
    GOLD,
    RUN_LOG,
    SILVER,
    TableSpec,
)
from billstrata.sources.table import Snapshot
from billstrata.sources.warehouse import Warehouse

# Columns that record when and by whom a row was written. They vary between dry runs, so results omit them.
AUDIT_COLUMNS = ("id_execucao", "usuario", "dt_carga_gold")

_RUN_COLUMNS = (
    "procedure_name",
    "source_table",
    "target_table",
    "execution_status",
    *COUNTER_COLUMNS,
)
_PUBLISHED_METRICS_SCHEMA = StructType(
    [
        *(
            GOLD.schema[name]
            for name in (
                "issuance_date",
                "id_execucao",
                "division_description",
                "total_amount",
            )
        ),
        RUN_LOG.schema["execution_status"],
    ]
)


def run_and_capture(job: Callable[..., Run], *args: object) -> Run:
    """Execute a job and return its `Run`, whether it succeeded or raised `LoadAborted`."""
    try:
        return job(*args)
    except LoadAborted as exc:
        return exc.run


def read_run_log_row(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read the run log row for the given run."""
    return RunLog(warehouse).read().filter(col("id_execution") == run.id_execution)


def has_error() -> Column:
    """Return a boolean column that is true when a log row has both an error code and an error message."""
    return (col("error_code").isNotNull() & col("error_message").isNotNull()).alias(
        "has_error"
    )


def _run_and_read_table(
    spark: SparkSession, folder: str, job: Callable[[Warehouse], Run], spec: TableSpec
) -> DataFrame:
    branch = Warehouse(spark, folder).branch()
    run = run_and_capture(job, branch)
    return with_upsert_actions(
        branch.table(spec).read().drop(*AUDIT_COLUMNS), run.committed
    )


def _read_enriched_gold(warehouse: Warehouse) -> DataFrame:
    """Read Gold with all six label columns, even if an aborted load never created those columns or the table."""
    return conform_to_schema(warehouse.table(GOLD).read(), GOLD.schema)


def _create_empty_branch(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder).branch(
        without=(SILVER, GOLD, RUN_LOG, BACKFILL_WRITES)
    )


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver after `load_silver`, with each row's upsert `action`: 'inserted', 'updated' or 'kept'."""
    return _run_and_read_table(spark, folder, load_silver, SILVER)


def silver_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver after `load_recent_silver`, with each row's upsert `action`."""
    return _run_and_read_table(spark, folder, load_recent_silver, SILVER)


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold after `load_gold`, with each row's upsert `action`."""
    return _run_and_read_table(spark, folder, load_gold, GOLD)


def gold_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold after `enrich_gold`."""
    branch = Warehouse(spark, folder).branch()
    run_and_capture(enrich_gold, branch)
    return _read_enriched_gold(branch)


def billing_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold after `process_all`, with each row's upsert `action` from the Gold load."""
    branch = Warehouse(spark, folder).branch()
    gold_run = run_and_capture(process_all, branch).stages.get(GOLD_LOAD)
    return with_upsert_actions(
        _read_enriched_gold(branch).drop(*AUDIT_COLUMNS),
        gold_run and gold_run.committed,
    )


def billing_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run `process_all` with no existing Silver, Gold or run log and return Gold with each vehicle's `id_bronze`."""
    branch = _create_empty_branch(spark, folder)
    run_and_capture(process_all, branch)
    gold = _read_enriched_gold(branch).drop(*AUDIT_COLUMNS)
    bronze_ids = branch.table(SILVER).read().selectExpr("id AS _invoice", "id_bronze")
    return gold.join(
        prevent_broadcast(bronze_ids), col("id_silver") == col("_invoice")
    ).drop("_invoice")


def billing_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold after `backfill`, with the quarterly batches that wrote each vehicle."""
    branch = _create_empty_branch(spark, folder)
    with suppress(LoadAborted):
        backfill(branch)
    return (
        _read_enriched_gold(branch)
        .join(prevent_broadcast(write_history(branch)), "id")
        .drop("id", "id_silver", *AUDIT_COLUMNS)
    )


def silver_load_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and the five counters logged by `load_silver`."""
    branch = Warehouse(spark, folder).branch()
    return read_run_log_row(branch, run_and_capture(load_silver, branch)).select(
        "execution_status", *COUNTER_COLUMNS
    )


def gold_load_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and the five counters logged by `load_gold`."""
    branch = Warehouse(spark, folder).branch()
    return read_run_log_row(branch, run_and_capture(load_gold, branch)).select(
        "execution_status", *COUNTER_COLUMNS
    )


def gold_enrich_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of `enrich_gold` and the updated row count per step. A vehicle can count in several steps."""
    branch = Warehouse(spark, folder).branch()
    run = run_and_capture(enrich_gold, branch)
    step_counts = (
        lit(count).cast("long").alias(f"{step}_updated_rows")
        for step, count in run.step_rows.items()
    )
    total_updated = col("updated_rows").alias("total_updated_rows")
    return read_run_log_row(branch, run).select(
        "execution_status", "source_rows", *step_counts, total_updated
    )


def billing_rerun_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log rows of two full runs on the same input. On the rerun, Gold and enrichment write nothing."""
    branch = Warehouse(spark, folder).branch()
    first_run = run_and_capture(process_all, branch)
    second_run = run_and_capture(process_all, branch)
    run_id = col("id_execution")
    attempt = when(run_id < second_run.id_execution, 1).otherwise(2).alias("attempt")
    return (
        RunLog(branch)
        .read()
        .filter(run_id >= first_run.id_execution)
        .select(attempt, run_id, *_RUN_COLUMNS)
    )


class _InjectedFailure(Exception):
    """Raised to simulate a Gold load failure when testing a restart."""


def _fail_gold_commit(table_name: str, candidate: Snapshot) -> None:
    if table_name == GOLD.name:
        raise _InjectedFailure(
            f"restart drill: version {candidate.version} of {table_name} is not published"
        )


def billing_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a full run that fails at the Gold commit, then restart from persisted state only.

    Returns the log rows of both attempts, each with its target table's row count and total amount after that attempt.
    """
    failing_branch = Warehouse(spark, folder).branch(gate=_fail_gold_commit)
    first_attempt = _summarize_attempt(failing_branch, 1)
    return first_attempt.union(
        _summarize_attempt(Warehouse(spark, folder).branch(failing_branch.folder), 2)
    )


def _summarize_attempt(branch: Warehouse, attempt: int) -> DataFrame:
    last_run_id = branch.table(RUN_LOG).snapshot().last_id("id_execution")
    with suppress(LoadAborted, _InjectedFailure):
        process_all(branch)
    silver_totals, gold_totals = (
        branch.table(spec)
        .read()
        .agg(F.count("*").alias("target_rows"), money_sum().alias("target_amount"))
        .withColumn("target_table", lit(spec.name))
        for spec in (SILVER, GOLD)
    )
    new_runs = RunLog(branch).read().filter(col("id_execution") > last_run_id)
    return new_runs.join(silver_totals.union(gold_totals), "target_table").select(
        lit(attempt).alias("attempt"),
        *_RUN_COLUMNS,
        has_error(),
        "target_rows",
        "target_amount",
    )


def gold_export_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Export Gold, run `load_gold` and refresh the export. Return each month's action and exported totals."""
    branch = Warehouse(spark, folder).branch(without=(GOLD_EXPORT,))
    export_gold(branch)
    run_and_capture(load_gold, branch)
    actions = export_gold(branch)

    structs_sql = ", ".join(
        f"struct(DATE '{month}', '{action}')" for month, action in actions.items()
    )
    months = spark.sql(
        f"SELECT inline(CAST(array({structs_sql}) AS array<struct<issue_month: date, action: string>>))"
    )
    exported = branch.read(GOLD_EXPORT).select(
        truncate_to_month("issuance_date").alias("issue_month"), "total_amount"
    )
    totals = exported.groupBy("issue_month").agg(
        F.count("*").alias("vehicles"), money_sum().alias("amount")
    )
    return months.join(totals, "issue_month", "left").select(
        "issue_month",
        "action",
        zeroifnull("vehicles").alias("vehicles"),
        to_money_total(col("amount")).alias("amount"),
    )


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run `ingest_lines` on the pending extract lines. Return each new line's status and, if loaded, its values."""
    branch = Warehouse(spark, folder).branch()
    ingested = ingest_lines(branch, branch.read(EXTRACT_LINES))
    return parse_lines(
        ingested.selectExpr(
            "source_file", "line_no", "status", "received_at AS dt_carga", "line_text"
        )
    )


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze records quarantined by `quarantine_rejects`, with flags for the validation rules they fail."""
    rejected = quarantine_rejects(Warehouse(spark, folder).branch())
    return rejected.select("id", "source_file", "chave_de_acesso", *RULE_FLAGS)


def run_log_close_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run log after `RunLog.close_abandoned`, with `closed` true for the runs it closed."""
    return RunLog(Warehouse(spark, folder).branch()).close_abandoned()


def bronze_archive(
    spark: SparkSession, folder: str, loaded_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Return every Bronze record after `archive_bronze`, with its retention status (`fate`) and an `archived` flag."""
    branch = Warehouse(spark, folder).branch()
    archive_bronze(branch, loaded_before)
    columns = ("id", "dt_carga", "source_file", "chave_de_acesso", "fate")
    retained = branch.read(BRONZE).withColumn(
        "fate", when(is_loaded_before(loaded_before), HELD).otherwise(RECENT)
    )
    archived = (
        branch.table(BRONZE_ARCHIVE)
        .read()
        .select(*columns, lit(True).alias("archived"))
    )
    return archived.union(retained.select(*columns, lit(False)))


def extract_file_recall(
    spark: SparkSession, folder: str, load_month: date = date(2024, 9, 1)
) -> DataFrame:
    """Return the rows removed from each `layer` by recalling one month's files, along with their replacements.

    Invoices are matched to their Silver replacements by access key, and vehicles to their Gold replacements by chassis.
    """
    branch = Warehouse(spark, folder).branch()
    run_and_capture(recall_files, branch, get_files_loaded_in_month(branch, load_month))

    def read_recalled(layer: str, spec: TableSpec, join_key: Column) -> DataFrame:
        recalled = (
            branch.table(RECALLED_ROWS[spec])
            .read()
            .withColumnRenamed("total_amount", "old_amount")
        )
        return recalled.select(
            lit(layer).alias("layer"), "id", "old_amount", join_key.alias("key")
        )

    def join_replacements(
        recalled: DataFrame, spec: TableSpec, join_key: Column
    ) -> DataFrame:
        current = (
            branch.table(spec)
            .read()
            .select(join_key, lit(True), "source_file", "total_amount")
        )
        return salted_join(
            recalled,
            current.toDF("key", "replaced", "new_source_file", "new_amount"),
            ["key"],
        )

    access_key = col("chave_de_acesso")
    invoices = read_recalled("bronze", BRONZE, trim(access_key)).union(
        read_recalled("silver", SILVER, trim(access_key))
    )
    vehicles = join_replacements(
        read_recalled("gold", GOLD, chassis_key()), GOLD, upper("chassis_serial_number")
    )
    return (
        join_replacements(invoices, SILVER, access_key)
        .union(vehicles)
        .drop("key")
        .fillna({"replaced": False})
    )


def warehouse_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics per table and issue month after a full run, reading only through the published views.

    `written_rows` counts rows written by this run, `labelled_rows` counts rows with a division label, and
    `open_runs` counts runs still in progress.
    """
    branch = Warehouse(spark, folder).branch()
    database = f"trial_{uuid4().hex}"
    with refreshing_views(branch, database):
        run = run_and_capture(process_all, branch)

    def compute_metrics(table_name: str) -> DataFrame:
        df = spark.table(f"{database}.{table_name}").withColumnRenamed(
            "id_execution", "id_execucao"
        )
        by_month = conform_to_schema(df, _PUBLISHED_METRICS_SCHEMA).groupBy(
            lit(table_name).alias("table_name"),
            truncate_to_month("issuance_date").alias("issue_month"),
        )
        return by_month.agg(
            F.count("*").alias("row_count"),
            count_if(col("id_execucao") >= run.id_execution).alias("written_rows"),
            F.count("division_description").alias("labelled_rows"),
            count_if(col("execution_status") == RUNNING).alias("open_runs"),
            money_sum().alias("amount"),
        )

    return (
        compute_metrics(SILVER.name)
        .union(compute_metrics(GOLD.name))
        .union(compute_metrics(RUN_LOG.name))
    )
