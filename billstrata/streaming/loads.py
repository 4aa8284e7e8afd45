"""Streaming loads for the Bronze, Silver and Gold tables.

All state lives in the target tables. Upserts are idempotent because they only replace a row with a newer version,
and appends use the batch ID to skip replays.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from billstrata.operators.checkpoints import checkpoint_with_count
from billstrata.operators.constraints import merge_declared_columns
from billstrata.operators.joins import filter_by_keys
from billstrata.operators.replace import find_changed_rows
from billstrata.operators.upsert import (
    UpsertSource,
    UpsertRule,
    apply_upsert,
    if_newer,
    plan_upsert,
)
from billstrata.plans.ingest import get_ingested_files, ingest_lines
from billstrata.plans.loads import gold_audit_columns
from billstrata.plans.quarantine import BRONZE_QUARANTINE
from billstrata.plans.run_log import Run, RunLog
from billstrata.rules.gold import GOLD_UPSERT_RULE, build_gold_upsert_source
from billstrata.rules.identifiers import chassis_key
from billstrata.rules.labels import LabelBook
from billstrata.rules.silver import (
    SILVER_KEEP_LATEST_RULE,
    FiscalCodes,
    silver_constraint_violation,
    flag_deliveries,
    silver_columns,
)
from billstrata.sources.schemas import (
    BRONZE,
    GOLD,
    LABEL_COLUMNS,
    SILVER,
    Field,
    TableSpec,
)
from billstrata.sources.table import Snapshot, Table
from billstrata.sources.warehouse import Warehouse
from billstrata.streaming.batches import (
    MicroBatch,
    get_stream_checkpoint_dir,
    start_stream,
)

# Stream names, also used as the procedure names in the run log.
STREAM_INGEST = "stream_ingest"
STREAM_SILVER = "stream_silver"
STREAM_GOLD = "stream_gold"
STREAM_ALL = "stream_all"

STREAM_QUARANTINE = TableSpec(
    "bronze_stream_quarantine", (*BRONZE_QUARANTINE.fields, Field("violation"))
)

_SKIPPED_FILES = TableSpec("skipped_files", (Field("source_file"),))

_GOLD_KEEP_LATEST_RULE = replace(
    GOLD_UPSERT_RULE,
    version=("issuance_date", "invoice_text", "id_silver", "dt_carga_silver"),
    replaces=if_newer,
    fallbacks={"invoice_text": "upper(invoice_number)"},
)
# Silver IDs depend on arrival order, so break ties by the latest delivery rather than the highest Silver ID.
_GOLD_SYNC_RULE = replace(
    GOLD_UPSERT_RULE, version=("dt_carga_silver", "id_bronze", "id_silver")
)


def stream_lines_to_bronze(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest extract lines into Bronze as they arrive, using `ingest_lines`.

    Only files that were already in Bronze when the stream first started are skipped. A file that the stream has
    partially loaded is not skipped, so its lines can span any number of batches.
    """
    skipped_files_table = Table(
        warehouse.spark,
        f"{get_stream_checkpoint_dir(warehouse, STREAM_INGEST)}_skipped",
        _SKIPPED_FILES,
    )
    if not (skipped_files := skipped_files_table.snapshot()).exists:
        skipped_files = skipped_files_table.commit(
            skipped_files, add=skipped_files_table.stage(get_ingested_files(warehouse))
        )
    return start_stream(
        warehouse,
        STREAM_INGEST,
        lines,
        lambda batch: ingest_lines(warehouse, batch.rows, skipped_files.read()),
        every,
    )


def stream_deliveries_to_silver(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest accepted delivery per access key into Silver, handling late and duplicate deliveries.

    Invalid rows and constraint violations that would abort a batch load are quarantined and never fail the stream.
    """
    is_accepted = col("valid") & isnull("violation")

    def process_batch(batch: MicroBatch) -> None:
        with RunLog(warehouse).run(STREAM_SILVER, BRONZE, SILVER) as run:
            flagged_df = flag_deliveries(batch.rows, FiscalCodes.read(warehouse))
            checked_df = flagged_df.withColumn(
                "violation", when(col("valid"), silver_constraint_violation())
            )
            batch.append_once(
                warehouse.table(STREAM_QUARANTINE), checked_df.filter(~is_accepted)
            )
            source = UpsertSource(
                checked_df,
                silver_columns(),
                run.stamp(),
                eligible=is_accepted,
                rejected=~is_accepted,
            )
            _upsert_batch(run, warehouse.table(SILVER), source, SILVER_KEEP_LATEST_RULE)

    return start_stream(warehouse, STREAM_SILVER, bronze, process_batch, every)


def stream_invoices_to_gold(
    warehouse: Warehouse, silver: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest qualifying invoice per vehicle into Gold, refreshing its labels on every update.

    Adds the column `invoice_text` to Gold. It holds the invoice number's sort key from before cleaning, so stored
    and incoming invoices are ordered as they would be within a single batch. Rows that predate the column fall back
    to their stored invoice number. Column length limits are not enforced.
    """

    def process_batch(batch: MicroBatch) -> None:
        with RunLog(warehouse).run(STREAM_GOLD, SILVER, GOLD) as run:
            source = build_gold_upsert_source(
                LabelBook.read(warehouse).apply(batch.rows), gold_audit_columns(run)
            )
            source = replace(source, columns=[*source.columns, *LABEL_COLUMNS])
            required_schema = GOLD.schema.add("invoice_text", StringType())
            _upsert_batch(
                run,
                warehouse.table(GOLD),
                source,
                _GOLD_KEEP_LATEST_RULE,
                required_schema,
                check=False,
            )

    return start_stream(warehouse, STREAM_GOLD, silver, process_batch, every)


def stream_deliveries_to_gold(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Propagate deliveries through Silver to Gold, retracting an invoice's previous version when it is corrected.

    A vehicle whose invoice is retracted falls back to its next qualifying invoice or is deleted from Gold. Adds the
    column `id_bronze` to Gold. Column length limits are not enforced.
    """

    def process_batch(batch: MicroBatch) -> None:
        with RunLog(warehouse).run(STREAM_SILVER, BRONZE, SILVER) as run:
            is_eligible = col("valid") & isnotnull("dt_carga")
            flagged_df = flag_deliveries(batch.rows, FiscalCodes.read(warehouse))
            source = UpsertSource(
                flagged_df,
                silver_columns(),
                run.stamp(),
                eligible=is_eligible,
                rejected=~is_eligible,
            )
            _upsert_batch(
                run,
                warehouse.table(SILVER),
                source,
                SILVER_KEEP_LATEST_RULE,
                check=False,
            )
        with RunLog(warehouse).run(STREAM_GOLD, SILVER, GOLD) as run:
            _sync_gold_from_silver(
                run, warehouse.snapshot(SILVER), warehouse.table(GOLD)
            )

    return start_stream(warehouse, STREAM_ALL, bronze, process_batch, every)


def _evolve_schema(table: Table, required_schema: StructType | None) -> Snapshot:
    base = table.snapshot()
    return (
        replace(base, schema=merge_declared_columns(base.schema, required_schema))
        if required_schema
        else base
    )


def _upsert_batch(
    run: Run,
    table: Table,
    source: UpsertSource,
    rule: UpsertRule,
    required_schema: StructType | None = None,
    check: bool = True,
) -> None:
    """Upsert a batch into a table, adding any columns of `required_schema` that the table lacks."""
    plan = plan_upsert(
        _evolve_schema(table, required_schema),
        replace(source, repeats=True),
        rule,
        incremental=True,
    )
    run.counters = plan.counters
    apply_upsert(table, plan, check)


def _sync_gold_from_silver(run: Run, silver: Snapshot, gold_table: Table) -> None:
    """Recompute the Gold rows of vehicles whose Silver invoices have changed since the last sync.

    The list of processed Silver files is committed together with the Gold rows, so a failure between the Silver and
    Gold commits loses no changes.
    """
    gold = _evolve_schema(gold_table, GOLD.initial_schema.add("id_bronze", LongType()))
    synced_files = gold.properties.get("silver_files", ())
    changed_df = find_changed_rows(
        synced_files, silver, [chassis_key().alias("_vehicle"), "id_bronze", "dt_carga"]
    )
    vehicles_df, vehicle_count = checkpoint_with_count(
        changed_df.select("_vehicle").distinct()
    )
    invoices_df = filter_by_keys(
        silver.read_tagged().withColumn("_vehicle", chassis_key()),
        vehicles_df,
        size=vehicle_count,
    )
    plan = plan_upsert(
        gold,
        build_gold_upsert_source(invoices_df, gold_audit_columns(run)),
        _GOLD_SYNC_RULE,
        withdraw=vehicles_df,
    )
    run.counters = plan.counters
    apply_upsert(
        gold_table, plan, check=False, properties={"silver_files": silver.files}
    )
