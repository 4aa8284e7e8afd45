"""Daily jobs: Bronze to Silver, Silver to Gold, Gold enrichment, and the pipeline that runs all three."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, when

from billstrata.errors import LoadAborted
from billstrata.functions.dates import timestamp_literal
from billstrata.operators.constraints import (
    raise_on_violation,
    conform_to_schema,
    first_violation,
    merge_declared_columns,
)
from billstrata.operators.joins import fits_broadcast
from billstrata.operators.upsert import (
    LoadMetrics,
    UpsertPlan,
    apply_upsert,
    plan_upsert,
)
from billstrata.plans.run_log import (
    ENRICHMENT,
    GOLD_LOAD,
    SILVER_LOAD,
    FULL_RUN,
    Run,
    RunLog,
)
from billstrata.rules.gold import GOLD_UPSERT_RULE, build_gold_upsert_source
from billstrata.rules.labels import (
    PROPOSED_PREFIX,
    LABELS_BY_STEP,
    LabelBook,
    has_label_changes,
)
from billstrata.rules.silver import (
    SILVER_KEEP_LATEST_RULE,
    SILVER_OVERWRITE_RULE,
    FiscalCodes,
    build_silver_upsert_source,
)
from billstrata.sources.schemas import BRONZE, GOLD, LABEL_COLUMNS, LABEL_FIELDS, SILVER
from billstrata.sources.table import FILE_TAG, Snapshot, Table
from billstrata.sources.warehouse import Warehouse


def load_silver(warehouse: Warehouse, bronze: DataFrame | None = None) -> Run:
    """Clean the latest valid Bronze record for each access key and upsert it into Silver.

    The existing invoice is overwritten even if it is identical or newer, so a rerun counts every invoice as updated.
    If given, `bronze` is read instead of the Bronze table. Raises `LoadAborted` and leaves Silver unchanged if a
    selected record has a null load timestamp or a value that exceeds its column's width.
    """
    with RunLog(warehouse).run(SILVER_LOAD, BRONZE, SILVER) as run:
        bronze = warehouse.read_tagged(BRONZE) if bronze is None else bronze
        table = warehouse.table(SILVER)
        source_df = build_silver_upsert_source(
            bronze, FiscalCodes.read(warehouse), run.stamp()
        )
        _commit_upsert(
            run, table, plan_upsert(table.snapshot(), source_df, SILVER_OVERWRITE_RULE)
        )
    return run


def load_recent_silver(warehouse: Warehouse, look_back_days: int = 30) -> Run:
    """Load Silver incrementally: like `load_silver`, but only for recent records and never overwriting a newer row.

    The watermark is Silver's latest load timestamp minus `look_back_days`, which allows for late-arriving files. It
    is derived from Silver itself, so it advances only when a load commits. The watermark filter is pushed down to
    Bronze's Parquet scan, and only existing rows with an incoming key are compared.
    """
    with RunLog(warehouse).run(SILVER_LOAD, BRONZE, SILVER) as run:
        table = warehouse.table(SILVER)
        base = table.snapshot()
        max_load_time, max_id = (
            base.read().agg(F.max("dt_carga"), F.max("id")).collect()[0]
        )
        base = replace(base, properties={"last_id": max_id or 0, **base.properties})
        recent_df = warehouse.read_tagged(BRONZE).filter("dt_carga IS NOT NULL")
        if max_load_time is not None:
            recent_df = recent_df.filter(
                col("dt_carga")
                >= timestamp_literal(max_load_time - timedelta(days=look_back_days))
            )
        source_df = build_silver_upsert_source(
            recent_df, FiscalCodes.read(warehouse), run.stamp()
        )
        _commit_upsert(
            run,
            table,
            plan_upsert(base, source_df, SILVER_KEEP_LATEST_RULE, incremental=True),
        )
    return run


def load_gold(warehouse: Warehouse) -> Run:
    """Upsert each vehicle's latest external invoice into Gold, writing only new and changed vehicles.

    Nothing is deleted, and an updated vehicle keeps its id and its labels.
    """
    with RunLog(warehouse).run(GOLD_LOAD, SILVER, GOLD) as run:
        table = warehouse.table(GOLD)
        source_df = build_gold_upsert_source(
            warehouse.read_tagged(SILVER), gold_audit_columns(run)
        )
        _commit_upsert(
            run, table, plan_upsert(table.snapshot(), source_df, GOLD_UPSERT_RULE)
        )
    return run


def enrich_gold(warehouse: Warehouse) -> Run:
    """Update Gold's six label columns in a single commit, adding any that are missing from the schema.

    A first pass over the code and label columns counts the changes, and only files with changes are rewritten.
    Raises `LoadAborted` before writing anything if a label exceeds its column's width.
    """
    with RunLog(warehouse).run(ENRICHMENT, GOLD, GOLD) as run:
        table = warehouse.table(GOLD)
        base = warehouse.snapshot(GOLD)
        lookups = LabelBook.read(warehouse)
        schema = merge_declared_columns(base.schema, GOLD.schema)
        file_stats = _count_label_changes_per_file(
            replace(base, schema=schema), lookups
        )

        vehicle_count = sum(row.vehicles for row in file_stats)
        run.counters, run.step_rows = LoadMetrics(
            vehicle_count, vehicle_count
        ), dict.fromkeys(LABELS_BY_STEP, 0)
        raise_on_violation(
            max(
                (violation for row in file_stats for violation in row.violations),
                default=None,
            ),
            GOLD.name,
        )

        changed_files = base.tagged(
            row[FILE_TAG]
            for row in file_stats
            if any(row[step] for step in LABELS_BY_STEP)
        )
        staged_files = (
            table.stage(
                conform_to_schema(_labelled(base.read(changed_files), lookups), schema)
            )
            if changed_files
            else ()
        )
        table.commit(base, add=staged_files, drop=changed_files, schema=schema)

        run.step_rows = {
            step: sum(row[step] for row in file_stats) for step in LABELS_BY_STEP
        }
        run.counters = LoadMetrics(
            vehicle_count, vehicle_count, updated_rows=sum(run.step_rows.values())
        )
    return run


def process_all(
    warehouse: Warehouse, silver_load: Callable[[Warehouse], Run] = load_silver
) -> Run:
    """Load Silver, load Gold and enrich Gold under one parent run, whose `stages` are the three child runs.

    Each stage commits before the next one reads. The first failure stops the run and leaves the earlier stages
    committed; rerun from the start to recover. For daily runs on a large Bronze table, pass `load_recent_silver`
    as `silver_load`.
    """
    with RunLog(warehouse).run(FULL_RUN, BRONZE, GOLD) as run:
        try:
            run.stages[SILVER_LOAD] = silver_load(warehouse)
            run.stages[GOLD_LOAD] = load_gold(warehouse)
            run.stages[ENRICHMENT] = enrich_gold(warehouse)
        except LoadAborted as error:
            run.stages[error.run.procedure_name] = error.run
            raise
    return run


def gold_audit_columns(run: Run) -> list[Column]:
    """Return the run's audit columns plus the Gold load timestamp."""
    return [*run.stamp(), timestamp_literal(run.started_at).alias("dt_carga_gold")]


def _commit_upsert(run: Run, table: Table, plan: UpsertPlan) -> None:
    run.counters = plan.counters
    apply_upsert(table, plan)
    run.committed = plan


def _labelled(gold_df: DataFrame, lookups: LabelBook) -> DataFrame:
    """Apply the labels. Lookups too large to broadcast cause a shuffle, so restore range partitioning in that case."""
    labelled_df = lookups.apply(gold_df)
    if fits_broadcast(lookups.labels, lookups.size):
        return labelled_df
    return labelled_df.repartitionByRange(GOLD_UPSERT_RULE.file_order, "id")


def _count_label_changes_per_file(
    gold_snapshot: Snapshot, lookups: LabelBook
) -> list[Row]:
    """Return one row per Gold file: its `vehicles` count, the new labels' `violations`, and changed rows per step."""
    proposed_columns = {name: f"{PROPOSED_PREFIX}{name}" for name in LABEL_COLUMNS}
    violation = when(
        has_label_changes(LABEL_COLUMNS),
        first_violation(LABEL_FIELDS, proposed_columns),
    )
    change_counts = (
        count_if(has_label_changes(labels)).alias(step)
        for step, labels in LABELS_BY_STEP.items()
    )
    return (
        lookups.propose(gold_snapshot.read_tagged())
        .groupBy(FILE_TAG)
        .agg(
            count("*").alias("vehicles"),
            collect_set(violation).alias("violations"),
            *change_counts,
        )
        .collect()
    )
