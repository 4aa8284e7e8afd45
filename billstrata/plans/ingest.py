"""Exactly-once ingestion of lines from landed extract files into Bronze.

Ingestion updates several tables and there are no multi-table transactions, so new lines are first committed to a
write-ahead journal under the next batch id (`intake`). Bronze, the quarantine and the receipts then each replay the
journal and record their offset in the same commit. If a run fails at any point, the next one resumes without
reprocessing anything.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim
from pyspark.sql.types import DecimalType, LongType, TimestampNTZType

from billstrata.functions.money import money_sum
from billstrata.operators.checkpoints import checkpoint_with_metrics, observe_metrics
from billstrata.operators.constraints import conform_to_schema
from billstrata.operators.joins import filter_by_keys, prevent_broadcast
from billstrata.operators.latest import first_per_key
from billstrata.operators.ordered import add_row_numbers
from billstrata.operators.replace import upsert_by_key
from billstrata.plans.archive import BRONZE_ARCHIVE
from billstrata.plans.recall import RECALLED_ROWS
from billstrata.sources.extracts import (
    LINE_STATUSES,
    LOADED,
    validate_lines,
    parse_lines,
)
from billstrata.sources.schemas import BRONZE, EXTRACT_LINES, Field, TableSpec
from billstrata.sources.table import Snapshot, Table
from billstrata.sources.warehouse import Warehouse

LINE_JOURNAL = TableSpec(
    "extract_journal",
    (*EXTRACT_LINES.fields, Field("status"), Field("intake", LongType())),
)
LINE_QUARANTINE = TableSpec(
    "extract_quarantine", (*EXTRACT_LINES.fields, Field("status"))
)
FILE_RECEIPTS = TableSpec(
    "extract_receipts",
    (
        Field("source_file"),
        Field("first_received", TimestampNTZType()),
        *(Field(f"{status}_lines", LongType()) for status in LINE_STATUSES),
        Field("amount", DecimalType(25, 2)),
    ),
)

_LINE_KEY = ["source_file", "line_no"]

# Applies new journal lines on top of a table snapshot and sets the given table properties in the same commit.
_JournalConsumer = Callable[[Table, Snapshot, DataFrame, dict[str, int]], Snapshot]


def get_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return the distinct, trimmed source file names in Bronze, including its archived and recalled rows."""
    file_name = trim("source_file").alias("source_file")
    history_snapshots = (
        warehouse.table(spec).snapshot()
        for spec in (BRONZE_ARCHIVE, RECALLED_ROWS[BRONZE])
    )
    snapshots = [
        warehouse.table(BRONZE).snapshot(),
        *(snapshot for snapshot in history_snapshots if snapshot.files),
    ]
    return reduce(
        DataFrame.union, (snapshot.read().select(file_name) for snapshot in snapshots)
    ).distinct()


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, skipped_files: DataFrame | None = None
) -> DataFrame:
    """Append new, valid lines to Bronze, quarantine the invalid ones and update each file's receipt.

    Lines are deduplicated, keeping the earliest received. Previously ingested lines are skipped, as are
    `skipped_files`, which defaults to the files already loaded into Bronze. Returns the new lines with their `status`.
    """
    journal = warehouse.table(LINE_JOURNAL)
    base = journal.snapshot()
    skipped_df = (
        get_ingested_files(warehouse) if skipped_files is None else skipped_files
    )

    new_df = first_per_key(
        filter_by_keys(lines, skipped_df, "line_no", keep=False),
        _LINE_KEY,
        ["received_at"],
    )
    if base.files:
        # The file name range lets the scan skip other batches, and only lines of the incoming files are shuffled.
        file_name = col("source_file")
        names_df = lines.select(file_name).distinct()
        names_df, stats = checkpoint_with_metrics(
            names_df, size=count("*"), first=F.min(file_name), last=F.max(file_name)
        )
        pruned_df = base.read().filter(file_name.between(stats["first"], stats["last"]))
        existing_df = filter_by_keys(pruned_df, names_df, "line_no", stats["size"])
        new_df = new_df.join(prevent_broadcast(existing_df), _LINE_KEY, "anti")
    batch_id = base.properties.get("intake", 0) + 1
    entries_df = conform_to_schema(
        validate_lines(new_df).withColumn("intake", lit(batch_id)), base.schema
    )
    entries_df, observation = observe_metrics(entries_df, size=count("*"))
    staged_files = journal.stage(entries_df)
    snapshot = (
        journal.commit(base, add=staged_files, properties={"intake": batch_id})
        if observation.get["size"]
        else base
    )

    _replay_journal(warehouse.table(BRONZE), snapshot, _append_to_bronze)
    _replay_journal(warehouse.table(LINE_QUARANTINE), snapshot, _append_to_quarantine)
    _replay_journal(warehouse.table(FILE_RECEIPTS), snapshot, _update_receipts)
    return snapshot.read(staged_files).drop("intake")


def _replay_journal(
    table: Table, journal: Snapshot, consumer: _JournalConsumer
) -> None:
    base = table.snapshot()
    applied_batch_id = base.properties.get("intake", 0)
    latest_batch_id = journal.properties.get("intake", 0)
    if applied_batch_id < latest_batch_id:
        # Parquet statistics let the scan skip the files of earlier batches.
        consumer(
            table,
            base,
            journal.read().filter(col("intake") > applied_batch_id),
            {"intake": latest_batch_id},
        )


def _append_to_bronze(
    table: Table, base: Snapshot, lines: DataFrame, notes: dict[str, int]
) -> Snapshot:
    # Assign ids in arrival order, because Silver breaks ties within a file by the highest id.
    valid_df = lines.filter(col("status") == LOADED)
    last_id = base.last_id()
    row_count = valid_df.count()
    numbered_df = add_row_numbers(
        valid_df, ["received_at", *_LINE_KEY], "id", last_id + 1, row_count
    )
    bronze_df = conform_to_schema(
        parse_lines(numbered_df).withColumnRenamed("received_at", "dt_carga"),
        base.schema,
    )
    return table.commit(
        base,
        add=table.stage(bronze_df),
        properties={**notes, "last_id": last_id + row_count},
    )


def _append_to_quarantine(
    table: Table, base: Snapshot, lines: DataFrame, notes: dict[str, int]
) -> Snapshot:
    invalid_df = conform_to_schema(lines.filter(col("status") != LOADED), base.schema)
    return table.commit(
        base, add=table.stage(invalid_df.hint("rebalance")), properties=notes
    )


def _update_receipts(
    table: Table, base: Snapshot, lines: DataFrame, notes: dict[str, int]
) -> Snapshot:
    count_columns = [f"{status}_lines" for status in LINE_STATUSES]
    receipts_df = (
        parse_lines(lines)
        .groupBy("source_file")
        .agg(
            F.min("received_at").alias("first_received"),
            *(
                count_if(col("status") == status).alias(name)
                for status, name in zip(LINE_STATUSES, count_columns)
            ),
            money_sum().alias("amount"),
        )
    )
    if base.files:
        existing_df = base.read().join(
            prevent_broadcast(receipts_df), "source_file", "left_semi"
        )
        receipts_df = (
            receipts_df.unionByName(existing_df)
            .groupBy("source_file")
            .agg(
                F.min("first_received").alias("first_received"),
                *(F.sum(name).alias(name) for name in count_columns),
                money_sum("amount").alias("amount"),
            )
        )
    return upsert_by_key(table, base, receipts_df, ["source_file"], properties=notes)
