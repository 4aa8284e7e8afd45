"""Remove the rows of faulty extract files from Bronze, Silver and Gold, then backfill from the remaining data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from billstrata.functions.dates import timestamp_literal
from billstrata.functions.text import blank_to_null
from billstrata.operators.checkpoints import checkpoint_with_count
from billstrata.operators.joins import filter_by_keys
from billstrata.operators.replace import move_rows, upsert_by_key
from billstrata.plans.loads import process_all
from billstrata.plans.run_log import Run
from billstrata.sources.schemas import BRONZE, GOLD, SILVER, Field, TableSpec
from billstrata.sources.table import FILE_TAG
from billstrata.sources.warehouse import Warehouse

RECALLED_FILES = TableSpec("recalled_files", (Field("source_file"),))
# The quarantine table for each layer's recalled rows.
RECALLED_ROWS = {
    layer: TableSpec(f"{layer.name}_recalled", layer.fields)
    for layer in (BRONZE, SILVER, GOLD)
}


def get_files_loaded_in_month(warehouse: Warehouse, month: date) -> DataFrame:
    """Return the `source_file` of each Bronze record loaded in the month that starts on the given date."""
    start = timestamp_literal(month)
    load_time = col("dt_carga")
    month_df = warehouse.read(BRONZE).filter(
        (load_time >= start) & (load_time < start + expr("INTERVAL 1 MONTH"))
    )
    return month_df.select("source_file")


def recall_files(warehouse: Warehouse, files: DataFrame) -> Run:
    """Move all rows from the given files to each layer's quarantine, then run the full pipeline and return that run.

    File names in the `source_file` column are trimmed before matching, and blank names are ignored. They are
    persisted before any row moves, so the next call resumes an interrupted recall even if the files are no longer in
    Bronze. Bronze is processed first, so that an intervening load cannot reinsert a row. The recall is not rolled
    back if the pipeline run aborts. Archived records are neither recalled nor used for the backfill.
    """
    file_name = blank_to_null("source_file").alias("source_file")
    registry = warehouse.table(RECALLED_FILES)
    snapshot = upsert_by_key(
        registry,
        registry.snapshot(),
        files.select(file_name).dropna().distinct(),
        ["source_file"],
    )
    names_df, file_count = checkpoint_with_count(snapshot.read())

    def select_recalled_rows(df: DataFrame) -> DataFrame:
        return filter_by_keys(
            df.select("id", FILE_TAG, file_name), names_df, size=file_count
        ).drop("source_file")

    for layer, quarantine in RECALLED_ROWS.items():
        move_rows(
            warehouse.table(layer), warehouse.table(quarantine), select_recalled_rows
        )
    return process_all(warehouse)
