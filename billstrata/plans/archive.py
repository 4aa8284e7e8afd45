"""Bronze retention: move old deliveries that Silver loads no longer need to an archive table, with all columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnotnull, isnull, struct, trim, when

from billstrata.functions.dates import timestamp_literal
from billstrata.operators.joins import prevent_broadcast
from billstrata.operators.replace import move_rows
from billstrata.rules.silver import FiscalCodes, flag_deliveries
from billstrata.sources.schemas import BRONZE, SILVER, Field, TableSpec
from billstrata.sources.table import FILE_TAG
from billstrata.sources.warehouse import Warehouse

BRONZE_ARCHIVE = TableSpec("bronze_archive", (*BRONZE.fields, Field("fate")))

# `fate` values for deliveries that stay in Bronze: too recent to archive, or still needed by the next load.
RECENT, HELD = "recent", "held"


def is_loaded_before(cutoff_date: date) -> Column:
    """Return whether a delivery was loaded before `cutoff_date`. A null load time gives false."""
    return (col("dt_carga") < timestamp_literal(cutoff_date)).eqNullSafe(True)


def archive_bronze(warehouse: Warehouse, cutoff_date: date) -> int:
    """Archive old deliveries, recording the reason in `fate`, and return the number of rows moved. Idempotent.

    A delivery loaded before `cutoff_date` is archived if it is 'rejected', 'superseded' by a later delivery with the
    same access key, or 'loaded', meaning that Silver contains that exact delivery. A loaded delivery is retained while
    its key has a valid delivery with a null load time, which the next load would otherwise select. This ensures that
    archiving does not change the contents of Silver.
    """
    codes = FiscalCodes.read(warehouse)
    silver_df = warehouse.table(SILVER).read()

    def select_rows_to_archive(bronze_df: DataFrame) -> DataFrame:
        flagged_df = flag_deliveries(bronze_df, codes)
        latest_df = (
            flagged_df.filter("valid")
            .groupBy(trim("chave_de_acesso").alias("key"))
            .agg(
                F.max(struct("dt_carga", "id"))["id"].alias("id"),
                every(isnotnull("dt_carga")).alias("dated"),
            )
        )
        silver_keys_df = silver_df.selectExpr(
            "chave_de_acesso AS key", "id_bronze AS id", "true AS stored"
        )
        load_status_df = latest_df.join(
            prevent_broadcast(silver_keys_df), ["key", "id"], "left"
        )
        load_status_df = load_status_df.selectExpr(
            "id", "dated AND stored IS TRUE AS settled"
        )
        archive_reason = when(~col("valid"), "rejected").when(
            isnull("settled"), "superseded"
        )
        candidates_df = flagged_df.filter(is_loaded_before(cutoff_date)).join(
            prevent_broadcast(load_status_df), "id", "left"
        )
        return candidates_df.select(
            "id", FILE_TAG, archive_reason.when(col("settled"), "loaded").alias("fate")
        ).dropna(subset="fate")

    return move_rows(
        warehouse.table(BRONZE), warehouse.table(BRONZE_ARCHIVE), select_rows_to_archive
    )


def read_bronze_with_archive(warehouse: Warehouse) -> DataFrame:
    """Return the full raw history as the union of Bronze and its archive."""
    return warehouse.read(BRONZE).union(
        warehouse.table(BRONZE_ARCHIVE).read().select(BRONZE.names)
    )
