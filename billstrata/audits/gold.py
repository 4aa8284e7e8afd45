"""Audits for discrepancies between Gold and Silver, including those the next Gold load will not detect.

`id_silver` is not guaranteed to be unique in Gold, so joins on it are salted to handle skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, upper, when

from billstrata.functions.rows import changed_columns, fingerprint
from billstrata.operators.checkpoints import checkpoint, checkpoint_with_count
from billstrata.operators.joins import prevent_broadcast, filter_by_ids, salted_join
from billstrata.operators.upsert import INSERTED, KEPT
from billstrata.rules.gold import (
    gold_columns,
    is_well_formed,
    get_pending_changes,
    is_gold_eligible,
)
from billstrata.rules.identifiers import chassis_key
from billstrata.sources.schemas import BUSINESS_COLUMNS, GOLD, SILVER
from billstrata.sources.warehouse import Warehouse


def gold_change_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the Gold load, reporting why each vehicle is written or skipped and if it reverts to an older invoice."""
    warehouse = Warehouse(spark, folder)
    pending_df = get_pending_changes(
        warehouse.read(SILVER),
        warehouse.read(GOLD),
        "chassis_serial_number",
        "issuance_date",
    )
    action, new_silver_id, old_silver_id = map(
        col, ("action", "offer.version.id_silver", "stored.version.id_silver")
    )
    reason = (
        when(action == INSERTED, "new")
        .when(action == KEPT, "unchanged")
        .when(new_silver_id != old_silver_id, "other_invoice")
        .otherwise("reloaded")
    )
    return pending_df.filter(action.isNotNull()).select(
        "offer.chassis_serial_number",
        new_silver_id.alias("id_silver"),
        col("stored.id").alias("id_gold"),
        old_silver_id.alias("old_id_silver"),
        reason.alias("reason"),
        (action != KEPT).alias("changed"),
        expr("(offer.issuance_date < stored.issuance_date) IS TRUE").alias(
            "moves_back"
        ),
    )


def gold_stale_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find Gold vehicles with no eligible Silver invoice, and report why their source invoice no longer qualifies."""
    warehouse = Warehouse(spark, folder)
    silver_df = warehouse.read(SILVER)
    eligible_chassis_df = (
        silver_df.filter(is_gold_eligible())
        .select(chassis_key().alias("chassis"))
        .distinct()
    )
    source_df = silver_df.select(
        col("id").alias("id_silver"),
        chassis_key().alias("source_chassis"),
        is_well_formed().alias("well_formed"),
    )
    output_cols = ["id", "chassis_serial_number", "id_silver", "total_amount"]
    vehicles_df = warehouse.read(GOLD).select(
        *output_cols, upper("chassis_serial_number").alias("chassis")
    )
    stale_df = checkpoint(
        vehicles_df.join(prevent_broadcast(eligible_chassis_df), "chassis", "anti")
    )
    reason = (
        when(isnull("well_formed"), "source_deleted")
        .when(col("source_chassis") != col("chassis"), "chassis_changed")
        .when(~col("well_formed"), "malformed")
        .otherwise("destination_excluded")
    )
    return salted_join(stale_df, source_df, ["id_silver"]).select(
        *output_cols, reason.alias("reason")
    )


def gold_silent_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find Gold rows that differ from their Silver row despite a matching id and load time, so no load will fix them.

    Row hashes are compared first, and full rows are read only for the mismatches.
    """
    warehouse = Warehouse(spark, folder)
    gold_df = warehouse.read(GOLD)
    silver_df = warehouse.read(SILVER)
    join_keys = ["id_silver", "dt_carga_silver"]
    row_hash = fingerprint(*BUSINESS_COLUMNS)
    expected_df = silver_df.select(*gold_columns()).select(
        *join_keys, row_hash.alias("expected")
    )
    compared_df = salted_join(
        gold_df.select("id", *join_keys, row_hash.alias("stored")),
        expected_df,
        join_keys,
    )
    drifted_df, drift_count = checkpoint_with_count(
        compared_df.filter("stored != expected").select("id", "id_silver")
    )

    source_df = filter_by_ids(
        silver_df, drifted_df.select("id_silver").distinct(), drift_count
    ).select(*gold_columns())
    vehicles_df = filter_by_ids(gold_df, drifted_df.select("id"), drift_count)
    return salted_join(
        vehicles_df.alias("gold"), source_df.alias("silver"), ["id_silver"]
    ).select(
        "gold.id",
        "gold.chassis_serial_number",
        "gold.id_silver",
        changed_columns("gold", "silver", BUSINESS_COLUMNS).alias("changed_columns"),
        col("gold.total_amount").alias("gold_amount"),
        col("silver.total_amount").alias("silver_amount"),
    )
