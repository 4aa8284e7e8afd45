"""Audits for pending Silver changes, and for the validity and Gold eligibility of existing Silver invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from billstrata.functions.rows import changed_columns, fingerprint
from billstrata.operators.checkpoints import checkpoint_with_metrics
from billstrata.operators.joins import (
    prevent_broadcast,
    filter_by_ids,
    hint_join_by_size,
    summary_join,
)
from billstrata.operators.upsert import UpsertSource, compare_with_target
from billstrata.rules.gold import get_latest_invoices
from billstrata.rules.identifiers import (
    chassis_key,
    has_valid_access_key,
    has_full_length_chassis,
    is_internal,
)
from billstrata.rules.silver import (
    SILVER_OVERWRITE_RULE,
    RULE_FLAGS,
    FiscalCodes,
    flag_deliveries,
    silver_columns,
    filter_valid_deliveries,
)
from billstrata.sources.schemas import BRONZE, BUSINESS_COLUMNS, GOLD, SILVER
from billstrata.sources.warehouse import Warehouse


def silver_revalidate(spark: SparkSession, folder: str) -> DataFrame:
    """Find Silver invoices that fail the current validation rules, and flag those referenced by Gold.

    Such invoices remain in Silver because loads never delete rows.
    """
    warehouse = Warehouse(spark, folder)
    invalid_df = flag_deliveries(
        warehouse.read(SILVER), FiscalCodes.read(warehouse)
    ).filter("NOT valid")
    gold_refs_df = prevent_broadcast(
        warehouse.read(GOLD).selectExpr("id_silver AS id", "true AS in_gold").distinct()
    )
    # The issuance date is required in Silver, so this flag is never set.
    flags = (flag for flag in RULE_FLAGS if flag != "no_issuance_date")
    return (
        invalid_df.select("id", "chave_de_acesso", *flags)
        .join(gold_refs_df, "id", "left")
        .fillna({"in_gold": False})
    )


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """List the invoices that the next Silver load will insert or update, with the changed business columns.

    Updates that change no business column are excluded. Row hashes are compared first, and full rows are read only
    for the changed invoices.
    """
    warehouse = Warehouse(spark, folder)
    row_hash = fingerprint(*BUSINESS_COLUMNS)
    bronze_df = warehouse.read(BRONZE)
    silver_df = warehouse.read(SILVER)
    cleaned_df = filter_valid_deliveries(bronze_df, FiscalCodes.read(warehouse)).select(
        *silver_columns()
    )
    source = UpsertSource(cleaned_df.withColumn("content", row_hash), ["*"])
    target_df = silver_df.withColumn("content", row_hash)
    changes_df, metrics = checkpoint_with_metrics(
        compare_with_target(
            source, target_df, SILVER_OVERWRITE_RULE, ["content", "total_amount"]
        )
        .filter("offer IS NOT NULL AND offer.content IS DISTINCT FROM stored.content")
        .selectExpr(
            "key AS chave_de_acesso",
            "IF(stored IS NULL, 'insert', 'update') AS change_type",
            "stored.id AS id_silver",
            "offer.version.id_bronze",
            "stored.total_amount AS old_amount",
            "offer.total_amount AS new_amount",
        ),
        updates=count("id_silver"),
    )
    update_ids_df = changes_df.filter("id_silver IS NOT NULL").select(
        "id_silver", "id_bronze"
    )
    update_count = metrics["updates"]
    old_df = filter_by_ids(
        silver_df, update_ids_df.select("id_silver"), update_count
    ).select(col("id").alias("id_silver"), *BUSINESS_COLUMNS)
    new_df = filter_by_ids(
        bronze_df, update_ids_df.select("id_bronze"), update_count
    ).select(*silver_columns())
    diff_df = (
        new_df.alias("new")
        .join(hint_join_by_size(update_ids_df, update_count), "id_bronze")
        .join(prevent_broadcast(old_df).alias("old"), "id_silver")
        .select(
            "id_bronze",
            changed_columns("old", "new", BUSINESS_COLUMNS).alias("changed_columns"),
        )
    )
    joined_df = changes_df.join(prevent_broadcast(diff_df), "id_bronze", "left")
    return joined_df.select(
        *changes_df.columns[:4], "changed_columns", *changes_df.columns[4:]
    )


def silver_row_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each Silver invoice as current, superseded or excluded from Gold, with its vehicle's current invoice."""
    silver_df = (
        Warehouse(spark, folder).read(SILVER).withColumn("chassis", chassis_key())
    )
    exclusion_reason = (
        when(~has_full_length_chassis(), "bad_chassis")
        .when(~has_valid_access_key(), "bad_access_key")
        .when(isnull("ship_to_party_code"), "no_destination")
        .when(is_internal(), "internal")
    )
    current_df = get_latest_invoices(silver_df).select(
        "chassis", col("id").alias("current_id")
    )
    return summary_join(
        silver_df.select("id", "chassis", exclusion_reason.alias("exclusion")),
        current_df,
        ["chassis"],
    ).selectExpr(
        "id",
        "coalesce(exclusion, IF(id = current_id, 'current', 'superseded')) AS fate",
        "current_id",
    )
