"""Audits for pending enrichment changes, and for gaps and conflicts in the manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from billstrata.functions.text import nullable_match_key
from billstrata.operators.joins import prevent_broadcast, lookup_join
from billstrata.rules.labels import (
    LOOKUPS,
    PROPOSED_PREFIX,
    LabelBook,
    read_lookup_entries,
)
from billstrata.sources.schemas import GOLD, LABEL_COLUMNS
from billstrata.sources.warehouse import Warehouse

_LOOKUP_KEY_COLUMNS = ["lookup", "code"]


def _count_gold_lookup_codes(warehouse: Warehouse) -> DataFrame:
    """Count total (`vehicles`) and `labelled` vehicles per lookup and code in a single scan of Gold."""
    code_structs = (
        struct(
            lit(lookup.name).alias("lookup"),
            nullable_match_key(lookup.gold_code).alias("code"),
            lookup.vehicle_code().isNotNull().alias("is_code"),
            coalesce(*lookup.labels).isNotNull().alias("labelled"),
        )
        for lookup in LOOKUPS
    )
    return (
        warehouse.read(GOLD)
        .select(inline(array(*code_structs)))
        .groupBy(*_LOOKUP_KEY_COLUMNS, "is_code")
        .agg(count("*").alias("vehicles"), count_if("labelled").alias("labelled"))
    )


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find lookup codes that map to multiple distinct usable labels, with the number of Gold vehicles affected."""
    warehouse = Warehouse(spark, folder)
    conflicts_df = (
        read_lookup_entries(warehouse)
        .filter("usable")
        .groupBy(*_LOOKUP_KEY_COLUMNS)
        .agg(
            count("*").alias("lookup_rows"),
            count_distinct("label").alias("label_count"),
        )
        .filter("label_count > 1")
    )
    vehicle_counts_df = _count_gold_lookup_codes(warehouse).select(
        *_LOOKUP_KEY_COLUMNS, "vehicles"
    )
    return conflicts_df.join(
        prevent_broadcast(vehicle_counts_df), _LOOKUP_KEY_COLUMNS, "left"
    ).fillna({"vehicles": 0})


def enrich_lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find Gold codes with no usable lookup entry, with the reason and the number of vehicles with stale labels."""
    warehouse = Warehouse(spark, folder)
    lookup_df = (
        read_lookup_entries(warehouse)
        .groupBy(*_LOOKUP_KEY_COLUMNS)
        .agg(F.max("usable").alias("usable"))
    )
    reason = (
        when(~col("is_code"), "no_code")
        .when(isnull("usable"), "unknown")
        .otherwise("unusable")
    )
    return (
        lookup_join(
            _count_gold_lookup_codes(warehouse), lookup_df, _LOOKUP_KEY_COLUMNS, "code"
        )
        .filter("usable IS NOT TRUE")
        .select(
            *_LOOKUP_KEY_COLUMNS,
            reason.alias("reason"),
            "vehicles",
            col("labelled").alias("stale_labels"),
        )
    )


def enrich_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """List the labels that the next enrichment will set, replace or clear, with their old and new values."""
    warehouse = Warehouse(spark, folder)
    schema = "struct<column_name: string, old_value: string, new_value: string>"
    structs_sql = ", ".join(
        f"CAST(('{name}', {name}, {PROPOSED_PREFIX}{name}) AS {schema})"
        for name in LABEL_COLUMNS
    )
    change_type = (
        when(isnull("old_value"), "set")
        .when(isnull("new_value"), "cleared")
        .otherwise("replaced")
    )
    return (
        LabelBook.read(warehouse)
        .propose(warehouse.read(GOLD))
        .selectExpr("id", "chassis_serial_number", f"inline(array({structs_sql}))")
        .filter("old_value IS DISTINCT FROM new_value")
        .select("id", "column_name", "chassis_serial_number", "old_value", "new_value")
        .withColumn("change_type", change_type)
    )
