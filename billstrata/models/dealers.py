"""Suggest stores for destination codes missing from the dealer mapping, using fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lead,
    length,
    row_number,
    struct,
)

from billstrata.functions.text import blank_to_null
from billstrata.operators.checkpoints import checkpoint
from billstrata.operators.joins import lookup_join, summary_join
from billstrata.operators.latest import first_per_key
from billstrata.operators.similarity import fuzzy_match_names
from billstrata.rules.identifiers import is_internal
from billstrata.rules.labels import DEALER_LOOKUP
from billstrata.sources.schemas import GOLD
from billstrata.sources.warehouse import Warehouse

# Store names usually combine the dealer group and the town. Matching only the group name scores at most 0.5.
MATCH_THRESHOLD = 0.7


def find_unmapped_vehicles(gold: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return Gold rows whose external destination code matches no store in the mapping, open or closed."""
    mapped_codes_df = (
        DEALER_LOOKUP.entries(mapping_df)
        .selectExpr("code AS _code", "true AS _listed")
        .distinct()
    )
    external_df = gold.withColumn("_code", DEALER_LOOKUP.vehicle_code()).filter(
        ~is_internal("_code")
    )
    return (
        lookup_join(external_df, mapped_codes_df, ["_code"])
        .filter("_listed IS NULL")
        .drop("_code", "_listed")
    )


def suggest_stores(
    vehicles: DataFrame, mapping_df: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return the store that best matches any name of each destination code. Unmatched destinations are omitted.

    `runner_up_score` is the score of the second-best store name, so a small margin suggests a manual review. When
    several stores share a name, an open store is preferred.
    """
    name_counts_df = checkpoint(
        vehicles.groupBy(
            DEALER_LOOKUP.vehicle_code().alias("code"),
            blank_to_null("ship_to_party_name").alias("name"),
        ).count()
    )
    stores_df = mapping_df.select(
        "sap_code",
        *(
            blank_to_null(name).alias(name)
            for name in ("store_name_crm", "dealer_group", "status_store")
        ),
        DEALER_LOOKUP.usable().alias("open"),
    )
    stores_df = first_per_key(
        stores_df,
        ["store_name_crm"],
        [desc("open"), asc_nulls_last("sap_code"), "dealer_group"],
    )

    rank_window = Window.partitionBy("name").orderBy(
        desc("score"), length("entry").desc(), "entry"
    )
    best_matches_df = (
        fuzzy_match_names(
            name_counts_df.select("name"),
            mapping_df.select(blank_to_null("store_name_crm")),
            threshold,
        )
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "runner_up_score": lead("score").over(rank_window),
            }
        )
        .filter("place = 1")
    )
    suggestions_df = (
        summary_join(name_counts_df, best_matches_df, ["name"], "code")
        .groupBy("code")
        .agg(
            F.sum("count").alias("vehicles"),
            F.max(struct("score", "count", "name", "entry", "runner_up_score")).alias(
                "best"
            ),
        )
        .filter("code IS NOT NULL AND best.score IS NOT NULL")
        .withColumn("store_name_crm", col("best.entry"))
    )
    return lookup_join(
        suggestions_df, stores_df, ["store_name_crm"], "code"
    ).selectExpr(
        "code AS ship_to_party_code",
        "best.name AS ship_to_party_name",
        "vehicles",
        "sap_code",
        "store_name_crm",
        "dealer_group",
        "status_store",
        "best.score",
        "best.runner_up_score",
    )


def dealer_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the likely store for each unmapped Gold destination, for review by the dealer mapping's maintainers."""
    warehouse = Warehouse(spark, folder)
    mapping_df = warehouse.read(DEALER_LOOKUP.table)
    return suggest_stores(
        find_unmapped_vehicles(warehouse.read(GOLD), mapping_df), mapping_df
    )
