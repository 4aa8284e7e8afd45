"""Entity resolution for vehicles and customers that appear under multiple identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    trim,
    upper,
    when,
)

from billstrata.functions.text import (
    nullable_match_key,
    is_all_zeros,
    is_digits,
    unknown_to_null,
)
from billstrata.operators.checkpoints import checkpoint
from billstrata.operators.components import cluster_by_shared_values
from billstrata.operators.joins import prevent_broadcast, summary_join
from billstrata.rules.identifiers import (
    TAX_NUMBER_DIGITS,
    chassis_key,
    has_non_placeholder_access_key,
    has_non_placeholder_chassis,
    is_internal,
)
from billstrata.sources.schemas import BRONZE, SILVER
from billstrata.sources.warehouse import Warehouse


def vehicle_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster chassis numbers into connected components linked by shared engine numbers or access keys."""
    engine_key = concat(lit("engine "), upper(unknown_to_null("no_do_motor")))
    access_key = when(has_non_placeholder_access_key(), trim("chave_de_acesso"))
    identifiers_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .filter(has_non_placeholder_chassis())
        .select(
            chassis_key().alias("chassis"),
            explode(array(engine_key, access_key)).alias("identifier"),
        )
    )
    return cluster_by_shared_values(
        identifiers_df, "chassis", "identifier"
    ).withColumnRenamed("cluster", "cluster_chassis")


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster external party codes into customers by shared tax numbers, and count each customer's invoices."""
    silver_df = Warehouse(spark, folder).read(SILVER)
    party_structs = (
        struct(
            nullable_match_key(f"{role}_party_code").alias("party_code"),
            trim(f"{role}_party_cnpj").alias("tax_number"),
        )
        for role in ("sold_to", "ship_to")
    )
    is_valid_tax_number = is_digits("tax_number", TAX_NUMBER_DIGITS) & ~is_all_zeros(
        "tax_number"
    )
    identifiers_df = (
        silver_df.select(inline(array(*party_structs)))
        .filter(~is_internal("party_code"))
        .withColumn("tax_number", when(is_valid_tax_number, col("tax_number")))
    )
    clusters_df = cluster_by_shared_values(identifiers_df, "party_code", "tax_number")
    clusters_df = checkpoint(
        clusters_df.toDF("party_code", "customer_code", "code_count")
    )

    invoice_counts_df = prevent_broadcast(
        silver_df.groupBy(
            nullable_match_key("sold_to_party_code").alias("party_code")
        ).count()
    )
    totals_df = (
        clusters_df.join(invoice_counts_df, "party_code")
        .groupBy("customer_code")
        .agg(F.sum("count").alias("customer_invoices"))
    )
    joined_df = summary_join(
        clusters_df, totals_df, ["customer_code"], "party_code"
    ).fillna({"customer_invoices": 0})
    return joined_df.select(*clusters_df.columns, "customer_invoices")
