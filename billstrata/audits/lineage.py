"""Row-level lineage and amount reconciliation across Bronze, Silver and Gold."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    struct,
    trim,
    when,
)

from billstrata.functions.dates import truncate_to_month
from billstrata.functions.money import money_sum
from billstrata.operators.checkpoints import checkpoint, checkpoint_with_count
from billstrata.operators.joins import salted_join, summary_join
from billstrata.plans.run_log import RunLog
from billstrata.rules.identifiers import has_valid_access_key
from billstrata.sources.schemas import BRONZE, GOLD, SILVER
from billstrata.sources.warehouse import Warehouse


def lineage_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each Gold vehicle to its Silver row, Bronze row, source file and load runs, and flag broken lineage."""
    warehouse = Warehouse(spark, folder)
    gold_df = warehouse.read(GOLD).selectExpr(
        "id AS id_gold",
        "trim(chave_de_acesso) AS gold_key",
        "id_execucao AS gold_run",
        "chassis_serial_number",
        "id_silver",
        "dt_carga_silver",
    )
    silver_df = warehouse.read(SILVER).selectExpr(
        "id AS id_silver",
        "trim(chave_de_acesso) AS silver_key",
        "id_execucao AS silver_run",
        "id_bronze",
        "dt_carga",
        "true AS in_silver",
    )
    bronze_df = warehouse.read(BRONZE).selectExpr(
        "id AS id_bronze",
        "trim(chave_de_acesso) AS bronze_key",
        "source_file AS bronze_file",
        "dt_carga AS bronze_loaded_at",
        "true AS in_bronze",
    )
    lineage_status = (
        when(isnull("in_silver"), "silver_missing")
        .when(expr("(dt_carga_silver = dt_carga) IS NOT TRUE"), "silver_reloaded")
        .when(isnull("in_bronze"), "bronze_missing")
        .when(expr("gold_key = silver_key AND silver_key = bronze_key"), "complete")
        .otherwise("key_mismatch")
    )
    # Join keys may be skewed: many vehicles can reference the same row or run, or have a null reference.
    gold_silver_df = checkpoint(
        salted_join(gold_df, silver_df, ["id_silver"], "id_gold")
    )
    lineage_df = salted_join(gold_silver_df, bronze_df, ["id_bronze"], "id_gold")
    runs_df, run_count = checkpoint_with_count(
        RunLog(warehouse).read().select("id_execution", "started_at")
    )
    for run_col in ("gold_run", "silver_run"):
        lineage_df = summary_join(
            lineage_df,
            runs_df.toDF(run_col, f"{run_col}_started"),
            [run_col],
            "id_gold",
            run_count,
        )
    return lineage_df.select(
        "id_gold",
        "chassis_serial_number",
        "id_silver",
        "id_bronze",
        "bronze_file",
        "bronze_loaded_at",
        "gold_run",
        "gold_run_started",
        "silver_run",
        "silver_run_started",
        lineage_status.alias("lineage"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile invoice counts and amounts, grouped by issue month and the exact set of layers holding the invoice.

    The three layers are unioned and aggregated in one shuffle, whereas two outer joins would need three.
    """
    warehouse = Warehouse(spark, folder)
    layers = {
        "bronze": (BRONZE, ["dt_carga", "id"]),
        "silver": (SILVER, ["id"]),
        "gold": (GOLD, ["id"]),
    }
    layer_dfs = (
        warehouse.read(spec)
        .filter(has_valid_access_key())
        .select(
            trim("chave_de_acesso").alias("invoice"),
            struct(*order_by, "issuance_date", "total_amount").alias(name),
        )
        for name, (spec, order_by) in layers.items()
    )
    invoices_df = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layer_dfs,
        )
        .groupBy("invoice")
        .agg(*(F.max(name).alias(name) for name in layers))
    )
    issue_date = coalesce(
        "silver.issuance_date", "bronze.issuance_date", "gold.issuance_date"
    )
    amounts = {name: col(f"{name}.total_amount") for name in layers}
    return invoices_df.groupBy(
        truncate_to_month(issue_date).alias("issue_month"),
        *(col(name).isNotNull().alias(f"in_{name}") for name in layers),
    ).agg(
        count("*").alias("invoices"),
        *(
            money_sum(amount).alias(f"{name}_amount")
            for name, amount in amounts.items()
        ),
        count_if(least(*amounts.values()) != greatest(*amounts.values())).alias(
            "amount_mismatches"
        ),
    )
