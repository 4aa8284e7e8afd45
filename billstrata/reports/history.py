"""Invoice history, point-in-time snapshots and monthly restatements, which Gold's one row per vehicle cannot show."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from billstrata.functions.dates import truncate_to_month, timestamp_literal
from billstrata.functions.money import money_sum
from billstrata.functions.text import match_key
from billstrata.operators.joins import prevent_broadcast
from billstrata.operators.latest import latest_per_key
from billstrata.operators.ordered import (
    WindowMeasure,
    next_row,
    add_window_measures,
    row_number_in_group,
    previous_row,
)
from billstrata.operators.upsert import INSERTED, UPDATED
from billstrata.rules.gold import (
    invoice_sort_key,
    invoice_number_sort_key,
    get_pending_changes,
    is_gold_eligible,
)
from billstrata.rules.identifiers import (
    chassis_key,
    has_non_placeholder_chassis,
    is_internal,
)
from billstrata.rules.silver import (
    DELIVERY_VERSION_COLUMNS,
    FiscalCodes,
    silver_columns,
    filter_valid_deliveries,
)
from billstrata.sources.schemas import BRONZE, GOLD, SILVER
from billstrata.sources.warehouse import Warehouse

CLOSING_DATES = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))


def _with_invoice_window_metrics(
    silver: DataFrame, *columns: Column, **measures: WindowMeasure
) -> DataFrame:
    """Return Gold-eligible invoices with window measures, partitioned by chassis and ordered oldest first."""
    invoices = silver.filter(is_gold_eligible()).select(
        "id",
        chassis_key().alias("chassis"),
        "issuance_date",
        invoice_number_sort_key().alias("number"),
        "total_amount",
        *columns,
    )
    return add_window_measures(
        invoices, ["chassis"], ["issuance_date", "number", "id"], **measures
    )


def chassis_invoice_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's SCD Type 2 history: one version per Gold-eligible invoice, valid until the next invoice."""
    versions = _with_invoice_window_metrics(
        Warehouse(spark, folder).read(SILVER),
        version=row_number_in_group(),
        before=previous_row("total_amount"),
        after=next_row("issuance_date"),
    )
    return versions.selectExpr(
        "id AS id_silver",
        "chassis",
        "version",
        "issuance_date AS valid_from",
        "after.issuance_date AS valid_to",
        "after IS NULL AS is_current",
        "total_amount",
        "total_amount - before.total_amount AS amount_change",
    )


def rebilling_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rebillings by previous and new destination, with the mean gap in days and the total amount change."""
    invoices = _with_invoice_window_metrics(
        Warehouse(spark, folder).read(SILVER).filter(has_non_placeholder_chassis()),
        match_key("ship_to_party_code").alias("party"),
        before=previous_row("party", "issuance_date", "total_amount"),
    )
    return (
        invoices.filter("before IS NOT NULL")
        .groupBy(
            col("before.party").alias("from_party"), col("party").alias("to_party")
        )
        .agg(
            count("*").alias("rebillings"),
            count_distinct("chassis").alias("vehicles"),
            avg(datediff("issuance_date", "before.issuance_date")).alias("mean_days"),
            money_sum(expr("total_amount - before.total_amount")).alias(
                "amount_change"
            ),
        )
    )


def gold_as_known_at(
    spark: SparkSession, folder: str, closing_dates: Sequence[date] = CLOSING_DATES
) -> DataFrame:
    """Return each vehicle's latest invoice as of each closing date, using only Bronze records loaded before that date.

    A single aggregation finds each invoice's latest delivery for all dates, so Bronze is shuffled only once.
    """
    warehouse = Warehouse(spark, folder)
    loaded_at = col("dt_carga")
    bronze = warehouse.read(BRONZE).filter(
        loaded_at < timestamp_literal(max(closing_dates))
    )
    deliveries = filter_valid_deliveries(bronze, FiscalCodes.read(warehouse)).select(
        *silver_columns()
    )

    report_columns = ["ship_to_party_code", "issuance_date", "total_amount"]
    delivery = struct(
        *DELIVERY_VERSION_COLUMNS,
        "chassis_serial_number",
        "invoice_number",
        *report_columns,
    )
    as_of_aggs = (
        struct(
            lit(cutoff).alias("known_at"),
            F.max(when(loaded_at < timestamp_literal(cutoff), delivery)).alias(
                "standing"
            ),
        )
        for cutoff in sorted(set(closing_dates))
    )
    invoices_as_of = (
        deliveries.groupBy("chave_de_acesso")
        .agg(array(*as_of_aggs).alias("per_date"))
        .select("chave_de_acesso", inline("per_date"))
        .select("known_at", "chave_de_acesso", "standing.*")
        .filter(is_gold_eligible())
        .withColumn("chassis", chassis_key())
    )
    latest = latest_per_key(
        invoices_as_of,
        ["known_at", "chassis"],
        [invoice_sort_key(), *DELIVERY_VERSION_COLUMNS],
    )
    return latest.select(
        "known_at", "chassis", "id_bronze", "chave_de_acesso", *report_columns
    )


def monthly_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each month's current billing (opening) with its billing after the next Gold load (closing).

    Closing amount = opening + new vehicles + vehicles moved in from other months - vehicles moved out + repricing
    of vehicles that stay in the month.
    """
    warehouse = Warehouse(spark, folder)
    pending = get_pending_changes(
        warehouse.read(SILVER), warehouse.read(GOLD), "issuance_date", "total_amount"
    )

    def build_entry(struct_name: str) -> Column:
        month = truncate_to_month(f"{struct_name}.issuance_date")
        amount = col(f"{struct_name}.total_amount")
        return struct(month.alias("month"), amount.alias("amount"))

    is_upserted = col("action").isin(INSERTED, UPDATED)
    vehicles = pending.select(
        build_entry("stored").alias("old"),
        when(is_upserted, build_entry("offer"))
        .otherwise(build_entry("stored"))
        .alias("new"),
    )
    # Unpivot each vehicle into an opening entry (old month) and a closing entry (new month). The months may be equal.
    entries = vehicles.selectExpr(
        "old.month = new.month AS stays",
        "stack(2, false, old.month, old.amount, true, new.month, new.amount) AS (closing, issue_month, amount)",
    ).filter("issue_month IS NOT NULL")
    is_closing = col("closing")
    is_same_month = col("stays")
    amount = col("amount")
    return entries.groupBy("issue_month").agg(
        count_if(~is_closing).alias("opening_vehicles"),
        count_if(is_closing).alias("closing_vehicles"),
        money_sum(when(~is_closing, amount)).alias("opening_amount"),
        money_sum(when(is_same_month.isNull(), amount)).alias("new_amount"),
        money_sum(when(is_closing & ~is_same_month, amount)).alias("moved_in_amount"),
        money_sum(when(~is_closing & ~is_same_month, amount)).alias("moved_out_amount"),
        money_sum(
            when(is_same_month & is_closing, amount).when(is_same_month, -amount)
        ).alias("repriced_amount"),
        money_sum(when(is_closing, amount)).alias("closing_amount"),
    )


def internal_stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate vehicles whose latest invoice went to a company yard, by yard and age band.

    Age is the number of days from that invoice to the latest issuance date in Silver. `still_in_gold` counts the
    vehicles that Gold still reports as billed.
    """
    warehouse = Warehouse(spark, folder)
    silver = warehouse.read(SILVER)
    invoices = silver.filter(has_non_placeholder_chassis()).withColumn(
        "chassis", chassis_key()
    )
    internal_stock = latest_per_key(
        invoices, ["chassis"], [invoice_sort_key(), "id"]
    ).filter(is_internal())
    gold_chassis = warehouse.read(GOLD).selectExpr(
        "upper(chassis_serial_number) AS chassis", "true AS in_gold"
    )

    age = col("age")
    age_band = (
        when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .otherwise("181+")
    )
    return (
        internal_stock.join(prevent_broadcast(gold_chassis), "chassis", "left")
        .withColumn(
            "age",
            datediff(silver.select(F.max("issuance_date")).scalar(), "issuance_date"),
        )
        .groupBy(
            match_key("ship_to_party_code").alias("destination"),
            age_band.alias("age_band"),
        )
        .agg(
            count("*").alias("vehicles"),
            money_sum().alias("amount"),
            F.max(age).alias("oldest_days"),
            count("in_gold").alias("still_in_gold"),
        )
    )
