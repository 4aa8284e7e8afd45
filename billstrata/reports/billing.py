"""Vehicle counts and billed amounts in Gold by dealer, origin, model, payment terms and plant.

Each report first pre-aggregates Gold to the finest grain it needs. Subtotals, shares and window functions then run
on that aggregate, whose size depends on the date range and the codes in use rather than on the number of vehicles.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    grouping,
    last_day,
    map_from_entries,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    year,
    zeroifnull,
)

from billstrata.functions.dates import truncate_to_month, truncate_to_quarter
from billstrata.functions.money import to_money_total, money_sum
from billstrata.functions.text import nullable_match_key
from billstrata.operators.joins import lookup_join, summary_join
from billstrata.operators.median import exact_median
from billstrata.rules.identifiers import chassis_origin
from billstrata.rules.labels import (
    DEALER_LOOKUP,
    PAYMENT_LOOKUP,
    PLANT_LOOKUP,
    PROPOSED_PREFIX,
    LabelBook,
    deduplicate_lookup_entries,
    read_lookup_entries,
)
from billstrata.sources.schemas import GOLD
from billstrata.sources.warehouse import Warehouse


def _aggregate_billing(
    gold: DataFrame, *extra_aggs: Column, **dimensions: Column
) -> DataFrame:
    """Group by the given dimensions and compute the `vehicles` count, total `amount` and any extra aggregates."""
    grouped = gold.groupBy(*(column.alias(name) for name, column in dimensions.items()))
    return grouped.agg(
        count("*").alias("vehicles"), money_sum().alias("amount"), *extra_aggs
    )


def _total_aggs() -> tuple[Column, Column]:
    """Return the expressions that sum the pre-aggregated `vehicles` and `amount` columns."""
    return F.sum("vehicles").alias("vehicles"), money_sum("amount").alias("amount")


def dealer_billing_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly billing to store, dealer group, month and grand total, using the current dealer mapping."""
    warehouse = Warehouse(spark, folder)
    aggregated = _aggregate_billing(
        LabelBook.read(warehouse, (DEALER_LOOKUP,)).propose(warehouse.read(GOLD)),
        issue_month=truncate_to_month("issuance_date"),
        dealer_group=col(f"{PROPOSED_PREFIX}dealer_group"),
        store_name_crm=col(f"{PROPOSED_PREFIX}store_name_crm"),
    )
    dimensions = ["issue_month", "dealer_group", "store_name_crm"]
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'total' END"
    )
    subtotals = aggregated.rollup(*dimensions).agg(level.alias("level"), *_total_aggs())
    return subtotals.select("level", *dimensions, "vehicles", "amount")


def origin_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a billing cube by origin, destination state and model year. `all_*` flags mark rolled-up dimensions."""
    aggregated = _aggregate_billing(
        Warehouse(spark, folder).read(GOLD),
        count("total_amount").alias("priced"),
        origem_chassi=chassis_origin(),
        state=nullable_match_key("ship_to_party_state"),
        model_year=col("model_year"),
    )
    grouping_flags = {
        "all_origins": "origem_chassi",
        "all_states": "state",
        "all_years": "model_year",
    }
    subtotals = aggregated.cube(*grouping_flags.values()).agg(
        *(
            (grouping(dimension) == 1).alias(flag)
            for flag, dimension in grouping_flags.items()
        ),
        *_total_aggs(),
        try_divide(F.sum("amount").cast("double"), F.sum("priced")).alias(
            "mean_amount"
        ),
    )
    return subtotals.select(
        *grouping_flags, *grouping_flags.values(), "vehicles", "amount", "mean_amount"
    )


def top_models_by_state(spark: SparkSession, folder: str, places: int = 3) -> DataFrame:
    """Return the top models by vehicle count per quarter and destination state, with their share of vehicles."""
    group_keys = ["issue_quarter", "state"]
    aggregated = _aggregate_billing(
        Warehouse(spark, folder).read(GOLD),
        issue_quarter=truncate_to_quarter("issuance_date"),
        state=nullable_match_key("ship_to_party_state"),
        material=nullable_match_key("material"),
    ).dropna(subset=["state", "material"])
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("vehicles"), desc("amount"), "material"
    )
    top_models = aggregated.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    group_totals = aggregated.groupBy(*group_keys).agg(
        F.sum("vehicles").alias("all_vehicles")
    )
    return top_models.join(group_totals, group_keys).selectExpr(
        *group_keys,
        "place",
        "material",
        "vehicles",
        "amount",
        "vehicles / all_vehicles AS share",
    )


def payment_terms_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment condition's share of a sales division's vehicles, for each month and the previous one.

    `previous_share` is 0 if the division sold only on other terms in the previous month, and null if it sold nothing.
    """
    warehouse = Warehouse(spark, folder)
    aggregated = _aggregate_billing(
        warehouse.read(GOLD),
        issue_month=truncate_to_month("issuance_date"),
        division=nullable_match_key("division"),
        payment_condition=PAYMENT_LOOKUP.vehicle_code(),
    )
    month_index = year("issue_month") * 12 + month("issue_month")

    def sum_previous_month(*partition_keys: str) -> Column:
        return F.sum("vehicles").over(
            Window.partitionBy(*partition_keys)
            .orderBy(month_index)
            .rangeBetween(-1, -1)
        )

    # Use a struct as the join key so that the join is null-safe on division.
    join_key = struct("issue_month", "division").alias("channel")
    division_totals = (
        aggregated.groupBy("issue_month", "division")
        .agg(F.sum("vehicles").alias("vehicles"))
        .select(
            join_key,
            col("vehicles").alias("all_vehicles"),
            sum_previous_month("division").alias("all_before"),
        )
    )
    lookup_entries = deduplicate_lookup_entries(
        read_lookup_entries(warehouse, [PAYMENT_LOOKUP])
    )
    payment_terms = lookup_entries.selectExpr(
        "code AS payment_condition", "label[0] AS terms"
    )
    previous_vehicles = sum_previous_month("division", "payment_condition").alias(
        "before"
    )
    mix = aggregated.select("*", join_key, previous_vehicles).join(
        division_totals, "channel"
    )
    return lookup_join(mix, payment_terms, ["payment_condition"], "channel").selectExpr(
        "issue_month",
        "division",
        "payment_condition",
        "terms",
        "vehicles",
        "amount",
        "vehicles / all_vehicles AS share",
        "coalesce(before, 0) / all_before AS previous_share",
    )


def plant_daily_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return billing per plant for every day of its active months, with month-to-date and rolling 7-day totals."""
    billing_date = col("billing_date")
    daily_totals = _aggregate_billing(
        Warehouse(spark, folder).read(GOLD),
        plant_code=PLANT_LOOKUP.vehicle_code(),
        billing_date=col("issuance_date"),
    )
    plant_months = daily_totals.groupBy(
        "plant_code", truncate_to_month(billing_date).alias("month")
    ).agg(
        map_from_entries(
            collect_list(struct(billing_date, struct("vehicles", "amount")))
        ).alias("days")
    )
    calendar = plant_months.withColumn(
        "billing_date", explode(sequence("month", last_day("month")))
    )
    day_entry = try_element_at("days", billing_date)
    zero_filled = calendar.withColumns(
        {
            "vehicles": zeroifnull(day_entry["vehicles"]),
            "amount": to_money_total(day_entry["amount"]),
        }
    )

    seven_day_window = (
        Window.partitionBy("plant_code")
        .orderBy(unix_date(billing_date))
        .rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy("plant_code", "month").orderBy(
        billing_date
    )
    return zero_filled.withColumn(
        "week_vehicles", F.sum("vehicles").over(seven_day_window)
    ).select(
        "plant_code",
        billing_date,
        "vehicles",
        "amount",
        F.sum("vehicles").over(month_to_date_window).alias("month_vehicles"),
        to_money_total(F.sum("amount").over(month_to_date_window)).alias(
            "month_amount"
        ),
        "week_vehicles",
    )


def price_outliers(
    spark: SparkSession, folder: str, factor: int = 2, least_peers: int = 5
) -> DataFrame:
    """Return Gold invoices with an amount above `median * factor` or below `median / factor` for their model.

    The median covers positive amounts only. Models with fewer than `least_peers` positive amounts are skipped.
    """
    amount = col("total_amount")
    median = col("median")
    priced = (
        Warehouse(spark, folder)
        .read(GOLD)
        .select(
            "id",
            "chassis_serial_number",
            nullable_match_key("material").alias("material"),
            amount,
        )
        .dropna(subset=["material", "total_amount"])
    )
    medians = exact_median(
        priced.filter(amount > 0), ["material"], "total_amount"
    ).filter(col("count") >= least_peers)
    direction = when(amount * factor < median, "low").when(
        amount > median * factor, "high"
    )
    return (
        summary_join(priced, medians, ["material"])
        .filter(direction.isNotNull())
        .select(
            *priced.columns,
            median.cast("double").alias("median_amount"),
            col("count").alias("peers"),
            direction.alias("direction"),
        )
    )
