"""Approximate Bronze statistics from mergeable sketches. Each takes one scan and shuffles only partial aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from billstrata.functions.dates import truncate_to_day, truncate_to_month
from billstrata.functions.text import nullable_match_key
from billstrata.sources.schemas import BRONZE
from billstrata.sources.warehouse import Warehouse

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# The rank error of a quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the frequent-items sketch's error is below 0.2% of the total row count.
_MAX_TRACKED_ITEMS = 1500


def approx_distinct_by_load_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct invoices and vehicles by load month, for sizing Silver and Gold.

    Cumulative counts merge the monthly sketches, so the unpartitioned window sees one row per calendar month.
    """
    key_columns = {"invoices": "chave_de_acesso", "vehicles": "chassis_serial_number"}
    monthly_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .filter("dt_carga IS NOT NULL")
        .groupBy(truncate_to_month("dt_carga").alias("load_month"))
        .agg(
            count("*").alias("deliveries"),
            *(
                hll_sketch_agg(nullable_match_key(column), _HLL_BITS).alias(name)
                for name, column in key_columns.items()
            ),
        )
    )
    cumulative = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_df.select(
        "load_month",
        "deliveries",
        *(hll_sketch_estimate(name).alias(name) for name in key_columns),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative)).alias(
                f"{name}_to_date"
            )
            for name in key_columns
        ),
    )


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of issue-to-load lag in days per plant, for choosing lookback periods and closing dates."""
    percentiles = (50, 90, 99)
    lag_days = datediff(truncate_to_day("dt_carga"), "issuance_date")
    quantiles = percentile_approx(
        lag_days, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        Warehouse(spark, folder)
        .read(BRONZE)
        .filter("dt_carga IS NOT NULL AND issuance_date IS NOT NULL")
        .groupBy(nullable_match_key("plant_code").alias("plant_code"))
        .agg(
            count("*").alias("deliveries"),
            *(
                quantiles[index].alias(f"p{pct}_days")
                for index, pct in enumerate(percentiles)
            ),
            F.max(lag_days).alias("max_days"),
        )
    )


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find access keys, chassis numbers and ship-to codes that occur in about 1% or more of Bronze rows.

    These hot keys point to placeholders or excessive duplication. The threshold is 0.75%, so given the sketch's
    error, every value at or above 1% is reported and none below 0.5%.
    """
    columns = ["chave_de_acesso", "chassis_serial_number", "ship_to_party_code"]
    threshold = 0.0075
    keys_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .select(*(nullable_match_key(name).alias(name) for name in columns))
    )
    # At most 200 values can each account for 0.5% of the rows, so the top 200 includes all of them.
    sketches = (
        expr(f"approx_top_k({name}, 200, {_MAX_TRACKED_ITEMS})").alias(name)
        for name in columns
    )
    return (
        keys_df.agg(count("*").alias("all_rows"), *sketches)
        .unpivot("all_rows", columns, "column_name", "top")
        .select("all_rows", "column_name", inline("top"))
        .filter(col("item").isNotNull() & (col("count") >= threshold * col("all_rows")))
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )
