"""Forecast the number of vehicles billed per month for each vehicle model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from billstrata.functions.dates import months_since
from billstrata.functions.text import nullable_match_key
from billstrata.operators.checkpoints import checkpoint_with_metrics
from billstrata.sources.schemas import GOLD
from billstrata.sources.warehouse import Warehouse

FORECAST_FROM = date(2024, 7, 1)

# Fit trends over one full year so that each season is represented once.
_TREND_MONTHS = 12
# Prior standard deviation of a vehicle model's monthly growth around market growth, as a fraction of its volume.
_GROWTH_SPREAD = 0.01


def forecast_demand(
    gold: DataFrame, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast monthly demand from `first_month` for each material billed before then, alongside actuals from Gold.

    A linear trend is fitted to each material's previous year. Slopes of low-volume materials are mostly sampling
    noise, so slopes are shrunk towards overall market growth, with stronger shrinkage at lower volumes.
    """
    month = col("month")
    vehicles = col("vehicles")
    in_trend_window = month.between(-_TREND_MONTHS, -1)
    volume, moment = (
        zeroifnull(F.sum(when(in_trend_window, value)))
        for value in (vehicles, vehicles * month)
    )
    monthly_df, market_metrics = checkpoint_with_metrics(
        gold.groupBy(
            nullable_match_key("material").alias("material"),
            months_since(first_month, "issuance_date").alias("month"),
        )
        .agg(count("*").alias("vehicles"))
        .dropna(),
        start=F.min(month),
        volume=volume,
        moment=moment,
    )

    # Least-squares fit over `history_months`. Months with no vehicles count as zero and do not affect the sums.
    history_months = max(1, min(_TREND_MONTHS, -(market_metrics["start"] or 0)))
    mean_month = -(history_months + 1) / 2
    sum_of_squares = history_months * (history_months**2 - 1) / 12 or 1
    market_growth = (
        (market_metrics["moment"] / market_metrics["volume"] - mean_month)
        * history_months
        / sum_of_squares
        if market_metrics["volume"]
        else 0.0
    )

    level = volume / history_months
    raw_slope = (moment - mean_month * volume) / sum_of_squares
    signal_to_noise = _GROWTH_SPREAD**2 * level * sum_of_squares
    slope = (signal_to_noise * raw_slope + market_growth * level) / (
        signal_to_noise + 1
    )
    forecasts = (
        struct(
            add_months(lit(first_month.replace(day=1)), month_offset).alias(
                "forecast_month"
            ),
            zeroifnull(F.sum(when(month == month_offset, vehicles))).alias(
                "actual_vehicles"
            ),
            greatest(level + slope * (month_offset - mean_month), lit(0.0)).alias(
                "forecast_vehicles"
            ),
        )
        for month_offset in range(horizon_months)
    )
    return (
        monthly_df.groupBy("material")
        .agg(F.min(month).alias("start"), array(*forecasts).alias("forecasts"))
        .filter("start < 0")
        .select("material", inline("forecasts"))
    )


def model_demand_forecast(
    spark: SparkSession, folder: str, first_month: date = FORECAST_FROM
) -> DataFrame:
    """Return three months of forecasts and actuals per vehicle model, fitted only on data before `first_month`."""
    return forecast_demand(Warehouse(spark, folder).read(GOLD), first_month)
