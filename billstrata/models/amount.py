"""Predict invoice amounts with a robust log-linear regression.

The log amount is modelled as the vehicle model's price level, plus a discount or surcharge for the sales division and
payment terms, plus a monthly trend. Data entry errors that are off by a power of ten would distort a least-squares
fit, so each invoice gets a Geman-McClure weight that decreases with its distance from the vehicle model's median.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from billstrata.functions.dates import months_since
from billstrata.functions.text import match_key
from billstrata.models.linear import FeatureSpec
from billstrata.operators.checkpoints import checkpoint_with_metrics
from billstrata.operators.joins import summary_join
from billstrata.operators.median import exact_median
from billstrata.sources.schemas import SILVER
from billstrata.sources.warehouse import Warehouse

TRAIN_BEFORE = date(2025, 1, 1)

_CATEGORICAL_COLUMNS = {
    "_material": "material",
    "_division": "division",
    "_terms": "payment_condition",
}
_FEATURES = FeatureSpec(codes=("_division", "_terms"), numbers=("_month",))
# Log distance from the material's median amount at which an invoice's weight drops to 0.25.
_WEIGHT_SCALE = 0.2
# Maximum number of months to extrapolate the trend beyond the training range.
_DRIFT_HORIZON = 12


def _add_feature_columns(invoices: DataFrame) -> DataFrame:
    categorical_features = {
        name: coalesce(match_key(column), lit(""))
        for name, column in _CATEGORICAL_COLUMNS.items()
    }
    return invoices.withColumns(
        {**categorical_features, "_month": months_since(TRAIN_BEFORE, "issuance_date")}
    )


@dataclass(frozen=True)
class AmountModel:
    """A fitted amount model. Price levels are kept in a DataFrame to scale to any number of materials."""

    levels: DataFrame
    level_count: int
    overall_level: float
    adjustment: Column
    months: tuple[int, int]

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add a `predicted_amount` column. The actual invoice amounts are not used."""
        min_month = self.months[0] - _DRIFT_HORIZON
        max_month = self.months[1] + _DRIFT_HORIZON
        features_df = _add_feature_columns(invoices).withColumn(
            "_month", least(greatest("_month", lit(min_month)), lit(max_month))
        )
        joined_df = summary_join(
            features_df, self.levels, ["_material"], size=self.level_count
        )
        prediction = exp(coalesce("_level", lit(self.overall_level)) + self.adjustment)
        return joined_df.select(*invoices.columns, prediction.alias("predicted_amount"))


def fit_amount_model(
    invoices: DataFrame, weight_scale: float = _WEIGHT_SCALE
) -> AmountModel | None:
    """Fit the model on Silver rows with a positive amount, or return None if there are none.

    The input is aggregated to one weighted row per material, division, payment terms and month before fitting.
    """
    priced_df = _add_feature_columns(invoices.filter("total_amount > 0"))
    medians_df = exact_median(priced_df, ["_material"], "total_amount").select(
        "_material", log("median").alias("_median")
    )
    offset = col("_offset")
    weight = col("_weight")
    aggregated_df, month_metrics = checkpoint_with_metrics(
        summary_join(priced_df, medians_df, ["_material"])
        .withColumn("_offset", log("total_amount") - col("_median"))
        .withColumn("_weight", (1 + (offset / weight_scale) ** 2) ** -2)
        .groupBy(*_CATEGORICAL_COLUMNS, "_month", "_median")
        .agg(
            F.sum(weight).alias("_weight"),
            (F.sum(weight * offset) / F.sum(weight)).alias("_offset"),
        ),
        first=F.min("_month"),
        last=F.max("_month"),
    )
    if month_metrics["first"] is None:
        return None

    regression = LinearRegression(
        labelCol="_offset", weightCol="_weight", solver="normal", regParam=1e-4
    )
    regression_model = regression.fit(_FEATURES.assemble(aggregated_df))
    adjustment = _FEATURES.score(
        regression_model.coefficients, regression_model.intercept
    )

    # Each median is biased by the material's mix of channels and months, so correct it with the regression residuals.
    level = F.sum(weight * (col("_median") + offset - adjustment)) / F.sum(weight)
    levels_df, level_metrics = checkpoint_with_metrics(
        aggregated_df.groupBy("_material").agg(
            level.alias("_level"), F.sum(weight).alias("_weight")
        ),
        size=count("*"),
        overall=try_divide(F.sum(weight * col("_level")), F.sum(weight)),
    )
    month_range = (month_metrics["first"], month_metrics["last"])
    return AmountModel(
        levels_df.drop("_weight"),
        level_metrics["size"],
        level_metrics["overall"],
        adjustment,
        month_range,
    )


def invoice_amount_model(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict amounts for Silver rows issued on or after `train_before`, and for older rows with no valid amount."""
    silver_df = Warehouse(spark, folder).read(SILVER)
    is_training_row = (
        (col("issuance_date") < train_before) & (col("total_amount") > 0)
    ).eqNullSafe(True)
    model = fit_amount_model(silver_df.filter(is_training_row))
    scoring_df = silver_df.filter(~is_training_row)
    predictions_df = (
        model.predict(scoring_df)
        if model
        else scoring_df.withColumn("predicted_amount", lit(None).cast("double"))
    )
    return predictions_df.select("id", "total_amount", "predicted_amount")
