"""Estimate the probability that a vehicle is rebilled, which indicates how much recent Gold data may still change."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, exp, lead, lit, when

from billstrata.functions.text import nullable_match_key
from billstrata.models.linear import FeatureSpec
from billstrata.operators.checkpoints import checkpoint_with_count
from billstrata.operators.joins import summary_join
from billstrata.rules.identifiers import (
    chassis_key,
    has_non_placeholder_chassis,
    is_internal,
)
from billstrata.sources.schemas import SILVER
from billstrata.sources.warehouse import Warehouse

HORIZON_DAYS = 90

# To avoid label leakage, the last training label's 90-day window ends before the first scored invoice is issued.
TRAIN_BEFORE = date(2024, 7, 1)
SCORE_FROM = date(2024, 10, 1)
OUTCOME_KNOWN_THROUGH = date(2024, 12, 31)

# Features available on the issuance date: sales channel, fiscal operation and destination type.
_CATEGORICAL_COLUMNS = ("division", "sales_order_type", "item_category", "cfop")
_FEATURES = FeatureSpec(
    codes=(*(f"_{name}" for name in _CATEGORICAL_COLUMNS), "_internal")
)


def _add_feature_columns(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns(
        {
            **{f"_{name}": nullable_match_key(name) for name in _CATEGORICAL_COLUMNS},
            "_internal": is_internal(),
        }
    )


def label_rebilled(silver: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return rows with a non-placeholder chassis, labelled `rebilled` if billed again 1 to `horizon_days` days later."""
    invoices = silver.filter(has_non_placeholder_chassis()).withColumn(
        "chassis", chassis_key()
    )
    # Deduplicating by date limits each chassis's window partition to one row per calendar day.
    next_issuance_date = lead("issuance_date").over(
        Window.partitionBy("chassis").orderBy("issuance_date")
    )
    rebilled_df = (
        invoices.select("chassis", "issuance_date")
        .distinct()
        .withColumn(
            "rebilled", datediff(next_issuance_date, "issuance_date") <= horizon_days
        )
        .filter("rebilled")
    )
    return summary_join(invoices, rebilled_df, ["chassis", "issuance_date"]).fillna(
        {"rebilled": False}
    )


def fit_rebilling_model(labelled_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on one weighted row per feature and label combination. Return None for empty input."""
    label = col("rebilled").cast("double").alias("label")
    aggregated_df, row_count = checkpoint_with_count(
        _add_feature_columns(labelled_df).groupBy(*_FEATURES.codes, label).count()
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=1e-4
    )
    return regression.fit(_FEATURES.assemble(aggregated_df)) if row_count else None


def score_rebilling(
    model: LogisticRegressionModel | None, invoices: DataFrame
) -> DataFrame:
    """Add `risk`, the predicted rebilling probability. If `model` is None, every invoice scores 0.5."""
    log_odds = (
        _FEATURES.score(model.coefficients, model.intercept) if model else lit(0.0)
    )
    return _add_feature_columns(invoices).select(
        *invoices.columns, (1 / (1 + exp(-log_odds))).alias("risk")
    )


def rebilling_risk_model(
    spark: SparkSession,
    folder: str,
    train_before: date = TRAIN_BEFORE,
    score_from: date = SCORE_FROM,
    outcome_known_through: date = OUTCOME_KNOWN_THROUGH,
) -> DataFrame:
    """Return the rebilling risk of each recent invoice, with the actual outcome where it is already known."""
    labelled_df = label_rebilled(Warehouse(spark, folder).read(SILVER))
    issuance_date = col("issuance_date")
    model = fit_rebilling_model(labelled_df.filter(issuance_date < train_before))
    outcome = when(issuance_date <= outcome_known_through, col("rebilled"))
    return score_rebilling(
        model, labelled_df.filter(issuance_date >= score_from)
    ).select("id", outcome.alias("rebilled"), "risk")
