"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this as a partial and a final `WindowGroupLimit`: each map task emits at most one row per
    key, so hot keys are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], recency_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `recency_cols` values for each key. Nulls rank lowest."""
    return first_per_key(df, keys, [desc_nulls_last(column) for column in recency_cols])
