"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest

from billstrata.operators.ordered import add_window_measures, sum_after, sum_before


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` and `count` of each group's non-null values, averaging the middle two for an even count.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This instead counts each
    distinct value, then selects the values that have at most half of the group on either side.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_equal"))
    )
    below = col("_below")
    equal = col("_equal")
    above = col("_above")
    cumulative = add_window_measures(
        value_counts,
        keys,
        [value_col],
        _below=sum_before(equal),
        _above=sum_after(equal),
    )
    total = below + equal + above
    return (
        cumulative.filter(2 * greatest(below, above) <= total)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"), F.max(total).alias("count"))
    )
