"""Aggregation helpers for invoice amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL_TYPE = "decimal(25,2)"


def to_money_total(amount: Column) -> Column:
    """Cast the amount to the decimal type that all reports use for totals, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str = "total_amount") -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return to_money_total(F.sum(amount))
