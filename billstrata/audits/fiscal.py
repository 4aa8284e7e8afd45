"""Audits that validate fiscal access keys against invoice data. The loads only check that a key has 44 digits."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    lit,
    ltrim,
    struct,
    trim,
    when,
)

from billstrata.functions.money import to_money_total, money_sum
from billstrata.functions.text import blank_to_null
from billstrata.operators.upsert import INSERTED, UPDATED
from billstrata.rules.gold import get_pending_changes
from billstrata.rules.identifiers import (
    ACCESS_KEY_DIGITS,
    ACCESS_KEY_MONTH_SPAN,
    has_non_placeholder_access_key,
)
from billstrata.sources.schemas import GOLD, INVOICE_KEYS, SILVER
from billstrata.sources.warehouse import Warehouse

# (start position, length) of each field in the access key of a Brazilian electronic invoice (NF-e).
_ISSUER = (7, 14)
_SERIES = (23, 3)
_NUMBER = (26, 9)


def _compute_check_digit(key: str) -> Column:
    """Compute the modulo-11 check digit from the key's other digits, cycling weights 2 to 9 from the right."""
    padded_key = f"concat('00000', {key})"
    chunks = ", ".join(
        f"try_cast(substr({padded_key}, {start}, 8) AS INT)"
        for start in range(1, ACCESS_KEY_DIGITS, 8)
    )
    weighted_sum = " + ".join(
        f"eight DIV {10**position} % 10 * {position + 2}" for position in range(8)
    )
    return expr(
        f"aggregate(array({chunks}), 0L, (sum, eight) -> sum + {weighted_sum}) * 10 % 11 % 10"
    )


def access_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run `find_inconsistent_access_keys` on the Silver invoices."""
    return find_inconsistent_access_keys(Warehouse(spark, folder).read(SILVER))


def invoice_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run `find_inconsistent_access_keys` on the table of all invoice keys, which is not cleaned by any load."""
    return find_inconsistent_access_keys(Warehouse(spark, folder).read(INVOICE_KEYS))


def find_inconsistent_access_keys(invoices: DataFrame) -> DataFrame:
    """Find invoices whose well-formed key has a bad check digit or a mismatched month, issuer, series or number.

    Such a key was either mistyped or belongs to another invoice, whose row it may have overwritten. Blank columns
    do not count as mismatches, and leading zeros in the series and number are ignored.
    """
    key = col("chave_de_acesso")

    def is_numeric_mismatch(span: tuple[int, int], column: str) -> Column:
        return ltrim(key.substr(*span), lit("0")) != ltrim(
            blank_to_null(column), lit("0")
        )

    checks = {
        "bad_check_digit": key.substr(ACCESS_KEY_DIGITS, 1)
        != _compute_check_digit("chave_de_acesso").cast("string"),
        "other_month": key.substr(*ACCESS_KEY_MONTH_SPAN)
        != date_format("issuance_date", "yyMM"),
        "other_issuer": key.substr(*_ISSUER) != blank_to_null("issuer_cnpj_number"),
        "other_series": is_numeric_mismatch(_SERIES, "invoice_series"),
        "other_number": is_numeric_mismatch(_NUMBER, "invoice_number"),
    }
    return (
        invoices.filter(has_non_placeholder_access_key())
        .withColumn("chave_de_acesso", trim(key))
        .select(
            "id",
            key,
            *(
                condition.eqNullSafe(True).alias(name)
                for name, condition in checks.items()
            ),
        )
        .filter(reduce(or_, map(col, checks)))
    )


def gold_shared_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices counted under multiple vehicles after the next Gold load, with the overstated amount.

    This happens when a correction moves an invoice to another chassis, because the load never deletes the old
    vehicle. The row with the latest Silver load time is treated as correct.
    """
    warehouse = Warehouse(spark, folder)
    columns = (
        "dt_carga_silver",
        "chassis_serial_number",
        "total_amount",
        "chave_de_acesso",
    )
    source_row, target_row = (
        struct(*(f"{side}.{name}" for name in columns)) for side in ("offer", "stored")
    )
    merged_row = when(col("action").isin(INSERTED, UPDATED), source_row).otherwise(
        target_row
    )
    latest_row = F.max(struct(*columns))
    return (
        get_pending_changes(warehouse.read(SILVER), warehouse.read(GOLD), *columns)
        .select(merged_row.alias("vehicle"))
        .select("vehicle.*")
        .filter(has_non_placeholder_access_key())
        .groupBy(trim("chave_de_acesso").alias("chave_de_acesso"))
        .agg(
            count("*").alias("vehicles"),
            latest_row["chassis_serial_number"].alias("latest_chassis"),
            money_sum().alias("reported_amount"),
            to_money_total(
                money_sum() - to_money_total(latest_row["total_amount"])
            ).alias("overstated_amount"),
        )
        .filter("vehicles > 1")
    )
