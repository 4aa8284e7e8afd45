"""Which Silver invoices count as the billing of a vehicle, which one is current, and how Gold stores it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, trim, upper, when

from billstrata.operators.constraints import first_violation
from billstrata.operators.latest import latest_per_key
from billstrata.operators.upsert import Offers, UpsertRule, compare, if_changed
from billstrata.rules.identifiers import (
    CHASSIS_MODEL_YEAR,
    chassis_key,
    has_access_key,
    has_full_chassis,
    is_internal,
)
from billstrata.rules.silver import clean_text
from billstrata.session import built_once
from billstrata.sources.schemas import (
    BUSINESS_FIELDS,
    DELIVERED_FIELDS,
    YEAR_COLUMNS,
    Field,
)

# A vehicle is rewritten when another Silver row is current, or the same row was loaded again.
REWRITE_CHANGED_VEHICLE = UpsertRule(
    "chassis_serial_number",
    "id_silver",
    ("id_silver", "dt_carga_silver"),
    if_changed,
    ignore_case=True,
    file_order="issuance_date",
    period=CHASSIS_MODEL_YEAR,
)


def is_well_formed() -> Column:
    """Whether a Silver row passes Gold's format rules. Rows that don't are counted as rejected."""
    return has_full_chassis() & has_access_key() & col("issuance_date").isNotNull()


def qualifies() -> Column:
    """Whether a Silver row is well-formed and names a destination outside the company. Never null."""
    return is_well_formed() & is_internal().eqNullSafe(False)


def invoice_text() -> Column:
    """The invoice number as it is ranked. It is text, so '99' comes after '100'."""
    return upper("invoice_number")


def invoice_rank() -> Column:
    """What orders a vehicle's invoices before the row id does: the day of issue, then the invoice number."""
    return struct("issuance_date", invoice_text().alias("invoice_text"))


def gold_year(year: Column) -> Column:
    """A Silver year if it has four digits. Silver reads '0024' as 24, which Gold does not accept."""
    return when(year.between(1000, 9999), year)


def _clean_value(field: Field) -> Column:
    value = col(field.name)
    if field.name in YEAR_COLUMNS:
        return gold_year(value)
    if field.name == "invoice_number":
        return trim(value)
    return clean_text(field.name) if field.is_text else value


@built_once
def gold_columns() -> tuple[Column, ...]:
    """A Silver row as Gold stores it, but for Gold's own id, the run's stamp and the labels."""
    return (
        col("id").alias("id_silver"),
        *(_clean_value(field).alias(field.name) for field in BUSINESS_FIELDS),
        col("dt_carga").alias("dt_carga_silver"),
        clean_text("source_file").alias("source_file"),
    )


def gold_offers(silver: DataFrame, stamp: Sequence[Column] = ()) -> Offers:
    """All Silver rows, cleaned, as offers to Gold. One left out only for its destination is not rejected.

    They also carry `invoice_text` and `id_bronze`, which are stored only where a stream has added them to Gold.
    """
    columns = [*gold_columns(), invoice_text().alias("invoice_text"), "id_bronze"]
    # Cleaning lengthens no text, and turns no required text of a qualifying row into null.
    suspect = first_violation(DELIVERED_FIELDS).isNotNull()
    return Offers(
        silver,
        columns,
        stamp,
        rank=invoice_rank(),
        eligible=qualifies(),
        rejected=~is_well_formed(),
        suspect=suspect,
    )


def current_invoices(silver: DataFrame) -> DataFrame:
    """Each vehicle's latest qualifying Silver row, unchanged."""
    return latest_per_key(
        silver.filter(qualifies()), [chassis_key()], [invoice_rank(), "id"]
    )


def pending_changes(silver: DataFrame, gold: DataFrame, *columns: str) -> DataFrame:
    """What the next Gold load would do to each vehicle, with `columns` of both its `offer` and its `stored` row."""
    return compare(gold_offers(silver), gold, REWRITE_CHANGED_VEHICLE, columns)
