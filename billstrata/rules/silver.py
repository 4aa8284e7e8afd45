"""Which Bronze deliveries Silver admits, which one of an invoice counts, and how it is cleaned."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, upper

from billstrata.functions.parsing import parse_year
from billstrata.functions.text import blank_to_null, is_blank, match_key, undotted
from billstrata.operators.constraints import first_violation
from billstrata.operators.joins import flag_listed
from billstrata.operators.latest import latest_per_key
from billstrata.operators.upsert import Offers, UpsertRule, always, if_newer
from billstrata.rules.identifiers import ACCESS_KEY_MONTH, has_access_key
from billstrata.session import built_once
from billstrata.sources.schemas import (
    BUSINESS_FIELDS,
    DELIVERED_FIELDS,
    OPERATION_CODES,
    TARIFF_CODES,
    YEAR_COLUMNS,
    Field,
    bronze_name,
)
from billstrata.sources.warehouse import Warehouse

RULE_FLAGS = (
    "bad_cfop",
    "bad_ncm",
    "no_chassis",
    "no_invoice_number",
    "no_issuance_date",
    "bad_access_key",
)

# Of an invoice's deliveries the one loaded last counts, and of those loaded together the last in Bronze.
DELIVERY_RECENCY = ("dt_carga", "id_bronze")

OVERWRITE_INVOICE = UpsertRule(
    "chave_de_acesso",
    "id_bronze",
    DELIVERY_RECENCY,
    always,
    file_order="issuance_date",
    period=ACCESS_KEY_MONTH,
)
KEEP_NEWEST_INVOICE = replace(OVERWRITE_INVOICE, replaces=if_newer)


def operation_code() -> Column:
    """An invoice's fiscal operation code, as it is looked up."""
    return match_key("cfop")


def tariff_code() -> Column:
    """A tariff code, as it is looked up."""
    return upper(undotted("ncm"))


@dataclass(frozen=True)
class FiscalCodes:
    """The two hand-kept code tables, each row as a `code` that is or isn't `active` and `admitted`."""

    operations: DataFrame
    tariffs: DataFrame

    @classmethod
    def of(cls, operations: DataFrame, tariffs: DataFrame) -> "FiscalCodes":
        """Active tariff codes are admitted, and active operation codes that are marked as vehicle operations.

        Operation codes are taken as they are listed, so a padded entry admits nothing.
        """
        active = col("ativo").eqNullSafe(1)
        vehicle = upper("cfop_car").eqNullSafe("YES")
        names = ("code", "active", "admitted")
        return cls(
            operations.select(upper("cfop"), active, active & vehicle).toDF(*names),
            tariffs.select(tariff_code(), active, active).toDF(*names),
        )

    @classmethod
    def read(cls, warehouse: Warehouse) -> "FiscalCodes":
        return cls.of(warehouse.read(OPERATION_CODES), warehouse.read(TARIFF_CODES))


def flag_deliveries(rows: DataFrame, codes: FiscalCodes) -> DataFrame:
    """Add the `RULE_FLAGS`, each true where its rule fails, and `valid`. A null value fails its rule."""
    for name, code, table in (
        ("_cfop", operation_code(), codes.operations),
        ("_ncm", tariff_code(), codes.tariffs),
    ):
        rows = flag_listed(rows, code, table.filter("admitted").select("code"), name)
    flags = {
        "bad_cfop": ~col("_cfop"),
        "bad_ncm": ~col("_ncm"),
        "no_chassis": is_blank("chassis_serial_number"),
        "no_invoice_number": is_blank("invoice_number"),
        "no_issuance_date": isnull("issuance_date"),
        "bad_access_key": ~has_access_key(),
    }
    return rows.withColumns({**flags, "valid": ~reduce(or_, flags.values())}).drop(
        "_cfop", "_ncm"
    )


def valid_deliveries(bronze: DataFrame, codes: FiscalCodes) -> DataFrame:
    """The deliveries that break no rule, unchanged."""
    return flag_deliveries(bronze, codes).filter("valid").drop("valid", *RULE_FLAGS)


def clean_text(name: str) -> Column:
    """A text column as Silver and Gold store it: trimmed, the tariff code without dots, and empty as null."""
    return nullif(undotted(name), lit("")) if name == "ncm" else blank_to_null(name)


def _clean_value(field: Field) -> Column:
    if field.name in YEAR_COLUMNS:
        return parse_year(field.name)
    return clean_text(bronze_name(field.name)) if field.is_text else col(field.name)


@built_once
def silver_columns() -> tuple[Column, ...]:
    """A Bronze row as Silver stores it, but for Silver's own id and the run's stamp."""
    return (
        col("id").alias("id_bronze"),
        *(_clean_value(field).alias(field.name) for field in BUSINESS_FIELDS),
        col("dt_carga"),
        clean_text("source_file").alias("source_file"),
    )


def delivery_violation() -> Column:
    """The `first_violation` of Silver's constraints by a valid Bronze row, found without cleaning all of it."""
    texts = {
        field.name: f"trim({bronze_name(field.name)})"
        for field in DELIVERED_FIELDS
        if field.is_text
    }
    return first_violation(
        DELIVERED_FIELDS, {**texts, "ncm": "replace(trim(ncm), '.')"}
    )


def silver_offers(
    bronze: DataFrame, codes: FiscalCodes, stamp: Sequence[Column] = ()
) -> Offers:
    """All deliveries, cleaned, as offers to Silver. The invalid ones are only counted."""
    valid = col("valid")
    # Cleaning lengthens no text, and the required texts of a valid delivery are not blank.
    raw = first_violation(
        DELIVERED_FIELDS,
        {field.name: bronze_name(field.name) for field in DELIVERED_FIELDS},
    )
    flagged = flag_deliveries(bronze, codes)
    return Offers(
        flagged,
        silver_columns(),
        stamp,
        eligible=valid,
        rejected=~valid,
        suspect=raw.isNotNull(),
    )


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The cleaned latest delivery of each access key."""
    return latest_per_key(
        deliveries.select(*silver_columns()), ["chave_de_acesso"], DELIVERY_RECENCY
    )
