"""Quarantine Bronze records that fail Silver validation so that they can be corrected at the source."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from billstrata.operators.constraints import conform_to_schema
from billstrata.rules.silver import RULE_FLAGS, FiscalCodes, flag_deliveries
from billstrata.sources.schemas import BRONZE, Field, TableSpec
from billstrata.sources.warehouse import Warehouse

BRONZE_QUARANTINE = TableSpec(
    "bronze_quarantine",
    (*BRONZE.fields, *(Field(flag, BooleanType()) for flag in RULE_FLAGS)),
)


def quarantine_rejects(warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine with the records that fail the current rules, with all columns and one flag per rule.

    The table is rebuilt rather than appended to, because a new code in a lookup table can make old records valid.
    """
    table = warehouse.table(BRONZE_QUARANTINE)
    base = table.snapshot()
    rejected_df = flag_deliveries(
        warehouse.read(BRONZE), FiscalCodes.read(warehouse)
    ).filter("NOT valid")
    return table.commit(
        base,
        add=table.stage(conform_to_schema(rejected_df, base.schema)),
        drop=base.files,
    ).read()
