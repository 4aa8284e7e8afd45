"""The warehouse's tables for people who write SQL."""

from contextlib import suppress

from billstrata.errors import MissingTable
from billstrata.plans.run_log import RunLog
from billstrata.rules.labels import LOOKUPS
from billstrata.sources.schemas import (
    BRONZE,
    GOLD,
    OPERATION_CODES,
    RUN_LOG,
    SILVER,
    TARIFF_CODES,
)
from billstrata.sources.warehouse import Warehouse


def create_views(warehouse: Warehouse) -> None:
    """Give the three layers, the lookups and the run log temporary views under their own names, where they exist.

    A view keeps showing the version that was current when it was created. Call again to see later loads.
    """
    for spec in (
        BRONZE,
        SILVER,
        GOLD,
        OPERATION_CODES,
        TARIFF_CODES,
        *(lookup.table for lookup in LOOKUPS),
    ):
        with suppress(MissingTable):
            warehouse.read(spec).createOrReplaceTempView(spec.name)
    RunLog(warehouse).read().createOrReplaceTempView(RUN_LOG.name)
