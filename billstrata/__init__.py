"""Spark ETL pipeline that loads raw ERP vehicle billing extracts through Bronze, Silver and Gold layers."""

from billstrata.errors import ConcurrentCommit, LoadAborted, MissingTable
from billstrata.plans.loads import (
    enrich_gold,
    load_gold,
    load_recent_silver,
    load_silver,
    process_all,
)
from billstrata.plans.run_log import Run, RunLog
from billstrata.session import build_session
from billstrata.sources.warehouse import Warehouse
from billstrata.views import create_views

__all__ = [
    "ConcurrentCommit",
    "LoadAborted",
    "MissingTable",
    "Run",
    "RunLog",
    "Warehouse",
    "build_session",
    "create_views",
    "enrich_gold",
    "load_gold",
    "load_recent_silver",
    "load_silver",
    "process_all",
]
