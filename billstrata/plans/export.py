"""Export Gold for reporting users, partitioned by issue month."""

import re
from datetime import date
from urllib.parse import unquote

from pyspark.sql.functions import col

from billstrata.functions.dates import date_literal, truncate_to_month
from billstrata.functions.rows import fingerprint
from billstrata.operators.replace import find_changed_rows
from billstrata.sources.schemas import GOLD, TableSpec
from billstrata.sources.table import Snapshot
from billstrata.sources.warehouse import Warehouse

GOLD_EXPORT = TableSpec("gold_by_month", GOLD.fields)

_MONTH_PARTITION_PATTERN = re.compile(r"/issue_month=([^/]+)/[^/]+$")


def export_gold(warehouse: Warehouse) -> dict[date, str]:
    """Refresh the export from Gold and return each month's action: created, replaced, removed or kept.

    The export records which Gold files it was built from, and only partitions whose rows have changed since then are
    rewritten. All changes are committed atomically, so an interrupted refresh is invisible to readers and safe to
    retry. Partitions that became empty are dropped in the same commit.
    """
    table = warehouse.table(GOLD_EXPORT)
    gold = warehouse.snapshot(GOLD)
    base = table.snapshot()
    months_before, changed_months = set(get_month_partition_paths(base)), set()
    export_df = gold.read().withColumn(
        "issue_month", truncate_to_month("issuance_date")
    )
    if base.exists:
        changed_months = _find_changed_months(base.properties["gold_files"], gold)
        export_df = export_df.filter(
            col("issue_month").isin(*map(date_literal, changed_months))
        )

    # Rebalance to avoid small files within each month and to split large months across several tasks.
    staged_files = table.stage(
        export_df.hint("rebalance", "issue_month"), partition_by="issue_month"
    )
    stale_files = [
        uri for uri in base.files if _parse_partition_month(uri) in changed_months
    ]
    new_snapshot = table.commit(
        base, staged_files, stale_files, gold.schema, {"gold_files": gold.files}
    )

    months_after = set(get_month_partition_paths(new_snapshot))
    actions = {
        month: "replaced" if month in changed_months else "kept"
        for month in months_before & months_after
    }
    actions |= dict.fromkeys(months_after - months_before, "created") | dict.fromkeys(
        months_before - months_after, "removed"
    )
    return dict(sorted(actions.items()))


def get_month_partition_paths(snapshot: Snapshot) -> dict[date, str]:
    """Map each month of an export snapshot to its partition directory, which any Parquet reader can read directly."""
    return {
        _parse_partition_month(uri): unquote(uri.rsplit("/", 1)[0])
        for uri in snapshot.files
    }


def _parse_partition_month(uri: str) -> date:
    return date.fromisoformat(_MONTH_PARTITION_PATTERN.search(uri).group(1))


def _find_changed_months(previous_gold_files: list[str], gold: Snapshot) -> set[date]:
    columns = [
        truncate_to_month("issuance_date").alias("issue_month"),
        fingerprint(*gold.schema.names).alias("content"),
    ]
    changed_df = find_changed_rows(previous_gold_files, gold, columns)
    return {month for (month,) in changed_df.select("issue_month").distinct().collect()}
