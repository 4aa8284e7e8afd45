"""Publish warehouse tables under stable names in the Spark catalog, for clients that do not use this library.

Each table is exposed as a permanent, plain SQL view over the files of its current version. Publishing copies no
data, and replacing a view is atomic: a client sees either the previous version or the new one.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from os.path import commonprefix
from urllib.parse import urlsplit

from billstrata.plans.export import GOLD_EXPORT
from billstrata.plans.run_log import RunLog
from billstrata.sources.files import group_by_partition_root, escape_glob
from billstrata.sources.schemas import GOLD, RUN_LOG, SILVER
from billstrata.sources.table import Snapshot
from billstrata.sources.warehouse import Warehouse


def publish_views(warehouse: Warehouse, database: str) -> list[str]:
    """Create or update views over the current snapshots of Silver, Gold, the run log and the export, if any.

    Returns the view names. The database is created if missing, and a layer that does not exist yet gets an empty view.
    """
    spark = warehouse.spark
    snapshots = {spec.name: warehouse.table(spec).snapshot() for spec in (SILVER, GOLD)}
    snapshots[RUN_LOG.name] = RunLog(warehouse).folded()
    if (export := warehouse.table(GOLD_EXPORT).snapshot()).exists:
        snapshots[GOLD_EXPORT.name] = export
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(f'{warehouse.folder}/published')}"
    )
    for name, snapshot in snapshots.items():
        view = f"{_quote_identifier(database)}.{name}"
        ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(f"{ddl_command} VIEW {view} AS {_build_snapshot_query(snapshot)}")
    return [f"{database}.{name}" for name in snapshots]


@contextmanager
def refreshing_views(warehouse: Warehouse, database: str) -> Iterator[None]:
    """Publish the views before and after the enclosed jobs, whether they succeed or fail."""
    publish_views(warehouse, database)
    try:
        yield
    finally:
        publish_views(warehouse, database)


def _build_snapshot_query(snapshot: Snapshot) -> str:
    """Build a query that returns exactly the snapshot's rows and schema. Columns missing from the files are null."""

    def build_select(relation: str) -> str:
        file_columns = snapshot.spark.sql(f"SELECT * FROM {relation}").columns
        column_exprs = (
            (
                (
                    _quote_identifier(column.name)
                    if column.name in file_columns
                    else "NULL"
                ),
                column,
            )
            for column in snapshot.schema
        )
        casts = (
            f"CAST({expr} AS {column.dataType.simpleString()}) {_quote_identifier(column.name)}"
            for expr, column in column_exprs
        )
        return f"SELECT {', '.join(casts)} FROM {relation}"

    return " UNION ALL ".join(
        map(build_select, list(_iter_parquet_relations(snapshot)) or ["range(0)"])
    )


def _iter_parquet_relations(snapshot: Snapshot) -> Iterator[str]:
    """Yield one Parquet relation per file system and partition root, as a glob that lists each of its files."""
    for root, paths in group_by_partition_root(
        snapshot.files, snapshot.schema.names
    ).items():
        options = "'mergeSchema' = 'true'" + (
            f", 'basePath' = {_quote_literal(root)}" if root else ""
        )
        for _, fs_paths in groupby(sorted(paths), lambda path: urlsplit(path)[:2]):
            files = list(fs_paths)
            folder = commonprefix(files).rpartition("/")[0]
            names = ",".join(
                escape_glob(path.removeprefix(f"{folder}/")).replace(",", r"\,")
                for path in files
            )
            yield f"parquet.{_quote_identifier(f'{escape_glob(folder)}/{{{names}}}')} WITH ({options})"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
