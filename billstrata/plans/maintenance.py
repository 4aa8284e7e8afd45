"""Table maintenance: compaction, clustering and file retention."""

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from billstrata.sources.files import FileSystemClient
from billstrata.sources.table import Snapshot, Table


def compact_table(table: Table, min_file_bytes: int = 32 * 1024 * 1024) -> Snapshot:
    """Compact files smaller than `min_file_bytes`, which frequent small loads produce. The data is unchanged."""
    base = table.snapshot()
    fs = FileSystemClient(table.spark)
    small_files = [uri for uri in base.files if fs.size(uri) < min_file_bytes]
    if len(small_files) < 2:
        return base
    return table.commit(
        base,
        add=table.stage(base.read(small_files).hint("rebalance")),
        drop=small_files,
    )


def cluster_table(table: Table, column: str) -> Snapshot:
    """Rewrite the table so that each file holds a narrow range of `column`. The data is unchanged.

    A bulk load hash-partitions rows across files, so even a few later updates would rewrite all of them. Updates
    affect recent invoices, so once Silver and Gold are clustered by `issuance_date`, daily loads skip old files.
    """
    base = table.snapshot()
    df = base.read()
    # The hash acts as a salt, letting the rows of a heavily skewed value spread over several files.
    clustered_df = df.repartitionByRange(
        column, F.hash(*base.schema.names[:2])
    ).sortWithinPartitions(column)
    return table.commit(base, add=table.stage(clustered_df), drop=base.files)


def list_expired_files(table: Table, kept_versions: int) -> list[str]:
    """Return the files written by the table that none of its last `kept_versions` versions references.

    The library never deletes files; this list is the input for a retention job. Retain enough versions to cover the
    longest-running reader and the last version processed by the export or any stream.
    """
    if kept_versions < 1:
        raise ValueError("the current version has to be kept")
    oldest_retained = table.latest_version() - kept_versions + 1
    if oldest_retained < 2:
        return []
    # A removed file is never re-added, so checking the oldest retained version is enough.
    old_files = {
        uri
        for version in range(1, oldest_retained)
        for uri in table.snapshot(version).files
    }
    data_prefix = (
        f"{urlsplit(FileSystemClient(table.spark).uri(table.folder)).path}/data/"
    )
    return sorted(
        uri
        for uri in old_files - set(table.snapshot(oldest_retained).files)
        if urlsplit(uri).path.startswith(data_prefix)
    )
