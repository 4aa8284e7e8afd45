"""Row-level comparison and hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, sha2, to_json, unhex


def changed_columns(old_alias: str, new_alias: str, columns: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the columns that differ between two aliased DataFrames.

    The comparison is exact and null-safe. The result is an empty string if no column differs.
    """
    diff_exprs = (
        f"IF({old_alias}.`{name}` <=> {new_alias}.`{name}`, NULL, '{name}')"
        for name in sorted(columns)
    )
    return expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def fingerprint(*columns: Column | str) -> Column:
    """Return the SHA-256 digest of the columns, so that 32 bytes are shuffled instead of a wide row."""
    strings = (
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    )
    return unhex(sha2(to_json(array(*strings)), 256))
