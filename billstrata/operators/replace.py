"""Upserts and row moves that allocate no new ids, and diffs between table versions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct
from pyspark.sql.types import StructType

from billstrata.operators.checkpoints import (
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from billstrata.operators.constraints import conform_to_schema, merge_declared_columns
from billstrata.operators.joins import IdSet, hint_join_by_size
from billstrata.sources.table import FILE_TAG, Snapshot, Table


def upsert_by_key(
    table: Table,
    base: Snapshot,
    df: DataFrame,
    keys: Sequence[str],
    properties: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Upsert `df`, which must have one row per key, into the table and commit. Key matching is null-safe.

    Only files that contain a matching key are rewritten.
    """
    df, row_count = checkpoint_with_count(conform_to_schema(df, base.schema))
    if not row_count:
        return table.commit(base, properties=properties)

    touched_files = []
    if base.files:
        key = struct(*keys)
        upsert_keys = hint_join_by_size(df.select(key.alias("_replaced")), row_count)
        key_matches = key == col("_replaced")
        matched = base.read_tagged().join(upsert_keys, key_matches, "left_semi")
        touched_files = base.tagged(
            tag for (tag,) in matched.select(FILE_TAG).distinct().collect()
        )
        df = df.unionByName(
            base.read(touched_files).join(upsert_keys, key_matches, "anti")
        )
    return table.commit(
        base,
        add=table.stage(df.hint("rebalance", *keys)),
        drop=touched_files,
        properties=properties,
    )


def move_rows(
    source: Table, target: Table, select_rows: Callable[[DataFrame], DataFrame]
) -> int:
    """Move entire rows from `source` to `target` and return the number moved. Their ids are never reused.

    `select_rows` takes the source's tagged rows and returns the unique `id` and `FILE_TAG` of those to move, plus any
    columns to add. The source commit is the commit point and records the staged files with the moved rows. If the job
    stops before the target commits those files, the next call completes the move, so no row is lost or duplicated.
    """
    base = source.snapshot()
    move_property = f"moved_to_{target.spec.name}"
    _apply_pending_move(target, base.properties.get(move_property))
    selected, metrics = checkpoint_with_metrics(
        select_rows(base.read_tagged()), size=count("*"), tags=collect_set(FILE_TAG)
    )
    if metrics["size"]:
        touched_files = base.tagged(metrics["tags"])
        ids = IdSet.of(selected.select("id"), metrics["size"])
        df = base.read(touched_files)
        moved = ids.inside(df).join(
            hint_join_by_size(selected.drop(FILE_TAG), metrics["size"]), "id"
        )
        remaining = ids.outside(df)
        move = {
            "name": uuid4().hex,
            "files": target.stage(moved),
            "schema": moved.schema.jsonValue(),
        }
        source.commit(
            base,
            source.stage(remaining),
            touched_files,
            properties={move_property: move, "last_id": base.last_id()},
        )
        _apply_pending_move(target, move)
    return metrics["size"]


def _apply_pending_move(target: Table, move: Mapping[str, Any] | None) -> None:
    if move and (base := target.snapshot()).properties.get("last_move") != move["name"]:
        schema = merge_declared_columns(
            base.schema, StructType.fromJson(move["schema"]).toNullable()
        )
        target.commit(
            base,
            add=move["files"],
            schema=schema,
            properties={"last_move": move["name"]},
        )


def find_changed_rows(
    previous_files: Iterable[str], snapshot: Snapshot, columns: Sequence[Column | str]
) -> DataFrame:
    """Return the distinct values of `columns` whose row count differs between `previous_files` and `snapshot`.

    Data files are immutable, so files present in both versions are skipped.
    """
    old_files = set(previous_files)
    new_files = set(snapshot.files)
    removed = snapshot.read(sorted(old_files - new_files)).select(
        *columns, lit(-1).alias("_sign")
    )
    added = snapshot.read(sorted(new_files - old_files)).select(
        *columns, lit(1).alias("_sign")
    )
    col_names = added.columns[:-1]
    return (
        removed.union(added)
        .groupBy(*col_names)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
        .select(*col_names)
    )
