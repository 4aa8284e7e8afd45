"""Tests for versioned tables: commits, snapshot isolation, branches and maintenance."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StructType

from billstrata import ConcurrentCommit, MissingTable, Warehouse
from billstrata.operators.constraints import merge_declared_columns
from billstrata.operators.replace import find_changed_rows, upsert_by_key
from billstrata.plans.maintenance import (
    cluster_table,
    compact_table,
    list_expired_files,
)
from billstrata.sources.schemas import Field, TableSpec
from tests.builders import index_by, write_parquet_file

NOTES = TableSpec("notes", (Field("id", LongType()), Field("text")))


def make_notes_df(spark, *rows):
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in zip(*rows)], NOTES.names), NOTES.schema
    )


def append(table, *rows):
    return table.commit(
        table.snapshot(), add=table.stage(make_notes_df(table.spark, *rows).coalesce(1))
    )


def test_staged_rows_are_invisible_and_snapshots_are_immutable(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(NOTES)
    first_snapshot = append(table, (1, "a"))
    staged_files = table.stage(make_notes_df(spark, (2, "b")))
    assert index_by(table.read(), "id", "text") == {1: "a"}

    table.commit(first_snapshot, add=staged_files, drop=first_snapshot.files)
    assert index_by(Warehouse(spark, tmp_path).read(NOTES), "id", "text") == {2: "b"}
    assert index_by(first_snapshot.read(), "id", "text") == {1: "a"}


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(NOTES)

    def try_commit(writer_id):
        try:
            return table.commit(base, properties={"writer": writer_id})
        except ConcurrentCommit:
            return None

    with ThreadPoolExecutor(6) as pool:
        for version in range(1, 8):
            base = table.snapshot()
            (committed,) = filter(None, list(pool.map(try_commit, range(6))))
            assert (table.latest_version(), table.snapshot().properties) == (
                version,
                committed.properties,
            )


def test_pre_commit_hook_can_read_and_reject_candidate_snapshot(spark, tmp_path):
    def check_at_most_one_row(table_name, candidate):
        if candidate.read().count() > 1:
            raise ValueError(f"{table_name} grew too much")

    table = Warehouse(spark, tmp_path, gate=check_at_most_one_row).table(NOTES)
    append(table, (1, "a"))
    with pytest.raises(ValueError, match="notes grew"):
        append(table, (2, "b"))
    assert table.latest_version() == 1


def test_branch_does_not_modify_parent(spark, tmp_path):
    write_parquet_file(tmp_path / "notes.parquet", NOTES, [(1, "a")])
    branch = Warehouse(spark, tmp_path).branch()
    append(branch.table(NOTES), (2, "b"))
    assert branch.branch().read(NOTES).count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["notes.parquet"]
    with pytest.raises(MissingTable):
        branch.branch(without=[NOTES]).read(NOTES)


def test_upsert_by_key_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "pátio [1] 100%").table(NOTES)
    untouched_files = append(table, (1, "a")).files
    before = append(table, (2, "b"), (None, "c"), (3, "d"))
    after = upsert_by_key(
        table, before, make_notes_df(spark, (None, "C"), (2, "b"), (4, "e")), ["id"]
    )

    assert index_by(after.read(), "id", "text") == {
        1: "a",
        2: "b",
        None: "C",
        3: "d",
        4: "e",
    }
    assert set(before.files) & set(after.files) == set(untouched_files)
    assert set(
        find_changed_rows(before.files, after, ["text"]).toArrow()["text"].to_pylist()
    ) == {"c", "C", "e"}


def test_compaction_preserves_rows_and_expires_only_managed_files(spark, tmp_path):
    write_parquet_file(tmp_path / "notes.parquet", NOTES, [(1, "a")])
    table = Warehouse(spark, tmp_path).table(NOTES)
    managed_file = append(table, (2, "b")).files[-1]

    assert len(compact_table(table).files) == 1
    assert index_by(table.read(), "id", "text") == {1: "a", 2: "b"}
    assert (
        list_expired_files(table, kept_versions=1),
        list_expired_files(table, kept_versions=2),
    ) == ([managed_file], [])
    assert Path(managed_file.removeprefix("file://")).exists()


def test_clustering_writes_files_with_disjoint_ranges(spark, tmp_path, as_if_large):
    rows = [(row_id, f"{row_id * 37 % 100:02d}") for row_id in range(100)]
    write_parquet_file(tmp_path / "notes.parquet", NOTES, rows)
    clustered = cluster_table(Warehouse(spark, tmp_path).table(NOTES), "text")
    texts = [
        text
        for uri in clustered.files
        for text in pq.read_table(uri)["text"].to_pylist()
    ]
    assert (len(clustered.files), texts) == (4, sorted(text for _, text in rows))


def test_snapshot_raises_when_declared_column_is_missing(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "notes.parquet")
    with pytest.raises(ValueError, match="lack the columns text"):
        Warehouse(spark, tmp_path).table(NOTES).snapshot()


def test_schema_merge_inserts_new_columns_after_declared_predecessor(spark):
    stored_schema = StructType.fromDDL("a INT, own INT, c INT")
    declared_schema = StructType.fromDDL("a INT, b INT, c INT, d INT")
    assert merge_declared_columns(stored_schema, declared_schema).names == [
        "a",
        "b",
        "own",
        "c",
        "d",
    ]
