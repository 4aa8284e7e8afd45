"""Tests for the upsert operator, using a standalone table and a dict-based reference model."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from billstrata import ConcurrentCommit, LoadAborted, Warehouse
from billstrata.operators.upsert import (
    LoadMetrics,
    UpsertSource,
    UpsertRule,
    update_always,
    apply_upsert,
    if_changed,
    if_newer,
    plan_upsert,
)
from billstrata.sources.schemas import Field, TableSpec
from tests.builders import index_by, write_parquet_file

PARTS = TableSpec(
    "parts",
    (
        Field("id", LongType()),
        Field("code"),
        Field("day", LongType()),
        Field("source", LongType()),
        Field("name", width=5, required=True),
        Field("remark"),
    ),
)


def make_upsert_rule(update_condition):
    return UpsertRule(
        "code", "source", ("day", "source"), update_condition, ignore_case=True
    )


def offers(spark, rows, **conditions):
    columns = [list(column) for column in zip(*rows)]
    df = spark.createDataFrame(pa.table(columns, PARTS.names[1:5]), PARTS.schema[1:5])
    return make_upsert_source(df.withColumnRenamed("source", "id"), **conditions)


def make_upsert_source(source_df, **conditions):
    return UpsertSource(
        source_df, ["code", "day", col("id").alias("source"), "name"], **conditions
    )


def seed_parts_table(spark, data_dir, *rows_per_file):
    for index, rows in enumerate(rows_per_file):
        write_parquet_file(data_dir / "parts.parquet" / f"{index}.parquet", PARTS, rows)
    return Warehouse(spark, data_dir).table(PARTS)


@pytest.mark.parametrize(
    ("replaces", "model"),
    [
        (update_always, lambda new, old: True),
        (if_changed, tuple.__ne__),
        (if_newer, tuple.__gt__),
    ],
    ids=["always", "if_changed", "if_newer"],
)
def test_upsert_matches_reference_model(spark, tmp_path, as_if_large, replaces, model):
    rng = random.Random(3)
    all_rows = [
        (
            rng.choice("aaaaAbcdefghijklmnop"),
            rng.randrange(3),
            source_id,
            str(source_id),
        )
        for source_id in range(60)
    ]
    table, expected = Warehouse(spark, tmp_path).table(PARTS), {}
    for batch in (rng.sample(all_rows, 25), rng.sample(all_rows, 45)):
        eligible_rows = [row for row in batch if row[2] % 7]
        latest_by_code = {
            row[0].upper(): row
            for row in sorted(eligible_rows, key=lambda row: row[1:3])
        }
        updated_codes = [
            code
            for code, row in latest_by_code.items()
            if code in expected and model(row[1:3], expected[code][1][1:3])
        ]
        inserted_codes = sorted(
            latest_by_code.keys() - expected.keys(),
            key=lambda code: latest_by_code[code][1:3],
        )
        expected |= {
            code: (expected[code][0], latest_by_code[code]) for code in updated_codes
        }
        expected |= {
            code: (row_id, latest_by_code[code])
            for row_id, code in enumerate(inserted_codes, start=len(expected) + 1)
        }

        is_rejected = col("source") % 7 == 0
        upsert_source = offers(
            spark, batch, eligible=~is_rejected, rejected=is_rejected
        )
        plan = plan_upsert(table.snapshot(), upsert_source, make_upsert_rule(replaces))
        assert plan.counters == LoadMetrics(
            len(batch),
            len(latest_by_code),
            len(inserted_codes),
            len(updated_codes),
            len(batch) - len(eligible_rows),
        )
        assert index_by(apply_upsert(table, plan).read(), *PARTS.names[:5]) == dict(
            expected.values()
        )


def test_update_preserves_other_columns_and_unaffected_files(spark, tmp_path):
    first_file_rows = [(4, "a", None, 1, "old", "mine"), (5, "b", 1, 2, "b", None)]
    table = seed_parts_table(spark, tmp_path, first_file_rows, [(9, "c", 1, 3, "c")])
    base = table.snapshot()
    upsert_source = offers(
        spark, [("A", 1, 1, "new"), ("c", 1, 3, "x"), ("d", 1, 4, "d")]
    )
    plan = plan_upsert(base, upsert_source, make_upsert_rule(if_changed))
    after = apply_upsert(table, plan)

    expected = {4: ("new", "mine"), 5: ("b", None), 9: ("c", None), 10: ("d", None)}
    assert index_by(after.read(), "id", "name", "remark") == expected
    assert set(after.files) & set(base.files) == {base.files[1]}


def test_reads_full_rows_only_from_source_files_with_changes(spark, tmp_path):
    table = seed_parts_table(spark, tmp_path / "target", [(1, "a", 1, 1, "a")])
    source_snapshot = seed_parts_table(
        spark, tmp_path / "source", [(1, "a", 1, None, "a")], [(2, "b", 1, None, "b")]
    ).snapshot()
    plan = plan_upsert(
        table.snapshot(),
        make_upsert_source(source_snapshot.read_tagged()),
        make_upsert_rule(if_changed),
    )
    # Corrupt the file holding the unchanged row so that any attempt to read it fails.
    (tmp_path / "source" / "parts.parquet" / "0.parquet").write_bytes(b"spoiled")
    assert index_by(apply_upsert(table, plan).read(), "code", "id") == {"a": 1, "b": 2}


def test_task_retries_do_not_affect_metrics_or_ids(spark, tmp_path, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a worker")

    parts_df = spark.range(40, numPartitions=2).selectExpr(
        "id", "string(id % 10) AS code", "1L AS day", "'x' AS name"
    )
    table = Warehouse(spark, tmp_path).table(PARTS)
    flaky_df = parts_df.mapInArrow(fail_first_attempt, parts_df.schema)
    plan = plan_upsert(
        table.snapshot(), make_upsert_source(flaky_df), make_upsert_rule(update_always)
    )
    assert plan.counters == LoadMetrics(40, 10, 10, 0, 0)
    assert index_by(apply_upsert(table, plan).read(), "source", "id") == {
        30 + index: 1 + index for index in range(10)
    }


def test_deleted_id_is_not_reused(spark, tmp_path):
    table = seed_parts_table(
        spark, tmp_path, [(1, "a", 1, 1, "a"), (2, "b", 1, 2, "b")]
    )
    rule = make_upsert_rule(if_newer)
    ineligible_source = offers(spark, [("b", 2, 3, "b")], eligible=lit(False))
    apply_upsert(
        table,
        plan_upsert(
            table.snapshot(),
            ineligible_source,
            rule,
            withdraw=ineligible_source.source.select(rule.match_key()),
        ),
    )
    apply_upsert(
        table, plan_upsert(table.snapshot(), offers(spark, [("c", 1, 4, "c")]), rule)
    )
    assert index_by(table.read(), "code", "id") == {"a": 1, "c": 3}


@pytest.mark.parametrize(
    ("stored", "offered", "violation"),
    [
        ([], [("a", 1, 1, "ééééé"), ("b", 1, 2, "sixsix")], "too_long"),
        ([], [("a", 1, 1, "a"), ("b", 1, 2, None)], "missing"),
        ([(1, "x", 1, 1, "x"), (2, "X", 1, 2, "x")], [("a", 1, 3, "a")], "duplicate"),
        ([], [("a", 1, 1, "a"), ("b", 1, 1, "b")], "duplicate"),
    ],
    ids=[
        "too wide",
        "required value missing",
        "key stored twice",
        "source id used twice",
    ],
)
def test_constraint_violation_aborts_without_committing(
    spark, tmp_path, stored, offered, violation
):
    table = seed_parts_table(spark, tmp_path, stored)
    with pytest.raises(LoadAborted) as exc_info:
        apply_upsert(
            table,
            plan_upsert(
                table.snapshot(),
                offers(spark, offered),
                make_upsert_rule(update_always),
            ),
        )
    assert (exc_info.value.violation, table.latest_version()) == (violation, 0)


@pytest.mark.parametrize("large", [False, True])
def test_incremental_upsert_validates_only_incoming_keys_at_any_size(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    base = seed_parts_table(
        spark, tmp_path, [(1, "x", 1, 1, "x"), (2, "X", 1, 2, "x"), (3, "a", 1, 3, "a")]
    ).snapshot()
    plan = plan_upsert(
        base,
        offers(spark, [("a", 2, 4, "a"), ("b", 2, 5, "b")]),
        make_upsert_rule(if_newer),
        incremental=True,
    )
    assert plan.counters == LoadMetrics(2, 2, 1, 1, 0)
    with pytest.raises(LoadAborted, match="stored more than once"):
        plan_upsert(
            base,
            offers(spark, [("x", 2, 4, "x")]),
            make_upsert_rule(if_newer),
            incremental=True,
        )


def test_plan_from_stale_snapshot_is_not_committed(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(PARTS)
    plan = plan_upsert(
        table.snapshot(),
        offers(spark, [("a", 1, 1, "ééééé")]),
        make_upsert_rule(update_always),
    )
    table.commit(table.snapshot())
    with pytest.raises(ConcurrentCommit):
        apply_upsert(table, plan)
    assert table.snapshot().files == ()
