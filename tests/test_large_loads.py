"""Test that loads above the broadcast threshold produce the same results and minimize shuffles of full invoice rows."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from billstrata import LoadAborted, Warehouse
from billstrata.operators.joins import IdSet
from billstrata.operators.ordered import range_partition_id
from billstrata.plans import trials
from billstrata.plans.loads import load_silver
from billstrata.session import BROADCAST_ROWS_KEY, clone_session
from billstrata.sources.schemas import BRONZE, GOLD, SILVER
from billstrata.sources.table import FILE_TAG, Table
from tests.builders import (
    index_by,
    make_chassis_number,
    make_bronze_row,
    make_silver_row,
    make_gold_row,
    write_tables,
)

STORED, DELIVERED = range(1, 201), range(101, 401)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session whose broadcast threshold fits the lookup tables but not a load's change set."""
    return clone_session(
        spark, {BROADCAST_ROWS_KEY: "30", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables where half of the existing invoices are redelivered: even IDs in September, odd IDs in October."""

    def make_incoming_row(row_id):
        month = 9 + row_id % 2
        load_metadata = {
            "dt_carga": datetime(2024, month, 1),
            "source_file": f"{month}.txt",
        }
        return make_bronze_row(
            row_id,
            material=f"M{row_id}",
            issuance_date=date(2024, 1, 1) + timedelta(row_id % 7),
            **load_metadata,
        )

    tables = {
        BRONZE: map(make_incoming_row, DELIVERED),
        SILVER: map(make_silver_row, STORED),
        GOLD: map(make_gold_row, STORED),
    }
    return write_tables(
        tmp_path_factory.mktemp("large"),
        {spec: list(rows) for spec, rows in tables.items()},
    )


@pytest.fixture
def wide_steps(capsys):
    """Return a function listing a plan's Exchange and Sort nodes that carry full invoice rows, individually or in blocks."""

    def find_wide_nodes(df, column_pattern="material|_block"):
        df.explain("formatted")
        node_pattern = rf"^\(\d+\) (Exchange|Sort)\b.*\nInput .*\b(?:{column_pattern})#"
        return re.findall(node_pattern, capsys.readouterr().out, re.MULTILINE)

    return find_wide_nodes


@pytest.fixture
def moves(monkeypatch, wide_steps):
    """Record the `wide_steps` of each write, grouped by table."""
    nodes_by_table, original_stage = {}, Table.stage

    def stage_spy(table, rows, *args):
        nodes_by_table.setdefault(table.spec, []).append(wide_steps(rows))
        return original_stage(table, rows, *args)

    monkeypatch.setattr(Table, "stage", stage_spy)
    return nodes_by_table


@pytest.fixture
def writes(monkeypatch):
    """Record the DataFrame and output files of each write to Silver or Gold."""
    recorded_writes, original_stage = [], Table.stage

    def stage_spy(table, rows, *args):
        files = original_stage(table, rows, *args)
        if table.spec in (SILVER, GOLD):
            recorded_writes.append((rows, files))
        return files

    monkeypatch.setattr(Table, "stage", stage_spy)
    return recorded_writes


def test_backfill_shuffles_invoices_once_per_quarter(large, folder, moves):
    gold_by_chassis = index_by(
        trials.billing_backfill(large, folder),
        "chassis_serial_number",
        "material",
        "first_quarter",
    )
    assert gold_by_chassis == {
        make_chassis_number(row_id): (
            f"M{row_id}",
            date(2024, 10 if row_id % 2 else 7, 1),
        )
        for row_id in DELIVERED
    }
    assert (moves[SILVER], moves[GOLD]) == ([["Exchange"]] * 2, [["Exchange"], []] * 2)


def test_large_load_range_partitions_files_by_issuance_date(large, folder):
    warehouse = Warehouse(large, folder).branch(without=[SILVER])
    load_silver(warehouse)
    file_tags = [
        row[FILE_TAG]
        for row in warehouse.read_tagged(SILVER)
        .orderBy("issuance_date", "id_bronze")
        .collect()
    ]
    first_file_count = file_tags.count(file_tags[0])
    assert 100 < first_file_count < 200 and file_tags == [
        file_tags[0]
    ] * first_file_count + [file_tags[-1]] * (300 - first_file_count)


def test_range_partitioning_handles_skew_nulls_and_extreme_dates(spark):
    day_expr = "array(NULL, DATE '0001-01-01', DATE '1582-10-10', DATE '9999-12-31')[int(least(id % 7, 3))] AS day"
    df = spark.range(440).selectExpr(day_expr, "id")
    partitioned_df = df.withColumn("number", range_partition_id(df, 440, 11)).orderBy(
        "day", "id"
    )
    assert [row.number for row in partitioned_df.collect()] == [
        position // 40 for position in range(440)
    ]
    assert df.select(range_partition_id(df.limit(0), 0, 3)).distinct().collect() == [
        (0,)
    ]


@pytest.mark.parametrize(
    ("size", "gap"),
    [(10, 1), (400, 1), (400, 2**50)],
    ids=["few", "packed", "scattered"],
)
def test_id_set_membership_is_exact(large, size, gap):
    df = large.createDataFrame(
        [(None,), *((i * gap,) for i in range(-size, size))], "id long"
    )
    member_ids = range(-size * gap, size * gap, 2 * gap)
    id_set = IdSet.of(
        large.range(member_ids.start, member_ids.stop, member_ids.step), size
    )
    assert sorted(row.id for row in id_set.inside(df).collect()) == list(member_ids)
    assert {row.id for row in id_set.outside(df).collect()} == {
        None,
        *(row_id + gap for row_id in member_ids),
    }


@pytest.mark.parametrize("kind", ["int", "long"])
def test_sparse_id_lookup_is_exact_without_shuffling_full_rows(large, wide_steps, kind):
    member_ids = range(-1_000_000, 1_000_000, 1000)
    input_ids = [None, 0, *range(-900_000, 1_100_000, 500)]
    df = large.createDataFrame(
        [(row_id, "M") for row_id in input_ids], "id long, material string"
    )
    id_set = IdSet.of(
        large.range(member_ids.start, member_ids.stop, member_ids.step).select(
            col("id").cast(kind)
        ),
        len(member_ids),
    )
    is_member = {
        row_id: row_id is not None and row_id in member_ids for row_id in input_ids
    }
    matched_df = id_set.inside(df)
    unmatched_df = id_set.outside(df)
    flagged_df = id_set.flag(df, "held")
    assert [
        wide_steps(result_df) for result_df in (matched_df, unmatched_df, flagged_df)
    ] == [[]] * 3
    assert Counter(matched_df.collect()) == Counter(
        (row_id, "M") for row_id in input_ids if is_member[row_id]
    )
    assert Counter(unmatched_df.collect()) == Counter(
        (row_id, "M") for row_id in input_ids if not is_member[row_id]
    )
    assert Counter(flagged_df.collect()) == Counter(
        (row_id, "M", is_member[row_id]) for row_id in input_ids
    )
    assert id_set.sieve.inside(df).count() > matched_df.count()


WIDE = {"material": "IF(id = 300, repeat('X', 13), material)"}
UNDATED = {"dt_carga": "IF(id = 150, NULL, dt_carga)"}


@pytest.mark.parametrize(
    ("faults", "violation"),
    [(WIDE, "too_long"), (UNDATED, "missing"), (WIDE | UNDATED, "too_long")],
)
def test_large_load_aborts_before_writing(large, folder, moves, faults, violation):
    warehouse = Warehouse(large, folder).branch()
    # Inject synthetic schema violations.
    invalid_df = warehouse.read(BRONZE).withColumns(
        {name: expr(sql_expr) for name, sql_expr in faults.items()}
    )
    with pytest.raises(LoadAborted) as exc_info:
        load_silver(warehouse, invalid_df)
    assert (exc_info.value.violation, exc_info.value.run.counters.written_rows) == (
        violation,
        300,
    )
    assert SILVER not in moves


def test_restart_shuffles_only_written_rows(large, folder, moves):
    log_df = trials.billing_restart_after_failure(large, folder).filter(
        "procedure_name = 'load_gold'"
    )
    outcomes = index_by(
        log_df,
        "attempt",
        "execution_status",
        "inserted_rows",
        "updated_rows",
        "target_rows",
    )
    assert outcomes == {1: ("ERROR", 200, 100, 200), 2: ("SUCCESS", 200, 100, 400)}
    assert (moves[SILVER], moves[GOLD]) == (
        [["Exchange"]] * 2,
        [["Exchange"], ["Exchange"], []],
    )


def test_restart_shuffles_invoices_only_in_blocks(large, folder, writes, wide_steps):
    trials.billing_restart_after_failure(large, folder)
    assert [wide_steps(df, "material") for df, _ in writes] == [[]] * 5


def test_rerun_shuffles_deduplicated_silver_rows_once_and_no_gold_rows(
    large, folder, moves
):
    log_df = trials.billing_rerun_log(large, folder).filter(
        "attempt = 2 AND procedure_name LIKE 'load%'"
    )
    assert index_by(log_df, "procedure_name", "inserted_rows", "updated_rows") == {
        "load_silver": (0, 300),
        "load_gold": (0, 0),
    }
    assert (moves[SILVER], moves[GOLD]) == ([["Exchange"]] * 2, [["Exchange"], []])


def get_compression_codecs(files):
    footers = (pq.read_metadata(unquote(urlparse(uri).path)) for uri in files)
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_rerun_shuffles_blocks_and_writes_zstd_files(large, folder, writes, wide_steps):
    trials.billing_rerun_log(large, folder)
    assert [
        (wide_steps(df, "material"), get_compression_codecs(files))
        for df, files in writes
    ] == [([], {"ZSTD"})] * 4


def test_session_compression_codec_is_respected(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.parquet.compression.codec": "snappy"})
    assert get_compression_codecs(
        Warehouse(session, tmp_path).table(SILVER).stage(session.range(3))
    ) == {"SNAPPY"}


def test_recall_does_not_shuffle_retained_bronze_rows(large, folder, moves):
    recalled_by_id = index_by(
        trials.extract_file_recall(large, folder), "id", "layer", "replaced"
    )
    assert recalled_by_id == {
        row_id: ("bronze", row_id in STORED) for row_id in DELIVERED if row_id % 2 == 0
    }
    assert (moves[BRONZE], moves[SILVER]) == ([[]], [["Exchange"]])


EXPECTED_ACTIONS = {
    **{make_chassis_number(row_id): "kept" for row_id in STORED},
    **{
        make_chassis_number(row_id): "updated" if row_id in STORED else "inserted"
        for row_id in DELIVERED
    },
}


def test_silver_load_assigns_actions_without_shuffling_full_rows(
    large, folder, wide_steps
):
    silver_df = trials.silver_load(large, folder)
    assert wide_steps(silver_df) == []
    assert index_by(silver_df, "chassis_serial_number", "action") == EXPECTED_ACTIONS


def test_full_run_shuffles_full_rows_once_per_load(large, folder, moves, wide_steps):
    gold_df = trials.billing_full_run(large, folder)
    assert (moves[SILVER], moves[GOLD], wide_steps(gold_df)) == (
        [["Exchange"]],
        [["Exchange"], []],
        [],
    )
    assert index_by(gold_df, "chassis_serial_number", "action") == EXPECTED_ACTIONS


def test_full_run_with_block_shuffle_matches_broadcast_run(
    spark, large, folder, writes, wide_steps
):
    gold_df = trials.billing_full_run(large, folder)
    assert [wide_steps(df, "material") for df, _ in writes] == [[]] * 3
    assert sorted(gold_df.collect()) == sorted(
        trials.billing_full_run(spark, folder).collect()
    )


def test_full_run_with_sparse_ids_shuffles_full_rows_once_per_load(
    spark, large, tmp_path, moves, wide_steps
):
    existing_ids = range(100, 40_100, 100)
    incoming_ids = range(10_100, 50_100, 100)
    bronze_rows = [
        make_bronze_row(row_id, dt_carga=datetime(2024, 9, 1))
        for row_id in incoming_ids
    ]
    tables = {
        BRONZE: bronze_rows,
        SILVER: list(map(make_silver_row, existing_ids)),
        GOLD: list(map(make_gold_row, existing_ids)),
    }
    folder = write_tables(tmp_path, tables)
    gold_df = trials.billing_full_run(large, folder)
    assert (moves[SILVER], moves[GOLD], wide_steps(gold_df)) == (
        [["Exchange"]],
        [["Exchange"], []],
        [],
    )
    rows = sorted(gold_df.collect())
    assert Counter(row.action for row in rows) == {
        "kept": 100,
        "updated": 300,
        "inserted": 100,
    }
    assert rows == sorted(trials.billing_full_run(spark, folder).collect())
