"""Test shard assignment against a sequential prefix-sum reference implementation."""

import random
from collections import Counter

import pytest

from billstrata.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents_df,
    preserves_input_columns,
    add_conflicting_columns,
)


def compute_expected_shards(rows, num_shards):
    sizes = {doc_id: len((text or "").encode()) + 1 for doc_id, text in sorted(rows)}
    offset, next_slot, result = 0, Counter(), set()
    for doc_id, size in sizes.items():
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes.values()))
        result.add((doc_id, size, shard, next_slot[shard]))
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    return result


def collect_shard_assignments(sharded_df):
    return [
        tuple(row)
        for row in sharded_df.select("doc_id", "size", "shard", "slot").collect()
    ]


def generate_variable_length_rows():
    rng = random.Random(0)
    return [
        (doc_id, rng.choice([None, "", "é😀" * rng.randint(1, 80)]))
        for doc_id in rng.sample(range(-999, 9999), 600)
    ]


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_shards_match_sequential_reference(spark, as_if_large, shards):
    rows = generate_variable_length_rows()
    result = collect_shard_assignments(
        assign_shards(make_documents_df(spark, rows), shards)
    )
    assert set(result) == compute_expected_shards(rows, shards)
    sizes = [size for _, size, _, _ in result]
    for shard in {row[2] for row in result}:
        assert abs(
            sum(row[1] for row in result if row[2] == shard) - sum(sizes) / shards
        ) <= max(sizes)


def test_oversized_document_is_not_split(spark):
    result = collect_shard_assignments(
        assign_shards(
            make_documents_df(spark, [(1, "a"), (2, "b" * 3_000_000), (3, "c")]), 4
        )
    )
    assert sorted(result) == [(1, 2, 0, 0), (2, 3_000_001, 2, 0), (3, 2, 3, 0)]


def test_null_ids_and_duplicate_rows_get_distinct_slots(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(None, "a"), (None, "b"), *[(1, "a")] * 4]),
        "shard",
        "size",
    )
    sharded_df = assign_shards(docs_df, 3)
    assert set(collect_shard_assignments(sharded_df)) == {
        (1 if shard < 2 else None, 2, shard, slot)
        for shard in range(3)
        for slot in (0, 1)
    }
    assert preserves_input_columns(sharded_df)


def test_write_shards_preserves_all_documents(spark, tmp_path):
    rows = generate_variable_length_rows()
    output_dir = tmp_path / "shards"
    write_shards(make_documents_df(spark, rows), 3, str(output_dir))
    assert sorted(path.name for path in output_dir.glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written_rows = (
        spark.read.parquet(str(output_dir)).orderBy("shard", "slot").collect()
    )
    assert [(row.doc_id, row.text) for row in written_rows] == sorted(rows)


def test_empty_input(spark):
    assert not collect_shard_assignments(assign_shards(make_documents_df(spark, []), 8))
