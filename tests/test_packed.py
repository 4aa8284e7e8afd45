"""Tests for row packing and the packed join, compared against Spark's built-in join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from billstrata.operators.packed import pack_rows, packed_join


def make_keyed_df(spark, num_rows, key_expr, *columns):
    return spark.range(num_rows, numPartitions=3).selectExpr(
        f"{key_expr} AS key", "int(id % 3) AS part", *columns
    )


@pytest.mark.parametrize(
    "key", ["nullif(id % {}, 4) + 9007199254740992", "concat('é', nullif(id % {}, 4))"]
)
def test_packed_join_matches_inner_join_with_duplicate_unmatched_and_null_keys(
    spark, key
):
    left_df, right_df = make_keyed_df(spark, 200, key.format(20), "id"), make_keyed_df(
        spark, 60, key.format(14), "id AS detail"
    )
    right_df = right_df.filter("part != 1")
    expected = Counter(
        map(
            tuple,
            left_df.join(right_df, ["key", "part"])
            .select("key", "id", "detail", "part")
            .collect(),
        )
    )

    def collect_joined(deduplicate):
        joined_df = packed_join(
            left_df, right_df, "key", "part", 4, deduplicate
        ).withColumn("part", spark_partition_id())
        return list(map(tuple, joined_df.collect()))

    assert Counter(collect_joined(False)) == expected
    deduplicated = collect_joined(True)
    assert set(deduplicated) <= set(expected)
    assert sorted((key, part) for key, *_, part in deduplicated) == sorted(
        {(key, part) for key, *_, part in expected}
    )


def test_values_round_trip_unchanged(spark):
    value_exprs = [
        # The invalid UTF-8 is synthetic test data.
        "array(NULL, '', ' ação ', string(X'FF00'))[int(id % 4)]",
        "array(NULL, DATE '0001-01-01', DATE '1582-10-10', DATE '+12345-01-01')[int(id % 4)]",
        "array(NULL, double('NaN'), -0.0D, double('inf'))[int(id % 4)]",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000001'",
        "TIMESTAMP '2024-11-03 01:30:00-05:00'",
        "string(NULL)",
        "tinyint(nullif(id, 2))",
        "CAST(id - 9999999999999.99 AS decimal(15, 2))",
        "IF(id = 1, NULL, named_struct('list', array(id, NULL), 'pairs', map('a', id)))",
    ]
    left_df, right_df = (
        make_keyed_df(
            spark,
            12,
            "id",
            *(f"{expr} AS {side}{i}" for i, expr in enumerate(value_exprs)),
        )
        for side in "ab"
    )

    def collect_as_hex(df):
        return sorted(
            df.select(
                *(F.hex(col(name).cast("string")) for name in df.columns)
            ).collect()
        )

    actual_df = packed_join(left_df, right_df, "key", "part", 3)
    expected_df = left_df.join(right_df, ["key", "part"]).drop("part")
    assert (actual_df.dtypes, collect_as_hex(actual_df)) == (
        expected_df.dtypes,
        collect_as_hex(expected_df),
    )


def test_blocks_are_compact_and_flushed_incrementally(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "int(id % 2) AS part", "id", "repeat(id % 7, 100) AS text"
    )
    block_sizes = [
        len(row["_block"])
        for row in pack_rows(df, "part", gathered_bytes=1_000_000).collect()
    ]
    assert len(block_sizes) == 6 and sum(block_sizes) < 5 * 30_000


def test_low_cardinality_columns_use_about_one_byte_per_value(spark):
    value_exprs = (
        "string(pmod(hash(id), 250)) AS text",
        "CAST(pmod(hash(-id), 250) * 1234.56 AS decimal(15, 2)) AS price",
    )
    df = spark.range(30_000, numPartitions=1).selectExpr("0 AS part", *value_exprs)
    assert len(pack_rows(df, "part").first()["_block"]) < 2.2 * 30_000


@pytest.mark.parametrize("distinct", [1, 256, 257, 258])
def test_repeated_values_round_trip_unchanged(spark, distinct):
    number_expr = f"nullif(id DIV 3 % {distinct}, 0)"
    # The invalid UTF-8 is synthetic test data.
    value_exprs = (
        f"concat(string(X'FF'), {number_expr}) AS text",
        f"CAST({number_expr} / -7 AS decimal(38, 9)) AS price",
    )
    df = make_keyed_df(spark, 9000, "id", *value_exprs)
    actual_df = packed_join(df, df.select("key", "part"), "key", "part", 3)
    comparison_exprs = ("key", "hex(text)", "price")
    assert sorted(actual_df.selectExpr(*comparison_exprs).collect()) == sorted(
        df.selectExpr(*comparison_exprs).collect()
    )
