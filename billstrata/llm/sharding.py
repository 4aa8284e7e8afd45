"""Split a corpus into contiguous shards of roughly equal byte size using global prefix sums."""

from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    from_json,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from billstrata.llm.batches import map_chunks
from billstrata.llm.columns import unique_column_name, text_or_empty
from billstrata.operators.checkpoints import checkpoint_to_parquet


def assign_shards(docs_df: DataFrame, num_shards: int) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus 1), `shard` (zero-based) and `slot` (zero-based index within the shard).

    Rows are ordered by `doc_id`, the total byte range is split evenly, and each row goes to the shard containing its
    midpoint. A shard's size therefore differs from the mean by at most the largest row. Texts are never split, so a
    very long one can leave shards empty. A null text has size 1 and null ids sort last. Rows with the same id are
    ordered by text hash, and duplicate rows each get their own slot.

    The data is shuffled once and written to the shared checkpoint directory. Only per-partition totals and per-shard
    row counts are collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position_name = unique_column_name(docs_df, "place")
    position = col(position_name)
    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    partitioned_df = docs_df.withColumn(
        "size", octet_length(text_or_empty()).cast("long") + 1
    ).repartitionByRange(*sort_keys)
    local_position = _running_totals(col("size")).withField(
        "partition", spark_partition_id()
    )
    # Range partition boundaries are sampled, so materialise the rows to keep them consistent across later reads.
    checkpointed_df = checkpoint_to_parquet(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            position_name, local_position
        )
    )

    partition_totals = (
        checkpointed_df.groupBy(position["partition"])
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    byte_offsets = _prefix_sums(
        {partition: size for partition, size, _ in partition_totals}
    )
    row_offsets = _prefix_sums(
        {partition: row_count for partition, _, row_count in partition_totals}
    )
    doubled_midpoint = 2 * (
        _long_array_literal(byte_offsets)[position["partition"]] + position["bytes"]
    ) - col("size")
    shard_id = call_function(
        "div",
        doubled_midpoint.cast("decimal(20)") * num_shards,
        lit(2 * max(byte_offsets[-1], 1)),
    )
    sharded_df = checkpointed_df.withColumn("shard", shard_id.cast("int"))

    shard_offsets = _prefix_sums(dict(sharded_df.groupBy("shard").count().collect()))
    slot = (
        _long_array_literal(row_offsets)[position["partition"]]
        + position["row"]
        - _long_array_literal(shard_offsets)[col("shard")]
    )
    return sharded_df.withColumn("slot", slot).drop(position_name)


def write_shards(docs_df: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`."""
    assign_shards(docs_df, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _running_totals(size: Column) -> Column:
    """Return a struct of the zero-based `row` index and inclusive cumulative `bytes` within each partition."""

    def make_accumulator():
        row_count = total_bytes = 0

        def process_chunk(sizes: pa.Array) -> pa.Array:
            nonlocal row_count, total_bytes
            row_indices, cumulative_bytes = pa.array(
                range(row_count, row_count + len(sizes))
            ), pc.cumulative_sum(sizes, start=total_bytes)
            row_count, total_bytes = (
                row_count + len(sizes),
                cumulative_bytes[-1].as_py(),
            )
            return pa.StructArray.from_arrays(
                [row_indices, cumulative_bytes], ["row", "bytes"]
            )

        return process_chunk

    return map_chunks(size, make_accumulator, "row long, bytes long")


def _prefix_sums(totals: dict[int, int]) -> list[int]:
    """Return the exclusive prefix sum for each index from 0 to the largest key, followed by the grand total."""
    return list(
        accumulate(
            (totals.get(key, 0) for key in range(max(totals, default=0) + 1)), initial=0
        )
    )


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")
