"""A join that shuffles wide rows as compressed columnar blocks.

In Spark's row-based shuffle, an invoice takes several times its size on disk. Rows with the same target partition
are therefore packed together in columnar format, where repeated values compress well.

Functions that run on executors are nested, so that executors need NumPy and PyArrow but not this package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

# Approximate number of bytes a task buffers before packing its rows into one block per partition.
_MAX_BUFFER_BYTES = 64 * 1024 * 1024
# Maximum number of joined rows per batch returned to Spark.
_BATCH_ROWS = 10_000


def pack_rows(
    df: DataFrame, partition_col: str, gathered_bytes: int = _MAX_BUFFER_BYTES
) -> DataFrame:
    """Pack rows by the int column `partition_col`, returning that column and `_block`, a compressed Arrow stream."""

    def dictionary_encode(column: pa.Array) -> pa.Array:
        """Dictionary-encode low-cardinality string and decimal columns using the smallest index type."""
        if not (pa.types.is_string(column.type) or pa.types.is_decimal(column.type)):
            return column
        encoded = column.dictionary_encode()
        if 2 * len(encoded.dictionary) > len(column):
            return column
        index_type = pa.from_numpy_dtype(np.min_scalar_type(len(encoded.dictionary)))
        return pa.DictionaryArray.from_arrays(
            encoded.indices.cast(index_type), encoded.dictionary
        )

    def serialize_block(table: pa.Table) -> bytes:
        columns = [
            dictionary_encode(column.combine_chunks()) for column in table.columns
        ]
        table, sink = pa.table(columns, table.column_names), pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
            stream, table.schema
        ) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()

    def split_into_blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        partition_ids = table[partition_col].to_numpy()
        payload = table.drop_columns(partition_col).combine_chunks()
        order = np.argsort(partition_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            yield pa.record_batch(
                {
                    partition_col: partition_ids[indices[:1]],
                    "_block": [serialize_block(payload.take(indices))],
                }
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= gathered_bytes:
                yield from split_into_blocks(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from split_into_blocks(pa.Table.from_batches(buffer))

    return df.mapInArrow(pack, f"`{partition_col}` int, _block binary")


def packed_join(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    key: str,
    partition_col: str,
    num_partitions: int,
    once: bool = False,
) -> DataFrame:
    """Inner join `wide_df` and `narrow_df` on `key` and `partition_col`, dropping `partition_col` from the result.

    `partition_col` is an int in [0, `num_partitions`) that sets each row's output partition. A task holds its
    partition's narrow rows and compressed wide rows in memory, so the caller must keep partition sizes bounded.
    With `once`, each key yields at most one row per partition.
    """
    wide_cols = [name for name in wide_df.columns if name != partition_col]
    narrow_cols = [
        name for name in narrow_df.columns if name not in (key, partition_col)
    ]

    def deserialize_block(block: bytes) -> pa.Table:
        table = (
            pa.ipc.open_stream(pa.CompressedInputStream(pa.BufferReader(block), "zstd"))
            .read_all()
            .combine_chunks()
        )
        columns = (column.chunk(0) for column in table.columns)
        decoded = [
            (
                column.dictionary_decode()
                if pa.types.is_dictionary(column.type)
                else column
            )
            for column in columns
        ]
        return pa.table(decoded, table.column_names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide_blocks, narrow_blocks = [], []
        for batch in batches:
            for is_wide, block in zip(
                batch["_wide"].to_pylist(), batch["_block"].to_pylist()
            ):
                (wide_blocks if is_wide else narrow_blocks).append(block)
        if not narrow_blocks:
            return
        build_table = (
            pa.concat_tables(map(deserialize_block, narrow_blocks))
            .sort_by(key)
            .combine_chunks()
        )
        build_keys = build_table[key].to_numpy()
        seen = np.zeros(len(build_table), bool)
        for probe_table in map(deserialize_block, wide_blocks):
            start, end = (
                np.searchsorted(build_keys, probe_table[key].to_numpy(), side)
                for side in ("left", "right")
            )
            left_idx = np.repeat(np.arange(len(probe_table)), end - start)
            right_idx = (
                np.arange(len(left_idx)) + (end - np.cumsum(end - start))[left_idx]
            )
            if once:
                key_starts, first_matches = np.unique(
                    start[left_idx], return_index=True
                )
                new_matches = first_matches[~seen[key_starts]]
                left_idx, right_idx, seen[key_starts] = (
                    left_idx[new_matches],
                    right_idx[new_matches],
                    True,
                )
            columns = [
                *probe_table.take(left_idx).columns,
                *build_table.take(right_idx).select(narrow_cols).columns,
            ]
            yield from pa.table(columns, [*wide_cols, *narrow_cols]).to_batches(
                _BATCH_ROWS
            )

    packed_wide, packed_narrow = (
        pack_rows(side.filter(isnotnull(key)), partition_col).withColumn(
            "_wide", lit(is_wide)
        )
        for side, is_wide in ((wide_df, True), (narrow_df, False))
    )
    schema = StructType(
        [
            *(wide_df.schema[name] for name in wide_cols),
            *(narrow_df.schema[name] for name in narrow_cols),
        ]
    )
    return (
        packed_wide.union(packed_narrow)
        .repartitionById(num_partitions, partition_col)
        .mapInArrow(join, schema.toNullable())
    )
