"""Helpers for applying vectorized Python functions to a column in bounded-size chunks."""

from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A chunk's intermediate arrays take tens of times its size in memory, plus a few kilobytes per row.
_MAX_CHUNK_BYTES = 2 * 1024 * 1024
_MAX_CHUNK_ROWS = 2048


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of bounded size. A single value is never split, even if it exceeds the limit."""
    if len(values) > _MAX_CHUNK_ROWS or (
        len(values) > 1 and values.nbytes > _MAX_CHUNK_BYTES
    ):
        middle = len(values) // 2
        yield from iter_chunks(values[:middle])
        yield from iter_chunks(values[middle:])
    elif len(values):
        yield values


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size object along with its class, and return a function that tasks call to load it."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def map_chunks(
    column: Column,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Map a column chunk by chunk, in row order. Each task calls `make_mapper` once to create the mapping function."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            yield from map(mapper, iter_chunks(batch))
        # Release memory, because the Python worker is reused by later stages.
        mapper = batch = None
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Marked nondeterministic only to stop Catalyst from evaluating the UDF again in a filter on its result.
    return arrow_udf(map_batches, return_type).asNondeterministic()(column)
