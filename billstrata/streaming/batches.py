"""Helpers for reading a Parquet file stream and processing its micro-batches."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billstrata.operators.constraints import conform_to_schema
from billstrata.session import clone_session
from billstrata.sources.files import FileSystemClient
from billstrata.sources.schemas import TableSpec
from billstrata.sources.table import Snapshot, Table
from billstrata.sources.warehouse import Warehouse


def read_file_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob using the table's declared schema.

    The number of state store partitions is fixed to the shuffle partition count at the stream's first start, and each
    partition writes one file per batch. `partitions` sets that count for this stream only, using a cloned session.
    """
    if partitions:
        spark = clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    # By default, Spark ignores new files whose modification time is over a week older than the latest file seen.
    reader = spark.readStream.schema(spec.schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark replays the unfinished batch with the same rows and batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, table: Table, df: DataFrame) -> Snapshot:
        """Append `df` to a table idempotently. The batch ID is committed with the data so that replays are skipped."""
        base = table.snapshot()
        last_batch_key = f"last_batch_of_{self.stream_id}"
        if base.properties.get(last_batch_key, -1) >= self.number:
            return base
        return table.commit(
            base,
            add=table.stage(conform_to_schema(df, base.schema)),
            properties={last_batch_key: self.number},
        )


def get_stream_checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint directory, stored alongside the tables because it must stay in sync with them."""
    return f"{warehouse.folder}/streams/{name}"


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a named stream.

    `every` is the trigger interval, such as '1 minute'. Without it, the stream processes the available data and stops.
    """
    checkpoint_dir = get_stream_checkpoint_dir(warehouse, name)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets the batch IDs, but also assigns a new stream ID.
        stream_id = json.loads(
            FileSystemClient(warehouse.spark).read(f"{checkpoint_dir}/metadata")
        )["id"]
        process_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(on_batch)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
