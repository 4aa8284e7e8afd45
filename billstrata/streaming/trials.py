"""Dry runs of the streaming jobs, which replay a stored table as a stream into a warehouse branch.

Each `stream_*` function takes the Spark session and the warehouse directory, and returns the stream's output table.
"""

from collections.abc import Callable, Iterable
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from billstrata.operators.constraints import conform_to_schema
from billstrata.plans.ingest import FILE_RECEIPTS
from billstrata.plans.trials import AUDIT_COLUMNS
from billstrata.rules.identifiers import chassis_key
from billstrata.sources.files import FileSystemClient, escape_glob
from billstrata.sources.schemas import (
    BRONZE,
    EXTRACT_LINES,
    GOLD,
    RUN_LOG,
    SILVER,
    TableSpec,
)
from billstrata.sources.warehouse import Warehouse
from billstrata.streaming.batches import read_file_stream
from billstrata.streaming.loads import (
    stream_deliveries_to_gold,
    stream_deliveries_to_silver,
    stream_invoices_to_gold,
    stream_lines_to_bronze,
)
from billstrata.streaming.monitors import (
    DAILY_QUALITY,
    DOUBLE_BILLING_ALERTS,
    SEEN_INVOICES,
    monitor_daily_quality,
    monitor_double_billing,
)


def _get_stream_source_path(warehouse: Warehouse, spec: TableSpec) -> str:
    """Return a file stream source path for a table: its directory, or a glob that lists each of its files."""
    plain_path = warehouse.plain_path(spec)
    file_paths = [unquote(uri) for uri in warehouse.read(spec).inputFiles()]
    if warehouse.is_plain(spec) and not FileSystemClient(warehouse.spark).is_file(
        plain_path
    ):
        return escape_glob(plain_path)
    common_dir = commonprefix(file_paths or [plain_path]).rsplit("/", 1)[0]
    relative_paths = (
        escape_glob(path.removeprefix(f"{common_dir}/")) for path in file_paths
    )
    return f"{escape_glob(common_dir)}/{{{','.join(relative_paths) or '.no-files'}}}"


def _replay_as_stream(
    spark: SparkSession,
    folder: str,
    source: TableSpec,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
    without: Iterable[TableSpec] = (),
    partitions: int | None = None,
) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    branch = warehouse.branch(without=without)
    start_query(
        branch,
        read_file_stream(
            spark,
            _get_stream_source_path(warehouse, source),
            source,
            partitions=partitions,
        ),
    ).awaitTermination()
    return branch


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the extract lines into Bronze and return the ingestion receipt for each file."""
    return (
        _replay_as_stream(spark, folder, EXTRACT_LINES, stream_lines_to_bronze)
        .table(FILE_RECEIPTS)
        .read()
    )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze into Silver and return Silver without its audit columns."""
    return (
        _replay_as_stream(spark, folder, BRONZE, stream_deliveries_to_silver)
        .table(SILVER)
        .read()
        .drop(*AUDIT_COLUMNS)
    )


def read_comparable_gold(warehouse: Warehouse) -> DataFrame:
    """Read Gold without its surrogate key and audit columns, which depend on micro-batch boundaries."""
    return conform_to_schema(warehouse.table(GOLD).read(), GOLD.schema).drop(
        "id", *AUDIT_COLUMNS
    )


def stream_gold_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Silver into a new Gold table and return the labelled result."""
    return read_comparable_gold(
        _replay_as_stream(
            spark, folder, SILVER, stream_invoices_to_gold, without=(GOLD, RUN_LOG)
        )
    )


def get_current_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return each vehicle's current Bronze delivery from a Gold table maintained by `stream_deliveries_to_gold`."""
    gold_df = conform_to_schema(
        warehouse.table(GOLD).read(), GOLD.schema.add("id_bronze", LongType())
    )
    return gold_df.withColumnRenamed("dt_carga_silver", "dt_carga").select(
        chassis_key().alias("chassis"),
        "id_bronze",
        "chave_de_acesso",
        "invoice_number",
        "issuance_date",
        "ship_to_party_code",
        "total_amount",
        "dt_carga",
    )


def stream_bronze_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze through new Silver and Gold tables and return each vehicle's current invoice."""
    return get_current_deliveries(
        _replay_as_stream(
            spark, folder, BRONZE, stream_deliveries_to_gold, (SILVER, GOLD, RUN_LOG)
        )
    )


def stream_daily_quality(
    spark: SparkSession, folder: str, state_partitions: int = 8
) -> DataFrame:
    """Stream Bronze through the daily quality monitor and return the delivery counts per load date and plant."""
    branch = _replay_as_stream(
        spark, folder, BRONZE, monitor_daily_quality, (DAILY_QUALITY,), state_partitions
    )
    return branch.table(DAILY_QUALITY).read()


def stream_double_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze through the double billing monitor and return the alerts for vehicles billed twice in one day."""
    branch = _replay_as_stream(
        spark,
        folder,
        BRONZE,
        monitor_double_billing,
        without=(DOUBLE_BILLING_ALERTS, SEEN_INVOICES),
    )
    return branch.table(DOUBLE_BILLING_ALERTS).read()
