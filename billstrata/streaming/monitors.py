"""Streaming data quality monitors for Bronze deliveries. Each writes its results to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, TimestampNTZType

from billstrata.functions.dates import truncate_to_day
from billstrata.functions.money import money_sum
from billstrata.functions.text import nullable_match_key
from billstrata.operators.checkpoints import checkpoint_with_metrics
from billstrata.operators.joins import filter_by_keys
from billstrata.operators.replace import upsert_by_key
from billstrata.rules.identifiers import (
    chassis_key,
    has_non_placeholder_access_key,
    has_non_placeholder_chassis,
)
from billstrata.rules.silver import FiscalCodes, flag_deliveries
from billstrata.sources.schemas import Field, TableSpec
from billstrata.sources.warehouse import Warehouse
from billstrata.streaming.batches import MicroBatch, start_stream

DAILY_QUALITY = TableSpec(
    "daily_quality",
    (
        Field("load_date", DateType()),
        Field("plant_code"),
        Field("received_rows", LongType()),
        Field("rejected_rows", LongType()),
        Field("late_rows", LongType()),
        Field("valid_amount", DecimalType(25, 2)),
    ),
)

_VEHICLE_DAY_FIELDS = (Field("chassis"), Field("issuance_date", DateType()))
_LAST_LOADED_FIELD = Field("last_loaded", TimestampNTZType())
SEEN_INVOICES = TableSpec(
    "double_billing_seen",
    (*_VEHICLE_DAY_FIELDS, Field("access_key"), _LAST_LOADED_FIELD),
)
DOUBLE_BILLING_ALERTS = TableSpec(
    "double_billing_alerts",
    (
        *_VEHICLE_DAY_FIELDS,
        Field("invoices", LongType()),
        Field("lowest_key"),
        Field("highest_key"),
        _LAST_LOADED_FIELD,
    ),
)


def monitor_daily_quality(
    warehouse: Warehouse,
    bronze: DataFrame,
    every: str | None = None,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Count received, rejected and late deliveries per load date and plant.

    Spark's state store holds one running total per date and plant, so a few `partitions` are enough at any input
    volume. Each batch upserts the totals it changed, which is idempotent. The fiscal code lookup tables are read
    once, when the stream starts.
    """
    is_valid = col("valid")
    load_date = truncate_to_day("dt_carga")
    totals_df = (
        flag_deliveries(bronze, FiscalCodes.read(warehouse))
        .groupBy(
            load_date.alias("load_date"),
            nullable_match_key("plant_code").alias("plant_code"),
        )
        .agg(
            count("*").alias("received_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            count_if(
                is_valid & (datediff(load_date, "issuance_date") > late_after_days)
            ).alias("late_rows"),
            money_sum(when(is_valid, col("total_amount"))).alias("valid_amount"),
        )
    )
    table = warehouse.table(DAILY_QUALITY)

    def upsert_totals(batch: MicroBatch) -> None:
        upsert_by_key(table, table.snapshot(), batch.rows, ["load_date", "plant_code"])

    return start_stream(
        warehouse,
        DAILY_QUALITY.name,
        totals_df,
        upsert_totals,
        every,
        output_mode="update",
    )


def monitor_double_billing(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each vehicle and issuance date with two or more distinct access keys.

    The second invoice can arrive arbitrarily late, so the full invoice history must be retained. It is stored in a
    narrow table rather than the state store, where it could never be evicted. Each batch appends to that table and
    recomputes the counts for the affected vehicles and dates.
    """
    key_columns = [field.name for field in _VEHICLE_DAY_FIELDS]
    invoices_df = bronze.filter(
        has_non_placeholder_chassis()
        & has_non_placeholder_access_key()
        & isnotnull("issuance_date")
    ).select(
        chassis_key().alias("chassis"),
        "issuance_date",
        trim("chave_de_acesso").alias("access_key"),
        "dt_carga",
    )
    alerts_table = warehouse.table(DOUBLE_BILLING_ALERTS)

    def upsert_alerts(batch: MicroBatch) -> None:
        incoming_df = batch.rows.groupBy(*key_columns, "access_key").agg(
            F.max("dt_carga").alias("last_loaded")
        )
        incoming_df, date_range = checkpoint_with_metrics(
            incoming_df, first=F.min("issuance_date"), last=F.max("issuance_date")
        )
        history_df = batch.append_once(
            warehouse.table(SEEN_INVOICES), incoming_df
        ).read()
        history_df = history_df.filter(
            col("issuance_date").between(date_range["first"], date_range["last"])
        )
        counts_df = (
            filter_by_keys(
                history_df, incoming_df.select(*key_columns).distinct(), "access_key"
            )
            .groupBy(*key_columns)
            .agg(
                count_distinct("access_key").alias("invoices"),
                F.min("access_key").alias("lowest_key"),
                F.max("access_key").alias("highest_key"),
                F.max("last_loaded").alias("last_loaded"),
            )
        )
        upsert_by_key(
            alerts_table,
            alerts_table.snapshot(),
            counts_df.filter("invoices > 1"),
            key_columns,
        )

    return start_stream(
        warehouse, DOUBLE_BILLING_ALERTS.name, invoices_df, upsert_alerts, every
    )
