"""Read-only previews of individual load steps, run against the stored tables to trace where a value comes from.

They apply the same rules as the loads. Every function takes the Spark session and the warehouse folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from billstrata.functions.dates import seconds_between
from billstrata.functions.parsing import parse_year
from billstrata.operators.constraints import conform_to_schema, merge_declared_columns
from billstrata.operators.upsert import assign_surrogate_ids, plan_upsert
from billstrata.plans.run_log import RunLog
from billstrata.rules.gold import (
    get_latest_invoices,
    gold_columns,
    clean_gold_year,
    is_well_formed,
    is_gold_eligible,
)
from billstrata.rules.identifiers import (
    chassis_origin,
    has_valid_access_key,
    has_full_length_chassis,
)
from billstrata.rules.labels import (
    DEALER_LOOKUP,
    DIVISION_LOOKUP,
    PAYMENT_LOOKUP,
    PLANT_LOOKUP,
    PROPOSED_PREFIX,
    LabelBook,
    Lookup,
    has_label_changes,
)
from billstrata.rules.silver import (
    SILVER_OVERWRITE_RULE,
    RULE_FLAGS,
    FiscalCodes,
    clean_text,
    flag_deliveries,
    get_latest_deliveries,
    silver_columns,
    build_silver_upsert_source,
    filter_valid_deliveries,
)
from billstrata.sources.schemas import (
    BRONZE,
    BUSINESS_FIELDS,
    COUNTER_COLUMNS,
    GOLD,
    SILVER,
    YEAR_COLUMNS,
)
from billstrata.sources.warehouse import Warehouse


def text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text columns of every Bronze row, cleaned as they would be stored in Silver."""
    cleaned_df = Warehouse(spark, folder).read(BRONZE).select(*silver_columns())
    return cleaned_df.select(
        "id_bronze", *(field.name for field in BUSINESS_FIELDS if field.is_text)
    )


def year_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw value of Bronze's year columns with its count and its parsed Silver and Gold values."""
    years_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .unpivot([], list(YEAR_COLUMNS), "column_name", "written")
    )
    counts_df = years_df.groupBy("column_name", "written").agg(
        count("*").alias("deliveries")
    )
    return counts_df.withColumns(
        {
            "silver_year": parse_year("written"),
            "gold_year": clean_gold_year(parse_year("written")),
        }
    )


def code_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw tariff code (NCM) in Bronze with its count and its normalized value."""
    counts_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .groupBy("ncm")
        .agg(count("*").alias("deliveries"))
    )
    return counts_df.withColumn("stored_ncm", clean_text("ncm"))


def _read_flagged_bronze(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    return flag_deliveries(warehouse.read(BRONZE), FiscalCodes.read(warehouse))


def admitted_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze records whose fiscal operation code (CFOP) is an active vehicle operation."""
    return (
        _read_flagged_bronze(spark, folder).filter("NOT bad_cfop").select("id", "cfop")
    )


def admitted_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze records whose tariff code (NCM) is active."""
    return _read_flagged_bronze(spark, folder).filter("NOT bad_ncm").select("id", "ncm")


def reject_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Bronze records that fail each Silver validation rule. A record can fail several rules."""
    counts_df = _read_flagged_bronze(spark, folder).agg(
        *(count_if(flag).alias(flag) for flag in RULE_FLAGS)
    )
    return counts_df.unpivot([], list(RULE_FLAGS), "rule", "deliveries")


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the Silver load writes: the latest valid record for each access key, cleaned."""
    warehouse = Warehouse(spark, folder)
    return get_latest_deliveries(
        filter_valid_deliveries(warehouse.read(BRONZE), FiscalCodes.read(warehouse))
    )


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate id that the next Silver load would assign to each new invoice."""
    warehouse = Warehouse(spark, folder)
    base = warehouse.table(SILVER).snapshot()
    plan = plan_upsert(
        base,
        build_silver_upsert_source(warehouse.read(BRONZE), FiscalCodes.read(warehouse)),
        SILVER_OVERWRITE_RULE,
    )
    return assign_surrogate_ids(plan).select(
        "id", "version.id_bronze", "version.dt_carga"
    )


def gold_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver rows that the Gold load counts as rejected, flagged with the format rules they fail."""
    malformed_df = Warehouse(spark, folder).read(SILVER).filter(~is_well_formed())
    return malformed_df.select(
        "id", "chassis_serial_number", "chave_de_acesso"
    ).withColumns(
        {
            "bad_chassis": ~has_full_length_chassis(),
            "bad_access_key": ~has_valid_access_key(),
        }
    )


def gold_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed Silver rows excluded from Gold for an internal or missing destination.

    These rows are not counted as rejected.
    """
    excluded_df = (
        Warehouse(spark, folder)
        .read(SILVER)
        .filter(is_well_formed() & ~is_gold_eligible())
    )
    return excluded_df.select(
        "id", "chassis_serial_number", "ship_to_party_code", "total_amount"
    )


def gold_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the Gold load selects: the latest eligible invoice for each vehicle, cleaned."""
    return get_latest_invoices(Warehouse(spark, folder).read(SILVER)).select(
        *gold_columns()
    )


def ensure_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold conformed to the enriched schema, before any labels are applied."""
    gold_snapshot = Warehouse(spark, folder).table(GOLD).snapshot()
    return conform_to_schema(
        gold_snapshot.read(), merge_declared_columns(gold_snapshot.schema, GOLD.schema)
    )


def _preview_lookup(spark: SparkSession, folder: str, lookup: Lookup) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    label_columns = (
        col(f"{PROPOSED_PREFIX}{name}").alias(name) for name in lookup.labels
    )
    proposed_df = LabelBook.read(warehouse, (lookup,)).propose(warehouse.read(GOLD))
    return proposed_df.select(
        "id",
        lookup.gold_code,
        *label_columns,
        has_label_changes(lookup.labels).alias("changed"),
    )


def enrich_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's store and dealer group after the dealer lookup, with a `changed` flag."""
    return _preview_lookup(spark, folder, DEALER_LOOKUP)


def enrich_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's payment terms after the payment lookup, with a `changed` flag."""
    return _preview_lookup(spark, folder, PAYMENT_LOOKUP)


def enrich_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's plant name after the plant lookup, with a `changed` flag."""
    return _preview_lookup(spark, folder, PLANT_LOOKUP)


def enrich_division(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's division name after the division lookup, with a `changed` flag."""
    return _preview_lookup(spark, folder, DIVISION_LOOKUP)


def origin_class(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each vehicle as imported or domestic."""
    gold_df = Warehouse(spark, folder).read(GOLD)
    return gold_df.select(
        "id", "chassis_serial_number", chassis_origin().alias("origem_chassi")
    )


def run_log_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's current status, start and end times, duration in whole seconds, and counters."""
    duration = seconds_between(col("started_at"), col("finished_at")).alias(
        "execution_duration_seconds"
    )
    runs_df = RunLog(Warehouse(spark, folder)).read()
    return runs_df.select(
        "id_execution",
        "execution_status",
        "started_at",
        "finished_at",
        duration,
        *COUNTER_COLUMNS,
    )
