"""Data quality audits for raw ERP records in Bronze, including why records are excluded from Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    inline,
    isnull,
    length,
    lit,
    nullif,
    struct,
    trim,
    when,
    zeroifnull,
)

from billstrata.functions.dates import truncate_to_month
from billstrata.functions.rows import fingerprint
from billstrata.functions.text import (
    UNKNOWN_PLACEHOLDER,
    blank_to_null,
    nullable_match_key,
    is_digits,
)
from billstrata.operators.checkpoints import checkpoint
from billstrata.operators.constraints import list_violations
from billstrata.operators.gaps import find_sequence_gaps
from billstrata.operators.joins import prevent_broadcast, lookup_join
from billstrata.operators.ordered import (
    first_row_in_group,
    add_window_measures,
    row_number_in_group,
)
from billstrata.rules.identifiers import has_valid_access_key
from billstrata.rules.silver import (
    RULE_FLAGS,
    FiscalCodes,
    flag_deliveries,
    operation_code,
    silver_columns,
    tariff_code,
    filter_valid_deliveries,
)
from billstrata.sources.schemas import (
    BRONZE,
    SILVER_SOURCE_FIELDS,
    RAW_BUSINESS_FIELDS,
    SILVER,
)
from billstrata.sources.warehouse import Warehouse


def bronze_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each source file that are rejected, superseded by any later delivery or selected for Silver."""
    warehouse = Warehouse(spark, folder)
    flagged_df = flag_deliveries(warehouse.read(BRONZE), FiscalCodes.read(warehouse))
    flagged_df = flagged_df.withColumn("source_file", blank_to_null("source_file"))
    file_stats_df = flagged_df.groupBy("source_file").agg(
        F.min("dt_carga").alias("first_loaded"),
        count("*").alias("source_rows"),
        count_if(~col("valid")).alias("rejected_rows"),
    )
    selected_counts_df = (
        flagged_df.filter("valid")
        .groupBy(trim("chave_de_acesso"))
        .agg(F.max(struct("dt_carga", "id", "source_file")).alias("latest"))
        .groupBy(col("latest.source_file").alias("winning_file"))
        .count()
    )
    join_condition = col("source_file").eqNullSafe(col("winning_file"))
    return file_stats_df.join(
        prevent_broadcast(selected_counts_df), join_condition, "left"
    ).selectExpr(
        *file_stats_df.columns,
        "source_rows - rejected_rows - coalesce(count, 0) AS superseded_rows",
        "coalesce(count, 0) AS selected_rows",
        "rejected_rows / source_rows AS reject_rate",
    )


def bronze_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid deliveries superseded by a later one. `same_content` distinguishes duplicates from corrections."""
    warehouse = Warehouse(spark, folder)
    content_cols = (
        blank_to_null(field.name) if field.is_text else field.name
        for field in RAW_BUSINESS_FIELDS
    )
    deliveries_df = filter_valid_deliveries(
        warehouse.read(BRONZE), FiscalCodes.read(warehouse)
    ).select(
        "id",
        trim("chave_de_acesso").alias("chave_de_acesso"),
        "dt_carga",
        fingerprint(*content_cols).alias("content"),
    )
    # Range partitioning reads its input twice, so checkpoint first to scan the wide rows only once.
    ranked_df = add_window_measures(
        checkpoint(deliveries_df),
        ["chave_de_acesso"],
        [desc_nulls_last("dt_carga"), desc("id")],
        recency=row_number_in_group(),
        winner=first_row_in_group("id", "content"),
    )
    return ranked_df.filter("recency > 1").selectExpr(
        "id",
        "chave_de_acesso",
        "recency",
        "winner.id AS winner_id",
        "content = winner.content AS same_content",
    )


def bronze_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List cleaned Bronze values that violate Silver's not-null or length constraints and could abort a load."""
    cleaned_df = Warehouse(spark, folder).read(BRONZE).select(*silver_columns())
    return list_violations(
        cleaned_df.withColumnRenamed("id_bronze", "id"), SILVER_SOURCE_FIELDS, "id"
    )


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each Bronze text column by load month: null, blank, dash, padded and distinct counts, and max length."""
    text_cols = [field.name for field in BRONZE.fields if field.is_text]
    bronze_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .withColumn("load_month", truncate_to_month("dt_carga"))
    )
    value_counts_df = (
        bronze_df.unpivot("load_month", text_cols, "column_name", "written")
        .groupBy("load_month", "column_name", trim("written").alias("value"))
        .agg(
            count("*").alias("rows"),
            count_if(col("written") != trim("written")).alias("padded"),
        )
    )
    value = col("value")

    def sum_if(condition, count_col="rows"):
        return F.sum(when(condition, col(count_col)).otherwise(0))

    return value_counts_df.groupBy("load_month", "column_name").agg(
        F.sum("rows").alias("total_rows"),
        sum_if(value.isNull()).alias("null_rows"),
        sum_if(value == "").alias("empty_rows"),
        sum_if(value == UNKNOWN_PLACEHOLDER).alias("dash_rows"),
        sum_if(value != "", "padded").alias("padded_rows"),
        count_if(value != "").alias("distinct_values"),
        zeroifnull(F.max(length(value))).alias("max_length"),
    )


def fiscal_code_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the operation (CFOP) and tariff (NCM) codes that fail Silver validation, with the reason.

    `recoverable_rows` counts the deliveries that would become valid if the code were allowed.
    """
    warehouse = Warehouse(spark, folder)
    fiscal_codes = FiscalCodes.read(warehouse)
    code_kinds = {
        "cfop": (operation_code(), fiscal_codes.operations),
        "ncm": (tariff_code(), fiscal_codes.tariffs),
    }

    code_structs = (
        struct(
            lit(kind).alias("code_kind"),
            nullif(code, lit("")).alias("code"),
            col(f"bad_{kind}").alias("bad"),
        )
        for kind, (code, _) in code_kinds.items()
    )
    failed_rule_count = expr(" + ".join(f"int({flag})" for flag in RULE_FLAGS))
    rejected_codes_df = (
        flag_deliveries(warehouse.read(BRONZE), fiscal_codes)
        .select(failed_rule_count.alias("broken_rules"), inline(array(*code_structs)))
        .filter("bad")
        .groupBy("code_kind", "code")
        .agg(
            count("*").alias("blocked_rows"),
            count_if(col("broken_rules") == 1).alias("recoverable_rows"),
        )
    )
    operations_df, tariffs_df = (
        df.withColumn("code_kind", lit(kind)) for kind, (_, df) in code_kinds.items()
    )
    lookup_df = (
        operations_df.union(tariffs_df)
        .groupBy("code_kind", "code")
        .agg(F.max("active").alias("active"))
    )
    reason = (
        when(isnull("code"), "missing")
        .when(isnull("active"), "unknown")
        .when(~col("active"), "inactive")
        .otherwise("not_vehicle")
    )
    return lookup_join(
        rejected_codes_df, lookup_df, ["code_kind", "code"], "code"
    ).select(
        "code_kind", "code", reason.alias("reason"), "blocked_rows", "recoverable_rows"
    )


def access_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find access keys with multiple chassis or invoice numbers, which Silver silently deduplicates to one row."""
    deliveries_df = (
        Warehouse(spark, folder)
        .read(BRONZE)
        .filter(has_valid_access_key())
        .select(
            trim("chave_de_acesso").alias("chave_de_acesso"),
            nullable_match_key("chassis_serial_number").alias("chassis"),
            nullable_match_key("invoice_number").alias("invoice"),
        )
    )
    # Spark first shuffles a distinct count by key and value, which spreads a skewed key across partitions.
    key_stats_df = deliveries_df.groupBy("chave_de_acesso").agg(
        count("*").alias("deliveries"),
        count_distinct("chassis").alias("chassis_count"),
        count_distinct("invoice").alias("invoice_count"),
        expr("min(DISTINCT chassis)").alias("lowest_chassis"),
        expr("max(DISTINCT chassis)").alias("highest_chassis"),
    )
    return key_stats_df.filter("chassis_count > 1 OR invoice_count > 1")


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of invoice numbers missing from both Bronze and Silver, per issuer and series."""
    warehouse = Warehouse(spark, folder)
    group_cols = ["issuer_cnpj_number", "invoice_series"]
    bronze_df, silver_df = (
        warehouse.read(spec).select(*group_cols, "invoice_number")
        for spec in (BRONZE, SILVER)
    )
    numbers_df = (
        bronze_df.union(silver_df)
        .filter(is_digits("invoice_number", 1, up_to=9))
        .withColumn("n", trim("invoice_number").try_cast("long"))
        .select(*(blank_to_null(name).alias(name) for name in group_cols), "n")
        .dropna()
    )
    return find_sequence_gaps(numbers_df, group_cols, "n").withColumn(
        "missing_count", expr("last_missing - first_missing + 1")
    )
