"""DuckDB reference queries that compute each stream's expected final table from its full input."""

from billstrata.plans.duckdb_sql import (
    BRONZE_INGEST_SQL,
    MEETS_SILVER_CONSTRAINTS,
    GOLD_NON_AUDIT_COLUMNS,
    SILVER_NON_AUDIT_COLUMNS,
    build_silver_ctes,
)
from billstrata.reports.duckdb_sql import latest_invoices_from_bronze
from billstrata.rules.duckdb_sql import (
    ACCESS_KEY,
    CHASSIS,
    FLAGGED_BRONZE,
    HAS_NON_PLACEHOLDER_ACCESS_KEY,
    HAS_NON_PLACEHOLDER_CHASSIS,
    SILVER_COLUMNS,
    code,
    count_if_sql,
    latest_invoices_sql,
    sum_amount_sql,
    with_proposed_labels,
    with_label_columns,
)
from billstrata.sources.schemas import LABEL_COLUMNS

STREAM_BRONZE_INGEST_SQL = f"""
SELECT source_file, min(dt_carga) AS first_received, {count_if_sql("status = 'loaded'")} AS loaded_lines,
    {count_if_sql("status = 'bad_field_count'")} AS bad_field_count_lines,
    {count_if_sql("status = 'bad_value'")} AS bad_value_lines, {sum_amount_sql()} AS amount
FROM ({BRONZE_INGEST_SQL}) GROUP BY source_file"""

STREAM_SILVER_UPSERT_SQL = f"""
WITH fitting AS (
    SELECT * FROM bronze_billing
    WHERE id IN (SELECT id_bronze FROM (SELECT {SILVER_COLUMNS} FROM bronze_billing) WHERE {MEETS_SILVER_CONSTRAINTS})),
{build_silver_ctes("silver", "fitting", "silver_billing", "(w.dt_carga, w.id_bronze) > (s.dt_carga, s.id_bronze)")}
SELECT {SILVER_NON_AUDIT_COLUMNS} FROM silver"""

STREAM_GOLD_UPSERT_SQL = f"""
SELECT {GOLD_NON_AUDIT_COLUMNS.removeprefix("id, ")}
FROM (
    SELECT * REPLACE ({", ".join(f"new_{label} AS {label}" for label in LABEL_COLUMNS)})
    FROM {with_proposed_labels(with_label_columns(latest_invoices_sql("silver_billing")))})"""

STREAM_BRONZE_TO_GOLD_SQL = f"""
SELECT chassis, id_bronze, chave_de_acesso, invoice_number, issuance_date, ship_to_party_code, total_amount, dt_carga
FROM {latest_invoices_from_bronze("(FROM bronze_billing WHERE dt_carga IS NOT NULL)")}"""

STREAM_DAILY_QUALITY_SQL = f"""
SELECT dt_carga::DATE AS load_date, {code("plant_code")} AS plant_code, count(*) AS received_rows,
    {count_if_sql("NOT valid")} AS rejected_rows, {count_if_sql("valid AND dt_carga::DATE - issuance_date > 7")} AS late_rows,
    {sum_amount_sql("IF(valid, total_amount, NULL)")} AS valid_amount
FROM {FLAGGED_BRONZE} GROUP BY 1, 2"""

STREAM_DOUBLE_BILLING_SQL = f"""
SELECT {CHASSIS} AS chassis, issuance_date, count(DISTINCT {ACCESS_KEY}) AS invoices, min({ACCESS_KEY}) AS lowest_key,
    max({ACCESS_KEY}) AS highest_key, max(dt_carga) AS last_loaded
FROM bronze_billing WHERE issuance_date IS NOT NULL AND {HAS_NON_PLACEHOLDER_CHASSIS} AND {HAS_NON_PLACEHOLDER_ACCESS_KEY}
GROUP BY 1, 2 HAVING invoices > 1"""
