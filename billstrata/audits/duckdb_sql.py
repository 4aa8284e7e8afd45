"""DuckDB SQL equivalents of the audits.

Audits that use sketches or graph traversal are tested against brute-force implementations instead.
"""

from billstrata.plans.duckdb_sql import GOLD_LOAD_CTES
from billstrata.rules.duckdb_sql import (
    ACCESS_KEY,
    CHASSIS,
    FLAGGED_BRONZE,
    GOLD_COLUMNS,
    HAS_VALID_ACCESS_KEY,
    HAS_FULL_LENGTH_CHASSIS,
    HAS_NON_PLACEHOLDER_ACCESS_KEY,
    IS_INTERNAL,
    LATEST_DELIVERY_WINDOW,
    LOOKUP_ROWS,
    GOLD_WITH_PROPOSED_LABELS,
    IS_GOLD_ELIGIBLE,
    SILVER_COLUMNS,
    TARIFF_CODE,
    IS_WELL_FORMED,
    clean_text_sql,
    code,
    count_if_sql,
    latest_invoices_sql,
    changed_columns_sql,
    is_digits_sql,
    with_validation_flags,
    latest_deliveries_sql,
    sum_amount_sql,
    month,
    trim_sql,
    with_label_columns,
)
from billstrata.sources.schemas import (
    BRONZE,
    BUSINESS_COLUMNS,
    LABEL_COLUMNS,
    RAW_BUSINESS_FIELDS,
    SILVER,
)

BRONZE_QUALITY_BY_FILE_SQL = f"""
SELECT {clean_text_sql("source_file")} AS source_file, min(dt_carga) AS first_loaded, count(*) AS source_rows,
    {count_if_sql("NOT valid")} AS rejected_rows, {count_if_sql("valid AND NOT wins")} AS superseded_rows,
    {count_if_sql("wins")} AS selected_rows, rejected_rows / source_rows AS reject_rate
FROM (SELECT *, id IN (SELECT id_bronze FROM {latest_deliveries_sql("bronze_billing")}) AS wins FROM {FLAGGED_BRONZE})
GROUP BY 1"""

_CONTENT_STRUCT_FIELDS = ", ".join(
    f"{field.name}: {clean_text_sql(field.name) if field.is_text else field.name}"
    for field in RAW_BUSINESS_FIELDS
)

BRONZE_SUPERSEDED_SQL = f"""
SELECT id, {ACCESS_KEY} AS chave_de_acesso, row_number() OVER by_key AS recency, first(id) OVER by_key AS winner_id,
    content IS NOT DISTINCT FROM first(content) OVER by_key AS same_content
FROM (SELECT *, {{{_CONTENT_STRUCT_FIELDS}}} AS content FROM {FLAGGED_BRONZE} WHERE valid)
WINDOW by_key AS ({LATEST_DELIVERY_WINDOW})
QUALIFY recency > 1"""

_UNPIVOTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT id_bronze, '{field.name}', {field.name}::VARCHAR, {field.required}, {field.width or 'NULL'} FROM clean"
    for field in SILVER.fields
    if field.name in (*BUSINESS_COLUMNS, "dt_carga", "source_file")
)

BRONZE_SCHEMA_VIOLATIONS_SQL = f"""
WITH clean AS MATERIALIZED (SELECT {SILVER_COLUMNS} FROM bronze_billing),
delivered(id, column_name, content, required, width) AS ({_UNPIVOTED_VALUES_SQL})
SELECT id, column_name, IF(content IS NULL, 'missing', 'too_long') AS violation,
    length(content)::INT AS actual_length, IF(content IS NULL, NULL, width) AS declared_length
FROM delivered WHERE (required AND content IS NULL) OR length(content) > width"""

_UNPIVOTED_BRONZE_TEXT_SQL = " UNION ALL ".join(
    f"SELECT {month('dt_carga')}, '{field.name}', {field.name}, {trim_sql(field.name)} FROM bronze_billing"
    for field in BRONZE.fields
    if field.is_text
)

BRONZE_COLUMN_PROFILE_SQL = f"""
WITH texts(load_month, column_name, written, bare) AS ({_UNPIVOTED_BRONZE_TEXT_SQL})
SELECT load_month, column_name, count(*) AS total_rows, {count_if_sql("written IS NULL")} AS null_rows,
    {count_if_sql("bare = ''")} AS empty_rows, {count_if_sql("bare = '-'")} AS dash_rows,
    {count_if_sql("bare <> '' AND bare <> written")} AS padded_rows, count(DISTINCT nullif(bare, '')) AS distinct_values,
    coalesce(max(length(bare)), 0)::INT AS max_length
FROM texts GROUP BY load_month, column_name"""

FISCAL_CODE_GAPS_SQL = f"""
WITH judged AS (
    SELECT *, NOT (no_chassis OR no_invoice_number OR no_issuance_date OR bad_access_key) AS otherwise_fine
    FROM {FLAGGED_BRONZE}),
failing(code_kind, code, recoverable) AS (
    SELECT 'cfop', {code("cfop")}, otherwise_fine AND NOT bad_ncm FROM judged WHERE bad_cfop
    UNION ALL SELECT 'ncm', nullif(upper({TARIFF_CODE}), ''), otherwise_fine AND NOT bad_cfop FROM judged WHERE bad_ncm),
listed(code_kind, code, ativo) AS (
    SELECT 'cfop', upper(cfop), ativo FROM dim_cfop UNION ALL SELECT 'ncm', upper({TARIFF_CODE}), ativo FROM dim_ncm)
SELECT code_kind, code,
    CASE WHEN code IS NULL THEN 'missing'
        WHEN NOT EXISTS (FROM listed l WHERE l.code_kind = f.code_kind AND l.code = f.code) THEN 'unknown'
        WHEN NOT EXISTS (FROM listed l WHERE l.code_kind = f.code_kind AND l.code = f.code AND ativo = 1)
        THEN 'inactive' ELSE 'not_vehicle' END AS reason,
    blocked_rows, recoverable_rows
FROM (
    SELECT code_kind, code, count(*) AS blocked_rows, {count_if_sql("recoverable")} AS recoverable_rows
    FROM failing GROUP BY ALL) f"""

ACCESS_KEY_CONFLICTS_SQL = f"""
SELECT {ACCESS_KEY} AS chave_de_acesso, count(*) AS deliveries,
    count(DISTINCT {code("chassis_serial_number")}) AS chassis_count,
    count(DISTINCT {code("invoice_number")}) AS invoice_count,
    min({code("chassis_serial_number")}) AS lowest_chassis, max({code("chassis_serial_number")}) AS highest_chassis
FROM bronze_billing WHERE {HAS_VALID_ACCESS_KEY}
GROUP BY 1 HAVING chassis_count > 1 OR invoice_count > 1"""

INVOICE_NUMBER_GAPS_SQL = f"""
WITH numbers AS (
    SELECT DISTINCT {clean_text_sql("issuer_cnpj_number")} AS issuer, {clean_text_sql("invoice_series")} AS series,
        try_cast({trim_sql("invoice_number")} AS BIGINT) AS n
    FROM (
        SELECT issuer_cnpj_number, invoice_series, invoice_number FROM bronze_billing
        UNION ALL SELECT issuer_cnpj_number, invoice_series, invoice_number FROM silver_billing)
    WHERE {is_digits_sql("invoice_number", "1,9")})
SELECT issuer AS issuer_cnpj_number, series AS invoice_series, n + 1 AS first_missing,
    lead(n) OVER (PARTITION BY issuer, series ORDER BY n) - 1 AS last_missing, last_missing - n AS missing_count
FROM numbers WHERE issuer IS NOT NULL AND series IS NOT NULL
QUALIFY missing_count > 0"""

SILVER_REVALIDATE_SQL = f"""
SELECT id, chave_de_acesso, bad_cfop, bad_ncm, no_chassis, no_invoice_number, bad_access_key,
    id IN (SELECT id_silver FROM gold_billing) AS in_gold
FROM {with_validation_flags("silver_billing")} WHERE NOT valid"""

SILVER_CHANGE_FEED_SQL = f"""
SELECT w.chave_de_acesso, IF(s.id IS NULL, 'insert', 'update') AS change_type, s.id AS id_silver, w.id_bronze,
    IF(s.id IS NULL, NULL, {changed_columns_sql("s", "w", BUSINESS_COLUMNS)}) AS changed_columns,
    s.total_amount AS old_amount, w.total_amount AS new_amount
FROM {latest_deliveries_sql("bronze_billing")} w LEFT JOIN silver_billing s ON s.chave_de_acesso = w.chave_de_acesso
WHERE s.id IS NULL OR changed_columns <> ''"""

SILVER_ROW_FATES_SQL = f"""
SELECT id,
    CASE WHEN NOT {HAS_FULL_LENGTH_CHASSIS} THEN 'bad_chassis' WHEN NOT {HAS_VALID_ACCESS_KEY} THEN 'bad_access_key'
        WHEN ship_to_party_code IS NULL THEN 'no_destination' WHEN {IS_INTERNAL} THEN 'internal'
        WHEN id = current_id THEN 'current' ELSE 'superseded' END AS fate,
    current_id
FROM silver_billing
LEFT JOIN (SELECT {CHASSIS} AS chassis, id_silver AS current_id FROM {latest_invoices_sql("silver_billing")})
    ON chassis = {CHASSIS}"""

GOLD_CHANGE_PLAN_SQL = f"""
SELECT w.chassis_serial_number, w.id_silver, g.id AS id_gold, g.id_silver AS old_id_silver,
    CASE WHEN g.id IS NULL THEN 'new' WHEN g.id_silver <> w.id_silver THEN 'other_invoice'
        WHEN g.dt_carga_silver IS DISTINCT FROM w.dt_carga_silver THEN 'reloaded' ELSE 'unchanged' END AS reason,
    reason <> 'unchanged' AS changed, coalesce(w.issuance_date < g.issuance_date, false) AS moves_back
FROM {latest_invoices_sql("silver_billing")} w
LEFT JOIN gold_billing g ON upper(g.chassis_serial_number) = upper(w.chassis_serial_number)"""

GOLD_STALE_VEHICLES_SQL = f"""
SELECT g.id, g.chassis_serial_number, g.id_silver, g.total_amount,
    CASE WHEN s.id IS NULL THEN 'source_deleted'
        WHEN s.chassis <> upper(g.chassis_serial_number) THEN 'chassis_changed'
        WHEN NOT s.well_formed THEN 'malformed' ELSE 'destination_excluded' END AS reason
FROM gold_billing g
LEFT JOIN (SELECT id, {CHASSIS} AS chassis, {IS_WELL_FORMED} AS well_formed FROM silver_billing) s ON s.id = g.id_silver
WHERE upper(g.chassis_serial_number) NOT IN (SELECT {CHASSIS} FROM silver_billing WHERE {IS_GOLD_ELIGIBLE})"""

GOLD_SILENT_DRIFT_SQL = f"""
SELECT g.id, g.chassis_serial_number, g.id_silver, {changed_columns_sql("g", "s", BUSINESS_COLUMNS)} AS changed_columns,
    g.total_amount AS gold_amount, s.total_amount AS silver_amount
FROM gold_billing g JOIN (SELECT {GOLD_COLUMNS} FROM silver_billing) s USING (id_silver, dt_carga_silver)
WHERE changed_columns <> ''"""

_GOLD_CODES_CTE = f"""gold AS {with_label_columns("gold_billing")},
used(lookup, code, labelled) AS (
    SELECT 'dealer', {code("ship_to_party_code")}, store_name_crm IS NOT NULL OR dealer_group IS NOT NULL FROM gold
    UNION ALL SELECT 'payment', {code("payment_condition")}, payment_condition_description_dim IS NOT NULL FROM gold
    UNION ALL SELECT 'plant', {code("plant_code")}, plant_description IS NOT NULL FROM gold
    UNION ALL SELECT 'division', {code("division")}, division_description IS NOT NULL FROM gold)"""

LOOKUP_KEY_CONFLICTS_SQL = f"""
WITH {_GOLD_CODES_CTE}
SELECT *, (SELECT count(*) FROM used u WHERE u.lookup = c.lookup AND u.code = c.code) AS vehicles
FROM (
    SELECT lookup, code, count(*) AS lookup_rows, count(DISTINCT [label, second_label]) AS label_count
    FROM {LOOKUP_ROWS} WHERE usable GROUP BY lookup, code HAVING label_count > 1) c"""

ENRICH_LOOKUP_GAPS_SQL = f"""
WITH {_GOLD_CODES_CTE}
SELECT lookup, code,
    CASE WHEN code IS NULL OR (code = '-' AND lookup IN ('payment', 'plant')) THEN 'no_code'
        WHEN any_usable IS NULL THEN 'unknown' WHEN NOT any_usable THEN 'unusable' END AS reason,
    count(*) AS vehicles, {count_if_sql("labelled")} AS stale_labels
FROM used
LEFT JOIN (SELECT lookup, code, bool_or(usable) AS any_usable FROM {LOOKUP_ROWS} GROUP BY ALL) USING (lookup, code)
WHERE reason IS NOT NULL GROUP BY ALL"""

_LABEL_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT id, '{label}', chassis_serial_number, {label}, new_{label} FROM proposed"
    for label in LABEL_COLUMNS
)

ENRICH_CHANGE_FEED_SQL = f"""
WITH proposed AS MATERIALIZED {GOLD_WITH_PROPOSED_LABELS},
pairs(id, column_name, chassis_serial_number, old_value, new_value) AS ({_LABEL_PAIRS_SQL})
SELECT *, CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'replaced' END
    AS change_type
FROM pairs WHERE old_value IS DISTINCT FROM new_value"""

LINEAGE_TRACE_SQL = f"""
SELECT g.id AS id_gold, g.chassis_serial_number, g.id_silver, s.id_bronze, b.source_file AS bronze_file,
    b.dt_carga AS bronze_loaded_at, g.id_execucao AS gold_run, gold_log.started_at AS gold_run_started,
    s.id_execucao AS silver_run, silver_log.started_at AS silver_run_started,
    CASE WHEN s.id IS NULL THEN 'silver_missing'
        WHEN g.dt_carga_silver IS DISTINCT FROM s.dt_carga THEN 'silver_reloaded'
        WHEN b.id IS NULL THEN 'bronze_missing'
        WHEN {trim_sql("g.chave_de_acesso")} = {trim_sql("s.chave_de_acesso")}
            AND {trim_sql("s.chave_de_acesso")} = {trim_sql("b.chave_de_acesso")} THEN 'complete'
        ELSE 'key_mismatch' END AS lineage
FROM gold_billing g
LEFT JOIN silver_billing s ON s.id = g.id_silver
LEFT JOIN bronze_billing b ON b.id = s.id_bronze
LEFT JOIN etl_execution_log gold_log ON gold_log.id_execution = g.id_execucao
LEFT JOIN etl_execution_log silver_log ON silver_log.id_execution = s.id_execucao"""


def _latest_invoices_sql(table: str, order_by: str) -> str:
    return f"""(SELECT id, {ACCESS_KEY} AS invoice, issuance_date, total_amount FROM {table} WHERE {HAS_VALID_ACCESS_KEY}
        QUALIFY row_number() OVER (PARTITION BY {ACCESS_KEY} ORDER BY {order_by}) = 1)"""


LAYER_RECONCILIATION_SQL = f"""
SELECT {month("coalesce(s.issuance_date, b.issuance_date, g.issuance_date)")} AS issue_month,
    b.id IS NOT NULL AS in_bronze, s.id IS NOT NULL AS in_silver, g.id IS NOT NULL AS in_gold, count(*) AS invoices,
    {sum_amount_sql("b.total_amount")} AS bronze_amount, {sum_amount_sql("s.total_amount")} AS silver_amount,
    {sum_amount_sql("g.total_amount")} AS gold_amount,
    count(*) FILTER (WHERE b.total_amount <> s.total_amount OR s.total_amount <> g.total_amount
        OR b.total_amount <> g.total_amount) AS amount_mismatches
FROM {_latest_invoices_sql("bronze_billing", "dt_carga DESC NULLS LAST, id DESC")} b
FULL JOIN {_latest_invoices_sql("silver_billing", "id DESC")} s USING (invoice)
FULL JOIN {_latest_invoices_sql("gold_billing", "id DESC")} g USING (invoice)
GROUP BY 1, 2, 3, 4"""

ACCESS_KEY_CHECKS_SQL = f"""
WITH keyed AS (
    SELECT *, {ACCESS_KEY} AS k,
        list_sum([try_cast(k[44 - place] AS INT) * (2 + (place - 1) % 8) FOR place IN range(1, 44)]) % 11 AS remainder
    FROM silver_billing WHERE {HAS_NON_PLACEHOLDER_ACCESS_KEY})
SELECT id, k AS chave_de_acesso, k[44]::INT <> IF(remainder < 2, 0, 11 - remainder) AS bad_check_digit,
    coalesce(k[3:6] <> strftime(issuance_date, '%y%m'), false) AS other_month,
    coalesce(k[7:20] <> {clean_text_sql("issuer_cnpj_number")}, false) AS other_issuer,
    coalesce(ltrim(k[23:25], '0') <> ltrim({clean_text_sql("invoice_series")}, '0'), false) AS other_series,
    coalesce(ltrim(k[26:34], '0') <> ltrim({clean_text_sql("invoice_number")}, '0'), false) AS other_number
FROM keyed WHERE bad_check_digit OR other_month OR other_issuer OR other_series OR other_number"""

INVOICE_KEY_CHECKS_SQL = ACCESS_KEY_CHECKS_SQL.replace(
    "silver_billing", "silver_invoice_keys"
)

GOLD_SHARED_INVOICES_SQL = f"""
WITH {GOLD_LOAD_CTES},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY {ACCESS_KEY} ORDER BY dt_carga_silver DESC NULLS LAST, chassis_serial_number DESC) AS place
    FROM gold WHERE {HAS_NON_PLACEHOLDER_ACCESS_KEY})
SELECT {ACCESS_KEY} AS chave_de_acesso, count(*) AS vehicles, min_by(chassis_serial_number, place) AS latest_chassis,
    {sum_amount_sql()} AS reported_amount, {sum_amount_sql("IF(place > 1, total_amount, 0)")} AS overstated_amount
FROM ranked GROUP BY 1 HAVING vehicles > 1"""
