"""DuckDB reference queries that define the expected output of the batch jobs and their steps."""

from pyspark.sql.types import DateType

from billstrata.rules.duckdb_sql import (
    FLAGGED_BRONZE,
    HAS_VALID_ACCESS_KEY,
    HAS_FULL_LENGTH_CHASSIS,
    CHASSIS_ORIGIN,
    GOLD_WITH_PROPOSED_LABELS,
    IS_GOLD_ELIGIBLE,
    SILVER_COLUMNS,
    TARIFF_CODE,
    IS_WELL_FORMED,
    count_if_sql,
    latest_invoices_sql,
    is_digits_sql,
    with_validation_flags,
    latest_deliveries_sql,
    sum_amount_sql,
    month,
    with_proposed_labels,
    trim_sql,
    with_label_columns,
)
from billstrata.sources.schemas import (
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    COUNTER_COLUMNS,
    GOLD,
    LABEL_COLUMNS,
    LABEL_FIELDS,
    RAW_BUSINESS_FIELDS,
    Field,
)

_AUDIT_COLUMNS = ("id_execucao", "usuario", "dt_carga_gold")
_COUNTER_COLUMNS_SQL = ", ".join(COUNTER_COLUMNS)

SILVER_NON_AUDIT_COLUMNS = (
    f"id, id_bronze, {', '.join(BUSINESS_COLUMNS)}, dt_carga, source_file"
)
GOLD_NON_AUDIT_COLUMNS = ", ".join(
    name for name in GOLD.names if name not in _AUDIT_COLUMNS
)
MEETS_SILVER_CONSTRAINTS = f"""dt_carga IS NOT NULL AND coalesce(length(source_file), 0) <= 255 AND
    {" AND ".join(f"coalesce(length({field.name}), 0) <= {field.width}" for field in BUSINESS_FIELDS if field.width)}"""

_EXISTING_GOLD = with_label_columns("gold_billing")


def build_silver_ctes(
    name: str, bronze: str, target: str, update_condition: str = "true"
) -> str:
    """Build the CTEs for a Silver load: the resulting table `<name>` and its status and metrics row `<name>_run`."""
    return f"""
    {name}_winners AS MATERIALIZED (
        SELECT w.*, s.id AS stored_id,
            CASE WHEN s.id IS NULL THEN 'inserted' WHEN {update_condition} THEN 'updated' ELSE 'kept' END AS action
        FROM {latest_deliveries_sql(bronze)} w LEFT JOIN {target} s ON s.chave_de_acesso = w.chave_de_acesso),
    {name}_run AS MATERIALIZED (
        SELECT {count_if_sql(f"action <> 'kept' AND NOT ({MEETS_SILVER_CONSTRAINTS})")} = 0 AS ok,
            (SELECT count(*) FROM {bronze}) AS source_rows, count(*) AS selected_rows,
            {count_if_sql("action = 'inserted'")} AS inserted_rows, {count_if_sql("action = 'updated'")} AS updated_rows,
            (SELECT count(*) FROM {with_validation_flags(bronze)} WHERE NOT valid) AS rejected_rows
        FROM {name}_winners),
    {name}_written AS MATERIALIZED (
        SELECT *, coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM {target})
            + row_number() OVER (PARTITION BY action ORDER BY dt_carga, id_bronze)) AS id
        FROM {name}_winners WHERE action <> 'kept' AND (SELECT ok FROM {name}_run)),
    {name} AS MATERIALIZED (
        SELECT {SILVER_NON_AUDIT_COLUMNS}, action FROM {name}_written
        UNION ALL SELECT {SILVER_NON_AUDIT_COLUMNS}, 'kept' FROM {target} WHERE id NOT IN (SELECT id FROM {name}_written))"""


def build_gold_ctes(
    name: str, silver: str, target: str, run_condition: str = "true"
) -> str:
    """Build the CTEs for a Gold load: `<name>` and `<name>_run`, which is empty unless `run_condition` is true."""
    return f"""
    {name}_winners AS MATERIALIZED (
        SELECT w.*, g.id AS stored_id, {", ".join(f"g.{label}" for label in LABEL_COLUMNS)},
            CASE WHEN g.id IS NULL THEN 'inserted'
                WHEN g.id_silver <> w.id_silver OR g.dt_carga_silver IS DISTINCT FROM w.dt_carga_silver THEN 'updated'
                ELSE 'kept' END AS action
        FROM {latest_invoices_sql(silver)} w
        LEFT JOIN {target} g ON upper(g.chassis_serial_number) = upper(w.chassis_serial_number)),
    {name}_run AS MATERIALIZED (
        SELECT true AS ok, (SELECT count(*) FROM {silver}) AS source_rows, count(*) AS selected_rows,
            {count_if_sql("action = 'inserted'")} AS inserted_rows, {count_if_sql("action = 'updated'")} AS updated_rows,
            (SELECT count(*) FROM {silver} WHERE NOT {IS_WELL_FORMED}) AS rejected_rows
        FROM {name}_winners HAVING {run_condition}),
    {name}_written AS MATERIALIZED (
        SELECT *, coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM {target})
            + row_number() OVER (PARTITION BY action ORDER BY id_silver)) AS id
        FROM {name}_winners WHERE action <> 'kept' AND {run_condition}),
    {name} AS MATERIALIZED (
        SELECT {GOLD_NON_AUDIT_COLUMNS}, action FROM {name}_written
        UNION ALL SELECT {GOLD_NON_AUDIT_COLUMNS}, 'kept' FROM {target} WHERE id NOT IN (SELECT id FROM {name}_written))"""


def _labels_changed_sql(*labels: str) -> str:
    return " OR ".join(f"{label} IS DISTINCT FROM new_{label}" for label in labels)


def build_enrichment_ctes(name: str, gold: str, run_condition: str = "true") -> str:
    """Build the CTEs for Gold enrichment: `<name>` and `<name>_run`, which is empty unless `run_condition` is true."""
    changed_by_step = {
        "dealer": _labels_changed_sql("store_name_crm", "dealer_group"),
        "payment": _labels_changed_sql("payment_condition_description_dim"),
        "plant": _labels_changed_sql("plant_description"),
        "origem_chassi": _labels_changed_sql("origem_chassi"),
        "division": _labels_changed_sql("division_description"),
    }
    exceeds_width = " OR ".join(
        f"length(new_{field.name}) > {field.width}" for field in LABEL_FIELDS
    )
    count_exprs = (
        f"IF(ok, {count_if_sql(changed)}, 0) AS {step}_updated_rows"
        for step, changed in changed_by_step.items()
    )
    label_exprs = (
        f"IF(applied, new_{label}, {label}) AS {label}" for label in LABEL_COLUMNS
    )
    return f"""
    {name}_proposed AS MATERIALIZED {with_proposed_labels(gold)},
    {name}_run AS MATERIALIZED (
        SELECT {count_if_sql(exceeds_width)} = 0 AS ok, count(*) AS source_rows, count(*) AS selected_rows, {", ".join(count_exprs)},
            {" + ".join(f"{step}_updated_rows" for step in changed_by_step)} AS updated_rows,
            0::BIGINT AS inserted_rows, 0::BIGINT AS rejected_rows
        FROM {name}_proposed HAVING {run_condition}),
    {name} AS MATERIALIZED (
        SELECT * REPLACE ({", ".join(label_exprs)})
        FROM (SELECT *, (SELECT ok FROM {name}_run) AS applied FROM {name}_proposed))"""


def build_pipeline_ctes(name: str, bronze: str, silver: str, gold: str) -> str:
    """Chain the CTEs of all three stages, producing `<name>_silver`, `<name>_enriched` and the run log `<name>_log`."""
    silver_ok = f"(SELECT ok FROM {name}_silver_run)"
    return f"""
    {build_silver_ctes(f"{name}_silver", bronze, silver)},
    {build_gold_ctes(f"{name}_gold", f"{name}_silver", gold, silver_ok)},
    {build_enrichment_ctes(f"{name}_enriched", f"{name}_gold", silver_ok)},
    {name}_log(step, procedure_name, source_table, target_table, ok, {_COUNTER_COLUMNS_SQL}) AS (
        SELECT 0, 'process_all', 'bronze_billing', 'gold_billing',
            coalesce((SELECT ok FROM {name}_enriched_run), false), 0, 0, 0, 0, 0
        UNION ALL SELECT 1, 'load_silver', 'bronze_billing', 'silver_billing', ok, {_COUNTER_COLUMNS_SQL} FROM {name}_silver_run
        UNION ALL SELECT 2, 'load_gold', 'silver_billing', 'gold_billing', ok, {_COUNTER_COLUMNS_SQL} FROM {name}_gold_run
        UNION ALL SELECT 3, 'enrich_gold', 'gold_billing', 'gold_billing', ok, {_COUNTER_COLUMNS_SQL} FROM {name}_enriched_run)"""


EXECUTION_STATUS_EXPR = "IF(ok, 'SUCCESS', 'ERROR') AS execution_status"

_SILVER_LOAD_CTES = build_silver_ctes("silver", "bronze_billing", "silver_billing")
GOLD_LOAD_CTES = build_gold_ctes("gold", "silver_billing", _EXISTING_GOLD)
_ENRICHMENT_CTES = build_enrichment_ctes("enriched", _EXISTING_GOLD)
_FIRST_RUN_CTES = build_pipeline_ctes(
    "one", "bronze_billing", "silver_billing", _EXISTING_GOLD
)
_RECENT_BRONZE = """(SELECT * FROM bronze_billing
    WHERE dt_carga >= coalesce((SELECT max(dt_carga) FROM silver_billing) - INTERVAL 30 DAY, dt_carga))"""

SILVER_LOAD_SQL = f"WITH {_SILVER_LOAD_CTES} SELECT * FROM silver"

SILVER_LOAD_COUNTERS_SQL = f"WITH {_SILVER_LOAD_CTES} SELECT {EXECUTION_STATUS_EXPR}, {_COUNTER_COLUMNS_SQL} FROM silver_run"

SILVER_INCREMENTAL_LOAD_SQL = f"""
WITH {build_silver_ctes("silver", _RECENT_BRONZE, "silver_billing", "(w.dt_carga, w.id_bronze) > (s.dt_carga, s.id_bronze)")}
SELECT * FROM silver"""

GOLD_LOAD_SQL = f"WITH {GOLD_LOAD_CTES} SELECT * EXCLUDE (division_description, origem_chassi) FROM gold"

GOLD_LOAD_COUNTERS_SQL = f"WITH {GOLD_LOAD_CTES} SELECT {EXECUTION_STATUS_EXPR}, {_COUNTER_COLUMNS_SQL} FROM gold_run"

GOLD_ENRICH_SQL = (
    f"WITH {_ENRICHMENT_CTES} SELECT {', '.join(GOLD.names)} FROM enriched"
)

GOLD_ENRICH_COUNTERS_SQL = f"""
WITH {_ENRICHMENT_CTES}
SELECT {EXECUTION_STATUS_EXPR}, source_rows, dealer_updated_rows, payment_updated_rows, plant_updated_rows,
    origem_chassi_updated_rows, division_updated_rows, updated_rows AS total_updated_rows
FROM enriched_run"""

BILLING_FULL_RUN_SQL = (
    f"WITH {_FIRST_RUN_CTES} SELECT {GOLD_NON_AUDIT_COLUMNS}, action FROM one_enriched"
)

BILLING_FIRST_RUN_SQL = f"""
WITH {build_pipeline_ctes("one", "bronze_billing", "(FROM silver_billing LIMIT 0)", f"(FROM {_EXISTING_GOLD} LIMIT 0)")}
SELECT {GOLD_NON_AUDIT_COLUMNS}, (SELECT id_bronze FROM one_silver s WHERE s.id = g.id_silver) AS id_bronze
FROM one_enriched g"""

BILLING_RERUN_LOG_SQL = f"""
WITH {_FIRST_RUN_CTES}, {build_pipeline_ctes("two", "bronze_billing", "one_silver", "one_enriched")}
SELECT attempt,
    (SELECT coalesce(max(id_execution), 0) FROM etl_execution_log) + row_number() OVER (ORDER BY attempt, step)
        AS id_execution,
    procedure_name, source_table, target_table, {EXECUTION_STATUS_EXPR}, {_COUNTER_COLUMNS_SQL}
FROM (SELECT 1 AS attempt, * FROM one_log UNION ALL SELECT 2, * FROM two_log)"""

BILLING_RESTART_AFTER_FAILURE_SQL = f"""
WITH {_FIRST_RUN_CTES}, {build_pipeline_ctes("two", "bronze_billing", "one_silver", _EXISTING_GOLD)},
attempts AS (
    SELECT 1 AS attempt, * REPLACE (ok AND step = 1 AS ok) FROM one_log WHERE step < 3
    UNION ALL SELECT 2, * FROM two_log),
targets(attempt, target_table, target_rows, target_amount) AS (
    SELECT 1, 'silver_billing', count(*), {sum_amount_sql()} FROM one_silver
    UNION ALL SELECT 1, 'gold_billing', count(*), {sum_amount_sql()} FROM gold_billing
    UNION ALL SELECT 2, 'silver_billing', count(*), {sum_amount_sql()} FROM two_silver
    UNION ALL SELECT 2, 'gold_billing', count(*), {sum_amount_sql()} FROM two_enriched)
SELECT attempt, procedure_name, source_table, target_table, {EXECUTION_STATUS_EXPR}, {_COUNTER_COLUMNS_SQL}, NOT ok AS has_error,
    target_rows, target_amount
FROM attempts JOIN targets USING (attempt, target_table)"""

GOLD_EXPORT_BY_MONTH_SQL = f"""
WITH {GOLD_LOAD_CTES},
vehicles AS (
    SELECT {month("issuance_date")} AS issue_month, true AS is_after, action AS written, total_amount FROM gold
    UNION ALL
    SELECT {month("old.issuance_date")}, false, gold.action, NULL FROM gold_billing old JOIN gold USING (id))
SELECT issue_month,
    CASE WHEN bool_and(is_after) THEN 'created' WHEN NOT bool_or(is_after) THEN 'removed'
        WHEN bool_or(written <> 'kept') THEN 'replaced' ELSE 'kept' END AS action,
    {count_if_sql("is_after")} AS vehicles, {sum_amount_sql()} AS amount
FROM vehicles GROUP BY issue_month"""


def _parse_value_sql(field: Field, raw_expr: str) -> str:
    if isinstance(field.type, DateType):
        is_date = rf"regexp_full_match({raw_expr}, '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}') AND {raw_expr}[7:] <> '0000'"
        return (
            f"CASE WHEN {is_date} THEN try_strptime({raw_expr}, '%d.%m.%Y')::DATE END"
        )
    fraction_pattern = (
        f"(,[0-9]{{1,{field.type.scale}}})?" if hasattr(field.type, "scale") else ""
    )
    cast_expr = (
        f"try_cast(replace({raw_expr}, ',', '.') AS {field.type.simpleString()})"
    )
    return f"CASE WHEN regexp_full_match({raw_expr}, '-?[0-9]+{fraction_pattern}') THEN {cast_expr} END"


_RAW_FIELD_EXPRS = {
    field: f"fields[{position}]"
    for position, field in enumerate(RAW_BUSINESS_FIELDS, start=1)
}
_PARSED_FIELD_EXPRS = {
    field: _parse_value_sql(field, trim_sql(raw_expr))
    for field, raw_expr in _RAW_FIELD_EXPRS.items()
    if not field.is_text
}

BRONZE_INGEST_SQL = f"""
WITH lines AS (
    SELECT *, string_split(line_text, ';') AS fields FROM extract_lines l
    WHERE NOT EXISTS (SELECT 1 FROM bronze_billing b WHERE {trim_sql("b.source_file")} = l.source_file)
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1),
judged AS (
    SELECT *, CASE WHEN len(fields) <> 47 THEN 'bad_field_count'
        WHEN {" OR ".join(f"({trim_sql(_RAW_FIELD_EXPRS[field])} <> '' AND {value} IS NULL)" for field, value in _PARSED_FIELD_EXPRS.items())}
        THEN 'bad_value' ELSE 'loaded' END AS status
    FROM lines)
SELECT source_file, line_no, status, received_at AS dt_carga,
    {", ".join(f"IF(status = 'loaded', {value}, NULL) AS {field.name}" for field, value in (_RAW_FIELD_EXPRS | _PARSED_FIELD_EXPRS).items())}
FROM judged"""

BRONZE_REJECTS_SQL = f"""
SELECT id, source_file, chave_de_acesso, bad_cfop, bad_ncm, no_chassis, no_invoice_number, no_issuance_date,
    bad_access_key
FROM {FLAGGED_BRONZE} WHERE NOT valid"""

RUN_LOG_CLOSE_ABANDONED_SQL = """
SELECT * REPLACE (
    IF(closed, 'ERROR', execution_status) AS execution_status,
    IF(closed, 'ABANDONED', error_code) AS error_code,
    IF(closed, 'run never finished', error_message) AS error_message)
FROM (
    SELECT *, execution_status = 'RUNNING' AND started_at < max(started_at) OVER () - INTERVAL 24 HOUR AS closed
    FROM etl_execution_log)"""

TEXT_CLEAN_SQL = f"""
SELECT id_bronze, {", ".join(field.name for field in BUSINESS_FIELDS if field.is_text)}
FROM (SELECT {SILVER_COLUMNS} FROM bronze_billing)"""

YEAR_PARSE_SQL = f"""
SELECT column_name, written, count(*) AS deliveries,
    CASE WHEN {is_digits_sql("written", 4)} THEN {trim_sql("written")}::SMALLINT END AS silver_year,
    CASE WHEN length(silver_year::VARCHAR) = 4 THEN silver_year END AS gold_year
FROM (
    SELECT 'manufacturing_year' AS column_name, manufacturing_year AS written FROM bronze_billing
    UNION ALL SELECT 'model_year', model_year FROM bronze_billing)
GROUP BY column_name, written"""

CODE_NORMALIZE_SQL = f"""
SELECT ncm, count(*) AS deliveries, nullif({TARIFF_CODE}, '') AS stored_ncm FROM bronze_billing GROUP BY ncm"""

ADMITTED_OPERATIONS_SQL = f"SELECT id, cfop FROM {FLAGGED_BRONZE} WHERE NOT bad_cfop"

ADMITTED_TARIFFS_SQL = f"SELECT id, ncm FROM {FLAGGED_BRONZE} WHERE NOT bad_ncm"

REJECT_BY_RULE_SQL = f"""
UNPIVOT (
    SELECT {count_if_sql("bad_cfop")} AS bad_cfop, {count_if_sql("bad_ncm")} AS bad_ncm,
        {count_if_sql("no_chassis")} AS no_chassis, {count_if_sql("no_invoice_number")} AS no_invoice_number,
        {count_if_sql("no_issuance_date")} AS no_issuance_date, {count_if_sql("bad_access_key")} AS bad_access_key
    FROM {FLAGGED_BRONZE})
ON COLUMNS(*) INTO NAME rule VALUE deliveries"""

SILVER_BUILD_SQL = f"SELECT * FROM {latest_deliveries_sql('bronze_billing')}"

SURROGATE_IDS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM silver_billing) + row_number() OVER (ORDER BY dt_carga NULLS FIRST, id_bronze)
    AS id, id_bronze, dt_carga
FROM {latest_deliveries_sql("bronze_billing")}
WHERE chave_de_acesso NOT IN (SELECT chave_de_acesso FROM silver_billing)"""

GOLD_REJECTS_SQL = f"""
SELECT id, chassis_serial_number, chave_de_acesso, NOT {HAS_FULL_LENGTH_CHASSIS} AS bad_chassis,
    NOT {HAS_VALID_ACCESS_KEY} AS bad_access_key
FROM silver_billing WHERE NOT {IS_WELL_FORMED}"""

GOLD_EXCLUSION_SQL = f"""
SELECT id, chassis_serial_number, ship_to_party_code, total_amount
FROM silver_billing WHERE {IS_WELL_FORMED} AND NOT {IS_GOLD_ELIGIBLE}"""

GOLD_LATEST_SQL = f"SELECT * FROM {latest_invoices_sql('silver_billing')}"

ENSURE_COLUMNS_SQL = f"SELECT {', '.join(GOLD.names)} FROM {_EXISTING_GOLD}"


def _build_lookup_query(code_column: str, *labels: str) -> str:
    label_exprs = ", ".join(f"new_{label} AS {label}" for label in labels)
    subquery = f"(SELECT *, {_labels_changed_sql(*labels)} AS changed FROM {GOLD_WITH_PROPOSED_LABELS})"
    return f"SELECT id, {code_column}, {label_exprs}, changed FROM {subquery}"


ENRICH_DEALER_SQL = _build_lookup_query(
    "ship_to_party_code", "store_name_crm", "dealer_group"
)

ENRICH_PAYMENT_SQL = _build_lookup_query(
    "payment_condition", "payment_condition_description_dim"
)

ENRICH_PLANT_SQL = _build_lookup_query("plant_code", "plant_description")

ENRICH_DIVISION_SQL = _build_lookup_query("division", "division_description")

ORIGIN_CLASS_SQL = f"SELECT id, chassis_serial_number, {CHASSIS_ORIGIN} AS origem_chassi FROM gold_billing"

RUN_LOG_STATE_SQL = f"""
SELECT id_execution, execution_status, started_at, finished_at,
    date_sub('second', started_at, finished_at) AS execution_duration_seconds, {_COUNTER_COLUMNS_SQL}
FROM etl_execution_log"""

BRONZE_ARCHIVE_SQL = f"""
WITH judged AS (
    SELECT id, dt_carga, source_file, chave_de_acesso, CASE
        WHEN dt_carga IS NULL OR dt_carga >= DATE '2025-07-01' THEN 'recent'
        WHEN NOT valid THEN 'rejected'
        WHEN row_number() OVER (invoice ORDER BY dt_carga DESC NULLS LAST, id DESC) > 1 THEN 'superseded'
        WHEN count(*) OVER invoice = count(dt_carga) OVER invoice AND EXISTS (
            FROM silver_billing s WHERE s.chave_de_acesso = trim(b.chave_de_acesso, ' ') AND s.id_bronze = b.id)
            THEN 'loaded'
        ELSE 'held' END AS fate
    FROM {FLAGGED_BRONZE} b WINDOW invoice AS (PARTITION BY valid, {trim_sql("chave_de_acesso")}))
SELECT *, fate NOT IN ('recent', 'held') AS archived FROM judged"""

_IS_RECALLED = f"""coalesce(nullif({trim_sql("source_file")}, '') IN (
    SELECT {trim_sql("source_file")} FROM bronze_billing WHERE {month("dt_carga")} = DATE '2024-09-01'), false)"""
_LAYERS = ("bronze_billing", "silver_billing", _EXISTING_GOLD)

EXTRACT_FILE_RECALL_SQL = f"""
WITH {build_pipeline_ctes("one", *(f"(FROM {layer} WHERE NOT {_IS_RECALLED})" for layer in _LAYERS))},
withdrawn(layer, id, old_amount, key) AS (
    SELECT 'bronze', id, total_amount, {trim_sql("chave_de_acesso")} FROM bronze_billing WHERE {_IS_RECALLED}
    UNION ALL SELECT 'silver', id, total_amount, {trim_sql("chave_de_acesso")} FROM silver_billing WHERE {_IS_RECALLED}
    UNION ALL SELECT 'gold', id, total_amount, upper({trim_sql("chassis_serial_number")})
    FROM gold_billing WHERE {_IS_RECALLED}),
final(is_gold, key, new_source_file, new_amount) AS (
    SELECT false, chave_de_acesso, source_file, total_amount FROM one_silver
    UNION ALL SELECT true, upper(chassis_serial_number), source_file, total_amount FROM one_enriched)
SELECT layer, id, old_amount, is_gold IS NOT NULL AS replaced, new_source_file, new_amount
FROM withdrawn w LEFT JOIN final f ON f.key = w.key AND is_gold = (layer = 'gold')"""

WAREHOUSE_PUBLISH_SQL = f"""
WITH {_FIRST_RUN_CTES},
given AS (SELECT coalesce(max(id_execution), 0) AS last_run FROM etl_execution_log),
published(table_name, issuance_date, written, label, status, total_amount) AS (
    SELECT 'silver_billing', issuance_date,
        action <> 'kept' OR id IN (SELECT id FROM silver_billing, given WHERE id_execucao > last_run),
        NULL, NULL, total_amount FROM one_silver
    UNION ALL SELECT 'gold_billing', issuance_date,
        action <> 'kept' OR id IN (SELECT id FROM gold_billing, given WHERE id_execucao > last_run),
        division_description, NULL, total_amount FROM one_enriched
    UNION ALL SELECT 'etl_execution_log', NULL, false, NULL, execution_status, NULL FROM etl_execution_log
    UNION ALL SELECT 'etl_execution_log', NULL, true, NULL, NULL, NULL FROM one_log)
SELECT table_name, {month("issuance_date")} AS issue_month, count(*) AS row_count,
    {count_if_sql("written")} AS written_rows, count(label) AS labelled_rows, {count_if_sql("status = 'RUNNING'")} AS open_runs,
    coalesce(sum(total_amount), 0)::DECIMAL(25, 2) AS amount
FROM published GROUP BY ALL"""
