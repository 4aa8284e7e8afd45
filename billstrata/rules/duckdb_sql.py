"""Reference implementation of the business rules as DuckDB SQL fragments.

Each package defines its reference queries in a `duckdb_sql` module, written for readability rather than performance.
The tests compare Spark job output against these queries. Each table must be registered as a view of the same name.
"""

from collections.abc import Iterable

from billstrata.sources.schemas import (
    BUSINESS_FIELDS,
    LABEL_COLUMNS,
    YEAR_COLUMNS,
    Field,
    to_bronze_name,
)


def trim_sql(expr: str) -> str:
    """Build SQL that trims ASCII spaces only. DuckDB's one-argument trim would also strip other space characters."""
    return f"trim({expr}, ' ')"


def clean_text_sql(expr: str) -> str:
    return f"nullif({trim_sql(expr)}, '')"


def code(expr: str) -> str:
    return f"upper({clean_text_sql(expr)})"


def is_digits_sql(expr: str, length: int | str) -> str:
    return f"coalesce(regexp_full_match({trim_sql(expr)}, '[0-9]{{{length}}}'), false)"


def month(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def sum_amount_sql(amount: str = "total_amount") -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(25, 2)"


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def changed_columns_sql(old_alias: str, new_alias: str, columns: Iterable[str]) -> str:
    cases = (
        f"CASE WHEN {old_alias}.{name} IS DISTINCT FROM {new_alias}.{name} THEN '{name}' END"
        for name in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(cases)})"


ACCESS_KEY = trim_sql("chave_de_acesso")
CHASSIS = f"upper({trim_sql('chassis_serial_number')})"
TARIFF_CODE = f"replace({trim_sql('ncm')}, '.', '')"
HAS_VALID_ACCESS_KEY = is_digits_sql("chave_de_acesso", 44)
HAS_NON_PLACEHOLDER_ACCESS_KEY = (
    f"({HAS_VALID_ACCESS_KEY} AND {ACCESS_KEY} <> repeat('0', 44))"
)
HAS_FULL_LENGTH_CHASSIS = (
    f"coalesce(length({trim_sql('chassis_serial_number')}) = 17, false)"
)
HAS_NON_PLACEHOLDER_CHASSIS = (
    f"({HAS_FULL_LENGTH_CHASSIS} AND {CHASSIS} <> repeat('0', 17))"
)
INTERNAL_CODES = "('CBYDBR08', 'CBYDBR0K', 'CBYDBR70')"
IS_INTERNAL = f"(upper({trim_sql('ship_to_party_code')}) IN {INTERNAL_CODES})"
IS_WELL_FORMED = f"({HAS_FULL_LENGTH_CHASSIS} AND {HAS_VALID_ACCESS_KEY})"
IS_GOLD_ELIGIBLE = f"({IS_WELL_FORMED} AND coalesce(NOT {IS_INTERNAL}, false))"
LATEST_DELIVERY_WINDOW = (
    f"PARTITION BY {ACCESS_KEY} ORDER BY dt_carga DESC NULLS LAST, id DESC"
)
LATEST_INVOICE_ORDER = "issuance_date DESC, upper(invoice_number) DESC"
CHASSIS_ORIGIN = f"""CASE WHEN regexp_matches({trim_sql("chassis_serial_number")}, '^[A-Za-z]') THEN 'Importado'
    WHEN regexp_matches({trim_sql("chassis_serial_number")}, '^[0-9]') THEN 'Nacional' END"""


def with_validation_flags(relation: str) -> str:
    """Build a subquery that adds one failure flag per Silver validation rule and an overall `valid` column."""
    return f"""(
    SELECT *,
        NOT (bad_cfop OR bad_ncm OR no_chassis OR no_invoice_number OR no_issuance_date OR bad_access_key) AS valid
    FROM (
        SELECT *,
            (upper({trim_sql("cfop")}) IN (
                SELECT upper(cfop) FROM dim_cfop WHERE ativo = 1 AND upper(cfop_car) = 'YES')) IS NOT TRUE AS bad_cfop,
            (upper({TARIFF_CODE}) IN (SELECT upper({TARIFF_CODE}) FROM dim_ncm WHERE ativo = 1)) IS NOT TRUE AS bad_ncm,
            {clean_text_sql("chassis_serial_number")} IS NULL AS no_chassis,
            {clean_text_sql("invoice_number")} IS NULL AS no_invoice_number,
            issuance_date IS NULL AS no_issuance_date,
            NOT {HAS_VALID_ACCESS_KEY} AS bad_access_key
        FROM {relation}))"""


FLAGGED_BRONZE = with_validation_flags("bronze_billing")


def silver_column_sql(field: Field) -> str:
    if field.name in YEAR_COLUMNS:
        return f"CASE WHEN {is_digits_sql(field.name, 4)} THEN {trim_sql(field.name)}::SMALLINT END"
    if field.name == "ncm":
        return f"nullif({TARIFF_CODE}, '')"
    return clean_text_sql(to_bronze_name(field.name)) if field.is_text else field.name


def _gold_column_sql(field: Field) -> str:
    if field.name in YEAR_COLUMNS:
        return f"CASE WHEN {field.name} BETWEEN 1000 AND 9999 THEN {field.name} END"
    overrides = {
        "ncm": f"nullif({TARIFF_CODE}, '')",
        "invoice_number": trim_sql("invoice_number"),
    }
    return overrides.get(
        field.name, clean_text_sql(field.name) if field.is_text else field.name
    )


SILVER_COLUMNS = f"""id AS id_bronze,
    {", ".join(f"{silver_column_sql(field)} AS {field.name}" for field in BUSINESS_FIELDS)},
    dt_carga, {clean_text_sql("source_file")} AS source_file"""
GOLD_COLUMNS = f"""id AS id_silver,
    {", ".join(f"{_gold_column_sql(field)} AS {field.name}" for field in BUSINESS_FIELDS)},
    dt_carga AS dt_carga_silver, {clean_text_sql("source_file")} AS source_file"""


def latest_deliveries_sql(bronze: str) -> str:
    return f"""(SELECT {SILVER_COLUMNS} FROM (
        SELECT * FROM {with_validation_flags(bronze)} WHERE valid QUALIFY row_number() OVER ({LATEST_DELIVERY_WINDOW}) = 1))"""


def latest_invoices_sql(silver: str) -> str:
    return f"""(SELECT {GOLD_COLUMNS} FROM (
        SELECT * FROM {silver} WHERE {IS_GOLD_ELIGIBLE}
        QUALIFY row_number() OVER (PARTITION BY {CHASSIS} ORDER BY {LATEST_INVOICE_ORDER}, id DESC) = 1))"""


def _text_lookup_sql(
    lookup_name: str, table: str, code_column: str, label_column: str, placeholders: str
) -> str:
    is_usable = f"coalesce({trim_sql(code_column)} NOT IN {placeholders} AND {trim_sql(label_column)} NOT IN {placeholders}, false)"
    return f"SELECT '{lookup_name}', {code(code_column)}, {clean_text_sql(label_column)}, NULL, {is_usable} FROM {table}"


LOOKUP_ROWS = f"""(
    SELECT 'dealer' AS lookup, lpad(sap_code::VARCHAR, 10, '0') AS code, {clean_text_sql("store_name_crm")} AS label,
        {clean_text_sql("dealer_group")} AS second_label,
        coalesce(sap_code IS NOT NULL AND upper(status_store) = 'OPENED STORE', false) AS usable
    FROM mapping_dealer
    UNION ALL {_text_lookup_sql("payment", "dim_cond_pagamento", "cond_pgto_sap", "payment_term_description", "('', '-')")}
    UNION ALL {_text_lookup_sql("plant", "dim_plant", "plant_code", "plant_description", "('', '-')")}
    UNION ALL
    {_text_lookup_sql("division", "dim_sales_order_type", "sales_order_type", "sales_order_type_description", "('')")})"""


def deduplicated_lookup_sql(lookup_name: str) -> str:
    return f"""(SELECT code, label, second_label FROM {LOOKUP_ROWS} WHERE lookup = '{lookup_name}' AND usable
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY label NULLS FIRST, second_label NULLS FIRST) = 1)"""


def with_proposed_labels(gold: str) -> str:
    """Build a subquery that adds each label's enriched value as `new_<label>`. Requires all six label columns."""
    return f"""(
    SELECT g.*,
        CASE WHEN dealer.code IS NULL THEN g.store_name_crm ELSE dealer.label END AS new_store_name_crm,
        CASE WHEN dealer.code IS NULL THEN g.dealer_group ELSE dealer.second_label END AS new_dealer_group,
        coalesce(terms.label, g.payment_condition_description_dim) AS new_payment_condition_description_dim,
        coalesce(plant.label, g.plant_description) AS new_plant_description,
        {CHASSIS_ORIGIN} AS new_origem_chassi,
        coalesce(channel.label, g.division_description) AS new_division_description
    FROM {gold} g
    LEFT JOIN {deduplicated_lookup_sql("dealer")} dealer ON dealer.code = {code("g.ship_to_party_code")}
    LEFT JOIN {deduplicated_lookup_sql("payment")} terms ON terms.code = {code("g.payment_condition")}
    LEFT JOIN {deduplicated_lookup_sql("plant")} plant ON plant.code = {code("g.plant_code")}
    LEFT JOIN {deduplicated_lookup_sql("division")} channel ON channel.code = {code("g.division")})"""


def with_label_columns(gold: str) -> str:
    null_labels = ", ".join(f"NULL::VARCHAR AS {name}" for name in LABEL_COLUMNS)
    return f"(SELECT * FROM {gold} UNION ALL BY NAME SELECT {null_labels} WHERE false)"


GOLD_WITH_PROPOSED_LABELS = with_proposed_labels(with_label_columns("gold_billing"))
