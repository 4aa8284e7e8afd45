"""Reference implementations of the billing reports in DuckDB SQL."""

from billstrata.plans.duckdb_sql import GOLD_LOAD_CTES
from billstrata.rules.duckdb_sql import (
    CHASSIS,
    HAS_NON_PLACEHOLDER_CHASSIS,
    IS_INTERNAL,
    LATEST_INVOICE_ORDER,
    CHASSIS_ORIGIN,
    GOLD_WITH_PROPOSED_LABELS,
    IS_GOLD_ELIGIBLE,
    deduplicated_lookup_sql,
    code,
    count_if_sql,
    latest_deliveries_sql,
    sum_amount_sql,
    month,
    trim_sql,
)

DEALER_BILLING_SUBTOTALS_SQL = f"""
WITH labelled AS (
    SELECT {month("issuance_date")} AS issue_month, new_dealer_group AS dealer_group,
        new_store_name_crm AS store_name_crm, total_amount
    FROM {GOLD_WITH_PROPOSED_LABELS})
SELECT level, issue_month, dealer_group, store_name_crm, count(*) AS vehicles, {sum_amount_sql()} AS amount
FROM (
    SELECT 'store' AS level, * FROM labelled
    UNION ALL SELECT 'group', issue_month, dealer_group, NULL, total_amount FROM labelled
    UNION ALL SELECT 'month', issue_month, NULL, NULL, total_amount FROM labelled
    UNION ALL SELECT 'total', NULL, NULL, NULL, total_amount FROM labelled)
GROUP BY ALL"""

ORIGIN_STATE_TOTALS_SQL = f"""
SELECT grouping(origem_chassi) = 1 AS all_origins, grouping(state) = 1 AS all_states,
    grouping(model_year) = 1 AS all_years, origem_chassi, state, model_year, count(*) AS vehicles,
    {sum_amount_sql()} AS amount, avg(total_amount) AS mean_amount
FROM (
    SELECT {CHASSIS_ORIGIN} AS origem_chassi, {code("ship_to_party_state")} AS state, model_year, total_amount
    FROM gold_billing)
GROUP BY CUBE (origem_chassi, state, model_year) HAVING vehicles > 0"""

TOP_MODELS_BY_STATE_SQL = f"""
WITH models AS (
    SELECT date_trunc('quarter', issuance_date)::DATE AS issue_quarter, {code("ship_to_party_state")} AS state,
        {code("material")} AS material, count(*) AS vehicles, {sum_amount_sql()} AS amount
    FROM gold_billing GROUP BY 1, 2, 3)
SELECT issue_quarter, state,
    (row_number() OVER (PARTITION BY issue_quarter, state ORDER BY vehicles DESC, amount DESC, material))::INT AS place,
    material, vehicles, amount, vehicles / sum(vehicles) OVER (PARTITION BY issue_quarter, state) AS share
FROM models WHERE state IS NOT NULL AND material IS NOT NULL
QUALIFY place <= 3"""

PAYMENT_TERMS_MIX_SQL = f"""
WITH counts AS (
    SELECT {month("issuance_date")} AS issue_month, {code("division")} AS division,
        nullif({code("payment_condition")}, '-') AS payment_condition, count(*) AS vehicles, {sum_amount_sql()} AS amount
    FROM gold_billing GROUP BY 1, 2, 3),
mix AS (SELECT *, vehicles / sum(vehicles) OVER (PARTITION BY issue_month, division) AS share FROM counts)
SELECT issue_month, division, payment_condition, label AS terms, vehicles, amount, share,
    (SELECT max(IF(p.payment_condition IS NOT DISTINCT FROM m.payment_condition, p.share, 0)) FROM mix p
        WHERE p.issue_month = m.issue_month - INTERVAL 1 MONTH AND p.division IS NOT DISTINCT FROM m.division)
        AS previous_share
FROM mix m LEFT JOIN {deduplicated_lookup_sql("payment")} ON code = payment_condition"""

PLANT_DAILY_BILLING_SQL = f"""
WITH billed AS (
    SELECT nullif({code("plant_code")}, '-') AS plant, issuance_date AS issued, total_amount FROM gold_billing),
calendar AS (
    SELECT plant, first_day, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT DISTINCT plant, {month("issued")} AS first_day FROM billed))
SELECT c.plant AS plant_code, today AS billing_date, {count_if_sql("issued = today")} AS vehicles,
    {sum_amount_sql("IF(issued = today, total_amount, NULL)")} AS amount, {count_if_sql("issued >= first_day")} AS month_vehicles,
    {sum_amount_sql("IF(issued >= first_day, total_amount, NULL)")} AS month_amount,
    {count_if_sql("issued >= today - 6")} AS week_vehicles
FROM calendar c LEFT JOIN billed b ON b.plant IS NOT DISTINCT FROM c.plant AND issued BETWEEN today - 31 AND today
GROUP BY 1, 2"""

PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT id, chassis_serial_number, {code("material")} AS material, total_amount FROM gold_billing),
models AS (
    SELECT material, median((total_amount * 100)::BIGINT) AS median_cents, count(*) AS peers
    FROM priced WHERE total_amount > 0 GROUP BY material HAVING peers >= 5)
SELECT priced.*, median_cents / 100 AS median_amount, peers,
    CASE WHEN total_amount * 200 < median_cents THEN 'low' WHEN total_amount * 100 > 2 * median_cents THEN 'high' END
        AS direction
FROM priced JOIN models USING (material) WHERE direction IS NOT NULL"""

_INVOICE_HISTORY_WINDOW = f"WINDOW oldest_first AS (PARTITION BY {CHASSIS} ORDER BY issuance_date, upper(invoice_number), id)"

CHASSIS_INVOICE_HISTORY_SQL = f"""
SELECT id AS id_silver, {CHASSIS} AS chassis, row_number() OVER oldest_first AS version, issuance_date AS valid_from,
    lead(issuance_date) OVER oldest_first AS valid_to, valid_to IS NULL AS is_current, total_amount,
    total_amount - lag(total_amount) OVER oldest_first AS amount_change
FROM silver_billing WHERE {IS_GOLD_ELIGIBLE} {_INVOICE_HISTORY_WINDOW}"""

REBILLING_FLOWS_SQL = f"""
WITH pairs AS (
    SELECT {CHASSIS} AS chassis, upper({trim_sql("ship_to_party_code")}) AS to_party,
        lag(to_party) OVER oldest_first AS from_party, issuance_date - lag(issuance_date) OVER oldest_first AS gap,
        total_amount - lag(total_amount) OVER oldest_first AS difference
    FROM silver_billing WHERE {IS_GOLD_ELIGIBLE} AND {HAS_NON_PLACEHOLDER_CHASSIS} {_INVOICE_HISTORY_WINDOW})
SELECT from_party, to_party, count(*) AS rebillings, count(DISTINCT chassis) AS vehicles, avg(gap) AS mean_days,
    {sum_amount_sql("difference")} AS amount_change
FROM pairs WHERE from_party IS NOT NULL GROUP BY 1, 2"""


def latest_invoices_from_bronze(bronze: str) -> str:
    """Build a subquery for each vehicle's latest eligible invoice after deduplicating the given Bronze rows."""
    return f"""(SELECT *, {CHASSIS} AS chassis FROM {latest_deliveries_sql(bronze)} WHERE {IS_GOLD_ELIGIBLE}
        QUALIFY row_number() OVER (
            PARTITION BY chassis ORDER BY {LATEST_INVOICE_ORDER}, dt_carga DESC, id_bronze DESC) = 1)"""


GOLD_AS_KNOWN_AT_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{closing_date}' AS known_at, chassis, id_bronze, chave_de_acesso, ship_to_party_code, issuance_date,
        total_amount
    FROM {latest_invoices_from_bronze(f"(FROM bronze_billing WHERE dt_carga < DATE '{closing_date}')")}"""
    for closing_date in ("2025-01-01", "2025-07-01", "2026-01-01")
)

MONTHLY_RESTATEMENT_SQL = f"""
WITH {GOLD_LOAD_CTES},
vehicles AS (
    SELECT {month("o.issuance_date")} AS old_month, coalesce(o.total_amount, 0) AS was,
        {month("n.issuance_date")} AS new_month, coalesce(n.total_amount, 0) AS becomes
    FROM gold n LEFT JOIN gold_billing o USING (id)),
months(issue_month) AS (SELECT new_month FROM vehicles UNION SELECT old_month FROM vehicles)
SELECT issue_month, {count_if_sql("old_month = issue_month")} AS opening_vehicles,
    {count_if_sql("new_month = issue_month")} AS closing_vehicles,
    {sum_amount_sql("IF(old_month = issue_month, was, 0)")} AS opening_amount,
    {sum_amount_sql("IF(old_month IS NULL, becomes, 0)")} AS new_amount,
    {sum_amount_sql("IF(old_month <> issue_month, becomes, 0)")} AS moved_in_amount,
    {sum_amount_sql("IF(new_month <> issue_month, was, 0)")} AS moved_out_amount,
    {sum_amount_sql("IF(old_month = new_month, becomes - was, 0)")} AS repriced_amount,
    {sum_amount_sql("IF(new_month = issue_month, becomes, 0)")} AS closing_amount
FROM months JOIN vehicles ON issue_month IN (old_month, new_month) GROUP BY issue_month"""

INTERNAL_STOCK_AGEING_SQL = f"""
WITH latest AS (
    SELECT *, (SELECT max(issuance_date) FROM silver_billing) - issuance_date AS age,
        {CHASSIS} IN (SELECT upper(chassis_serial_number) FROM gold_billing) AS in_gold
    FROM silver_billing WHERE {HAS_NON_PLACEHOLDER_CHASSIS}
    QUALIFY row_number() OVER (PARTITION BY {CHASSIS} ORDER BY {LATEST_INVOICE_ORDER}, id DESC) = 1)
SELECT {code("ship_to_party_code")} AS destination,
    CASE WHEN age > 180 THEN '181+' WHEN age > 90 THEN '91-180' WHEN age > 30 THEN '31-90' ELSE '0-30' END AS age_band,
    count(*) AS vehicles, {sum_amount_sql()} AS amount, max(age)::INT AS oldest_days, {count_if_sql("in_gold")} AS still_in_gold
FROM latest WHERE {IS_INTERNAL} GROUP BY 1, 2"""
