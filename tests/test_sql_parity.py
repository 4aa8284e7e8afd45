"""Check that every query with a SQL equivalent returns the same rows and types as DuckDB."""

import pytest

from billstrata.audits import bronze, fiscal, gold, labels, lineage, silver
from billstrata.audits import duckdb_sql as audit_sql
from billstrata.monitoring import duckdb_sql as monitoring_sql
from billstrata.monitoring import runs
from billstrata.plans import duckdb_sql as job_sql
from billstrata.plans import steps, trials
from billstrata.reports import billing, history
from billstrata.reports import duckdb_sql as report_sql
from billstrata.streaming import duckdb_sql as stream_sql
from billstrata.streaming import trials as stream_trials
from tests.comparison import assert_matches_sql

REPORTS = {
    steps.text_clean: job_sql.TEXT_CLEAN_SQL,
    steps.year_parse: job_sql.YEAR_PARSE_SQL,
    steps.code_normalize: job_sql.CODE_NORMALIZE_SQL,
    steps.admitted_operations: job_sql.ADMITTED_OPERATIONS_SQL,
    steps.admitted_tariffs: job_sql.ADMITTED_TARIFFS_SQL,
    steps.reject_by_rule: job_sql.REJECT_BY_RULE_SQL,
    steps.silver_build: job_sql.SILVER_BUILD_SQL,
    steps.surrogate_ids: job_sql.SURROGATE_IDS_SQL,
    steps.gold_rejects: job_sql.GOLD_REJECTS_SQL,
    steps.gold_exclusion: job_sql.GOLD_EXCLUSION_SQL,
    steps.gold_latest: job_sql.GOLD_LATEST_SQL,
    steps.ensure_columns: job_sql.ENSURE_COLUMNS_SQL,
    steps.enrich_dealer: job_sql.ENRICH_DEALER_SQL,
    steps.enrich_payment: job_sql.ENRICH_PAYMENT_SQL,
    steps.enrich_plant: job_sql.ENRICH_PLANT_SQL,
    steps.enrich_division: job_sql.ENRICH_DIVISION_SQL,
    steps.origin_class: job_sql.ORIGIN_CLASS_SQL,
    steps.run_log_state: job_sql.RUN_LOG_STATE_SQL,
    bronze.bronze_quality_by_file: audit_sql.BRONZE_QUALITY_BY_FILE_SQL,
    bronze.bronze_superseded: audit_sql.BRONZE_SUPERSEDED_SQL,
    bronze.bronze_schema_violations: audit_sql.BRONZE_SCHEMA_VIOLATIONS_SQL,
    bronze.bronze_column_profile: audit_sql.BRONZE_COLUMN_PROFILE_SQL,
    bronze.fiscal_code_gaps: audit_sql.FISCAL_CODE_GAPS_SQL,
    bronze.access_key_conflicts: audit_sql.ACCESS_KEY_CONFLICTS_SQL,
    bronze.invoice_number_gaps: audit_sql.INVOICE_NUMBER_GAPS_SQL,
    silver.silver_revalidate: audit_sql.SILVER_REVALIDATE_SQL,
    silver.silver_change_feed: audit_sql.SILVER_CHANGE_FEED_SQL,
    silver.silver_row_fates: audit_sql.SILVER_ROW_FATES_SQL,
    gold.gold_change_plan: audit_sql.GOLD_CHANGE_PLAN_SQL,
    gold.gold_stale_vehicles: audit_sql.GOLD_STALE_VEHICLES_SQL,
    gold.gold_silent_drift: audit_sql.GOLD_SILENT_DRIFT_SQL,
    labels.lookup_key_conflicts: audit_sql.LOOKUP_KEY_CONFLICTS_SQL,
    labels.enrich_lookup_gaps: audit_sql.ENRICH_LOOKUP_GAPS_SQL,
    labels.enrich_change_feed: audit_sql.ENRICH_CHANGE_FEED_SQL,
    lineage.lineage_trace: audit_sql.LINEAGE_TRACE_SQL,
    lineage.layer_reconciliation: audit_sql.LAYER_RECONCILIATION_SQL,
    fiscal.access_key_checks: audit_sql.ACCESS_KEY_CHECKS_SQL,
    fiscal.invoice_key_checks: audit_sql.INVOICE_KEY_CHECKS_SQL,
    fiscal.gold_shared_invoices: audit_sql.GOLD_SHARED_INVOICES_SQL,
    runs.run_log_current_state: monitoring_sql.RUN_LOG_CURRENT_STATE_SQL,
    runs.run_log_daily_health: monitoring_sql.RUN_LOG_DAILY_HEALTH_SQL,
    runs.run_log_stage_links: monitoring_sql.RUN_LOG_STAGE_LINKS_SQL,
    runs.run_log_outages: monitoring_sql.RUN_LOG_OUTAGES_SQL,
    runs.run_log_error_summary: monitoring_sql.RUN_LOG_ERROR_SUMMARY_SQL,
    runs.run_log_reject_spikes: monitoring_sql.RUN_LOG_REJECT_SPIKES_SQL,
    billing.dealer_billing_subtotals: report_sql.DEALER_BILLING_SUBTOTALS_SQL,
    billing.origin_state_totals: report_sql.ORIGIN_STATE_TOTALS_SQL,
    billing.top_models_by_state: report_sql.TOP_MODELS_BY_STATE_SQL,
    billing.payment_terms_mix: report_sql.PAYMENT_TERMS_MIX_SQL,
    billing.plant_daily_billing: report_sql.PLANT_DAILY_BILLING_SQL,
    billing.price_outliers: report_sql.PRICE_OUTLIERS_SQL,
    history.chassis_invoice_history: report_sql.CHASSIS_INVOICE_HISTORY_SQL,
    history.rebilling_flows: report_sql.REBILLING_FLOWS_SQL,
    history.gold_as_known_at: report_sql.GOLD_AS_KNOWN_AT_SQL,
    history.monthly_restatement: report_sql.MONTHLY_RESTATEMENT_SQL,
    history.internal_stock_ageing: report_sql.INTERNAL_STOCK_AGEING_SQL,
}
JOBS = {
    trials.silver_load: job_sql.SILVER_LOAD_SQL,
    trials.silver_incremental_load: job_sql.SILVER_INCREMENTAL_LOAD_SQL,
    trials.gold_load: job_sql.GOLD_LOAD_SQL,
    trials.gold_enrich: job_sql.GOLD_ENRICH_SQL,
    trials.billing_full_run: job_sql.BILLING_FULL_RUN_SQL,
    trials.billing_first_run: job_sql.BILLING_FIRST_RUN_SQL,
    trials.silver_load_counters: job_sql.SILVER_LOAD_COUNTERS_SQL,
    trials.gold_load_counters: job_sql.GOLD_LOAD_COUNTERS_SQL,
    trials.gold_enrich_counters: job_sql.GOLD_ENRICH_COUNTERS_SQL,
    trials.billing_rerun_log: job_sql.BILLING_RERUN_LOG_SQL,
    trials.billing_restart_after_failure: job_sql.BILLING_RESTART_AFTER_FAILURE_SQL,
    trials.gold_export_by_month: job_sql.GOLD_EXPORT_BY_MONTH_SQL,
    trials.bronze_ingest: job_sql.BRONZE_INGEST_SQL,
    trials.bronze_rejects: job_sql.BRONZE_REJECTS_SQL,
    trials.run_log_close_abandoned: job_sql.RUN_LOG_CLOSE_ABANDONED_SQL,
    trials.bronze_archive: job_sql.BRONZE_ARCHIVE_SQL,
    trials.extract_file_recall: job_sql.EXTRACT_FILE_RECALL_SQL,
    trials.warehouse_publish: job_sql.WAREHOUSE_PUBLISH_SQL,
    stream_trials.stream_bronze_ingest: stream_sql.STREAM_BRONZE_INGEST_SQL,
    stream_trials.stream_silver_upsert: stream_sql.STREAM_SILVER_UPSERT_SQL,
    stream_trials.stream_gold_upsert: stream_sql.STREAM_GOLD_UPSERT_SQL,
    stream_trials.stream_bronze_to_gold: stream_sql.STREAM_BRONZE_TO_GOLD_SQL,
    stream_trials.stream_daily_quality: stream_sql.STREAM_DAILY_QUALITY_SQL,
    stream_trials.stream_double_billing: stream_sql.STREAM_DOUBLE_BILLING_SQL,
}


@pytest.mark.parametrize("query", [*REPORTS, *JOBS])
def test_matches_sql_on_sample_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), (REPORTS | JOBS)[query], data_dir)


@pytest.mark.parametrize("query", [*REPORTS, trials.billing_full_run])
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward, as_if_large, query
):
    assert_matches_sql(query(spark, awkward), (REPORTS | JOBS)[query], awkward)
