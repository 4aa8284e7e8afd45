"""DuckDB SQL implementations of the run log reports."""

from billstrata.rules.duckdb_sql import count_if_sql, month, trim_sql

RUN_LOG_CURRENT_STATE_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY procedure_name ORDER BY started_at DESC, id_execution DESC) AS age
    FROM etl_execution_log),
totals AS (
    SELECT procedure_name, count(*) AS all_runs, {count_if_sql("execution_status = 'RUNNING'")} AS open_runs,
        min(age) FILTER (WHERE execution_status = 'SUCCESS') AS success_age
    FROM runs GROUP BY procedure_name)
SELECT t.procedure_name, l.id_execution AS last_run, l.execution_status AS last_status,
    l.started_at AS last_started_at, date_sub('second', l.started_at, l.finished_at) AS last_seconds,
    s.id_execution AS last_success_run,
    date_sub('second', s.started_at, (SELECT max(started_at) FROM runs)) AS stale_seconds,
    coalesce(success_age - 1, all_runs) AS runs_since_success, open_runs
FROM totals t
JOIN runs l ON l.procedure_name = t.procedure_name AND l.age = 1
LEFT JOIN runs s ON s.procedure_name = t.procedure_name AND s.age = success_age"""

RUN_LOG_DAILY_HEALTH_SQL = f"""
SELECT started_at::DATE AS run_date, procedure_name, count(*) AS runs, {count_if_sql("succeeded")} AS successes,
    {count_if_sql("execution_status = 'ERROR'")} AS errors, {count_if_sql("execution_status = 'RUNNING'")} AS unfinished,
    coalesce(sum(inserted_rows + updated_rows) FILTER (WHERE succeeded), 0)::BIGINT AS written_rows,
    sum(rejected_rows) FILTER (WHERE succeeded) / nullif(sum(source_rows) FILTER (WHERE succeeded), 0) AS reject_rate,
    median(execution_duration_seconds) FILTER (WHERE succeeded) AS median_seconds,
    max(execution_duration_seconds) FILTER (WHERE succeeded) AS max_seconds
FROM (SELECT *, execution_status = 'SUCCESS' AS succeeded FROM etl_execution_log)
GROUP BY 1, 2"""

RUN_LOG_STAGE_LINKS_SQL = """
WITH parents AS (SELECT * FROM etl_execution_log WHERE procedure_name = 'process_all'),
stages AS (
    SELECT p.id_execution AS parent, s.*
    FROM etl_execution_log s
    ASOF JOIN parents p ON s.executed_by = p.executed_by AND s.id_execution > p.id_execution
    WHERE s.started_at BETWEEN p.started_at AND coalesce(p.finished_at, p.started_at + INTERVAL 1 HOUR)
    QUALIFY row_number() OVER (PARTITION BY parent, s.procedure_name ORDER BY s.id_execution) = 1)
SELECT p.id_execution, p.execution_status, s.id_execution AS silver_run, g.id_execution AS gold_run,
    e.id_execution AS enrich_run,
    CASE WHEN s.execution_status <> 'SUCCESS' THEN 'load_silver' WHEN g.execution_status <> 'SUCCESS' THEN 'load_gold'
        WHEN e.execution_status <> 'SUCCESS' THEN 'enrich_gold' END AS stopped_in,
    coalesce(s.execution_duration_seconds, 0) + coalesce(g.execution_duration_seconds, 0)
        + coalesce(e.execution_duration_seconds, 0) AS stage_seconds
FROM parents p
LEFT JOIN stages s ON s.parent = p.id_execution AND s.procedure_name = 'load_silver'
LEFT JOIN stages g ON g.parent = p.id_execution AND g.procedure_name = 'load_gold'
LEFT JOIN stages e ON e.parent = p.id_execution AND e.procedure_name = 'enrich_gold'"""

RUN_LOG_OUTAGES_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER in_order AS place, lag(execution_status) OVER in_order AS status_before,
        count(*) OVER (PARTITION BY procedure_name, executed_by) AS all_runs
    FROM etl_execution_log WHERE execution_status <> 'RUNNING'
    WINDOW in_order AS (PARTITION BY procedure_name, executed_by ORDER BY started_at, id_execution))
SELECT f.id_execution AS first_run, f.procedure_name, f.executed_by, f.started_at, f.error_code AS first_error_code,
    coalesce(r.place, f.all_runs + 1) - f.place AS failed_runs, r.id_execution AS recovered_by,
    date_sub('second', f.started_at, r.finished_at) AS outage_seconds
FROM (SELECT * FROM runs WHERE execution_status = 'ERROR' AND status_before IS DISTINCT FROM 'ERROR') f
ASOF LEFT JOIN (SELECT * FROM runs WHERE execution_status = 'SUCCESS') r
    ON f.procedure_name = r.procedure_name AND f.executed_by = r.executed_by AND f.place < r.place"""

RUN_LOG_ERROR_SUMMARY_SQL = f"""
WITH failures AS (
    SELECT *, {trim_sql("error_code")} AS written, string_split(written, ' ') AS parts,
        regexp_full_match(written, 'MYSQL [0-9]{{1,9}} [|] SQLSTATE [A-Z0-9]{{5}}') AS is_long
    FROM etl_execution_log WHERE execution_status = 'ERROR' AND procedure_name <> 'process_all')
SELECT {month("started_at")} AS run_month, procedure_name,
    (CASE WHEN is_long THEN parts[2] WHEN regexp_full_match(written, '[0-9]{{1,9}}') THEN written END)::INT
        AS error_number,
    count(*) AS failures, min(parts[5]) FILTER (WHERE is_long) AS sql_state,
    coalesce(sum(execution_duration_seconds), 0)::BIGINT AS lost_seconds,
    last(error_message ORDER BY started_at, id_execution) AS last_message
FROM failures GROUP BY 1, 2, 3"""

RUN_LOG_REJECT_SPIKES_SQL = """
SELECT id_execution, procedure_name, started_at, rejected_rows / source_rows AS reject_rate,
    sum(rejected_rows) OVER earlier / sum(source_rows) OVER earlier AS baseline_rate,
    (count(*) OVER earlier)::INT AS baseline_runs
FROM etl_execution_log
WHERE execution_status = 'SUCCESS' AND procedure_name IN ('load_silver', 'load_gold') AND source_rows > 0
WINDOW earlier AS (
    PARTITION BY procedure_name ORDER BY started_at, id_execution ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 5 AND reject_rate > 2 * baseline_rate"""
