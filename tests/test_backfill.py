"""Test the backfill against full pipeline runs in DuckDB over all Bronze rows loaded by the end of each quarter."""

from datetime import date, datetime

import pytest
from billstrata.plans.duckdb_sql import GOLD_NON_AUDIT_COLUMNS, build_pipeline_ctes
from billstrata.plans.trials import billing_backfill
from billstrata.rules.duckdb_sql import with_label_columns
from billstrata.sources.schemas import BRONZE, PLANTS
from tests.builders import (
    index_by,
    make_chassis_number,
    make_bronze_row,
    key,
    write_tables,
)
from tests.comparison import assert_tables_equal, connect_duckdb

FIRST, SECOND = date(2024, 1, 1), date(2024, 4, 1)


def replay_in_duckdb(folder):
    with connect_duckdb(folder) as conn:
        conn.execute("CREATE TABLE silver AS FROM silver_billing LIMIT 0")
        conn.execute(
            f"CREATE TABLE gold AS FROM {with_label_columns('gold_billing')} LIMIT 0"
        )
        conn.execute("CREATE TABLE writes (id BIGINT, quarter DATE)")
        quarter_expr = "date_trunc('quarter', dt_carga)::DATE"
        quarters = conn.sql(
            f"SELECT DISTINCT {quarter_expr} FROM bronze_billing WHERE dt_carga IS NOT NULL ORDER BY 1"
        )
        for (quarter,) in quarters.fetchall():
            ctes = build_pipeline_ctes(
                "run",
                f"(FROM bronze_billing WHERE {quarter_expr} <= DATE '{quarter}')",
                "silver",
                "gold",
            )
            gold_query = (
                f"WITH {ctes} SELECT {GOLD_NON_AUDIT_COLUMNS}, action FROM run_enriched"
            )
            conn.execute(f"CREATE OR REPLACE TABLE gold AS {gold_query}")
            conn.execute(
                f"CREATE OR REPLACE TABLE silver AS WITH {ctes} FROM run_silver"
            )
            conn.execute(
                f"INSERT INTO writes SELECT id, DATE '{quarter}' FROM gold WHERE action <> 'kept'"
            )
        history_query = """
            SELECT id, min(quarter) AS first_quarter, max(quarter) AS last_quarter, count(*)::INT AS times_written
            FROM writes GROUP BY id"""
        result = conn.sql(
            f"SELECT * EXCLUDE (id, id_silver, action) FROM gold JOIN ({history_query}) USING (id)"
        )
        return result.to_arrow_table()


def test_backfill_matches_full_runs_over_cumulative_history(spark, awkward):
    assert_tables_equal(
        billing_backfill(spark, awkward).toArrow(), replay_in_duckdb(awkward)
    )


def test_abort_stops_backfill_and_preserves_committed_rows(spark, tmp_path):
    bronze_rows = [
        make_bronze_row(1, plant_code="P1"),
        make_bronze_row(2, dt_carga=datetime(2024, 4, 1)),
    ]
    folder = write_tables(tmp_path, {BRONZE: bronze_rows, PLANTS: [("P1", "x" * 101)]})
    gold_df = billing_backfill(spark, folder)
    assert index_by(
        gold_df, "chassis_serial_number", "store_name_crm", "times_written"
    ) == {make_chassis_number(1): (None, 1)}
