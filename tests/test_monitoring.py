"""Tests for the run log reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from billstrata.monitoring import runs
from billstrata.sources.schemas import RUN_LOG
from tests.builders import make_run_log_row


def timestamp_at(minute):
    """Return a timestamp `minute` minutes after midnight on a DST transition day in the test session's time zone."""
    return datetime(2024, 3, 10) + timedelta(minutes=minute)


def run(
    run_id, minute, status="SUCCESS", seconds=None, name="load_silver", **overrides
):
    finished_at = (
        None if seconds is None else timestamp_at(minute) + timedelta(seconds=seconds)
    )
    timing = {"finished_at": finished_at, "execution_duration_seconds": seconds}
    return make_run_log_row(
        run_id,
        timestamp_at(minute),
        execution_status=status,
        procedure_name=name,
        **timing,
        **overrides
    )


def test_current_state_orders_by_start_time_then_id(answer):
    log = [
        run(9, 0, "RUNNING"),
        run(2, 60),
        run(3, 60, "ERROR", 7),
        run(1, 240, "RUNNING", name="load_gold"),
    ]
    assert answer(runs.run_log_current_state, {RUN_LOG: log}) == {
        ("load_silver", 3, "ERROR", timestamp_at(60), 7, 2, 3 * 3600, 1, 1),
        ("load_gold", 1, "RUNNING", timestamp_at(240), None, None, None, 1, 1),
    }


def test_daily_health_computes_metrics_from_successful_runs_only(answer):
    log = [
        run(
            1,
            0,
            seconds=10,
            source_rows=30,
            rejected_rows=10,
            inserted_rows=1,
            updated_rows=2,
        ),
        run(2, 1, seconds=15, source_rows=10),
        run(3, 2),
        run(4, 1439, "ERROR", 99, source_rows=5, inserted_rows=5),
        run(5, 1440, "RUNNING"),
    ]
    assert answer(runs.run_log_daily_health, {RUN_LOG: log}) == {
        (date(2024, 3, 10), "load_silver", 4, 3, 1, 0, 3, 0.25, 12.5, 15),
        (date(2024, 3, 11), "load_silver", 1, 0, 0, 1, 0, None, None, None),
    }


def test_stages_link_to_latest_active_parent_run_of_same_user(answer):
    log = [
        run(1, 0, "ERROR", 120, "process_all"),
        run(2, 0, seconds=50, executed_by="other"),
        run(3, 0, seconds=5),
        run(4, 1, seconds=50),
        run(5, 2, "ERROR", 3, "load_gold"),
        run(6, 3, seconds=50, name="enrich_gold"),
        run(7, 10, "RUNNING", name="process_all"),
        run(8, 70, "RUNNING"),
        run(9, 71, name="load_gold"),
    ]
    assert answer(runs.run_log_stage_links, {RUN_LOG: log}) == {
        (1, "ERROR", 3, 5, None, "load_gold", 8),
        (7, "RUNNING", 8, None, None, "load_silver", 0),
    }


def test_outages_span_unfinished_runs_and_are_tracked_per_user(answer):
    log = [
        run(1, 0, "ERROR", error_code="first"),
        run(2, 1, "RUNNING"),
        run(3, 2, executed_by="other"),
        run(4, 180, "ERROR", error_code="second"),
        run(5, 180, seconds=5),
        run(6, 200, "ERROR"),
    ]
    assert answer(runs.run_log_outages, {RUN_LOG: log}) == {
        (1, "load_silver", "earlier", timestamp_at(0), "first", 2, 5, 3 * 3600 + 5),
        (6, "load_silver", "earlier", timestamp_at(200), None, 1, None, None),
    }


def test_error_summary_parses_both_error_code_formats(answer):
    log = [
        run(
            1,
            0,
            "ERROR",
            4,
            error_code="MYSQL 1406 | SQLSTATE 22001",
            error_message="old",
        ),
        run(2, 0, "ERROR", error_code=" 01406 "),
        run(
            3,
            0,
            "ERROR",
            error_code="mysql 1406 | SQLSTATE 22001",
            error_message=" odd ",
        ),
        run(4, 0, "ERROR", 9, "process_all", error_code="1406"),
        run(5, 0, seconds=9, error_code="1406"),
    ]
    assert answer(runs.run_log_error_summary, {RUN_LOG: log}) == {
        (date(2024, 3, 1), "load_silver", 1406, 2, "22001", 4, None),
        (date(2024, 3, 1), "load_silver", None, 1, None, 0, " odd "),
    }


def test_reject_spike_requires_five_prior_runs_and_more_than_twice_baseline_rate(
    answer,
):
    # Silver run 5 has too few prior runs and run 6 is exactly twice the baseline. Gold run 1 is outside the window.
    rejected_counts = {
        "load_silver": [0, 0, 0, 0, 50, 20],
        "load_gold": [100, *[10] * 20, 21],
    }
    log = [
        run(first_id + offset, offset, name=name, source_rows=100, rejected_rows=count)
        for first_id, name in ((0, "load_silver"), (100, "load_gold"))
        for offset, count in enumerate(rejected_counts[name])
    ]
    actual = answer(
        runs.run_log_reject_spikes, {RUN_LOG: [*log, run(500, 20, name="load_gold")]}
    )
    assert actual == {(121, "load_gold", timestamp_at(21), 0.21, 0.1, 20)}
