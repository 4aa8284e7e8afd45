"""Reports on job state, health, failures and anomalies.

The run log is heavily skewed: it has only a few procedures, and one service account starts nearly every run.
Order-dependent calculations therefore use `add_window_measures` instead of a plain window.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    median,
    nullif,
    regexp_extract,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from billstrata.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    seconds_between,
)
from billstrata.operators.joins import summary_join
from billstrata.operators.ordered import (
    last_non_null,
    add_window_measures,
    sum_before,
    add_trailing_sums,
)
from billstrata.plans.run_log import (
    ERROR,
    GOLD_LOAD,
    RUNNING,
    SILVER_LOAD,
    STAGES,
    SUCCESS,
    FULL_RUN,
    RunLog,
)
from billstrata.sources.warehouse import Warehouse

_RUN_ORDER = ["started_at", "id_execution"]

# Matches both logged error code formats: an error number with its SQLSTATE, or the number alone.
_ERROR_CODE_PATTERN = (
    r"\A(?:MYSQL ([0-9]{1,9}) \| SQLSTATE ([A-Z0-9]{5})|([0-9]{1,9}))\z"
)


def _read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return RunLog(Warehouse(spark, folder)).read()


def _has_status(status: str) -> Column:
    return col("execution_status") == status


def run_log_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each procedure's latest run, last success and its age, runs since that success, and open run count."""
    runs_df = _read_run_log(spark, folder)
    sort_key = struct(*_RUN_ORDER)
    last_success_df = (
        runs_df.filter(_has_status(SUCCESS))
        .groupBy("procedure_name")
        .agg(F.max(sort_key).alias("success"))
    )
    state_df = (
        summary_join(runs_df, last_success_df, ["procedure_name"], "id_execution")
        .groupBy("procedure_name", "success")
        .agg(
            F.max(struct(*_RUN_ORDER, "execution_status", "finished_at")).alias("last"),
            count_if(isnull("success") | (sort_key > col("success"))).alias(
                "runs_since_success"
            ),
            count_if(_has_status(RUNNING)).alias("open_runs"),
        )
    )
    latest_started_at = runs_df.select(F.max("started_at")).scalar()
    return state_df.select(
        "procedure_name",
        col("last.id_execution").alias("last_run"),
        col("last.execution_status").alias("last_status"),
        col("last.started_at").alias("last_started_at"),
        seconds_between(col("last.started_at"), col("last.finished_at")).alias(
            "last_seconds"
        ),
        col("success.id_execution").alias("last_success_run"),
        seconds_between(col("success.started_at"), latest_started_at).alias(
            "stale_seconds"
        ),
        "runs_since_success",
        "open_runs",
    )


def run_log_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise runs by day and procedure. Row counts and durations cover only successes, as failures write nothing."""

    def when_successful(sql_expr: str) -> Column:
        return when(_has_status(SUCCESS), expr(sql_expr))

    # The median keeps one counter per distinct duration, so its memory use does not depend on the number of runs.
    duration_seconds = when_successful("execution_duration_seconds")
    return (
        _read_run_log(spark, folder)
        .groupBy(truncate_to_day("started_at").alias("run_date"), "procedure_name")
        .agg(
            count("*").alias("runs"),
            count_if(_has_status(SUCCESS)).alias("successes"),
            count_if(_has_status(ERROR)).alias("errors"),
            count_if(_has_status(RUNNING)).alias("unfinished"),
            zeroifnull(F.sum(when_successful("inserted_rows + updated_rows"))).alias(
                "written_rows"
            ),
            try_divide(
                F.sum(when_successful("rejected_rows")),
                F.sum(when_successful("source_rows")),
            ).alias("reject_rate"),
            median(duration_seconds).alias("median_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def run_log_stage_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link each full pipeline run to its stage runs and report the stage in which it stopped.

    The log does not record these links. A stage run is assigned to the same account's preceding full run if it
    started during that run. An unfinished full run is assumed to last one hour.
    """
    procedure = col("procedure_name")
    detail_columns = ["id_execution", "execution_status", "execution_duration_seconds"]
    end_time = coalesce("finished_at", col("started_at") + expr("INTERVAL 1 HOUR"))
    full_run_span = when(
        procedure == FULL_RUN,
        struct("id_execution", "execution_status", "started_at", end_time.alias("end")),
    )
    runs_df = (
        _read_run_log(spark, folder)
        .filter(procedure.isin(FULL_RUN, *STAGES))
        .select(
            "executed_by",
            procedure,
            "started_at",
            *detail_columns,
            full_run_span.alias("span"),
        )
    )
    linked_df = add_window_measures(
        runs_df, ["executed_by"], ["id_execution"], preceding=last_non_null(col("span"))
    )

    started_during_parent = col("started_at").between(
        col("parent.started_at"), col("parent.end")
    )
    parent_runs_df = (
        linked_df.withColumn("parent", coalesce("span", "preceding"))
        .filter(col("span").isNotNull() | started_during_parent)
        .groupBy("parent")
        .agg(
            *(
                F.min(when(procedure == stage, struct(*detail_columns))).alias(stage)
                for stage in STAGES
            )
        )
    )
    run_columns = zip(STAGES, ("silver_run", "gold_run", "enrich_run"))
    return parent_runs_df.select(
        "parent.id_execution",
        "parent.execution_status",
        *(col(f"{stage}.id_execution").alias(name) for stage, name in run_columns),
        coalesce(
            *(
                when(col(f"{stage}.execution_status") != SUCCESS, stage)
                for stage in STAGES
            )
        ).alias("stopped_in"),
        sum(
            zeroifnull(f"{stage}.execution_duration_seconds") for stage in STAGES
        ).alias("stage_seconds"),
    )


def run_log_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streak of consecutive failures per procedure and account, with the successful run that ended it."""
    group_keys = ["procedure_name", "executed_by"]
    finished_df = (
        _read_run_log(spark, folder)
        .filter(~_has_status(RUNNING))
        .select(
            *group_keys, *_RUN_ORDER, "execution_status", "finished_at", "error_code"
        )
    )
    # Gaps and islands: consecutive failures and the success that follows them share the same count of prior successes.
    streaks_df = (
        add_window_measures(
            finished_df,
            group_keys,
            _RUN_ORDER,
            streak=sum_before(_has_status(SUCCESS).cast("long")),
        )
        .groupBy(*group_keys, "streak")
        .agg(
            count_if(_has_status(ERROR)).alias("failed_runs"),
            F.min(struct(*_RUN_ORDER, "error_code")).alias("first"),
            F.max(
                when(_has_status(SUCCESS), struct("id_execution", "finished_at"))
            ).alias("recovery"),
        )
    )
    return streaks_df.filter("failed_runs > 0").select(
        col("first.id_execution").alias("first_run"),
        *group_keys,
        "first.started_at",
        col("first.error_code").alias("first_error_code"),
        "failed_runs",
        col("recovery.id_execution").alias("recovered_by"),
        seconds_between(col("first.started_at"), col("recovery.finished_at")).alias(
            "outage_seconds"
        ),
    )


def run_log_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise failures by month, procedure and error number. Full runs are excluded, as they repeat stage errors."""

    def extract_group(group_index: int) -> Column:
        return nullif(
            regexp_extract(trim("error_code"), _ERROR_CODE_PATTERN, group_index),
            lit(""),
        )

    return (
        _read_run_log(spark, folder)
        .filter(_has_status(ERROR) & (col("procedure_name") != FULL_RUN))
        .withColumns(
            {
                "error_number": coalesce(extract_group(1), extract_group(3)).cast(
                    "int"
                ),
                "sql_state": extract_group(2),
            }
        )
        .groupBy(
            truncate_to_month("started_at").alias("run_month"),
            "procedure_name",
            "error_number",
        )
        .agg(
            count("*").alias("failures"),
            F.min("sql_state").alias("sql_state"),
            zeroifnull(F.sum("execution_duration_seconds")).alias("lost_seconds"),
            max_by("error_message", struct(*_RUN_ORDER)).alias("last_message"),
        )
    )


def run_log_reject_spikes(
    spark: SparkSession,
    folder: str,
    baseline_runs: int = 20,
    least_runs: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Return successful loads whose reject rate exceeds `factor` times the baseline rate of the preceding runs."""
    loads_df = (
        _read_run_log(spark, folder)
        .filter(
            _has_status(SUCCESS)
            & col("procedure_name").isin(SILVER_LOAD, GOLD_LOAD)
            & (col("source_rows") > 0)
        )
        .select("procedure_name", *_RUN_ORDER, "source_rows", "rejected_rows")
    )
    rates_df = add_trailing_sums(
        loads_df,
        ["procedure_name"],
        _RUN_ORDER,
        baseline_runs,
        read_before="source_rows",
        rejected_before="rejected_rows",
    ).selectExpr(
        "id_execution",
        "procedure_name",
        "started_at",
        "rejected_rows / source_rows AS reject_rate",
        "rejected_before / read_before AS baseline_rate",
        "int(trailing_rows) AS baseline_runs",
    )
    is_spike = col("reject_rate") > factor * col("baseline_rate")
    return rates_df.filter(is_spike & (col("baseline_runs") >= least_runs))
