"""Audit log of job runs: user, procedure, timestamps, status and row counts.

A run appends one row when it starts and another when it ends; the later row supersedes the earlier one. These rows
are written without a Spark job, so a failure can be logged even when the cluster has no executors left.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from billstrata.errors import ERROR_CODES, ConcurrentCommit, LoadAborted
from billstrata.operators.joins import prevent_broadcast
from billstrata.operators.latest import latest_per_key
from billstrata.operators.upsert import LoadMetrics, UpsertPlan
from billstrata.sources.schemas import RUN_LOG, TableSpec
from billstrata.sources.table import IMPORTED_FILES_KEY, Snapshot
from billstrata.sources.warehouse import Warehouse

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
ERROR = "ERROR"

# Procedure names of the full pipeline run and of its stages, in execution order.
FULL_RUN = "process_all"
STAGES = SILVER_LOAD, GOLD_LOAD, ENRICHMENT = "load_silver", "load_gold", "enrich_gold"

# The number of appended single-row files that triggers compaction to one row per run.
COMPACTION_THRESHOLD = 200


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


@dataclass
class Run:
    """A single job run, as logged and returned to the caller. Timestamps are UTC, truncated to seconds.

    `step_rows` holds the number of rows changed by each enrichment step, `stages` the child runs of a full pipeline
    run, and `committed` the upsert plan that a load applied.
    """

    id_execution: int
    procedure_name: str
    source_table: str
    target_table: str
    executed_by: str
    started_at: datetime
    execution_status: str = RUNNING
    finished_at: datetime | None = None
    error_code: str | None = None
    error_message: str | None = None
    counters: LoadMetrics = LoadMetrics()
    step_rows: dict[str, int] = field(default_factory=dict)
    stages: dict[str, "Run"] = field(default_factory=dict)
    committed: UpsertPlan | None = field(default=None, repr=False, compare=False)

    @property
    def execution_duration_seconds(self) -> int | None:
        return (
            int((self.finished_at - self.started_at).total_seconds())
            if self.finished_at
            else None
        )

    def stamp(self) -> list[Column]:
        """Return the audit columns that link a written row to this run."""
        return [
            lit(self.id_execution).cast("long").alias("id_execucao"),
            lit(self.executed_by).alias("usuario"),
        ]

    def log_row(self) -> dict[str, Any]:
        derived = {**asdict(self.counters), "created_at": self.started_at}
        return {
            name: derived[name] if name in derived else getattr(self, name)
            for name in RUN_LOG.names
        }


def _get_error_code(error: BaseException, procedure_name: str) -> str:
    """Return the error code to log.

    For constraint violations, the Silver and Gold loads include the SQLSTATE to match historical log entries.
    Other procedures log only the error number.
    """
    if isinstance(error, LoadAborted):
        error_number, sql_state = ERROR_CODES[error.violation]
        return (
            f"MYSQL {error_number} | SQLSTATE {sql_state}"
            if procedure_name in (SILVER_LOAD, GOLD_LOAD)
            else str(error_number)
        )
    if isinstance(error, PySparkException) and error.getCondition():
        return " | SQLSTATE ".join(
            filter(None, [error.getCondition(), error.getSqlState()])
        )
    return type(error).__name__


class RunLog:
    """A warehouse's run log. It is created by the first run and supports concurrent writers."""

    def __init__(self, warehouse: Warehouse, fold_after: int = COMPACTION_THRESHOLD):
        self._warehouse = warehouse
        self._table = warehouse.table(RUN_LOG)
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        """Return the latest row for each run."""
        if self._warehouse.is_plain(RUN_LOG):
            return self._warehouse.read(RUN_LOG)
        return _read_deduplicated_runs(self._table.snapshot())

    @contextmanager
    def run(
        self, procedure_name: str, source: TableSpec, target: TableSpec
    ) -> Iterator[Run]:
        """Log the enclosed block as RUNNING, then as SUCCESS or ERROR with the counters it has set.

        Exceptions are re-raised to the caller.
        """
        run = self._start(procedure_name, source.name, target.name)
        try:
            yield run
        except BaseException as error:
            run.error_code, run.error_message = _get_error_code(
                error, procedure_name
            ), str(error) or repr(error)
            if isinstance(error, LoadAborted):
                error.run = run
            self._finish(run, ERROR)
            raise
        self._finish(run, SUCCESS)

    def close_abandoned(self, after_hours: int = 24) -> DataFrame:
        """Mark as failed the runs that are still RUNNING but started over `after_hours` before the latest run.

        Their end time is unknown, so timestamps and counters are left unchanged. Returns all runs, with `closed`
        set to true for the updated ones.
        """
        base = self._table.snapshot()
        runs_df = _read_deduplicated_runs(base)
        cutoff = runs_df.select(
            F.max("started_at") - expr(f"INTERVAL {after_hours:d} HOURS")
        ).scalar()
        is_closed = col("closed")
        updates = {
            "execution_status": ERROR,
            "error_code": "ABANDONED",
            "error_message": "run never finished",
        }
        updated_df = runs_df.withColumn(
            "closed",
            (col("execution_status") == RUNNING) & (col("started_at") < cutoff),
        ).withColumns(
            {
                name: when(is_closed, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        committed_df = self._rewrite(base, base.files, updated_df.drop("closed")).read()
        closed_df = updated_df.where(is_closed).select("id_execution", "closed")
        return committed_df.join(
            prevent_broadcast(closed_df), "id_execution", "left"
        ).fillna({"closed": False})

    def folded(self) -> Snapshot:
        """Compact the log to one row per run and return the snapshot. Only uncompacted files are rewritten."""
        while True:
            with suppress(ConcurrentCommit):
                return self._fold(self._table.snapshot())

    def _start(self, procedure_name: str, source: str, target: str) -> Run:
        user = self._warehouse.spark.sparkContext.sparkUser()
        while True:
            # Optimistic concurrency: the first run to commit gets the id, and the other retries with the next one.
            with suppress(ConcurrentCommit):
                base = self._table.snapshot()
                if base.properties.get("appended", 0) >= self._fold_after:
                    base = self._fold(base)
                run = Run(
                    base.last_id("id_execution") + 1,
                    procedure_name,
                    source,
                    target,
                    user,
                    _utc_now(),
                )
                self._append(base, run, last_id=run.id_execution)
                return run

    def _finish(self, run: Run, status: str) -> None:
        run.execution_status, run.finished_at = status, _utc_now()
        while True:
            with suppress(ConcurrentCommit):
                self._append(self._table.snapshot(), run)
                return

    def _append(self, base: Snapshot, run: Run, **properties: int) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist([run.log_row()], to_arrow_schema(RUN_LOG.schema)),
            buffer,
        )
        row_file = self._table.stage_file(buffer.getvalue().to_pybytes())
        append_count = base.properties.get("appended", 0) + 1
        self._table.commit(
            base, add=[row_file], properties={**properties, "appended": append_count}
        )

    def _fold(self, base: Snapshot) -> Snapshot:
        if not base.properties.get("appended"):
            return base
        _, uncompacted_files = _split_compacted_files(base)
        return self._rewrite(
            base, uncompacted_files, _read_latest_rows(base, uncompacted_files)
        )

    def _rewrite(
        self, base: Snapshot, files: Sequence[str], runs_df: DataFrame
    ) -> Snapshot:
        """Replace `files` with `runs_df`. Unfinished runs are not marked as compacted, as they may get another row."""
        finished_files = self._table.stage(runs_df.where("finished_at IS NOT NULL"))
        unfinished_files = self._table.stage(
            runs_df.where("finished_at IS NULL").hint("rebalance")
        )
        properties = {
            "appended": 0,
            "settled_files": sorted(
                {*_split_compacted_files(base)[0], *finished_files} - set(files)
            ),
        }
        return self._table.commit(
            base,
            add=(*finished_files, *unfinished_files),
            drop=files,
            properties=properties,
        )


def _split_compacted_files(log: Snapshot) -> tuple[list[str], list[str]]:
    """Split the log's files into compacted ones, whose runs need no deduplication, and the rest."""
    compacted = {
        *log.properties.get(IMPORTED_FILES_KEY, ()),
        *log.properties.get("settled_files", ()),
    }
    return [uri for uri in log.files if uri in compacted], [
        uri for uri in log.files if uri not in compacted
    ]


def _read_latest_rows(log: Snapshot, files: Sequence[str]) -> DataFrame:
    return latest_per_key(log.read(files), ["id_execution"], ["finished_at"])


def _read_deduplicated_runs(log: Snapshot) -> DataFrame:
    if not log.properties.get("appended"):
        return log.read()
    compacted_files, uncompacted_files = _split_compacted_files(log)
    return log.read(compacted_files).union(_read_latest_rows(log, uncompacted_files))
