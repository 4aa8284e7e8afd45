"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from billstrata.audits import (
    bronze,
    fiscal,
    gold,
    identity,
    labels,
    lineage,
    silver,
    sketches,
)
from billstrata.errors import LoadAborted
from billstrata.models import amount, dealers, demand, rebilling
from billstrata.monitoring import runs
from billstrata.plans import steps, trials
from billstrata.plans.archive import archive_bronze
from billstrata.plans.backfill import backfill
from billstrata.plans.export import GOLD_EXPORT, export_gold, get_month_partition_paths
from billstrata.plans.ingest import LINE_JOURNAL, LINE_QUARANTINE, ingest_lines
from billstrata.plans.loads import (
    enrich_gold,
    load_gold,
    load_recent_silver,
    load_silver,
    process_all,
)
from billstrata.plans.maintenance import (
    cluster_table,
    compact_table,
    list_expired_files,
)
from billstrata.plans.publish import publish_views, refreshing_views
from billstrata.plans.quarantine import BRONZE_QUARANTINE, quarantine_rejects
from billstrata.plans.recall import recall_files
from billstrata.plans.run_log import Run, RunLog
from billstrata.reports import billing, history
from billstrata.session import build_session
from billstrata.sources.extracts import read_landing_files
from billstrata.sources.schemas import BRONZE, EXTRACT_LINES, GOLD, RUN_LOG, SILVER
from billstrata.sources.warehouse import Warehouse
from billstrata.streaming import loads, monitors
from billstrata.streaming.batches import read_file_stream
from billstrata.views import create_views

_REPORT_MODULES = (
    *(trials, steps, runs, billing, history),
    *(bronze, silver, gold, labels, lineage, fiscal, identity, sketches),
    *(amount, rebilling, demand, dealers),
)
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}
# Stream name -> (function that starts the query, table spec that provides the source schema).
STREAMS = {
    "bronze": (loads.stream_lines_to_bronze, EXTRACT_LINES),
    "silver": (loads.stream_deliveries_to_silver, BRONZE),
    "gold": (loads.stream_invoices_to_gold, SILVER),
    "bronze-to-gold": (loads.stream_deliveries_to_gold, BRONZE),
    "daily-quality": (monitors.monitor_daily_quality, BRONZE),
    "double-billing": (monitors.monitor_double_billing, BRONZE),
}
_AUXILIARY_TABLES = (
    LINE_JOURNAL,
    LINE_QUARANTINE,
    BRONZE_QUARANTINE,
    loads.STREAM_QUARANTINE,
    monitors.SEEN_INVOICES,
)
MAINTAINED_TABLES = {
    spec.name: spec for spec in (BRONZE, SILVER, GOLD, RUN_LOG, *_AUXILIARY_TABLES)
}

_Command = Callable[[Warehouse, argparse.Namespace], Any]


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, int]:
    lines_df = (
        read_landing_files(warehouse.spark, options.landing)
        if options.landing
        else warehouse.read(EXTRACT_LINES)
    )
    return dict(ingest_lines(warehouse, lines_df).groupBy("status").count().collect())


def _select_silver_loader(options: argparse.Namespace) -> Callable[[Warehouse], Run]:
    days = options.look_back_days
    return (
        load_silver
        if days is None
        else partial(load_recent_silver, look_back_days=days)
    )


def _run(warehouse: Warehouse, options: argparse.Namespace) -> Run:
    return process_all(warehouse, _select_silver_loader(options))


def _load_silver(warehouse: Warehouse, options: argparse.Namespace) -> Run:
    return _select_silver_loader(options)(warehouse)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> list[dict[str, Any]]:
    actions = export_gold(warehouse)
    paths = get_month_partition_paths(warehouse.table(GOLD_EXPORT).snapshot())
    return [
        {"month": month, "action": action, "folder": paths.get(month)}
        for month, action in actions.items()
    ]


def _quarantine(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, int]:
    return {"quarantined_rows": quarantine_rejects(warehouse).count()}


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, int]:
    return {"archived_rows": archive_bronze(warehouse, options.loaded_before)}


def _recall(warehouse: Warehouse, options: argparse.Namespace) -> Run:
    return recall_files(
        warehouse, warehouse.spark.tvf.explode(lit(options.files)).toDF("source_file")
    )


def _close_abandoned(
    warehouse: Warehouse, options: argparse.Namespace
) -> dict[str, int]:
    return {
        "closed_runs": RunLog(warehouse)
        .close_abandoned(options.after_hours)
        .filter("closed")
        .count()
    }


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> list[str]:
    return publish_views(warehouse, options.database)


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, int]:
    return {
        "files": len(
            compact_table(warehouse.table(MAINTAINED_TABLES[options.table])).files
        )
    }


def _cluster(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, int]:
    return {
        "files": len(
            cluster_table(
                warehouse.table(MAINTAINED_TABLES[options.table]), options.column
            ).files
        )
    }


def _list_retired_files(warehouse: Warehouse, options: argparse.Namespace) -> list[str]:
    return list_expired_files(
        warehouse.table(MAINTAINED_TABLES[options.table]), options.kept_versions
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    start_query, spec = STREAMS[options.name]
    stream_df = read_file_stream(
        warehouse.spark, options.feed, spec, options.files_per_batch, options.partitions
    )
    start_query(warehouse, stream_df, options.every).awaitTermination()


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _output_result(REPORTS[options.name](warehouse.spark, warehouse.folder), options)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    create_views(warehouse)
    _output_result(warehouse.spark.sql(options.query), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="billstrata", description="Load, check and report on vehicle billing."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Command, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.add_argument(
            "--publish-to",
            metavar="DATABASE",
            help="keep the tables readable in this database",
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run, "load Silver, load Gold and enrich Gold")
    for subparser in (
        run_parser,
        add_command("load-silver", _load_silver, "load Bronze into Silver"),
    ):
        subparser.add_argument(
            "--look-back-days",
            type=int,
            help="skip deliveries loaded more than this long before Silver's latest",
        )
    add_command(
        "load-gold", lambda warehouse, _: load_gold(warehouse), "load Silver into Gold"
    )
    add_command(
        "enrich-gold",
        lambda warehouse, _: enrich_gold(warehouse),
        "bring Gold's labels up to date",
    )
    add_command("ingest", _ingest, "take extract lines into Bronze").add_argument(
        "--landing",
        help="a folder of extract files to read in place of the table extract_lines",
    )
    add_command(
        "backfill",
        lambda warehouse, _: backfill(warehouse),
        "replay Bronze quarter by quarter, or resume doing so",
    )
    add_command("export", _export, "bring the monthly export of Gold up to date")
    add_command(
        "quarantine", _quarantine, "set aside the deliveries that Silver refuses"
    )
    add_command(
        "archive", _archive, "move old deliveries that no load needs out of Bronze"
    ).add_argument("--loaded-before", type=date.fromisoformat, required=True)
    add_command(
        "recall", _recall, "withdraw faulty extract files and refill the layers"
    ).add_argument("files", nargs="+")
    add_command(
        "publish", _publish, "offer the current tables in a database of the catalog"
    ).add_argument("database")
    add_command(
        "close-abandoned", _close_abandoned, "mark killed runs as failed"
    ).add_argument("--after-hours", type=int, default=24)
    add_command("compact", _compact, "merge a table's small files").add_argument(
        "table", choices=MAINTAINED_TABLES
    )

    cluster_parser = add_command(
        "cluster", _cluster, "rewrite a table in the order of a column"
    )
    cluster_parser.add_argument("table", choices=MAINTAINED_TABLES)
    cluster_parser.add_argument("column")

    retired_parser = add_command(
        "retired-files",
        _list_retired_files,
        "list the files that only old versions of a table use",
    )
    retired_parser.add_argument("table", choices=MAINTAINED_TABLES)
    retired_parser.add_argument("--kept-versions", type=int, required=True)

    stream_parser = add_command("stream", _stream, "start or resume a stream")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("feed", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--partitions", type=int, help="shuffle and state partitions of this stream"
    )

    report_parser = add_command(
        "report", _report, "run a report, audit, model or trial, changing no table"
    )
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of %(choices)s"
    )
    sql_parser = add_command("sql", _sql, "run a Spark SQL query on the current tables")
    sql_parser.add_argument("query")
    for subparser in (report_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result; else the first rows are shown",
        )
    return parser


def _to_serializable(value: object) -> object:
    if not isinstance(value, Run):
        return str(value)
    step_counts = {
        f"{step}_updated_rows": count for step, count in value.step_rows.items()
    }
    return {
        **value.log_row(),
        **step_counts,
        **({"stages": list(value.stages.values())} if value.stages else {}),
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result as JSON. Return exit code 1 if a constraint violation aborts the load."""
    options = _build_parser().parse_args(argv)
    warehouse = Warehouse(build_session(), options.warehouse)
    try:
        with (
            refreshing_views(warehouse, options.publish_to)
            if options.publish_to
            else nullcontext()
        ):
            result, exit_code = options.command(warehouse, options), 0
    except LoadAborted as error:
        print(f"aborted: {error}", file=sys.stderr)
        result, exit_code = error.run, 1
    if result is not None:
        print(json.dumps(result, default=_to_serializable))
    return exit_code
