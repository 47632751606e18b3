"""Command-line interface. Each command maps to a job function whose parameters define its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagelake.jobs import (
    exports,
    loads,
    log_tables,
    migration,
    promotion,
    reporting,
    sharing,
    upkeep,
    views,
)
from stagelake.models import demand, duration, rider_type, slow_jobs, station_usage
from stagelake.models.backtests import Backtest
from stagelake.queries.catalog import UnknownQueryError, describe_queries, run_query
from stagelake.session import build_session
from stagelake.sources.journal import ConcurrentWriteError
from stagelake.sources.packed import unpack_stage
from stagelake.sources.stage import Stage
from stagelake.streaming import feeds, hourly, sessions
from stagelake.streaming import loads as streaming_loads
from stagelake.tables import loading, recovery
from stagelake.tables.database import (
    Database,
    Table,
    UnknownStatementError,
    UnknownTableError,
)

COMMANDS: dict[str, Callable[..., Any]] = {
    "list-queries": describe_queries,
    "query": run_query,
    "sql": views.run_sql,
    "unpack-stage": unpack_stage,
    "list-stage": Stage.inventory,
    "validate-trips": loads.validate_trip_stages,
    "validate-logs": loads.validate_log_files,
    "load-trips": loads.load_trips,
    "load-trips-by-folder": loads.load_trips_by_folder,
    "sync-trips": loads.sync_trips,
    "load-flat-trips": loads.load_flat_trips,
    "load-weather": loads.load_weather,
    "load-logs": loads.load_logs,
    "loaded-files": loading.loaded_files,
    "quarantine": loading.quarantine,
    "report-hourly-trips": reporting.report_hourly_trips,
    "report-conditions": reporting.report_conditions,
    "summarize-logs": log_tables.summarize_staged_logs,
    "merge-log-loads": log_tables.merge_new_log_loads,
    "parse-logs": log_tables.store_parsed_records,
    "move-flat-trips": migration.move_flat_trips,
    "refresh-hourly-weather": views.refresh_hourly_weather,
    "promote-weather": promotion.promote_weather,
    "publish-extracts": sharing.publish_extracts,
    "share-in-full": sharing.share_in_full,
    "share-contents": sharing.share_contents,
    "share-lifecycle": sharing.run_share_lifecycle,
    "export-flat-trips": exports.export_flat_trips,
    "export-logs": exports.export_log_records,
    "delete-unnamed-trips": upkeep.delete_unnamed_trips,
    "refresh-program-summary": upkeep.refresh_program_summary,
    "update-stations": upkeep.update_stations,
    "create-table": Table.replace,
    "read-table": Table.read,
    "insert": Table.insert,
    "clone": Table.clone_from,
    "compact": Table.compact,
    "truncate": Table.truncate,
    "drop": Table.drop,
    "undrop": Table.undrop,
    "history": Database.history,
    "changes-since": recovery.changes_since,
    "restore": recovery.restore,
    "recover-rows": recovery.recover_rows,
    "stream-log-headers": streaming_loads.stream_log_headers,
    "stream-trips": streaming_loads.stream_distinct_trips,
    "stream-current-weather": streaming_loads.stream_current_weather,
    "stream-hourly-stats": hourly.stream_hourly_stats,
    "stream-demand-and-weather": hourly.stream_demand_and_weather,
    "stream-sessions": sessions.stream_activity_sessions,
    "stream-feeds": feeds.stream_account_feeds,
    "backtest-demand": demand.backtest_demand,
    "backtest-duration": duration.backtest_duration,
    "backtest-rider-type": rider_type.backtest_rider_type,
    "cluster-stations": station_usage.cluster_stations,
    "find-slow-jobs": slow_jobs.find_slow_jobs,
}

EXPECTED_ERRORS = (
    ConcurrentWriteError,
    FileExistsError,
    FileNotFoundError,
    loading.LoadError,
    UnknownQueryError,
    UnknownStatementError,
    UnknownTableError,
)

ARGUMENT_HELP = {
    Stage: "folder of staged files",
    Database: "folder of a database",
    Table: "DATABASE#TABLE",
    DataFrame: "DATABASE#TABLE, or a Parquet file or folder",
    loading.OnError: ", ".join(policy.value for policy in loading.OnError),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The session's master and resources come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stagelake").setLevel(logging.INFO)
    job = COMMANDS[args.command]
    try:
        job_args = [
            _resolve_argument(param_type, getattr(args, p.name))
            for p, param_type in _get_typed_parameters(job)
        ]
        _output_result(job(*job_args), args)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"stagelake {args.command}: {error}") from None


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="stagelake")
    parser.set_defaults(spark=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        for parameter, param_type in _get_typed_parameters(job):
            if param_type is not SparkSession:
                _add_argument(subparser, parameter, param_type)
        subparser.add_argument(
            "--output", help="write a resulting table to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or else print this many rows"
        )
    return parser


def _get_typed_parameters(
    job: Callable[..., Any],
) -> list[tuple[inspect.Parameter, Any]]:
    """Return a job's parameters and their types. ``self`` is renamed to the lowercase class name."""
    type_hints = typing.get_type_hints(job)
    parameters = list(inspect.signature(job).parameters.values())
    if parameters and parameters[0].name == "self":
        owner_cls = job.__globals__[job.__qualname__.partition(".")[0]]
        parameters[0] = parameters[0].replace(name=owner_cls.__name__.lower())
        type_hints[parameters[0].name] = owner_cls
    return [(parameter, type_hints[parameter.name]) for parameter in parameters]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: Any
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    converter = param_type if param_type in (int, float, loading.OnError) else str
    if parameter.default is parameter.empty:
        subparser.add_argument(
            parameter.name, type=converter, help=ARGUMENT_HELP.get(param_type)
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag,
            type=converter,
            default=parameter.default,
            help=ARGUMENT_HELP.get(param_type),
        )


def _resolve_argument(param_type: Any, value: Any) -> Any:
    spark = SparkSession.getActiveSession() or build_session()
    if param_type is SparkSession:
        return spark
    if param_type in (Stage, Database):
        return param_type(spark, value)
    if param_type is Table:
        location, _, name = value.rpartition("#")
        if not location:
            raise SystemExit(f"name a table as DATABASE#TABLE, not as {value}")
        return Database(spark, location).table(name)
    if param_type is DataFrame:
        return (
            _resolve_argument(Table, value).read()
            if "#" in value
            else spark.read.parquet(value)
        )
    return value


def _output_result(result: Any, args: argparse.Namespace) -> None:
    match result:
        case loading.Load() | Stage():
            _output_result(result.files(), args)
        case Backtest():
            _output_result(result.report, args)
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if args.output:
            result.write.parquet(args.output)
        case DataFrame():
            result.show(args.show, truncate=60)
        case None:
            pass
        case _:
            print(result)
