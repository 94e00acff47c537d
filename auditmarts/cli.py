"""Command-line interface for running jobs manually or from a scheduler."""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from auditmarts.entry_points import discover_entry_points
from auditmarts.jobs.exports import refresh_from_sql
from auditmarts.jobs.folders import convert_json_folder, load_csv_folder
from auditmarts.jobs.hourly import run_from_database
from auditmarts.jobs.outcome import JobFailed, conclude
from auditmarts.jobs.replication import configured_adjustments, replicate_database
from auditmarts.session import build_session
from auditmarts.settings import this_hour, today
from auditmarts.sources.files import load_parquet_by_name, require_matching_file
from auditmarts.sources.sinks import full_refresh
from auditmarts.sources.warehouse import Warehouse
from auditmarts.streaming import freshness, landing, status
from auditmarts.streaming.runner import MAX_FILES_PER_BATCH, read_stream

# Default holdout window: models are evaluated on this most recent period and trained on earlier data.
EVALUATION_PERIOD = timedelta(days=181)

# Maps each stream name to its job function and input table.
STREAMS = {
    "current_status": (status.track_current_status, "wal_state_log"),
    "division_transitions": (status.count_division_transitions, "wal_state_log"),
    "status_durations": (status.track_status_durations, "wal_state_log"),
    "task_freshness": (freshness.track_task_freshness, "task_history"),
    "feed_ingest": (landing.ingest_feed, "staged_records"),
    "snapshot_refresh": (landing.publish_newest_snapshot, "staged_records"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a check, table or monitored task failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, entry_point in discover_entry_points().items():
            print(f"{name:28} {inspect.getdoc(entry_point).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("auditmarts").setLevel(logging.INFO)
    try:
        options.handler(
            build_session(f"auditmarts {getattr(options, 'name', options.command)}"),
            options,
        )
    except JobFailed:
        return 1
    return 0


def _run_entry_point(spark: SparkSession, options: argparse.Namespace) -> None:
    entry_point = discover_entry_points()[options.name]
    adjustments = configured_adjustments(options.settings)
    all_kwargs = {
        "cutoff": options.day - EVALUATION_PERIOD,
        **options.settings,
        "adjustments": adjustments,
        "corrections": adjustments.get("wal_state_log", ()),
        "output_dir": options.output,
        "day": options.day,
        "run_id": options.run_id,
        "strict": True,
    }
    kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(entry_point).parameters
    }
    result_df = entry_point(spark, options.input, **kwargs)
    if options.output and "output_dir" not in kwargs:
        table = Warehouse(spark, options.output).mart.table(options.name)
        full_refresh(result_df, table)
        result_df = table.read()
    if options.show or not options.output:
        result_df.show(options.show or 20, truncate=40)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, table_name = STREAMS[options.name]
    stream_df = read_stream(spark, options.landing, table_name, options.max_files)
    job(
        stream_df, Warehouse(spark, options.output), options.interval
    ).awaitTermination()


def _run_replication(spark: SparkSession, options: argparse.Namespace) -> None:
    conclude(
        "replication",
        replicate_database(options.settings, Warehouse(spark, options.output)).failed,
        strict=True,
    )


def _run_hourly(spark: SparkSession, options: argparse.Namespace) -> None:
    failures = run_from_database(
        options.settings, Warehouse(spark, options.output), options.day, options.run_id
    )
    conclude("hourly run", failures, strict=True)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.output)
    target = warehouse.replica.table(options.name)
    quarantine = warehouse.control.table(f"{options.name}_rejects")
    if options.format == "csv":
        source_args = options.landing, options.pattern, options.schema
        outcome = load_csv_folder(
            *source_args,
            target,
            quarantine,
            options.allow_rejects,
            options.header_records,
        )
        conclude("load", outcome.failed, strict=True)
    else:
        require_matching_file(spark, options.landing, options.pattern)
        full_refresh(
            load_parquet_by_name(
                spark, options.landing, options.schema, options.pattern
            ),
            target,
        )


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.output)
    quarantine = warehouse.control.table(f"{options.name}_unreadable")
    convert_json_folder(
        options.landing,
        warehouse.export(options.name),
        quarantine,
        options.pattern,
        options.schema,
    )


def _list_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in Warehouse(spark, options.output).expired(options.keep):
        print(path)


def _read_toml(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    query = options.query.read_text(encoding="utf-8")
    refresh_from_sql(
        spark, options.input, options.output, query, [options.parameters], options.name
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="auditmarts", description="Checked reporting tables from audit data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs, reports and models")

    def add_command(
        name: str, handler: Callable, help_text: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--output", required=needs_output, help="warehouse folder"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run = add_command(
        "run",
        _run_entry_point,
        "run a job, report or model; without --output, only show it",
        needs_output=False,
    )
    run.add_argument("name", choices=discover_entry_points(), metavar="NAME")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--settings",
        type=_read_toml,
        default={},
        help="TOML file of corrections and of the job's arguments",
    )
    run.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows of the result"
    )

    hourly = add_command(
        "hourly", _run_hourly, "run the whole hourly cycle straight from a database"
    )
    hourly.add_argument(
        "settings",
        type=_read_toml,
        help="TOML file that names the databases and tables",
    )
    for dated_parser in (run, hourly):
        dated_parser.add_argument(
            "--day",
            type=date.fromisoformat,
            default=today(),
            help="reporting day, by default today",
        )
        dated_parser.add_argument(
            "--run-id",
            default=this_hour(),
            help="the same id resumes a run; by default the hour",
        )

    stream = add_command("stream", _run_stream, "start or resume a streaming job")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends when it has caught up",
    )
    stream.add_argument(
        "--max-files",
        type=int,
        default=MAX_FILES_PER_BATCH,
        help="most files per batch",
    )

    replicate = add_command(
        "replicate", _run_replication, "replicate tables straight from a database"
    )
    replicate.add_argument(
        "settings",
        type=_read_toml,
        help="TOML file that names the databases and tables",
    )

    load = add_command(
        "load",
        _run_load,
        "replace a replica with CSV files, by position, or Parquet files, by name",
    )
    load.add_argument("--format", choices=["csv", "parquet"], required=True)
    load.add_argument(
        "--schema", required=True, help="such as 'id bigint, title string'"
    )
    load.add_argument(
        "--allow-rejects",
        action="store_true",
        help="load the good CSV records even if some are bad",
    )
    load.add_argument(
        "--header-records",
        type=int,
        default=0,
        help="CSV records to skip at the start of each file",
    )

    convert = add_command(
        "convert",
        _run_convert,
        "replace a Parquet export with the cleaned objects of JSON array files",
    )
    convert.add_argument(
        "--schema", help="such as 'id bigint, title string'; by default it is inferred"
    )
    for file_parser in (load, convert):
        file_parser.add_argument("name", metavar="TABLE")
        file_parser.add_argument("--landing", required=True, help="folder of the files")
        file_parser.add_argument(
            "--pattern",
            default=".*",
            help="regular expression for the whole path below the folder",
        )

    expired = add_command(
        "expired",
        _list_expired,
        "list the paths that only old versions of tables and exports need",
    )
    expired.add_argument(
        "--keep", type=int, default=3, help="versions of each table that stay readable"
    )

    sql = add_command(
        "sql",
        _run_sql,
        "replace a mart table with the result of a query over the input tables",
    )
    sql.add_argument("name", metavar="TABLE")
    sql.add_argument("query", type=Path, help="file of Spark SQL")
    sql.add_argument("--input", required=True, help="folder of the input tables")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="JSON object with a value per :name marker",
    )
    return parser
