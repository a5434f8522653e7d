"""Command-line interface. Failed commands exit non-zero so that a scheduler can retry them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cubewright import streaming
from cubewright.functions.rules import MarketPolicy
from cubewright.jobs import staging
from cubewright.jobs.database import (
    database_warehouse,
    extract_query,
    run_database_load,
)
from cubewright.jobs.publishing import publish
from cubewright.jobs.restatement import restate
from cubewright.jobs.workspace import CUBE_TABLE, STAGE_TABLE, Workspace
from cubewright.plans import sales_cube, sql_over_frames
from cubewright.quality.reconciliation import reconcile
from cubewright.registry import QUERIES
from cubewright.schemas import APP_ITEMS, FACTS
from cubewright.session import build_session
from cubewright.sinks import FolderTable
from cubewright.sinks.upsert import ITEMS_PER_RANGE
from cubewright.sources.database import Database
from cubewright.sources.warehouse import Warehouse
from cubewright.windows import DEFAULT_FROM, DEFAULT_TO, RunWindow

Options = argparse.Namespace

STREAMS = ("cube", "items", "net-sales", "activity", "history", "alerts", "attribution")


def _database(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


def _policy(path: str) -> MarketPolicy:
    return MarketPolicy(**json.loads(Path(path).read_text()))


def _warehouse(
    spark: SparkSession, options: Options, only: RunWindow | None = None
) -> Warehouse:
    if options.database:
        return database_warehouse(spark, options.database, only, options.policy)
    if options.namespace:
        return Warehouse.in_catalog(spark, options.namespace, options.policy)
    return Warehouse.in_folder(spark, options.source, options.policy)


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show()


def _load(spark: SparkSession, options: Options) -> None:
    """Compute the cube rows for a run window and load them into the staging table."""
    workspace = Workspace(spark, options.output)
    load_stage = staging.bulk_load_stage if options.bulk else staging.load_stage
    warehouse = _warehouse(spark, options, only=options.window)
    stage = workspace.stage(options.run_name)
    cube = workspace.cube(warehouse, options.items_per_range)
    load_stage(sales_cube(spark, warehouse, options.window), stage, cube)
    if options.publish:
        publish(stage, cube)


def _publish(spark: SparkSession, options: Options) -> None:
    """Merge a loaded staging table into the published cube."""
    workspace = Workspace(spark, options.output)
    publish(workspace.stage(options.run_name), workspace.cube())


def _restate(spark: SparkSession, options: Options) -> None:
    """Restate published cube items affected by late-arriving or changed lookup data."""
    cube = Workspace(spark, options.output).table(CUBE_TABLE)
    print(f"restated {restate(cube, _warehouse(spark, options), options.window)} items")


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile the published cube against its sources by day."""
    cube_df = Workspace(spark, options.output).table(CUBE_TABLE).read()
    _save_or_show(
        reconcile(cube_df, _warehouse(spark, options), options.window), options
    )


def _unused(spark: SparkSession, options: Options) -> None:
    """List a stored table's superseded folders, for a retention job to remove."""
    for folder in FolderTable(spark, options.table).unused_folders():
        print(folder)


def _database_load(spark: SparkSession, options: Options) -> None:
    """Run the cube job with its source and staging tables in one SQL database."""
    run_database_load(
        spark,
        options.database,
        options.window,
        options.stage,
        options.target,
        options.policy,
    )


def _extract(spark: SparkSession, options: Options) -> None:
    """Execute a query in a SQL database and store the result."""
    query = options.query_file.read_text()
    extract_query(spark, options.database, query, options.output, options.split_by)


def _parse_query_arguments(query: Callable, pairs: Sequence[str]) -> dict[str, object]:
    """Parse NAME=VALUE pairs for the query's numeric and date parameters."""
    parsers = {int: int, float: float, date: date.fromisoformat}
    param_parsers = {
        name: parsers[type(parameter.default)]
        for name, parameter in inspect.signature(query).parameters.items()
        if type(parameter.default) in parsers
    }
    raw_args = dict(pair.partition("=")[::2] for pair in pairs)
    if unknown := raw_args.keys() - param_parsers.keys():
        raise ValueError(
            f"cannot set {sorted(unknown)}; {query.__name__} takes {sorted(param_parsers)}"
        )
    return {name: param_parsers[name](value) for name, value in raw_args.items()}


def _run(spark: SparkSession, options: Options) -> None:
    """Run a report, audit, model or job by name."""
    query = QUERIES[options.name]
    window = options.window
    all_args = {
        "window": window,
        "output": options.output,
        **vars(window),
        **options.arguments,
    }
    kwargs = {
        name: all_args[name]
        for name in inspect.signature(query).parameters
        if name in all_args
    }
    warehouse = _warehouse(spark, options)
    if options.items:
        warehouse = warehouse.with_stored_items(
            FolderTable(spark, options.items).read()
        )
    _save_or_show(query(spark, warehouse, **kwargs), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL file, with the run window's dates bound to :since and :as_of."""
    inputs = dict(pair.split("=", 1) for pair in options.input)
    dates = {"since": options.window.since, "as_of": options.window.as_of}
    statement = options.file.read_text()
    _save_or_show(
        sql_over_frames(spark, _warehouse(spark, options), statement, inputs, dates),
        options,
    )


def _read(spark: SparkSession, options: Options) -> None:
    """Show a job's output table, or export it as a plain Parquet folder."""
    _save_or_show(FolderTable(spark, options.table).read(), options)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on incoming files, with one source folder per table."""
    warehouse = _warehouse(spark, options)
    output_dir = options.output

    def read_feed(table: str = FACTS) -> DataFrame:
        return streaming.read_feed(spark, f"{options.feeds}/{table}", table)

    job_factories: dict[str, Callable[[], streaming.StreamJob]] = {
        "cube": lambda: streaming.CubeStream(
            read_feed(), warehouse, options.window, output_dir
        ),
        "items": lambda: streaming.ItemUpsert(read_feed(), output_dir),
        "net-sales": lambda: streaming.NetSales(read_feed(), output_dir),
        "activity": lambda: streaming.UpdateActivity(read_feed(), output_dir),
        "history": lambda: streaming.StatusHistory(read_feed(), output_dir),
        "alerts": lambda: streaming.OverdueAlerts(
            read_feed(), warehouse.calendar, output_dir
        ),
        "attribution": lambda: streaming.StoreAttribution(
            read_feed(), read_feed(APP_ITEMS), warehouse, output_dir
        ),
    }
    job_factories[options.name]().start(options.interval).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    connection_help = "JSON file with the database's url, schema, user and password"

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--from",
        dest="from_text",
        default=DEFAULT_FROM,
        help="DDMMYYYY, or current_date-1",
    )
    date_args.add_argument(
        "--to",
        dest="to_text",
        default=DEFAULT_TO,
        help="DDMMYYYY, or current_date[-N] if daily",
    )
    date_args.add_argument(
        "--clock", type=datetime.fromisoformat, help="the run's time; default: now"
    )
    date_args.add_argument(
        "--policy",
        type=_policy,
        default=MarketPolicy(),
        help="JSON file of MarketPolicy fields",
    )

    input_args = argparse.ArgumentParser(add_help=False)
    source_group = input_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of Parquet tables")
    source_group.add_argument("--namespace", help="database of the Spark catalog")
    source_group.add_argument("--database", type=_database, help=connection_help)

    db_args = argparse.ArgumentParser(add_help=False)
    db_args.add_argument(
        "--database", type=_database, required=True, help=connection_help
    )

    save_args = argparse.ArgumentParser(add_help=False)
    save_args.add_argument(
        "--save", help="new Parquet folder for the result; default: show its head"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="folder for the stored tables"
    )

    parser = argparse.ArgumentParser(prog="cubewright")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the names that `run` takes.")

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(action=action)
        return subparser

    load = add_command("load", _load, input_args, date_args, output_args)
    load.add_argument(
        "--run-name", help="use a stage of this run's own, so that runs may overlap"
    )
    load.add_argument(
        "--bulk", action="store_true", help="load through delimited text files"
    )
    load.add_argument(
        "--publish", action="store_true", help="then merge the stage into the cube"
    )
    load.add_argument(
        "--items-per-range",
        type=int,
        default=ITEMS_PER_RANGE,
        help="partition size of a new cube",
    )

    add_command("publish", _publish, output_args).add_argument(
        "--run-name", help="whose stage to publish"
    )
    add_command("restate", _restate, input_args, date_args, output_args)
    add_command("reconcile", _reconcile, input_args, date_args, output_args, save_args)

    database_load = add_command("database-load", _database_load, db_args, date_args)
    database_load.add_argument("--stage", default=STAGE_TABLE)
    database_load.add_argument("--target", default=CUBE_TABLE)

    extract = add_command("extract", _extract, db_args, output_args)
    extract.add_argument("query_file", type=Path)
    extract.add_argument(
        "--split-by", help="integer or date column that divides the read"
    )

    run = add_command("run", _run, input_args, date_args, save_args)
    run.add_argument("name", choices=QUERIES, metavar="name")
    run.add_argument(
        "--items", help="folder of a current_items table for reports to read"
    )
    run.add_argument(
        "--output", help="folder for the tables of a job; default: scratch space"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a number or an ISO date",
    )

    sql = add_command("sql", _sql, input_args, date_args, save_args)
    sql.add_argument("file", type=Path)
    sql.add_argument("--input", action="append", default=[], metavar="ALIAS=TABLE")

    add_command("read", _read, save_args).add_argument(
        "table", help="the table's folder"
    )
    add_command("unused", _unused).add_argument("table", help="the table's folder")

    stream = add_command("stream", _stream, input_args, date_args, output_args)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--feeds", required=True, help="folder with a subfolder per arriving table"
    )
    stream.add_argument(
        "--interval", help='keep running, such as "1 minute"; default: catch up'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        if "from_text" in options:
            run_time = options.clock or datetime.now()
            options.window = RunWindow.parse(
                options.from_text, options.to_text, run_time
            )
        if "set" in options:
            options.arguments = _parse_query_arguments(
                QUERIES[options.name], options.set
            )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cubewright").setLevel(logging.INFO)
    options.action(build_session(f"cubewright {options.command}"), options)
