"""Command-line interface. Run ``python -m tillstar``, or pass the package's ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstar.dashboard.widgets import Selection
from tillstar.errors import TillstarError
from tillstar.plans.runs import PipelineRun
from tillstar.registry import QUERIES
from tillstar.rules import MAIN_RULES, STRICT_RULES, Rules
from tillstar.session import build_session
from tillstar.sources.formats import FORMATS
from tillstar.sources.inputs import read_table
from tillstar.sources.store import Workspace
from tillstar.warehouse import adhoc
from tillstar.warehouse.star import Star

STEPS: dict[str, Callable[[PipelineRun, argparse.Namespace], object]] = {
    "extract": lambda run, args: run.extract(
        _resolve_source(run, args), args.force, args.rows_per_sheet
    ),
    "transform": lambda run, args: run.transform(),
    "load": lambda run, args: run.load(args.staging),
    "strict-load": lambda run, args: run.load_strictly(_load_rules(STRICT_RULES, args)),
    "merge": lambda run, args: run.merge(_read_feed(run, args)),
    "kpis": lambda run, args: run.publish_kpis(),
    "analyses": lambda run, args: run.publish_analyses(),
    "findings": lambda run, args: run.publish_findings(),
    "charts": lambda run, args: run.publish_charts(),
    "dashboard": lambda run, args: run.refresh_dashboard(args.force),
    "etl": lambda run, args: run.etl(
        _resolve_source(run, args), args.force, args.staging, args.rows_per_sheet
    ),
    "refresh": lambda run, args: run.refresh(
        _resolve_source(run, args), args.force, args.staging, args.rows_per_sheet
    ),
}

_FILTERS = ("first_day", "last_day", "regions", "categories")
_QUERY_OPTIONS = (*_FILTERS, "invoices", "names")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.command(args)
    except TillstarError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", help="run a step, or all of them, over a workspace"
    )
    run_parser.add_argument("step", choices=STEPS)
    run_parser.add_argument(
        "--workspace", required=True, help="folder in which the steps keep their output"
    )
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--sheets", help="source: a folder with CSV files under sheet=<name>/"
    )
    source_group.add_argument(
        "--data",
        help="source: a folder with sheet_rows.parquet, or for merge daily_feed.parquet",
    )
    run_parser.add_argument(
        "--rows-per-sheet",
        type=int,
        default=0,
        help="read only this many rows of each sheet",
    )
    run_parser.add_argument(
        "--force",
        "--reload",
        action="store_true",
        help="rebuild even what is already stored",
    )
    run_parser.add_argument(
        "--no-staging",
        dest="staging",
        action="store_false",
        help="leave the staging table empty",
    )
    run_parser.add_argument(
        "--database", help="catalog database for the warehouse's tables and views"
    )
    run_parser.set_defaults(command=_run_step)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data",
        help="folder of the input tables; by default the workspace's loaded warehouse",
    )
    query_parser.add_argument(
        "--workspace", help="folder for what the query stores on its way"
    )
    query_parser.add_argument(
        "--from",
        dest="first_day",
        type=date.fromisoformat,
        help="first day of the period",
    )
    query_parser.add_argument(
        "--to", dest="last_day", type=date.fromisoformat, help="last day of the period"
    )
    query_parser.add_argument(
        "--regions", nargs="*", help="regions that the dashboard shows"
    )
    query_parser.add_argument(
        "--categories", nargs="*", help="categories that the dashboard shows"
    )
    query_parser.add_argument(
        "--invoices", nargs="+", help="invoice numbers to look up"
    )
    query_parser.add_argument(
        "--names", nargs="+", help="which of the standard analyses to run"
    )
    query_parser.set_defaults(command=_run_query)

    sql_parser = subparsers.add_parser(
        "sql", help="run SQL over the star's tables and the marts"
    )
    sql_parser.add_argument("text")
    warehouse_group = sql_parser.add_mutually_exclusive_group(required=True)
    warehouse_group.add_argument(
        "--workspace", help="a workspace whose warehouse is loaded"
    )
    warehouse_group.add_argument("--data", help="a folder that holds the wh_ tables")
    sql_parser.add_argument(
        "--parameters",
        type=json.loads,
        help="JSON object with the values of the text's :name markers",
    )
    sql_parser.set_defaults(command=_run_sql)

    outputs_parser = subparsers.add_parser(
        "outputs", help="list the folders that hold a workspace's current tables"
    )
    outputs_parser.add_argument("--workspace", required=True)
    outputs_parser.add_argument(
        "--unused",
        action="store_true",
        help="list those of replaced and failed runs instead",
    )
    outputs_parser.set_defaults(command=_list_outputs)

    for subparser in (run_parser, query_parser):
        subparser.add_argument(
            "--rules", type=Path, help="JSON file with changes to the business rules"
        )
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--save",
            help="new folder to write the whole result to, instead of showing its head",
        )
        subparser.add_argument("--format", choices=FORMATS, default="parquet")
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28} {query.__doc__}")


def _run_step(args: argparse.Namespace) -> None:
    STEPS[args.step](
        PipelineRun(
            Workspace(_get_session(args), args.workspace),
            args.database,
            _load_rules(MAIN_RULES, args),
        ),
        args,
    )


def _run_query(args: argparse.Namespace) -> None:
    if not (args.data or args.workspace):
        raise TillstarError(
            "A query needs --data, or a --workspace whose warehouse is loaded."
        )
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    if "selections" in query_params and (
        filters := {name: options.pop(name) for name in _FILTERS if name in options}
    ):
        options["selections"] = {"chosen": Selection(**filters)}
    if unsupported := options.keys() - query_params:
        raise TillstarError(f"{args.name} takes no {', '.join(sorted(unsupported))}.")
    context = {"output_dir": args.workspace, "rules": _load_rules(MAIN_RULES, args)}
    options |= {name: value for name, value in context.items() if name in query_params}
    _output_result(
        query(_get_session(args), args.data or args.workspace, **options), args
    )


def _run_sql(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    if args.data:
        tables = Star.read(spark, args.data).by_name()
    else:
        tables = PipelineRun(
            Workspace(spark, args.workspace)
        ).warehouse.registered_tables()
    adhoc.register_temp_views(tables)
    adhoc.register_mart_views(spark)
    _output_result(adhoc.run_query(spark, args.text, args.parameters), args)


def _list_outputs(args: argparse.Namespace) -> None:
    for store in Workspace(_get_session(args), args.workspace).stores():
        version = store.current()
        for folder in (
            store.unused_folders()
            if args.unused
            else chain(*map(version.folders, sorted(version.tables)))
        ):
            print(folder)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _resolve_source(
    run: PipelineRun, args: argparse.Namespace
) -> str | DataFrame | None:
    return (
        read_table(run.workspace.spark, args.data, "sheet_rows")
        if args.data
        else args.sheets
    )


def _read_feed(run: PipelineRun, args: argparse.Namespace) -> DataFrame:
    if not args.data:
        raise TillstarError(
            "merge needs --data, the folder that holds daily_feed.parquet."
        )
    return read_table(run.workspace.spark, args.data, "daily_feed")


def _load_rules(base_rules: Rules, args: argparse.Namespace) -> Rules:
    return (
        base_rules.with_overrides(json.loads(args.rules.read_text(encoding="utf-8")))
        if args.rules
        else base_rules
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        FORMATS[args.format].write(result, args.save)
    else:
        result.show(50, truncate=60)
