"""Command-line interface for ``python -m shelfward COMMAND`` and ``spark-submit``."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import SparkSession

from shelfward import queries
from shelfward.plans import imports, stages, stock_history
from shelfward.plans.export import export_report, export_stage_tables, export_workbooks
from shelfward.plans.replanning import FreightPlan
from shelfward.plans.run import RejectedInput, Run
from shelfward.plans.source_workbooks import load_source_workbooks
from shelfward.plans.tracking_store import TrackingStore
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.session import session_builder
from shelfward.sources.folders import HiddenInput
from shelfward.sources.publication import MAIN_PART, NotPublished
from shelfward.sources.schemas import TABLES, MissingColumns
from shelfward.streaming.maintenance import read_stream
from shelfward.streaming.shipments import ShipmentEtas, WeeklyShippedUnits
from shelfward.streaming.stock import LatestStock, StockAlerts

STAGES = {
    "load": load_source_workbooks,
    "run": stages.run_all,
    "parameters": stages.publish_parameters,
    "inventory": stages.publish_inventory,
    "inbound": stages.publish_inbound,
    "dispatched": stages.merge_dispatched,
    "plan": stages.publish_plan,
    "report": stages.publish_report,
    "backtest": stages.publish_backtest,
}

EXPORTS = {"export": export_report, "export-stages": export_stage_tables}

STREAMS = ("latest-stock", "stock-alerts", "weekly-units", "shipment-etas")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Prints an error and returns 1 if its input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfward").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    run = Run(
        spark, args.input, args.output, args.date, args.policy, strict=not args.lenient
    )
    try:
        args.command(run, args)
    except (
        RejectedInput,
        MissingColumns,
        HiddenInput,
        NotPublished,
        FileNotFoundError,
    ) as error:
        print(f"shelfward: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable]:
    """Return the public functions in the subpackages of :mod:`shelfward.queries`, keyed by name."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.ispkg
    ]
    return {
        name: function
        for module in (
            import_module(f"{queries.__name__}.{package}") for package in packages
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfward", description="Replenishment planning on Spark."
    )
    parser.set_defaults(date=date.today(), policy=DEFAULT_POLICY, lenient=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *options: str, doc: str | None = None
    ):
        summary = (doc or command.__doc__).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("--input", required=True, metavar="FOLDER")
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        for option in options:
            subparser.add_argument(
                option, default=argparse.SUPPRESS, **_COMMON_OPTIONS[option]
            )
        return subparser

    for name, stage in STAGES.items():
        add_command(name, _stage, *_COMMON_OPTIONS, doc=stage.__doc__).set_defaults(
            stage=stage
        )
    for name, export in EXPORTS.items():
        add_command(
            name, _export, "--date", "--policy", doc=export.__doc__
        ).set_defaults(export=export)
    add_command(
        "export-workbooks",
        _export_workbooks,
        "--date",
        "--policy",
        doc=export_workbooks.__doc__,
    )
    add_command("changes", _changes, "--date").add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="the run date of the earlier plan",
    )
    add_command("forecasts", _forecasts, "--lenient").add_argument(
        "--scenario", help="the scenario of all rows, if the sheets have no such column"
    )

    subparser = add_command("import-workbooks", _import_workbooks, "--lenient")
    subparser.add_argument("table", choices=TABLES, metavar="TABLE")
    subparser.add_argument("--sheet", help="default: the table's usual sheet")
    key_value_kwargs = {"action": "append", "default": [], "type": _pair}
    subparser.add_argument(
        "--set",
        metavar="COLUMN=VALUE",
        help="a column the sheets lack",
        **key_value_kwargs,
    )
    subparser.add_argument(
        "--header",
        metavar="COLUMN=HEADER",
        help="an unusual header",
        **key_value_kwargs,
    )

    subparser = add_command("import-csv", _import_csv)
    subparser.add_argument("table", choices=TABLES, metavar="TABLE")
    subparser.add_argument("--require", action="append", default=[], metavar="COLUMN")

    subparser = add_command("backfill", _backfill, "--policy")
    subparser.add_argument(
        "--first", type=date.fromisoformat, default=date.min, metavar="DATE"
    )
    subparser.add_argument(
        "--last", type=date.fromisoformat, default=date.max, metavar="DATE"
    )
    subparser.add_argument(
        "--replace", action="store_true", help="publish finished dates again"
    )

    add_command("merge-tracking", _merge_tracking, "--date")
    add_command("freight-plan", _freight_plan, "--date", "--policy").add_argument(
        "--inspected-only",
        action="store_true",
        help="replan just the offers that customs touched",
    )

    subparser = add_command("follow", _follow, "--date", "--policy")
    subparser.add_argument("table", choices=STREAMS)
    subparser.add_argument(
        "--arriving", required=True, metavar="FOLDER", help="has a folder per table"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all that are new"
    )
    subparser.add_argument(
        "--interval", help='keep running, for example every "5 minutes"'
    )

    subparser = add_command("query", _query, "--date", "--policy")
    subparser.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    return parser


def _stage(run: Run, args: argparse.Namespace) -> None:
    args.stage(run)


def _export(run: Run, args: argparse.Namespace) -> None:
    sheets = args.export(replace(run, output_folder=args.input), args.output)
    for name in sheets.tables():
        print(name, sheets.parts(name)[MAIN_PART], sep="\t")


def _export_workbooks(run: Run, args: argparse.Namespace) -> None:
    output = export_workbooks(replace(run, output_folder=args.input), args.output)
    for workbook in output.read("workbooks").orderBy("owner").toLocalIterator():
        print(workbook.owner, f"{output.folder}/{workbook.file}", sep="\t")


def _changes(run: Run, args: argparse.Namespace) -> None:
    """Compare the plans published to the output folder for two run dates."""
    stages.publish_changes(run, args.since)


def _forecasts(run: Run, args: argparse.Namespace) -> None:
    """Merge the planners' forecast workbooks into one input table."""
    imports.merge_forecasts(
        run.spark, args.input, args.output, args.scenario, run.strict
    )


def _import_workbooks(run: Run, args: argparse.Namespace) -> None:
    """Merge one sheet from each workbook in a folder into an input table."""
    options = (args.sheet, dict(args.set), dict(args.header), run.strict)
    imports.import_workbooks(run.spark, args.table, args.input, args.output, *options)


def _import_csv(run: Run, args: argparse.Namespace) -> None:
    """Load a CSV export into an input table, quarantining malformed rows."""
    imports.import_csv(run.spark, args.table, args.input, args.output, args.require)


def _backfill(run: Run, args: argparse.Namespace) -> None:
    """Publish cleaned marketplace stock for a range of snapshot dates."""
    options = (args.first, args.last, args.replace, run.policy)
    for snapshot_date in stock_history.backfill(
        run.spark, args.input, args.output, *options
    ):
        print(snapshot_date)


def _merge_tracking(run: Run, args: argparse.Namespace) -> None:
    """Upsert a batch of tracking rows into the table of latest milestones."""
    TrackingStore(run.spark, args.output).merge(
        run.planner("tracking_log").inputs["tracking_log"]
    )


def _freight_plan(run: Run, args: argparse.Namespace) -> None:
    """Write the freight plan for all items, or update it for late-arriving customs inspections."""
    plan = FreightPlan(run.spark, args.output)
    update = plan.apply_inspections if args.inspected_only else plan.store
    update(run.planner())


def _follow(run: Run, args: argparse.Namespace) -> None:
    """Incrementally update a table from a stream of new Parquet files."""
    spark, planner = run.spark, run.planner()

    def read_source(table_name: str):
        return read_stream(
            spark, table_name, f"{args.arriving}/{table_name}", args.files_per_batch
        )

    if args.table == "weekly-units":
        table = WeeklyShippedUnits(spark, args.output)
        sources = [read_source("shipment_lines"), planner.shipments]
    elif args.table == "shipment-etas":
        table = ShipmentEtas(spark, args.output)
        sources = [
            read_source("tracking_log"),
            read_source("inspections"),
            planner.shipments,
            planner.settings,
        ]
    else:
        table_cls = LatestStock if args.table == "latest-stock" else StockAlerts
        table = table_cls(spark, args.output, run.policy)
        sources = [read_source("fba_stock")]
    table.follow(*sources, interval=args.interval).awaitTermination()


def _query(run: Run, args: argparse.Namespace) -> None:
    """Run a predefined query and write the result to a new folder as Parquet."""
    query = discover_queries()[args.name]
    query(run.spark, args.input, as_of=run.as_of, policy=run.policy).write.parquet(
        args.output
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _policy(path: str) -> Policy:
    try:
        return Policy(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_COMMON_OPTIONS = {
    "--date": {
        "type": date.fromisoformat,
        "help": "the run date, YYYY-MM-DD (default: today)",
    },
    "--policy": {
        "type": _policy,
        "metavar": "FILE",
        "help": "JSON that overrides policy fields",
    },
    "--lenient": {
        "action": "store_true",
        "help": "record failed checks and publish anyway",
    },
}
