"""The command line: ``python -m tillmart``, or ``spark-submit`` with ``tillmart/__main__.py``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from tillmart.catalog import all_queries
from tillmart.frames import create_small_df
from tillmart.operators.constraints import ConstraintViolation
from tillmart.plans.bronze.deliveries import read_seen_files
from tillmart.plans.bronze.load import extract_paths
from tillmart.plans.reports.dashboard import CONTROL_COLUMNS
from tillmart.plans.warehouse.run import STAGES, Load, Warehouse
from tillmart.schemas import DELIVERED_DATASETS, EXTRACTS, ORDER_UPDATES_SCHEMA
from tillmart.session import build_session
from tillmart.sources.csv_files import MalformedCsv
from tillmart.sources.landed import read_inbox_files
from tillmart.sources.layer import TableNotLoaded

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV extracts or landed tables through all layers to the reports."""
    paths = (
        {**extract_paths(args.csv, args.pattern), **dict(args.file)}
        if args.csv
        else None
    )
    stages = args.stages or [stage for stage in STAGES if stage != "bronze" or args.csv]
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.run(
        Load(paths, args.landed, stages, args.best_score, args.clustered, args.strict)
    )
    return warehouse.status()


def resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Finish a load that stopped midway."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.resume()
    return warehouse.status()


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the tables that the last load has finished."""
    return Warehouse(spark, args.warehouse).status()


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply an order change log to a loaded warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.refresh(updates=spark.read.schema(ORDER_UPDATES_SCHEMA).parquet(args.log))
    return warehouse.segment_totals()


def deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply later CSV files of customers, payments and reviews to a loaded warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.refresh(
        files=read_inbox_files(
            spark, args.inbox, read_seen_files(warehouse.layers["bronze"])
        )
    )
    return warehouse.segment_totals()


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer one of the dashboard's reports from the stored star and snapshot."""
    return Warehouse(spark, args.warehouse).report(args.name, args.exclude_canceled)


def register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the stored tables in Spark's catalog, named like gold.fact_orders, for dashboard tools."""
    views = Warehouse(spark, args.warehouse).register_schemas(args.prefix)
    return create_small_df(spark, [[view] for view in views], "view string")


def tidy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the tables that many loads have built up, and list the folders that are no longer in use."""
    unused = Warehouse(spark, args.warehouse).tidy(args.loads)
    return create_small_df(spark, [[path] for path in unused], "unused_path string")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables, which are named like gold_fact_orders."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one named query on a warehouse or a folder of landed tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _format_query_list() -> str:
    sections = []
    for package, queries in groupby(
        all_queries().values(), lambda query: query.__module__.rpartition(".")[0]
    ):
        entries = [
            f"  {function.__name__:38}{function.__doc__}" for function in queries
        ]
        sections.append("\n".join([import_module(package).__doc__, *entries]))
    return "\n\n".join(sections)


def _extract_and_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in EXTRACTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected EXTRACT=PATH with one of {', '.join(EXTRACTS)}"
        )
    return name, path


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--csv", metavar="DIR", help="the folder of the nine CSV extracts"
    )
    source.add_argument(
        "--landed", metavar="DIR", help="a folder of raw_<extract>.parquet tables"
    )
    parser.add_argument(
        "--pattern",
        default="{name}.csv",
        help="an extract's file name (default: %(default)s)",
    )
    parser.add_argument(
        "--file",
        type=_extract_and_path,
        action="append",
        default=[],
        help="EXTRACT=PATH for one named otherwise",
    )
    parser.add_argument(
        "--stages", nargs="+", choices=list(STAGES), help="run only these stages"
    )
    parser.add_argument(
        "--best-score",
        type=int,
        choices=[1, 5],
        default=1,
        help="the best RFM score (default: 1)",
    )
    parser.add_argument(
        "--clustered", action="store_true", help="lay the large facts out for lookups"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on repeated keys and over-wide text"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmart", description="A retail warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def command(job: Callable, on_warehouse: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        if on_warehouse:
            added.add_argument("warehouse", help="the folder of the warehouse")
        added.add_argument(
            "--output",
            help="write the whole result to this new folder instead of previewing it",
        )
        added.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="the format of --output",
        )
        return added

    _add_load_options(command(run))
    command(resume)
    command(status)
    command(update).add_argument("log", help="the change log, in Parquet")
    command(deliver).add_argument(
        "inbox",
        help=f"a folder of subfolders of CSV files: {', '.join(DELIVERED_DATASETS)}",
    )
    named_report = command(report)
    named_report.add_argument("name", choices=list(CONTROL_COLUMNS))
    named_report.add_argument(
        "--exclude-canceled", action="store_true", help="leave out canceled orders"
    )
    command(register).add_argument(
        "--prefix", default="", help="put this before the name of each schema"
    )
    command(tidy).add_argument(
        "--loads",
        type=int,
        default=8,
        help="compact tables of this many loads (default: 8)",
    )
    command(sql).add_argument("statement")
    named_query = command(query, on_warehouse=False)
    named_query.add_argument(
        "name",
        choices=list(all_queries()),
        metavar="name",
        help="as the list command shows it",
    )
    named_query.add_argument(
        "data_dir", help="a warehouse, or a folder of raw_<extract>.parquet tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and preview or write its result."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        print(_format_query_list())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except (MalformedCsv, ConstraintViolation, TableNotLoaded) as refusal:
        raise SystemExit(f"tillmart: {refusal}") from refusal
    if args.output:
        result.write.save(
            args.output, args.format, **(_CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        result.show(50, truncate=False)
