"""Command-line interface. Run ``python -m tillroll --help`` for usage."""

import argparse
import inspect
import logging
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll import batch, reports
from tillroll.functions.parsing import DAY_FIRST_FORMAT
from tillroll.operators.frames import union_by_name
from tillroll.operators.marts import DERIVED_TABLES
from tillroll.plans.registry import all_queries
from tillroll.session import get_session
from tillroll.sources.batch_tables import TARGET_FILE_BYTES
from tillroll.sources.catalog import load_csv_tables, open_stored_database
from tillroll.sources.export_files import read_multiline_transactions
from tillroll.sources.tables import replace_table
from tillroll.streaming.alerts import QuickCancellationAlerts
from tillroll.streaming.clean_tables import CleanTables, LiveCleaningLog
from tillroll.streaming.customers import CustomerTotals
from tillroll.streaming.daily import DailyCountryRevenue, TrendingProducts
from tillroll.streaming.monthly import ExportWatcher, MonthlyTable
from tillroll.streaming.runner import export_stream, feed_stream
from tillroll.workspace import register_local_scratch_folder

MAX_DISPLAY_ROWS = 40

STREAM_JOBS = {
    "clean_tables": CleanTables,
    "cleaning_log": LiveCleaningLog,
    "monthly_revenue": MonthlyTable,
    "customers": CustomerTotals,
    "daily_country_revenue": DailyCountryRevenue,
    "trending_products": TrendingProducts,
    "quick_cancellations": QuickCancellationAlerts,
    "exports": ExportWatcher,
}


def _resolve_database(spark: SparkSession, args: argparse.Namespace) -> str:
    return args.database or open_stored_database(spark, args.folder)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and analyse CSV exports and write the results as CSV."""
    if args.multi_line:
        raw_df = union_by_name(
            read_multiline_transactions(spark, path) for path in args.exports
        )
        return batch.analyse_lines(raw_df, args.output, args.date_format)
    return batch.analyse_exports(
        spark, args.exports, args.output, date_format=args.date_format
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the nine typed tables from raw invoice lines in Parquet."""
    return batch.publish_marts(
        spark.read.parquet(args.raw), _resolve_database(spark, args), args.date_format
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a raw CSV and the outputs of 'analyse' into tables with all columns as strings."""
    paths = {"sales_raw": args.raw} | {
        name: f"{args.outputs}/{name}" for name in DERIVED_TABLES
    }
    return load_csv_tables(spark, paths, _resolve_database(spark, args))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a standard report over published tables."""
    return reports.REPORTS[args.name](spark, _resolve_database(spark, args))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against a directory of input tables."""
    query = all_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.source, output_dir=args.output)
        if accepts_output_dir
        else query(spark, args.source)
    )
    return (
        replace_table(result_df, f"{args.output}/result") if args.output else result_df
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update tables from new files in a landing directory."""
    job_class = STREAM_JOBS[args.job]
    if job_class is TrendingProducts:
        if not args.charge_codes:
            raise ValueError("trending_products needs --charge-codes")
        job = TrendingProducts(
            spark, args.output, spark.read.parquet(args.charge_codes)
        )
    else:
        job = job_class(spark, args.output)
    if args.history:
        job.load_history(spark.read.parquet(args.history))
    read_stream = export_stream if job_class is ExportWatcher else feed_stream
    job.start(
        read_stream(spark, args.landing, args.files_per_batch), args.every
    ).awaitTermination()
    return job.result()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the clean sales and cancellation tables into a few files per month."""
    return CleanTables(spark, args.tables).compact(args.file_mb << 20)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Sales analytics over raw invoice lines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    analyse = add_command("analyse", _analyse)
    analyse.add_argument("exports", nargs="+", help="CSV files or folders")
    analyse.add_argument("--output", required=True, help="folder for the outputs")
    analyse.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )

    publish = add_command("publish", _publish)
    publish.add_argument("raw", help="Parquet file or folder of raw lines")

    load = add_command("load", _load)
    load.add_argument("raw", help="the raw CSV file")
    load.add_argument("outputs", help="the output folder of 'analyse'")

    report = add_command("report", _report)
    report.add_argument("name", choices=reports.REPORTS)

    for ingest_command in (analyse, publish):
        ingest_command.add_argument(
            "--date-format",
            nargs="+",
            default=DAY_FIRST_FORMAT,
            help="Spark datetime patterns, tried in order",
        )
    for catalog_command in (publish, load, report):
        location_group = catalog_command.add_mutually_exclusive_group(required=True)
        location_group.add_argument(
            "--database", help="a database in Spark's catalog or warehouse"
        )
        location_group.add_argument("--folder", help="any folder for the tables")

    compact = add_command("compact", _compact)
    compact.add_argument("tables", help="the output folder of 'watch clean_tables'")
    compact.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the file size to aim for",
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="name", help="see 'list'")
    query.add_argument("source", help="folder with the input tables")
    query.add_argument(
        "--output", help="folder for the query's outputs and, under 'result', its rows"
    )

    watch = add_command("watch", _watch)
    watch.add_argument("job", choices=STREAM_JOBS)
    watch.add_argument(
        "landing", help="folder where Parquet deliveries or CSV exports land"
    )
    watch.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    watch.add_argument("--history", help="Parquet raw lines to start from")
    watch.add_argument("--charge-codes", help="Parquet table of charge codes")
    watch.add_argument("--files-per-batch", type=int)
    watch.add_argument(
        "--every",
        help="keep running at this interval, like '5 minutes'; else stop when caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    register_local_scratch_folder(tempfile.gettempdir())
    try:
        args.run(get_session(), args).show(MAX_DISPLAY_ROWS, truncate=80)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tillroll: {error}") from error
