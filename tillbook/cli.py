"""Run the shop's batch jobs, streaming jobs and reports."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook import plans, schemas
from tillbook.jobs.category_prices import run_category_prices
from tillbook.jobs.convert_items import convert_items
from tillbook.jobs.daily_revenue import run_daily_revenue
from tillbook.jobs.order_archive import FILES_PER_LOAD, OrderArchive
from tillbook.jobs.order_reports import run_order_reports
from tillbook.jobs.stored_catalog import StoredCatalog
from tillbook.models.fraud import score_with_saved_model
from tillbook.operators.category_prices import DEFAULT_PRICE_LIMIT
from tillbook.operators.order_counts import DEFAULT_REPORT_MONTH
from tillbook.session import build_session
from tillbook.sinks.files import write_parquet
from tillbook.sinks.releases import ValidationError
from tillbook.sources.avro import AVRO_FORMAT
from tillbook.sources.tables import ShopTables
from tillbook.sources.text import MalformedLineError, read_lines
from tillbook.streaming import order_changes, sales, text_reports
from tillbook.streaming.base import FILES_PER_BATCH, stream_lines, stream_records

# Maps each streaming job name to its class and input schemas. None means raw text input.
STREAM_JOBS = {
    "monthly-status-counts": (text_reports.MonthlyStatusCounts, [None]),
    "category-price-stats": (text_reports.CategoryPriceStats, [None]),
    "daily-revenue": (
        sales.DailyRevenue,
        [schemas.ORDERS_SCHEMA, schemas.ITEMS_SCHEMA],
    ),
    "item-landing": (sales.ItemLanding, [schemas.ITEMS_SCHEMA]),
    "live-status-counts": (order_changes.LiveStatusCounts, [schemas.CHANGES_SCHEMA]),
    "status-change-windows": (
        order_changes.StatusChangeWindows,
        [schemas.CHANGES_SCHEMA],
    ),
    "stalled-orders": (order_changes.StalledOrders, [schemas.CHANGES_SCHEMA]),
}


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job."""


# These errors exit with a message instead of a traceback.
_REPORTED_ERRORS = (
    AnalysisException,
    FileExistsError,
    MalformedLineError,
    UsageError,
    ValidationError,
)


def get_available_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`tillbook.plans` that accept ``data_dir``, by name."""
    reports = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                reports[name] = function
    return dict(sorted(reports.items()))


def _show_results(results: dict[str, DataFrame], args: argparse.Namespace) -> None:
    for title, df in results.items():
        if args.show:
            print(title)
            df.show(args.show, truncate=60)


def _order_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the orders of a comma text export by status, day, month and year."""
    quarantine_dir = f"{args.output}/quarantine"
    reports = run_order_reports(
        spark, args.input, args.month, quarantine_dir=quarantine_dir, strict=args.strict
    )
    for name, report in reports.items():
        write_parquet(report, f"{args.output}/{name}", num_files=None)
    _show_results(reports, args)


def _daily_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export daily revenue from the Avro folders INPUT/orders and INPUT/order_items."""
    exports = run_daily_revenue(
        spark, args.input, args.output, zone=args.zone, num_files=args.files
    )
    _show_results(
        {variant: outputs["snappy"] for variant, outputs in exports.outputs.items()},
        args,
    )


def _category_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write price statistics per category from a pipe text export of the catalog."""
    results = run_category_prices(
        spark,
        args.input,
        args.output,
        args.price_limit,
        strict=args.strict,
        num_files=args.files,
    )
    _show_results(results, args)


def _convert_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert an Avro export to gzip and snappy Parquet."""
    _show_results(
        convert_items(spark, args.input, args.output, num_files=args.files), args
    )


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new order text files of a folder into a table divided by month."""
    num_loaded = OrderArchive(spark, args.output).load_folder(
        args.input, args.files_per_batch
    )
    print(f"loaded {num_loaded} new files")


def _merge_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a pipe text export into the catalog stored in OUTPUT."""
    initial_catalog = spark.read.parquet(args.start_from) if args.start_from else None
    catalog = StoredCatalog(spark, args.output)
    catalog.merge(read_lines(spark, args.input), initial_catalog)
    _show_results({"products": catalog.read().groupBy("merge_action").count()}, args)


def _score_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the orders in a folder of stored tables with a saved fraud model."""
    shop = ShopTables(spark, args.input)
    scores = score_with_saved_model(shop.orders, shop.items, args.model)
    _show_results(
        {"scores": write_parquet(scores, f"{args.output}/scores", num_files=None)}, args
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job; given the same OUTPUT again, it resumes."""
    job_class, input_schemas = STREAM_JOBS[args.name]
    if len(args.input) != len(input_schemas):
        raise UsageError(f"{args.name} reads {len(input_schemas)} input folder(s)")
    if (job_class is sales.ItemLanding) != (args.catalog is not None):
        raise UsageError("--catalog is needed by item-landing and by no other job")
    catalog_args = [spark.read.parquet(args.catalog)] if args.catalog else []
    file_format = AVRO_FORMAT if args.format == "avro" else args.format
    streams = [
        (
            stream_lines(spark, input_dir, args.files_per_batch)
            if schema is None
            else stream_records(
                spark, input_dir, schema, args.files_per_batch, file_format
            )
        )
        for input_dir, schema in zip(args.input, input_schemas)
    ]
    job = job_class(spark, args.output, *catalog_args)
    job.start(*streams, every=args.every).awaitTermination()
    _show_results({args.name: job.result()}, args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a folder of stored tables and write it to OUTPUT/result."""
    report_fn = get_available_reports()[args.name]
    report_params = inspect.signature(report_fn).parameters
    cli_options = {name: getattr(args, name) for name in args.report_options}
    options = {name: value for name, value in cli_options.items() if value is not None}
    for name in options.keys() - report_params.keys():
        raise UsageError(f"{args.name} takes no --{name.replace('_', '-')}")
    if "output_dir" in report_params:
        options["output_dir"] = args.output
    result = report_fn(spark, args.input, **options)
    _show_results(
        {args.name: write_parquet(result, f"{args.output}/result", num_files=None)},
        args,
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _file_count(text: str) -> int | None:
    return None if text == "auto" else _positive(text)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        choices: Sequence[str] = (),
        nargs: str | None = None,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        subparser.add_argument(
            "input", metavar="INPUT", nargs=nargs, help="folder to read"
        )
        subparser.add_argument("output", metavar="OUTPUT", help="folder to write in")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print of each result"
        )
        return subparser

    orders = add_command("order-reports", _order_reports)
    orders.add_argument(
        "--month", default=DEFAULT_REPORT_MONTH, help="month of the daily report"
    )
    prices = add_command("category-prices", _category_prices)
    prices.add_argument("--price-limit", type=float, default=DEFAULT_PRICE_LIMIT)
    for subparser in (orders, prices):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on an invalid line"
        )
    revenue = add_command("daily-revenue", _daily_revenue)
    revenue.add_argument(
        "--zone", default="UTC", help="time zone in which a day is counted"
    )
    for subparser in (prices, revenue, add_command("convert-items", _convert_items)):
        subparser.add_argument(
            "--files", type=_file_count, default=1, help="files per output, or auto"
        )

    load = add_command("load-orders", _load_orders)
    load.add_argument("--files-per-batch", type=_positive, default=FILES_PER_LOAD)
    merge = add_command("merge-catalog", _merge_catalog)
    merge.add_argument(
        "--start-from", help="the Parquet table of products for the first merge"
    )
    add_command("score-orders", _score_orders).add_argument("--model", required=True)

    stream = add_command("stream", _stream, list(STREAM_JOBS), nargs="+")
    stream.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=_positive, default=FILES_PER_BATCH)
    stream.add_argument("--format", choices=["parquet", "avro"], default="parquet")
    stream.add_argument(
        "--catalog", help="the Parquet table of products, for item-landing"
    )

    report = add_command("report", _report, list(get_available_reports()))
    options = [
        report.add_argument("--limit", type=_positive, help="for order_status_counts"),
        report.add_argument("--order-by", choices=["count", "status"], help="likewise"),
        report.add_argument(
            "--month", help="for daily_status_counts and month_end_close_job"
        ),
        report.add_argument("--zone", help="for local_daily_revenue"),
        report.add_argument(
            "--price-limit", type=float, help="for reports on cheap products"
        ),
        report.add_argument(
            "--report-date", type=date.fromisoformat, help="for dormant_products"
        ),
        report.add_argument(
            "--first-day", type=date.fromisoformat, help="first day to predict"
        ),
        report.add_argument(
            "--cutoff", type=date.fromisoformat, help="for the anonymisation"
        ),
        report.add_argument(
            "--per-document", type=_positive, help="items in an order document"
        ),
        report.add_argument("--num-files", type=_positive, help="for write_text_csv"),
    ]
    report.set_defaults(report_options=[option.dest for option in options])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(master=args.master), args)
    except _REPORTED_ERRORS as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0
