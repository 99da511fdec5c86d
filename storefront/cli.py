"""Command-line interface: ``storefront <command>``, with one subcommand per job."""

import argparse
import csv
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from storefront.learning import propensity, returns
from storefront.learning.saved import get_latest_model_path
from storefront.models.catalog import MODELS, Models
from storefront.plans import (
    click_load,
    customer_history,
    erasure,
    event_feeds,
    incremental,
    landing,
    marts,
    refresh,
)
from storefront.quality import csv_profile, data_tests, ingestion
from storefront.quality.stalls import detect_feed_stalls, is_stalled
from storefront.quality.time_texts import UnreadableTimeError
from storefront.queries import REPORTS
from storefront.session import build_session
from storefront.sources.click_files import read_listed_lines, stream_click_lines
from storefront.sources.csv_files import read_export_records
from storefront.sources.json_objects import read_listed_objects
from storefront.sources.publication import Publication
from storefront.sources.raw import stream_raw
from storefront.sources.schemas import RAW_CLICKSTREAM, RAW_TABLES
from storefront.sources.warehouse import Warehouse
from storefront.streaming import clicks, ingest, orders, sessions

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], int | None]

MARTS = {"customers": refresh.CUSTOMER_MART, "logistics": refresh.LOGISTICS_MART}

LIVE_CLICK_JOBS = {
    sessions.LIVE_EVENTS: sessions.track_live_sessions,
    sessions.SESSION_WINDOWS: sessions.track_session_windows,
    clicks.DISTINCT_EVENTS: clicks.deduplicate_events,
    clicks.HOURLY_TRAFFIC: clicks.track_hourly_traffic,
    clicks.CHECKOUT_EVENTS: clicks.match_carts,
}

_USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    UnreadableTimeError,
    customer_history.OutOfOrderLoadError,
)

_ARGUMENTS = {
    "warehouse": {"help": "folder of the stored tables"},
    "csv_folder": {"help": "folder that holds raw/<dataset>/*.csv"},
    "click_folder": {"help": "folder of JSON click files"},
    "raw": {"help": "folder of raw tables, each named <table>.parquet"},
    "folder": {},
    "table": {"help": "name of a model or of a stored table"},
    "mart": {"choices": MARTS},
    "live_table": {"choices": LIVE_CLICK_JOBS},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "statement": {"help": "Spark SQL that reads models and raw tables by name"},
    "day": {"type": date.fromisoformat, "help": "a date, such as 2025-03-01"},
    "model": {"choices": [returns.MODEL, propensity.MODEL_NAME]},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "a UTC time to use in place of the real one",
    },
    "--hours": {
        "type": float,
        "default": 1,
        "help": "length of the period (default: %(default)s)",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "let a JSON object span several lines",
    },
    "--raw": {
        "help": "read raw tables from <RAW>/<table>.parquet instead of the warehouse"
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--strict": {"action": "store_true", "help": "stop if any time is unreadable"},
    "--recursive": {"action": "store_true", "help": "include subfolders"},
    "--record-limit": {
        "type": int,
        "default": csv_profile.DEFAULT_RECORD_LIMIT,
        "help": "records to look at per file, or 0 for all (default: %(default)s)",
    },
}

_commands: dict[Job, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, with the given ``_ARGUMENTS`` keys."""

    def register(job: Job) -> Job:
        _commands[job] = arguments
        return job

    return register


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=False)


def _save_and_show(table_name: str, df: DataFrame, args: Arguments) -> DataFrame:
    """Write the full result to the warehouse and print a preview."""
    saved_df = Warehouse(df.sparkSession, args.warehouse).store(table_name, df)
    _show(saved_df, args)
    print(f"All rows are in the table {table_name}.")
    return saved_df


def _print_csv(df: DataFrame) -> None:
    """Write CSV to stdout one partition at a time, for commands without a warehouse."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _open_models(spark: SparkSession, args: Arguments) -> Models:
    return refresh.open_models(Warehouse(spark, args.warehouse), args.raw)


@_register_command("csv_folder", "click_folder", "warehouse")
def run(spark: SparkSession, args: Arguments) -> None:
    """Load all pending files, rebuild every model and run the data tests."""
    warehouse = Warehouse(spark, args.warehouse)
    result = refresh.run_platform_on_folders(
        args.csv_folder, args.click_folder, warehouse
    )
    _show(result.report(), args)


@_register_command("csv_folder", "warehouse")
def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the landing tables with the CSV exports."""
    load_report = landing.load_csv_folder(
        args.csv_folder, Warehouse(spark, args.warehouse)
    )
    _save_and_show("csv_load_report", load_report, args)


@_register_command("mart", "csv_folder", "warehouse")
def build_mart(spark: SparkSession, args: Arguments) -> None:
    """Load only the CSV exports that one mart needs, and rebuild its tables."""
    MARTS[args.mart].refresh_from_folder(
        args.csv_folder, Warehouse(spark, args.warehouse)
    )


@_register_command("csv_folder", "warehouse")
def merge_items(spark: SparkSession, args: Arguments) -> None:
    """Merge an incremental export into the order items and refresh revenue for affected dates."""
    warehouse = Warehouse(spark, args.warehouse)
    records = read_export_records(spark, args.csv_folder, ["order_items"])
    revenue = incremental.merge_export(records, warehouse)
    _show(revenue.filter("refreshed").orderBy("report_date"), args)


@_register_command("csv_folder", "day", "warehouse")
def record_customers(spark: SparkSession, args: Arguments) -> None:
    """Apply the user export for the given date to the customer name and address history."""
    records = read_export_records(spark, args.csv_folder, ["users"])
    customer_history.apply_user_export(
        records, args.day, Warehouse(spark, args.warehouse)
    )


@_register_command("warehouse", "day")
def erase_inactive(spark: SparkSession, args: Arguments) -> None:
    """Erase the personal data of customers last active before the given date."""
    users = erasure.erase_inactive_customers(Warehouse(spark, args.warehouse), args.day)
    _save_and_show(
        "erased_customers", users.filter("erased").drop(*erasure.PERSONAL_COLUMNS), args
    )


@_register_command("click_folder", "warehouse", "--every")
def ingest_clicks(spark: SparkSession, args: Arguments) -> None:
    """Ingest all new click files and exit, or run continuously with --every."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest.ingest_click_folder(
        args.click_folder, warehouse, args.every
    ).awaitTermination()


@_register_command("click_folder", "warehouse", "--multi-line")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill click files that streaming ingestion missed."""
    reader = read_listed_objects if args.multi_line else read_listed_lines
    load_report = click_load.backfill_folder(
        args.click_folder, Warehouse(spark, args.warehouse), reader
    )
    _show(load_report.groupBy("load_status").count(), args)


@_register_command("click_folder", "warehouse", "--raw")
def journey(spark: SparkSession, args: Arguments) -> None:
    """Load new click files, re-sessionize events and update the journey table."""
    users = _open_models(spark, args)["stg_users"]
    ingest.update_journey_from_folder(
        args.click_folder, users, Warehouse(spark, args.warehouse)
    )


@_register_command("live_table", "click_folder", "warehouse", "--every")
def track_clicks(spark: SparkSession, args: Arguments) -> None:
    """Update the selected live table from the stream of click files."""
    lines = stream_click_lines(spark, args.click_folder)
    job = LIVE_CLICK_JOBS[args.live_table]
    job(lines, Warehouse(spark, args.warehouse), args.every).awaitTermination()


@_register_command("raw", "warehouse", "--every")
def track_customers(spark: SparkSession, args: Arguments) -> None:
    """Update each customer's value and segment as order item files arrive."""
    items = stream_raw(spark, args.raw, "raw_order_items")
    warehouse = Warehouse(spark, args.warehouse)
    orders.track_customer_value(items, warehouse, args.every).awaitTermination()


@_register_command("raw", "warehouse", "--every")
def track_margins(spark: SparkSession, args: Arguments) -> None:
    """Write an alert for each incoming order item with a negative margin after shipping."""
    models = _open_models(spark, args)
    orders.emit_margin_alerts(
        stream_raw(spark, args.raw, "raw_order_items"),
        models["stg_inventory_items"],
        models["stg_users"],
        models["stg_distribution_centers"],
        Warehouse(spark, args.warehouse),
        args.every,
    ).awaitTermination()


@_register_command("warehouse", "--raw", "--strict")
def refresh_models(spark: SparkSession, args: Arguments) -> None:
    """Rebuild every model from the raw tables."""
    models = _open_models(spark, args)
    refresh.full_refresh(models, Warehouse(spark, args.warehouse), args.strict)
    _show(refresh.describe_models(models).drop("column_names"), args)


@_register_command("warehouse", "--raw")
def test(spark: SparkSession, args: Arguments) -> int:
    """Run the data tests; exit with status 1 if any fail."""
    test_run = data_tests.run_tests(_open_models(spark, args))
    _show(test_run.results, args)
    return 0 if test_run.passed else 1


@_register_command("warehouse", "--raw", "--now", "--hours")
def audit(spark: SparkSession, args: Arguments) -> None:
    """Report the raw click table's size, data quality issues and recent load history."""
    raw_clicks = _open_models(spark, args)[RAW_CLICKSTREAM]
    ingestion.audit_click_table(raw_clicks).show(vertical=True, truncate=False)
    history = Warehouse(spark, args.warehouse).table(click_load.CLICK_HISTORY)
    if history.exists:
        recent_loads = ingestion.get_recent_load_history(
            history.read(), args.now, timedelta(hours=args.hours)
        )
        _save_and_show("recent_click_loads", recent_loads, args)


@_register_command("warehouse", "--raw", "--now", "--hours")
def check_feed(spark: SparkSession, args: Arguments) -> int:
    """List click ingestion gaps longer than --hours; exit with status 1 if one is ongoing."""
    raw_clicks = _open_models(spark, args)[RAW_CLICKSTREAM]
    stalls = detect_feed_stalls(raw_clicks, args.now, timedelta(hours=args.hours))
    return int(is_stalled(_save_and_show("click_feed_stalls", stalls, args)))


@_register_command("warehouse", "report", "--raw")
def report(spark: SparkSession, args: Arguments) -> None:
    """Run an audit, analytics or ML report, and save it along with any plan, sketches or model."""
    report_fn = REPORTS[args.report]
    report_args = [spark, args.raw or args.warehouse]
    if "warehouse" in inspect.signature(report_fn).parameters:
        report_args.append(Warehouse(spark, args.warehouse))
    _save_and_show(args.report, report_fn(*report_args), args)


@_register_command("warehouse", "model", "--raw")
def score(spark: SparkSession, args: Arguments) -> None:
    """Score all order items or sessions with the latest model saved by the matching report."""
    models = _open_models(spark, args)
    model_path = get_latest_model_path(Warehouse(spark, args.warehouse), args.model)
    if args.model == returns.MODEL:
        scores = returns.score(
            models["stg_order_items"], models["stg_products"], model_path
        )
    else:
        scores = propensity.score(
            propensity.build_session_features(models[RAW_CLICKSTREAM]), model_path
        )
    _save_and_show(f"{args.model}_scores", scores, args)


@_register_command("warehouse", "table", "--raw")
def show(spark: SparkSession, args: Arguments) -> None:
    """Print the schema of a model or warehouse table and preview its rows."""
    if args.table in MODELS or args.table in RAW_TABLES:
        df = _open_models(spark, args)[args.table]
    else:
        df = Warehouse(spark, args.warehouse).read(args.table)
    df.printSchema()
    _show(df, args)


@_register_command("warehouse", "statement", "--raw")
def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a query on the models and raw tables."""
    tokens = set(re.findall(r"\w+", args.statement.lower()))
    refresh.register_models(_open_models(spark, args), tokens & {*MODELS, *RAW_TABLES})
    df = spark.sql(args.statement)
    # Suffix duplicate column names, which a stored table cannot have.
    unique_names = [
        name + "_" * df.columns[:i].count(name) for i, name in enumerate(df.columns)
    ]
    if unique_names:
        _save_and_show("sql_result", df.toDF(*unique_names), args)


@_register_command("folder", "--recursive", "--record-limit")
def profile(spark: SparkSession, args: Arguments) -> None:
    """Infer the column types of the CSV files in a folder."""
    _print_csv(
        csv_profile.profile_folder(
            spark, args.folder, args.recursive, args.record_limit
        )
    )


@_register_command("csv_folder")
def check_headers(spark: SparkSession, args: Arguments) -> None:
    """List the CSV header fields that differ from the declared schema."""
    drift = csv_profile.detect_header_drift(read_export_records(spark, args.csv_folder))
    _print_csv(drift.orderBy("file_path", "column_position"))


@_register_command("warehouse", "folder", "--raw")
def export_events(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the JSON click files in a folder with the batch events, and print its path."""
    event_feeds.export_events(
        _open_models(spark, args)["raw_events"], Publication(spark, args.folder)
    )
    print(args.folder)


@_register_command("warehouse", "folder", "--raw")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the model tables as plain Parquet, each at <folder>/<model>."""
    marts.publish_marts(_open_models(spark, args), Publication(spark, args.folder))


@_register_command("warehouse", "table")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's incremental writes into fewer files, and print the superseded folders."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


@_register_command("folder")
def superseded(spark: SparkSession, args: Arguments) -> None:
    """Print superseded warehouse or publication folders, safe to delete once all readers finish."""
    stores = Warehouse(spark, args.folder), Publication(spark, args.folder)
    print(*(path for store in stores for path in store.superseded_folders()), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storefront", description="Run the shop's data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _commands.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, default=200, help="the most rows in a preview"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 for a failed check, 2 for a user error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storefront").setLevel(logging.INFO)
    try:
        return args.job(SparkSession.getActiveSession() or build_session(), args) or 0
    except _USER_ERRORS as error:
        print(f"storefront: {error}", file=sys.stderr)
        return 2
