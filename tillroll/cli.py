"""The command line."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillroll import schemas
from tillroll.functions.money import format_currency
from tillroll.models import forest, training
from tillroll.models.scoring import score_requests
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.history import as_of
from tillroll.operators.ledger import conform_to_ledger_schema
from tillroll.operators.reports import build_reports
from tillroll.operators.requests import FORM_FIELDS
from tillroll.plans.catalogue import JOBS
from tillroll.plans.streams import stream_csv_ingest
from tillroll.runtime.execution import (
    TooManyRowsError,
    releasing_stages,
    create_small_dataframe,
    write_and_read,
)
from tillroll.runtime.outputs import write_tables
from tillroll.runtime.session import get_session
from tillroll.sources import csv_files, exports
from tillroll.sources.home_page import publish_home_page
from tillroll.sources.ledger_table import LedgerTable
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.targets import parse_target, overwrite_sales_table

# Holds the default for --table, which keeps a database password out of the process list.
TABLE_ENV_VAR = "TILLROLL_TABLE"
MAX_DISPLAY_ROWS = 20

_EXPECTED_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    TooManyRowsError,
    csv_files.DamagedExportError,
)

# Options of `run`, by the name of the job parameter that each one sets.
_JOB_OPTIONS = {
    "bundle_dir": "--bundle",
    "table": "--table",
    "interval": "--interval",
    "strict": "--strict",
}


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        with releasing_stages():
            options.command(options)
    except _EXPECTED_ERRORS as problem:
        raise SystemExit(str(problem)) from None


def train(options: argparse.Namespace) -> None:
    """Clean an export, chart it, compare both models and save the better one."""
    orders = exports.read_orders(
        get_session(), *_resolve_export_source(options, options.output)
    )
    clean = clean_sales(orders, details=options.load_table)
    _show_result(
        training.train(clean, options.output, options.trees, options.max_depth)
    )
    if options.load_table:
        overwrite_sales_table(clean, parse_target(options.table))


def predict(options: argparse.Namespace) -> None:
    """Answer a Parquet table of requests from a saved bundle."""
    requests = (
        get_session()
        .read.schema(schemas.SCORE_REQUESTS_SCHEMA)
        .parquet(options.requests)
    )
    answers = score_requests(requests, options.bundle, options.month)
    _show_result(write_and_read(answers, f"{options.output}/predictions"))


def predict_one(options: argparse.Namespace) -> None:
    """Answer a single request, for the current month unless another is given."""
    now = datetime.now(UTC).replace(tzinfo=None)
    form = (0, now, options.region, options.category, options.quantity, options.profit)
    request = create_small_dataframe(
        get_session(), [form], schemas.SCORE_REQUESTS_SCHEMA
    )
    answers = score_requests(request, options.bundle, options.month)
    answer = answers.withColumn("amount", format_currency("predicted_sales")).first()
    for field, value in zip(FORM_FIELDS, form[2:]):
        print(f"{field.title()}: {value}")
    if answer.status != "ok":
        raise SystemExit("Quantity and profit must be numbers.")
    print(f"Predicted sales: {answer.amount} ({answer.model_name})")


def dashboard(options: argparse.Namespace) -> None:
    """Publish the home page of an export: figures, menus, the served model and its charts."""
    orders = exports.read_orders_or_empty(
        get_session(), *_resolve_export_source(options, options.output)
    )
    page = publish_home_page(orders, options.training or options.output, options.output)
    page.show(truncate=False, vertical=True)


def load_csv(options: argparse.Namespace) -> None:
    """Clean a folder of uploaded CSV files and replace the reporting table with them."""
    orders = csv_files.scan_uploads(
        get_session(), options.folder, f"{options.output}/quarantine"
    )
    overwrite_sales_table(clean_sales(orders), parse_target(options.table))


def watch_csv(options: argparse.Namespace) -> None:
    """Append the distinct records of new CSV files in a folder to a typed table."""
    _show_result(
        stream_csv_ingest(
            get_session(), options.folder, options.output, options.interval
        )
    )


def reports(options: argparse.Namespace) -> None:
    """Write the five business reports of a reporting table."""
    spark = get_session()
    source = parse_target(options.table)
    if source is None:
        raise SystemExit(f"Name the reporting table with --table or {TABLE_ENV_VAR}.")
    pack = write_tables(spark, build_reports(source.read(spark)), options.output)
    for name, report in pack.items():
        print(name)
        _show_result(report)


def compact(options: argparse.Namespace) -> None:
    """Fold the accumulated corrections of a merged ledger into a new snapshot."""
    LedgerTable(get_session(), options.ledger).compact()


def rewind(options: argparse.Namespace) -> None:
    """Write the reporting table as it stood at a past time, from the stored order history."""
    orders = as_of(get_session().read.parquet(options.history), options.time)
    _show_result(write_and_read(orders, f"{options.output}/orders"))


def init(options: argparse.Namespace) -> None:
    """Start a data folder for `run` from an export: `raw_orders` and the typed `order_ledger`."""
    spark = get_session()
    orders = exports.read_orders(spark, *_resolve_export_source(options, options.data))
    orders.write.parquet(table_path(options.data, "raw_orders"))
    fitting, rejected = conform_to_ledger_schema(
        read_table(spark, options.data, "raw_orders")
    )
    fitting.write.parquet(table_path(options.data, "order_ledger"))
    rejected.write.parquet(f"{options.data}/quarantine")


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` offers."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def run(options: argparse.Namespace) -> None:
    """Run any job on a folder of the shop's tables."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    given = {name: value for name in _JOB_OPTIONS if (value := getattr(options, name))}
    if refused := given.keys() - parameters.keys():
        flags = ", ".join(sorted(_JOB_OPTIONS[name] for name in refused))
        raise SystemExit(f"{options.job} does not take {flags}.")
    if "output_dir" in parameters:
        given["output_dir"] = options.output
    result = job(get_session(), options.data, **given)
    _show_result(
        write_and_read(result, f"{options.output}/result") if options.output else result
    )


def _resolve_export_source(
    options: argparse.Namespace, folder: str
) -> tuple[str, str, bool]:
    """Where the export lies, where its malformed lines go, and whether records span lines."""
    return options.orders, f"{folder}/malformed", options.multi_line


def _show_result(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail sales jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        purpose = handler.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(command=handler)
        return added

    def export_command(handler) -> argparse.ArgumentParser:
        added = command(handler)
        added.add_argument(
            "--orders", required=True, help="the export: CSV, or a .parquet path"
        )
        added.add_argument(
            "--multi-line",
            action="store_true",
            help="let records span lines, and fail on damage",
        )
        return added

    bundle = {"required": True, "help": "the `bundle` folder that training wrote"}
    output = {"required": True, "help": "the folder to write to"}
    month = {
        "type": int,
        "choices": range(1, 13),
        "metavar": "1-12",
        "help": "the month to score",
    }
    interval = {
        "help": "keep running, and look for new input this often, e.g. '1 minute'"
    }
    table = {
        "default": os.environ.get(TABLE_ENV_VAR),
        "help": f"a folder, table:NAME or a JDBC URL (default: ${TABLE_ENV_VAR})",
    }

    sub = export_command(train)
    sub.add_argument("--output", **output)
    sub.add_argument(
        "--load-table", action="store_true", help="also replace the reporting table"
    )
    sub.add_argument("--table", **table)
    sub.add_argument("--trees", type=int, default=forest.TREES)
    sub.add_argument("--max-depth", type=int, default=forest.MAX_DEPTH)

    sub = command(predict)
    sub.add_argument(
        "--requests", required=True, help="a Parquet table like score_requests"
    )
    sub.add_argument("--bundle", **bundle)
    sub.add_argument("--output", **output)
    sub.add_argument("--month", **month)

    sub = command(predict_one)
    for field in FORM_FIELDS:
        sub.add_argument(f"--{field}", required=True)
    sub.add_argument("--bundle", **bundle)
    sub.add_argument("--month", **month)

    sub = export_command(dashboard)
    sub.add_argument(
        "--training", help="the output folder of `train` (default: --output)"
    )
    sub.add_argument("--output", **output)

    sub = command(load_csv)
    sub.add_argument("--folder", required=True, help="the folder of uploads")
    sub.add_argument("--output", **output)
    sub.add_argument("--table", **table)

    sub = command(watch_csv)
    sub.add_argument("--folder", required=True, help="the folder of uploads")
    sub.add_argument("--output", **output)
    sub.add_argument("--interval", **interval)

    sub = command(reports)
    sub.add_argument("--table", **table)
    sub.add_argument("--output", **output)

    sub = command(compact)
    sub.add_argument(
        "--ledger", required=True, help="the `ledger` folder that an upsert job wrote"
    )

    sub = command(rewind)
    sub.add_argument(
        "--history", required=True, help="the `history` folder of order_history"
    )
    sub.add_argument(
        "--time", required=True, type=datetime.fromisoformat, help="ISO 8601, in UTC"
    )
    sub.add_argument("--output", **output)

    sub = export_command(init)
    sub.add_argument(
        "--data", required=True, help="a folder that has no such tables yet"
    )

    command(jobs)

    sub = command(run)
    sub.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    sub.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    sub.add_argument(
        "--output", help="the folder for the `result` and the job's other files"
    )
    sub.add_argument("--bundle", dest="bundle_dir", help=bundle["help"])
    sub.add_argument(
        "--table", help="a reporting table for training_workflow to replace"
    )
    sub.add_argument("--interval", **interval)
    sub.add_argument("--strict", action="store_true", help="fail on an unreadable date")
    return parser
