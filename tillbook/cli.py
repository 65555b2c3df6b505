"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.jobs import monthly_report, warehouse
from tillbook.jobs.backfill import backfill_months
from tillbook.jobs.csv_import import import_csv
from tillbook.jobs.incremental_totals import update_totals
from tillbook.jobs.quarantine import validate_export
from tillbook.jobs.uploads import merge_uploads, validate_uploads, store_upload_sales
from tillbook.queries.catalog import all_queries
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.session import build_session
from tillbook.sinks.branch_files import DEFAULT_PREFIX
from tillbook.sinks.store import Store
from tillbook.sinks.workbook import load_template
from tillbook.sources.schemas import TARGET_SCHEMA, UPLOAD_SCHEMA
from tillbook.sources.tables import read_export
from tillbook.streaming import alerts, intake, order_payments, sales, sessions, takings

Arguments = argparse.Namespace

# Required inputs for each streaming job.
_STREAM_INPUTS = {
    "sales": ("export",),
    "uploads": ("uploads",),
    "takings": ("payments",),
    "sessions": ("payments",),
    "order-payments": ("export", "payments"),
    "alerts": ("payments", "targets"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is _list_queries:
        _list_queries()
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (TillbookError, AnalysisException, ValueError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0


def _import_csv(spark: SparkSession, args: Arguments) -> None:
    """Store a CSV file or folder as an export that all other jobs accept."""
    print(import_csv(spark, args.csv, args.store).count(), "rows")


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write a month's daily sales as one file per branch."""
    options = monthly_report.ReportOptions(
        form=monthly_report.WORKBOOK if args.template else args.form,
        branch=args.branch,
        legacy=args.legacy,
        strict=args.strict,
        rules=args.rules,
        template=load_template(spark, args.template) if args.template else None,
    )
    write = (
        monthly_report.write_report_from_csv
        if args.csv
        else monthly_report.write_report
    )
    print(
        *write(spark, args.export, args.output, args.month, args.prefix, options).files,
        sep="\n",
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Store the daily sales of a range of months."""
    month_range = (args.first_month, args.last_month)
    built_months = backfill_months(
        spark,
        args.export,
        args.store,
        *month_range,
        rebuild=args.rebuild,
        rules=args.rules,
    )
    print(*built_months, sep="\n")


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the rows of an export that cannot be reported."""
    rejects = validate_export(
        spark, args.export, args.store, rules=args.rules, strict=args.strict
    )
    rejects.groupBy("reason").count().show()


def _build_tables(spark: SparkSession, args: Arguments) -> None:
    """Store an export's sales lines, orders and customer sketches."""
    warehouse.store_lines(spark, args.export, args.store, args.rules)
    warehouse.store_orders(spark, args.export, args.store)
    warehouse.store_customer_sketches(spark, args.export, args.store)


def _update_totals(spark: SparkSession, args: Arguments) -> None:
    """Add an export's new rows to the stored totals, and list the branch-months that changed."""
    export = read_export(spark, args.export)
    changed_months = update_totals(export, args.store, args.rules)
    for branch, year_month in changed_months.orderBy(
        "year_month", "branch"
    ).toLocalIterator():
        print(year_month, branch)


def _screen_uploads(spark: SparkSession, args: Arguments) -> None:
    """Store a verdict on each uploaded export, and quarantine the refused ones."""
    uploads = spark.read.schema(UPLOAD_SCHEMA).parquet(args.uploads)
    validate_uploads(uploads, args.store, args.rules).groupBy("verdict").count().show()


def _upload_sales(spark: SparkSession, args: Arguments) -> None:
    """Store the daily sales of each accepted upload, and quarantine the refused ones."""
    uploads = spark.read.schema(UPLOAD_SCHEMA).parquet(args.uploads)
    store_upload_sales(uploads, args.store, args.rules)


def _merge_uploads(spark: SparkSession, args: Arguments) -> None:
    """Merge uploaded exports into one that holds each order's newest version."""
    merge_uploads(spark.read.schema(UPLOAD_SCHEMA).parquet(args.uploads), args.store)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on folders of Parquet files."""
    missing_flags = [
        f"--{name}" for name in _STREAM_INPUTS[args.job] if not getattr(args, name)
    ]
    if missing_flags:
        raise ValueError(f"the {args.job} stream needs {' and '.join(missing_flags)}")
    inputs = [getattr(args, name) for name in _STREAM_INPUTS[args.job]]
    common_args = (args.store, args.interval)
    match args.job:
        case "sales":
            query = sales.start_branch_day_sales(
                spark, *inputs, *common_args, args.rules
            )
        case "uploads":
            query = intake.start_upload_intake(spark, *inputs, *common_args, args.rules)
        case "takings":
            query = takings.start_hourly_takings(
                spark, *inputs, *common_args, args.rules
            )
        case "sessions":
            query = sessions.start_till_sessions(spark, *inputs, *common_args)
        case "order-payments":
            query = order_payments.start_order_payments(spark, *inputs, *common_args)
        case _:
            targets = spark.read.schema(TARGET_SCHEMA).parquet(args.targets)
            query = alerts.start_target_alerts(
                spark, args.payments, targets, *common_args
            )
    query.awaitTermination()


def _show(spark: SparkSession, args: Arguments) -> None:
    """Show or copy out a table of a store."""
    _write_or_show(Store(spark, args.store).read(args.table, args.partition), args)


def _unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a store that no table needs any more. Ask while no job is writing."""
    print(*Store(spark, args.store).unused_folders(), sep="\n")


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a data folder."""
    query = all_queries().get(args.name)
    if query is None:
        raise ValueError(f"there is no query {args.name!r}; see list-queries")
    defaults = query.__kwdefaults__ or {}
    parameters = {}
    for name, _, value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise ValueError(f"{args.name} takes {sorted(defaults)}, not {name!r}")
        parameters[name] = (
            value if isinstance(defaults[name], str | None) else json.loads(value)
        )
    if args.rules != DEFAULT_RULES:
        if "rules" not in defaults:
            raise ValueError(f"{args.name} does not take --rules")
        parameters["rules"] = args.rules
    _write_or_show(query(spark, args.data, **parameters), args)


def _list_queries() -> None:
    """List the queries and what each is for."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _read_rules(path: str) -> SalesRules:
    return SalesRules(**json.loads(Path(path).read_text("utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Sales from till exports."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    parser.add_argument(
        "--rules",
        type=_read_rules,
        default=DEFAULT_RULES,
        help="JSON file of business rules",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    add_command(_import_csv, "csv", "store")
    report = add_command(_report, "export", "output", "month")
    report.add_argument(
        "--csv", action="store_true", help="the export is a CSV file or folder"
    )
    report.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="start of the file names"
    )
    report.add_argument(
        "--form", choices=monthly_report.FORMS, default=monthly_report.TABLE
    )
    report.add_argument("--template", help="XLSX file to fill; implies --form workbook")
    report.add_argument("--branch", help="report only this branch")
    report.add_argument(
        "--legacy", action="store_true", help="reproduce the earlier tool's zeros"
    )

    backfill = add_command(_backfill, "export", "store", "first_month", "last_month")
    backfill.add_argument(
        "--rebuild", action="store_true", help="also build finished months"
    )

    for strict_parser in (report, add_command(_validate, "export", "store")):
        strict_parser.add_argument(
            "--strict", action="store_true", help="stop on rejected rows"
        )

    add_command(_build_tables, "export", "store")
    add_command(_update_totals, "export", "store")
    add_command(_screen_uploads, "uploads", "store")
    add_command(_upload_sales, "uploads", "store")
    add_command(_merge_uploads, "uploads", "store")
    add_command(_unused_folders, "store")

    stream = add_command(_stream)
    stream.add_argument("job", choices=_STREAM_INPUTS)
    stream.add_argument("store")
    for source in ("export", "payments", "uploads"):
        stream.add_argument(
            f"--{source}", help=f"folder in which the {source} files arrive"
        )
    stream.add_argument("--targets", help="table of monthly targets")
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )

    show = add_command(_show, "store", "table")
    show.add_argument(
        "--partition", action="append", help="read only this month; repeatable"
    )
    query = add_command(_query, "name", "data")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    for command in (show, query):
        command.add_argument("--output", help="new folder for all rows, as Parquet")
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
    add_command(_list_queries)
    return parser
