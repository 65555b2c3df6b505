"""Queries for each format of the daily sales report and its underlying aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tillbook.jobs.backfill import backfill_months, read_months
from tillbook.jobs.incremental_totals import read_totals, update_totals
from tillbook.jobs.monthly_report import (
    CELLS,
    WORKBOOK,
    ReportOptions,
    ReportRun,
    write_report,
)
from tillbook.operators.calendar import Period, daily_series
from tillbook.operators.columns import sums, cast_decimals_to_double
from tillbook.operators.ranking import split_by_range
from tillbook.plans import report, totals
from tillbook.plans.lines import sales_lines
from tillbook.queries.defaults import BRANCH, MONTH, resolve_template
from tillbook.rules import MEASURES
from tillbook.sinks.branch_files import (
    DEFAULT_PREFIX,
    WORKBOOK_SUFFIX,
    branch_file_name,
)
from tillbook.sinks.store import Store
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import materialize, scratch_location

CHANNEL_PAYMENTS = "channel_payments"


def daily_sales_report(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each branch's daily sales for a month, by channel and payment type."""
    return cast_decimals_to_double(
        _run_report(
            spark, data_dir, month, output_dir, ReportOptions()
        ).report.summary()
    )


def daily_sales_report_legacy(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the daily sales report, reproducing the legacy spreadsheet tool's zeros."""
    run = _run_report(spark, data_dir, month, output_dir, ReportOptions(legacy=True))
    return cast_decimals_to_double(run.report.summary())


def single_branch_report(
    spark: SparkSession,
    data_dir: str,
    *,
    branch: str = BRANCH,
    month: str = MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one branch's monthly sheet and return its daily summary."""
    run = _run_report(
        spark, data_dir, month, output_dir, ReportOptions(form=CELLS, branch=branch)
    )
    return cast_decimals_to_double(run.report.summary())


def report_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each branch's monthly sheet as a table of cells."""
    return _run_report(
        spark, data_dir, month, output_dir, ReportOptions(form=CELLS)
    ).report.cells()


def branch_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = MONTH,
    template: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a monthly XLSX workbook per branch and list the files with their control totals."""
    options = ReportOptions(
        WORKBOOK, template=resolve_template(spark, data_dir, template)
    )
    cells = _run_report(spark, data_dir, month, output_dir, options).report.cells()
    file_name = branch_file_name(DEFAULT_PREFIX, WORKBOOK_SUFFIX).alias("file_name")
    return cells.groupBy("branch", file_name).agg(
        count("*").alias("cell_count"),
        expr("double(sum(cast(num_value AS decimal(38,8)))) AS control_total"),
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = "2020-01",
    last_month: str = "2021-12",
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill daily sales for a range of months and return the stored rows."""
    store_dir = store_dir or scratch_location(spark, "months")
    export_location = Tables(spark, data_dir).export_location
    backfill_months(spark, export_location, store_dir, first_month, last_month)
    months = Period.month_range(first_month, last_month).month_keys()
    return cast_decimals_to_double(
        read_months(spark, store_dir, months).drop("app_sales")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and adjustments by day, branch, salesperson, payment type and sale type."""
    return cast_decimals_to_double(
        totals.order_totals(_read_sales_lines(spark, data_dir)).drop("channel")
    )


def incremental_order_totals(
    spark: SparkSession, data_dir: str, *, runs: int = 3, store_dir: str | None = None
) -> DataFrame:
    """Build the stored order totals incrementally, reading only new rows in each run."""
    store_dir = store_dir or scratch_location(spark, "totals")
    for new_rows in split_by_range(Tables(spark, data_dir).export(), "row_id", runs):
        update_totals(new_rows, store_dir)
    return cast_decimals_to_double(read_totals(spark, store_dir))


def branch_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel totals per branch and trading day, including amounts the sheets omit."""
    return cast_decimals_to_double(
        totals.branch_days(_read_sales_lines(spark, data_dir))
    )


def app_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app payment types in first-seen order, matching the sheet's app columns."""
    return report.app_payment_types(_read_sales_lines(spark, data_dir))


def channel_row_counts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store the order totals as product, grooming and app tables, and return their row counts."""
    totals_df = materialize(totals.order_totals(_read_sales_lines(spark, data_dir)))
    store = Store(spark, store_dir or scratch_location(spark, "channels"))
    for channel, channel_df in totals.channel_tables(totals_df).items():
        store.replace(channel, channel_df)
    store.commit()
    return totals.channel_row_counts(totals_df)


def pivot_with_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    payment_types: tuple[str, ...] | None = (
        "Cash",
        "Card",
        "Credit|Note",
        "Credit",
        "",
    ),
) -> DataFrame:
    """Pivot daily sales per channel and salesperson on ``payment_types`` (all if empty or None)."""
    lines = _read_sales_lines(spark, data_dir)
    if not payment_types:
        return cast_decimals_to_double(totals.stacked_pivots(lines))
    return cast_decimals_to_double(totals.payment_pivot(lines, payment_types))


def channel_payment_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store each salesperson's daily totals by channel and payment type, and return the cells."""
    store = Store(spark, store_dir or scratch_location(spark, "channels"))
    store.replace(
        CHANNEL_PAYMENTS,
        totals.channel_payment_table(_read_sales_lines(spark, data_dir)),
    )
    store.commit()
    return cast_decimals_to_double(
        totals.channel_payment_cells(store.read(CHANNEL_PAYMENTS))
    )


def join_channel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, grooming and app measures in one row per salesperson-day."""
    return cast_decimals_to_double(
        totals.salesperson_days(_read_sales_lines(spark, data_dir))
    )


def fill_missing_dates(
    spark: SparkSession, data_dir: str, *, start_day: str = "2020-02-10"
) -> DataFrame:
    """Return daily sales per salesperson from ``start_day`` to month end, zero-filling gaps."""
    period = Period.rest_of_month(start_day)
    lines = _read_sales_lines(spark, data_dir)
    return cast_decimals_to_double(
        daily_series(lines, ["branch", "salesperson"], sums(MEASURES), period)
    )


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines(Tables(spark, data_dir).export())


def _run_report(
    spark: SparkSession,
    data_dir: str,
    month: str,
    output_dir: str | None,
    options: ReportOptions,
) -> ReportRun:
    output_dir = output_dir or scratch_location(spark, "report")
    export_location = Tables(spark, data_dir).export_location
    return write_report(spark, export_location, output_dir, month, options=options)
