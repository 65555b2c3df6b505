"""Intermediate transformations from sales lines to a sheet, for debugging report values.

The report itself performs the split, pivot and join steps in a single aggregation. This module
exposes each step as a DataFrame for inspection.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, last_day, lit, trunc, unix_date

from tillbook.functions import dates
from tillbook.jobs.monthly_report import write_report
from tillbook.operators import columns
from tillbook.operators.calendar import Period, daily_series
from tillbook.operators.columns import row_sum, sums, cast_decimals_to_double, zero_fill
from tillbook.operators.layout import number_sheet_rows
from tillbook.operators.ordered import Ordering, number_rows
from tillbook.operators.reshape import join_with_suffixes, label_columns
from tillbook.plans import totals
from tillbook.plans.lines import classify_export, sales_lines
from tillbook.plans.report import (
    APP_BLOCK,
    FIXED_BLOCKS,
    DailyReport,
    build_report_digest,
)
from tillbook.plans.totals import SALESPERSON_DAY, TOTALS_KEYS
from tillbook.plans.uploads import with_period
from tillbook.queries.defaults import BRANCH, MONTH
from tillbook.rules import (
    APP,
    CHANNEL_SUFFIXES,
    DEFAULT_RULES,
    GROOMING,
    MEASURES,
    PRODUCT,
)
from tillbook.sinks.branch_files import BranchFiles
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import materialize, scratch_location

_COUNTER_COLUMNS = label_columns(DEFAULT_RULES.shop_payment_types)
_CHANNEL_DAY_KEYS = ("channel", *SALESPERSON_DAY)
_SHOP_SUFFIXES = (CHANNEL_SUFFIXES[PRODUCT], CHANNEL_SUFFIXES[GROOMING])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order totals with spreadsheet-style column names, such as ``PaymentType``."""
    totals_df = cast_decimals_to_double(
        _read_order_totals(spark, data_dir).drop("channel")
    )
    return totals_df.withColumnsRenamed(
        {name: name.title().replace("_", "") for name in totals_df.columns}
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the order totals by their keys and add a ``position`` row number."""
    ordering = Ordering(by=TOTALS_KEYS, blocks=[unix_date("date")])
    totals_df = materialize(_read_order_totals(spark, data_dir).drop("channel"))
    return cast_decimals_to_double(
        number_rows(totals_df, "position", ordering)
    ).orderBy("position")


def split_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the product, grooming and app tables, labelled by channel."""
    channel_dfs = totals.channel_tables(
        materialize(_read_order_totals(spark, data_dir))
    )
    labelled_dfs = (
        df.select(lit(channel).alias("channel"), "*")
        for channel, df in channel_dfs.items()
    )
    return cast_decimals_to_double(reduce(DataFrame.unionByName, labelled_dfs))


def channel_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum measures per channel and salesperson-day across all payment types."""
    return cast_decimals_to_double(
        totals.sum_measures(_read_sales_lines(spark, data_dir), *_CHANNEL_DAY_KEYS)
    )


def pivot_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales per channel and salesperson-day on every payment type in the data."""
    return join_pivot_measures(spark, data_dir).drop(*MEASURES)


def join_pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales pivoted by payment type, with totals across all payment types."""
    return cast_decimals_to_double(
        totals.stacked_pivots(_read_sales_lines(spark, data_dir))
    )


def join_product_grooming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the product and grooming tables, leaving nulls where a day lacks a channel."""
    return cast_decimals_to_double(
        _join_shop_channels(totals.channel_pivots(_read_sales_lines(spark, data_dir)))
    )


def join_shop_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the shop and app tables, leaving nulls where a day lacks a channel."""
    pivots = totals.channel_pivots(_read_sales_lines(spark, data_dir))
    shop_df = _join_shop_channels(pivots)
    suffixes = ("", CHANNEL_SUFFIXES[APP])
    return cast_decimals_to_double(
        join_with_suffixes(shop_df, pivots[APP], SALESPERSON_DAY, suffixes)
    )


def zero_fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all channels and zero-fill the nulls introduced by pivots and outer joins."""
    joined_df = join_shop_app(spark, data_dir)
    return zero_fill(
        joined_df, [name for name in joined_df.columns if name not in SALESPERSON_DAY]
    )


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grooming table with the sheet's payment columns, adding missing ones as zeros."""
    grooming_df = totals.channel_pivots(_read_sales_lines(spark, data_dir))[GROOMING]
    required_columns = list(_COUNTER_COLUMNS.values())
    return cast_decimals_to_double(
        columns.ensure_columns(grooming_df, required_columns).select(
            *SALESPERSON_DAY, *required_columns
        )
    )


def filter_branch(
    spark: SparkSession, data_dir: str, *, branch: str = BRANCH
) -> DataFrame:
    """Return totals per trading day for one branch."""
    branch_lines = _read_sales_lines(spark, data_dir).filter(col("branch") == branch)
    return cast_decimals_to_double(totals.sum_measures(branch_lines, "branch", "date"))


def filter_month(
    spark: SparkSession, data_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Return totals per branch and trading day for one month."""
    month_lines = _read_sales_lines(spark, data_dir).filter(
        Period.month(month).holds(col("date"))
    )
    return cast_decimals_to_double(totals.sum_measures(month_lines, "branch", "date"))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's month name and year with the derived ``YYYY-MM`` key."""
    periods = with_period(Tables(spark, data_dir).uploads())
    return periods.select("upload_id", "month_select", "year_select", "year_month")


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day of each distinct order month in the export."""
    first_day = trunc(dates.leading_date(col("order_date")), "month").alias("first_day")
    months = Tables(spark, data_dir).export().select(first_day).distinct().dropna()
    year_month = dates.month_key(col("first_day")).alias("year_month")
    return months.select(
        year_month, "first_day", last_day("first_day").alias("last_day")
    )


def calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each upload's requested month into one row per day."""
    days = dates.date_range(col("first_day"), col("last_day"))
    periods = with_period(Tables(spark, data_dir).uploads())
    return periods.select("upload_id", explode(days).alias("date"))


def densify_branch_month(
    spark: SparkSession, data_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Return one row per branch and day of the month, zero-filling non-trading days."""
    daily_df = daily_series(
        _read_sales_lines(spark, data_dir),
        ["branch"],
        sums(MEASURES),
        Period.month(month),
    )
    return cast_decimals_to_double(daily_df)


def sheet_row_numbers(
    spark: SparkSession, data_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Return the sheet row index for each branch and day."""
    daily_df = number_sheet_rows(
        densify_branch_month(spark, data_dir, month=month), ["branch"], "date"
    )
    row_idx = col("row_offset") + FIXED_BLOCKS[0].row
    return daily_df.select("branch", "date", row_idx.alias("row_idx"), "total")


def layout_cells(
    spark: SparkSession, data_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Return the cells of the sheet's fixed blocks: dates, product sales and grooming sales."""
    return _build_daily_report(spark, data_dir, month).cells(FIXED_BLOCKS)


def prepend_header_cells(
    spark: SparkSession, data_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Return the cells of the sheet's app block, with its payment types as a header row."""
    return _build_daily_report(spark, data_dir, month).cells([APP_BLOCK])


def write_branch_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = MONTH,
    output_dir: str | None = None
) -> DataFrame:
    """Write the report files and read them back, summing the app columns into ``app_shown``."""
    output_dir = output_dir or scratch_location(spark, "report")
    run = write_report(
        spark, Tables(spark, data_dir).export_location, output_dir, month
    )
    app_columns = list(run.report.app_columns.values())
    report_df = BranchFiles(output_dir).read_csv(spark)
    return cast_decimals_to_double(
        report_df.withColumn("app_shown", row_sum(app_columns)).drop(*app_columns)
    )


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines(Tables(spark, data_dir).export())


def _read_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.order_totals(_read_sales_lines(spark, data_dir))


def _join_shop_channels(pivots: dict[str, DataFrame]) -> DataFrame:
    return join_with_suffixes(
        pivots[PRODUCT], pivots[GROOMING], SALESPERSON_DAY, _SHOP_SUFFIXES
    )


def _build_daily_report(spark: SparkSession, data_dir: str, month: str) -> DailyReport:
    period = Period.month(month)
    digest = build_report_digest(
        classify_export(Tables(spark, data_dir).export()), period
    )
    return DailyReport(materialize(digest.filter("reason IS NULL")), period)
