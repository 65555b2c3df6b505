"""Branch and salesperson performance queries: targets, trends and outliers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.calendar import Period
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans import targets, trends
from tillbook.plans.forecast import forecast_sales
from tillbook.plans.lines import sales_lines
from tillbook.plans.orders import latest_orders
from tillbook.sources.tables import Tables


def coerce_cell_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each manually entered target as a number, falling back to text."""
    return targets.parse_target_cells(Tables(spark, data_dir).targets())


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's monthly sales by channel with the most recently entered target."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        targets.target_attainment(sales_lines(tables.export()), tables.targets())
    )


def month_to_date_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's daily pacing against its monthly target."""
    tables = Tables(spark, data_dir)
    lines = sales_lines(tables.export())
    return cast_decimals_to_double(
        targets.month_to_date_pacing(lines, tables.targets())
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and adjustments by month, quarter, year and overall, per branch and chain-wide."""
    return cast_decimals_to_double(
        trends.sales_rollup(sales_lines(Tables(spark, data_dir).export()))
    )


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly sales by channel."""
    return cast_decimals_to_double(
        trends.period_growth(sales_lines(Tables(spark, data_dir).export()))
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each branch's monthly sales by payment type and delivery app."""
    return cast_decimals_to_double(
        trends.payment_mix(sales_lines(Tables(spark, data_dir).export()))
    )


def salesperson_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's salespeople ranked by monthly sales, with discounts and refunds."""
    lines = sales_lines(Tables(spark, data_dir).export())
    return cast_decimals_to_double(trends.salesperson_scorecard(lines))


def idle_branch_spells(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Find consecutive days without sales: closures or missing data masked by zero-filling."""
    return trends.idle_periods(sales_lines(Tables(spark, data_dir).export()), min_days)


def unusual_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose sales are outliers for the branch and weekday."""
    return cast_decimals_to_double(
        trends.outlier_days(sales_lines(Tables(spark, data_dir).export()))
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by branch, weekday and hour for staff planning."""
    orders = latest_orders(Tables(spark, data_dir).export(), "branch", "date")
    return cast_decimals_to_double(trends.hourly_traffic(orders))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per branch and year."""
    orders = latest_orders(Tables(spark, data_dir).export(), "branch", "date")
    return trends.order_value_quantiles(orders)


def branch_sales_forecast(
    spark: SparkSession, data_dir: str, *, month: str = "2021-12"
) -> DataFrame:
    """Forecast each branch's daily sales for a month from prior data and compare with actuals."""
    lines = sales_lines(Tables(spark, data_dir).export())
    return cast_decimals_to_double(forecast_sales(lines, Period.month(month)))
