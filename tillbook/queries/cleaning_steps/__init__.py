"""Individual transformation steps from raw export to sales lines, for debugging suspect rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillbook.functions import dates, numbers, sales
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans import cleaning, lines
from tillbook.plans.totals import TOTALS_KEYS
from tillbook.rules import MEASURES
from tillbook.sources.tables import Tables


def drop_null_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with no subtotal, which excludes them from the forward fill."""
    return cleaning.drop_rows_without_subtotal(Tables(spark, data_dir).export())


def zero_fill_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the numeric line columns with 0, keeping the values as strings."""
    rows = cleaning.zero_missing_numbers(drop_null_subtotal(spark, data_dir))
    return rows.select("row_id", *cleaning.LINE_NUMERIC_COLUMNS)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the order and product fields in export row order."""
    filled = cleaning.forward_fill_fields(drop_null_subtotal(spark, data_dir))
    return filled.select("row_id", *cleaning.FORWARD_FILL_COLUMNS)


def strip_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the apostrophes that tills insert into the raw numeric columns."""
    stripped = [
        numbers.strip_apostrophes(col(n)).alias(n) for n in cleaning.NUMERIC_COLUMNS
    ]
    return Tables(spark, data_dir).export().select("row_id", *stripped)


def parse_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw numeric columns to three decimal places; missing or invalid values become null."""
    parsed = cleaning.parse_numbers(Tables(spark, data_dir).export(), whole_units=False)
    return cast_decimals_to_double(parsed.select("row_id", *cleaning.NUMERIC_COLUMNS))


def truncate_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null quantity with the truncated whole units used in the report."""
    return _read_non_null_column(spark, data_dir, "quantity").withColumn(
        "units", cleaning.whole_quantity()
    )


def extract_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the branch from each non-null till name."""
    tills = _read_non_null_column(spark, data_dir, "pos_name")
    return tills.withColumn("branch", sales.branch_of(col("pos_name")))


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date prefix of each non-null ``order_date``; null if it is not a valid date."""
    order_dates = _read_non_null_column(spark, data_dir, "order_date")
    return order_dates.withColumn("date", dates.leading_date(col("order_date")))


def normalize_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each non-null journal to its payment type."""
    journals = _read_non_null_column(spark, data_dir, "journal")
    return journals.withColumn("payment_type", sales.parse_payment_type(col("journal")))


def exclude_gift_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows, excluding gift coupon sales."""
    cleaned = cleaning.clean_export(Tables(spark, data_dir).export())
    return cast_decimals_to_double(
        cleaned.filter(~lines.is_excluded_product().eqNullSafe(True))
    )


def exclude_bathclub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows, excluding gift coupon and bath club subscription sales."""
    rows = exclude_gift_coupons(spark, data_dir)
    return rows.filter(~lines.is_excluded_category().eqNullSafe(True))


def line_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's loyalty redemption, price discount and refund amounts."""
    return _read_line_columns(spark, data_dir, "loyalty", "price_discount", "refunds")


def total_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's total discount and its three components."""
    component_cols = ("price_discount", "percent_discount", "discount_fixed")
    return _read_line_columns(spark, data_dir, *component_cols, "discount")


def classify_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's category and payment type with the derived channel and sale type."""
    input_cols = ("product_category", "payment_type")
    return _read_line_columns(spark, data_dir, *input_cols, "channel", "sale_type")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the grouping keys and measures used to compute the totals."""
    return _read_line_columns(spark, data_dir, *TOTALS_KEYS, *MEASURES)


def _read_non_null_column(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        Tables(spark, data_dir).export().select("row_id", name).filter(isnotnull(name))
    )


def _read_line_columns(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    all_lines = lines.sales_lines(Tables(spark, data_dir).export())
    return cast_decimals_to_double(all_lines.select("row_id", *names))
