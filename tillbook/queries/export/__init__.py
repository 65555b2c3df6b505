"""Export queries: cleaned rows, sales lines, orders and data quality checks for a new load."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import warehouse
from tillbook.jobs.quarantine import validate_export
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans import profiling
from tillbook.plans.cleaning import clean_export
from tillbook.plans.lines import LINE_COLUMNS, sales_lines
from tillbook.plans.orders import summarize_orders
from tillbook.queries.defaults import BRANCH
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import scratch_location


def export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows that have a subtotal, with parsed values and forward-filled fields."""
    return cast_decimals_to_double(clean_export(Tables(spark, data_dir).export()))


def export_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid rows and return them with their rejection reasons."""
    store_dir = store_dir or scratch_location(spark, "rejects")
    return validate_export(
        spark, Tables(spark, data_dir).export_location, store_dir, strict=strict
    )


def report_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: SalesRules = DEFAULT_RULES,
    store_dir: str | None = None,
) -> DataFrame:
    """Store and return the sales lines, with branch, date, payment type, channel and measures."""
    store_dir = store_dir or scratch_location(spark, "lines")
    warehouse.store_lines(
        spark, Tables(spark, data_dir).export_location, store_dir, rules
    )
    return cast_decimals_to_double(
        warehouse.read_lines(spark, store_dir).select(*LINE_COLUMNS)
    )


def order_summary(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store the orders with their lines, and return each order's header fields and totals."""
    store_dir = store_dir or scratch_location(spark, "orders")
    warehouse.store_orders(spark, Tables(spark, data_dir).export_location, store_dir)
    return cast_decimals_to_double(
        summarize_orders(warehouse.read_orders(spark, store_dir))
    )


def payment_type_map(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Return the mapping from journal name to payment type."""
    return profiling.payment_type_map(Tables(spark, data_dir).export(), rules)


def lookup_raw_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    pos_name: str = BRANCH,
    order_date: str = "2021-07-09",
) -> DataFrame:
    """Return the raw rows for a given till and order date, before any cleaning."""
    return profiling.lookup_rows(Tables(spark, data_dir).export(), pos_name, order_date)


def preview_rows(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return the first ``count`` rows of the cleaned export for manual inspection."""
    return cast_decimals_to_double(
        profiling.preview(Tables(spark, data_dir).export(), count)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's inferred type and value count."""
    return profiling.column_profile(Tables(spark, data_dir).export())


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning, to show what could not be filled."""
    return profiling.null_counts(Tables(spark, data_dir).export())


def retained_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows dropped by each cleaning step and the rows that remain."""
    return profiling.row_accounting(Tables(spark, data_dir).export())


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales lines' distinct branches, journals and payment types in first-seen order."""
    lines = sales_lines(Tables(spark, data_dir).export())
    return profiling.distinct_values(lines, ["branch", "journal", "payment_type"])


def sale_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by sale type, most frequent first."""
    return profiling.sale_type_counts(sales_lines(Tables(spark, data_dir).export()))


def grand_total_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's discount control total and its three components."""
    lines = sales_lines(Tables(spark, data_dir).export())
    return cast_decimals_to_double(profiling.discount_control_total(lines))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the most frequent products, customers, tills and journals in the raw export."""
    columns = ["product_name", "customer", "pos_name", "journal"]
    return profiling.frequent_values(Tables(spark, data_dir).export(), columns, share)
