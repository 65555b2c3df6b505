"""Audit queries that reconcile the report with the source orders, payments and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.calendar import Period
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans import audits, losses, payments
from tillbook.plans.lines import classify_export, sales_lines
from tillbook.plans.report import DailyReport, build_report_digest
from tillbook.queries.defaults import MONTH
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import materialize


def sales_to_sheet_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported sales to sheet totals per branch and month, itemizing the differences."""
    classified = classify_export(Tables(spark, data_dir).export())
    return cast_decimals_to_double(audits.sales_to_sheet_bridge(classified))


def misbooked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with the wrong branch, date or salesperson due to a dropped order header row."""
    return cast_decimals_to_double(
        audits.misbooked_lines(Tables(spark, data_dir).export())
    )


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose recorded total differs from the sum of their lines."""
    return cast_decimals_to_double(
        audits.order_total_mismatches(Tables(spark, data_dir).export())
    )


def overcounted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported monthly sales attributable to cancelled or duplicate orders."""
    return cast_decimals_to_double(
        audits.overcounted_sales(Tables(spark, data_dir).export())
    )


def corrected_sales_report(
    spark: SparkSession, data_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Build the daily sales report, excluding overcounted orders and correcting misbooked lines."""
    lines = audits.corrected_lines(Tables(spark, data_dir).export())
    period = Period.month(month)
    return cast_decimals_to_double(
        DailyReport(materialize(build_report_digest(lines, period)), period).summary()
    )


def line_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export lines whose subtotal is inconsistent with price, quantity and discounts."""
    return cast_decimals_to_double(
        audits.line_arithmetic_errors(Tables(spark, data_dir).export())
    )


def shop_sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly branch sales by shop; shops with the same first word share a branch."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        audits.shop_sales(sales_lines(tables.export()), tables.tills())
    )


def audit_order_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 2021
) -> DataFrame:
    """Return a reproducible random sample of orders, stratified by branch and month."""
    return cast_decimals_to_double(
        audits.sample_orders(Tables(spark, data_dir).export(), size, seed)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported daily sales with till payments by payment type."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        payments.reconcile_takings(sales_lines(tables.export()), tables.payments())
    )


def order_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaid, underpaid and overpaid orders, and payments with no matching order."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        payments.order_payment_gaps(tables.export(), tables.payments())
    )


def price_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose price differs from the list price in effect on the sale date."""
    tables = Tables(spark, data_dir)
    return cast_decimals_to_double(
        losses.price_overrides(sales_lines(tables.export()), tables.prices())
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund line to the customer's most recent purchase of that product, if any."""
    return losses.match_refunds(Tables(spark, data_dir).export())


def salesperson_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score salespeople on unusual discounts, refunds, price overrides and cancellations."""
    tables = Tables(spark, data_dir)
    return losses.misuse_scores(tables.export(), tables.prices())
