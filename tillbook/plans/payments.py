"""Reconciliation of POS payments against exported sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ifnull, isnull, to_date, when

from tillbook.functions.sales import branch_of, parse_payment_type
from tillbook.operators.columns import sums, zero_fill
from tillbook.plans.audits import TOLERANCE
from tillbook.plans.orders import latest_orders
from tillbook.rules import CANCELLED_STATUS, DEFAULT_RULES, SalesRules


def deduplicate_payments(
    payments: DataFrame, *required: str, optional: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate payments, dropping those with a null in any ``required`` column.

    The result has ``payment_id`` plus the ``required`` and ``optional`` columns. When streaming,
    only the IDs are kept in state. They never expire, as a duplicate may arrive at any time.
    """
    valid = payments.dropna(subset=list(required)).select(
        "payment_id", *required, *optional
    )
    return (
        valid.dropDuplicates(["payment_id"])
        if payments.isStreaming
        else valid.distinct()
    )


def with_report_keys(
    payments: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Add the report's ``branch`` and ``payment_type`` grouping keys to each payment."""
    return payments.withColumns(
        {
            "branch": branch_of(col("pos_name")),
            "payment_type": parse_payment_type(col("journal"), rules),
        }
    )


def reconcile_takings(
    lines: DataFrame, payments: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Compare sales (``reported``) with payments (``taken``) by branch, date and payment type."""
    keys = ["branch", "date", "payment_type"]
    deduplicated = deduplicate_payments(
        payments, "pos_name", "journal", "amount", "paid_at"
    )
    received = with_report_keys(deduplicated, rules).withColumn(
        "date", to_date("paid_at")
    )
    return (
        lines.selectExpr(*keys, "total AS reported")
        .unionByName(
            received.selectExpr(*keys, "amount AS taken"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*sums(["reported", "taken"]))
        .withColumn("difference", expr("taken - reported"))
    )


def order_payment_gaps(export: DataFrame, payments: DataFrame) -> DataFrame:
    """Return unpaid, underpaid and overpaid orders, and payments with no matching order."""
    amount_due = when(col("status") == CANCELLED_STATUS, 0).otherwise(
        ifnull("order_total", "amount")
    )
    due_totals = latest_orders(export).select("external_id", amount_due.alias("due"))
    paid_totals = (
        deduplicate_payments(payments, "external_id", "amount")
        .groupBy("external_id")
        .agg(F.sum("amount").alias("paid"), count("*").alias("payment_count"))
    )
    finding = (
        when(isnull("due"), "no_order")
        .when(expr("payment_count = 0"), "unpaid")
        .when(expr("paid < due"), "underpaid")
        .otherwise("overpaid")
    )
    return (
        zero_fill(
            due_totals.join(paid_totals, "external_id", "full"),
            ["paid", "payment_count"],
        )
        .filter(f"due IS NULL OR abs(paid - due) > {TOLERANCE}")
        .select("external_id", finding.alias("finding"), "due", "paid", "payment_count")
    )
