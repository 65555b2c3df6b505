"""Audits that reconcile the report, which takes the export as is, against actual sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    ifnull,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.dates import month_key
from tillbook.operators.columns import sum_where
from tillbook.operators.ranking import top_per_group
from tillbook.plans import cleaning, orders
from tillbook.rules import CANCELLED_STATUS, DEFAULT_RULES, GROOMING, SalesRules
from tillbook.storage.scratch import materialize

# Maximum difference at which two amounts are considered equal, as a SQL decimal literal.
TOLERANCE = "0.005BD"

_BOOKING_FIELDS = ("branch", "date", "salesperson")


def sales_to_sheet_bridge(
    classified_df: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Sum exported amounts by branch, month and ``outcome`` (shown on the sheet, or why omitted)."""
    is_unreported_grooming = (col("channel") == GROOMING) & ~col("payment_type").isin(
        *rules.shop_payment_types
    )
    outcome = (
        when(isnotnull("exclusion"), col("exclusion"))
        .when(isnotnull("reason"), "rejected")
        .when(is_unreported_grooming, "grooming_unshown")
        .otherwise("shown")
    )
    return classified_df.groupBy("branch", "year_month", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), expr("coalesce(sum(subtotal), 0) AS amount")
    )


def misbooked_lines(export: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Return lines whose booked branch, date or salesperson differs from their order header."""
    col_pairs = [
        (f"{name} AS booked_{name}", f"own_{name}") for name in _BOOKING_FIELDS
    ]
    return (
        orders.sales_lines_with_order(export, _BOOKING_FIELDS, rules)
        .filter(" OR ".join(f"{name} != own_{name}" for name in _BOOKING_FIELDS))
        .selectExpr(
            "row_id",
            "order_row",
            *(name for pair in col_pairs for name in pair),
            "total",
        )
    )


def order_total_mismatches(export: DataFrame) -> DataFrame:
    """Return orders whose header total does not match the sum of their lines."""
    return (
        orders.all_orders(export)
        .select("order_row", "external_id", "branch", "date", "order_total", "amount")
        .withColumn("difference", expr("order_total - amount"))
        .filter(f"abs(difference) > {TOLERANCE}")
    )


def overcounted_sales(
    export: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Split reported sales per branch and month into duplicate, cancelled and remaining orders."""
    status_totals = [
        sum_where(col("standing") == status, "total").alias(status)
        for status in ("repeated", "cancelled", "remaining")
    ]
    by_month = _lines_with_order_status(export, [], rules).groupBy(
        "branch", "year_month"
    )
    return by_month.agg(F.sum("total").alias("reported"), *status_totals)


def corrected_lines(export: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Drop lines of duplicate and cancelled orders, and rebook the rest to match their headers."""
    corrected_cols = {name: ifnull(f"own_{name}", name) for name in _BOOKING_FIELDS}
    return (
        _lines_with_order_status(export, _BOOKING_FIELDS, rules)
        .filter("standing = 'remaining'")
        .withColumns(corrected_cols)
        .withColumn("year_month", month_key(col("date")))
    )


def _lines_with_order_status(
    export: DataFrame, header_fields: Sequence[str], rules: SalesRules
) -> DataFrame:
    # Materialize so Spark knows the size and avoids shuffling the lines when duplicates are few.
    duplicates = materialize(orders.superseded_rows(export)).withColumn(
        "is_repeated", lit(True)
    )
    order_status = (
        when(col("is_repeated"), "repeated")
        .when(col("own_status") == CANCELLED_STATUS, "cancelled")
        .otherwise("remaining")
    )
    lines = orders.sales_lines_with_order(export, ["status", *header_fields], rules)
    return lines.join(duplicates, "order_row", "left").withColumn(
        "standing", order_status
    )


def line_arithmetic_errors(export: DataFrame) -> DataFrame:
    """Return raw rows whose subtotal is inconsistent with their price, quantity and discounts."""
    lines = cleaning.zero_missing_numbers(cleaning.drop_rows_without_subtotal(export))

    def to_fixed_point(amount: str, scale: int) -> str:
        return f"cast(({amount}) * 1e{scale}BD AS decimal({10 + scale},0))"

    # The product needs up to 25 integer and 11 fractional digits. Spark would reduce the scale of
    # a decimal that wide, so use scaled integers to avoid precision loss.
    factors = (
        to_fixed_point(name, 3)
        for name in ("unit_price", "quantity", "100 - discount_pct")
    )
    return (
        cleaning.parse_numbers(lines, whole_units=False)
        .withColumn(
            "expected",
            expr(f"{' * '.join(factors)} - {to_fixed_point('discount_fixed', 11)}"),
        )
        .withColumn("difference", expr(f"{to_fixed_point('subtotal', 11)} - expected"))
        .filter(f"abs(difference) > {to_fixed_point(TOLERANCE, 11)}")
        .selectExpr(
            "row_id",
            "product_name",
            "subtotal",
            *(
                f"double(string({name}) || 'e-11') AS {name}"
                for name in ("expected", "difference")
            ),
        )
    )


def shop_sales(lines: DataFrame, tills: DataFrame) -> DataFrame:
    """Sum monthly sales per shop. A branch is only a till name's first word, so it can span shops."""
    shop = max_by(struct("shop_name", "district"), "till_id").alias("shop")
    shop_lookup = tills.groupBy("pos_name").agg(shop).select("pos_name", "shop.*")
    shops_in_branch = expr(
        "bigint(size(collect_set(shop_name) OVER (PARTITION BY branch)))"
    )
    return (
        lines.groupBy("branch", "year_month", "pos_name")
        .agg(F.sum("total").alias("sales"))
        .join(shop_lookup, "pos_name", "left")
        .groupBy("branch", "year_month", "shop_name", "district")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("shops_in_branch", shops_in_branch)
    )


def sample_orders(export: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample ``sample_size`` orders per branch and month to check against receipts.

    Orders are ranked by a hash of the seed and ``order_row``, so storage order has no effect.
    """
    keys = ["branch", "year_month"]
    headers = orders.latest_headers(export, "branch", "date")
    sample_hash = xxhash64(lit(seed).cast("long"), "order_row")
    sampled_df = top_per_group(headers, keys, [sample_hash, "order_row"], sample_size)
    group_sizes = headers.groupBy(*keys).agg(count("*").alias("group_size"))
    return orders.with_line_totals(sampled_df.join(group_sizes, keys), export).select(
        "order_row", *keys, "group_size", "external_id", "amount"
    )
