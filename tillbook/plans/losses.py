"""Loss prevention: price overrides, unmatched refunds and salesperson anomaly scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    shiftright,
    unix_date,
)

from tillbook.operators.columns import sums
from tillbook.operators.ordered import ID_BLOCK_BITS, Ordering, forward_fill
from tillbook.plans import orders
from tillbook.rules import CANCELLED_STATUS, DEFAULT_RULES, SalesRules
from tillbook.storage.scratch import materialize

# SQL predicate for each indicator. An order is flagged if any of its lines matches.
MISUSE_INDICATORS = {
    "discount": "quantity > 0 AND discount > 0",
    "refund": "refunds > 0",
    "override": "quantity > 0 AND unit_price > 0 AND unit_price < list_price",
    "cancellation": f"own_status = '{CANCELLED_STATUS}'",
}
# By chance alone, about one salesperson in a thousand reaches this score.
REVIEW_THRESHOLD = 3.9


def with_list_price(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``list_price`` effective on each line's date, or null if there is none.

    The price history is converted to non-overlapping validity intervals, so a line matches at most
    one row. Materializing the intervals gives Spark the size statistics to either broadcast them
    or split the skewed partitions of best-selling products.
    """
    history_window = Window.partitionBy("product_name").orderBy("valid_from")
    price_intervals = (
        prices.groupBy("product_name", "valid_from")
        .agg(max_by("list_price", "price_id").alias("list_price"))
        .withColumn("valid_until", lead("valid_from").over(history_window))
        .withColumnRenamed("product_name", "listed_product")
    )
    join_condition = expr(
        "product_name = listed_product AND valid_from <= date"
        " AND (valid_until IS NULL OR date < valid_until)"
    )
    priced_lines = lines.join(materialize(price_intervals), join_condition, "left")
    return priced_lines.drop("listed_product", "valid_from", "valid_until")


def price_overrides(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return lines not sold at list price, with the lost revenue in ``forgone``."""
    return (
        with_list_price(lines.filter("unit_price > 0"), prices)
        .filter("unit_price != list_price")
        .selectExpr(
            "row_id",
            "branch",
            "date",
            "salesperson",
            "product_name",
            "unit_price",
            "list_price",
            "(list_price - unit_price) * quantity AS forgone",
        )
    )


def match_refunds(export: DataFrame) -> DataFrame:
    """Match each returned line to the customer's latest prior purchase of that product, if any.

    Purchases and returns are unioned into one timeline per customer and product, and the latest
    purchase is forward-filled. The timeline is partitioned into blocks because the walk-in
    customer is a heavily skewed key.
    """
    keys = ["customer", "product_name"]
    transactions = materialize(
        orders.order_lines(export)
        .selectExpr(
            "order_row", "row_id", "product_name", "int(signum(quantity)) AS direction"
        )
        .join(orders.latest_headers(export, "date"), "order_row")
        .select("row_id", *keys, "date", "direction")
    )
    returns = transactions.filter("direction < 0")
    # Materialize so that Spark can split skewed purchase partitions in the join.
    return_keys = materialize(returns.select(*keys).distinct())
    purchases = transactions.filter("direction > 0").join(
        return_keys, keys, "left_semi"
    )
    timeline = materialize(
        returns.unionByName(purchases).selectExpr(
            "*",
            "if(direction > 0, row_id, NULL) AS purchase_row_id",
            "if(direction > 0, date, NULL) AS purchase_date",
        )
    )
    ordering = Ordering(
        by=["date", "row_id"],
        blocks=[unix_date("date"), shiftright("row_id", ID_BLOCK_BITS)],
        within=keys,
    )
    return (
        forward_fill(timeline, ["purchase_row_id", "purchase_date"], ordering)
        .filter("direction < 0")
        .drop("direction")
        .withColumn("days_since", datediff("date", "purchase_date"))
    )


def misuse_scores(
    export: DataFrame, prices: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Score each salesperson by how far their misuse indicators exceed the branch baseline.

    For each of :data:`MISUSE_INDICATORS`, ``<indicator>_orders`` counts the salesperson's flagged
    orders, and ``<indicator>_z`` is the z-score of that count against their branches' rates (the
    Cochran-Mantel-Haenszel statistic). A high branch-wide rate or a small sample therefore does
    not inflate the score. ``score`` combines the positive z-scores, and ``main_sign`` names the
    largest. A high score is a reason to review the orders, not evidence of misuse.
    """
    lines = orders.sales_lines_with_order(
        export, ["branch", "salesperson", "status"], rules
    )
    count_columns = [f"{indicator}_orders" for indicator in MISUSE_INDICATORS]
    indicator_flags = [
        expr(f"max(if({condition}, 1, 0)) AS {count_column}")
        for count_column, condition in zip(count_columns, MISUSE_INDICATORS.values())
    ]
    counts_by_branch = (
        with_list_price(lines.filter("own_salesperson IS NOT NULL"), prices)
        .groupBy("order_row", "own_branch", "own_salesperson")
        .agg(*indicator_flags)
        .join(orders.superseded_rows(export), "order_row", "left_anti")
        .groupBy("own_branch", col("own_salesperson").alias("salesperson"))
        .agg(count("*").alias("order_count"), *sums(count_columns))
    )
    deviations = counts_by_branch.withColumns(
        {
            name: column
            for indicator in MISUSE_INDICATORS
            for name, column in _compare_to_branch_baseline(indicator).items()
        }
    )
    z_scores = [
        expr(
            f"ifnull(try_divide(sum({name}_excess), sqrt(sum({name}_variance))), 0) AS {name}_z"
        )
        for name in MISUSE_INDICATORS
    ]
    sum_of_squares = " + ".join(
        f"pow(greatest({name}_z, 0), 2)" for name in MISUSE_INDICATORS
    )
    z_structs = ", ".join(
        f"named_struct('z', {name}_z, 'sign', '{name}')" for name in MISUSE_INDICATORS
    )
    return (
        deviations.groupBy("salesperson")
        .agg(*sums(["order_count", *count_columns]), *z_scores)
        .withColumn("score", expr(f"sqrt({sum_of_squares})"))
        .withColumn(
            "main_sign", expr(f"if(score > 0, greatest({z_structs}).sign, NULL)")
        )
        .withColumn("needs_review", col("score") >= REVIEW_THRESHOLD)
    )


def _compare_to_branch_baseline(indicator: str) -> dict[str, Column]:
    """Return the excess count and variance, assuming flagged orders are random within a branch."""
    branch_window = Window.partitionBy("own_branch")
    order_count = col("order_count")
    flagged_count = col(f"{indicator}_orders")
    total = F.sum(order_count).over(branch_window)
    rate = F.sum(flagged_count).over(branch_window) / total
    variance = (
        order_count
        * rate
        * (1 - rate)
        * (total - order_count)
        / greatest(total - 1, lit(1))
    )
    return {
        f"{indicator}_excess": flagged_count - order_count * rate,
        f"{indicator}_variance": variance,
    }
