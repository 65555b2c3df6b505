"""Product analytics: sales rankings, market basket analysis and category rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tillbook.functions.numbers import ratio
from tillbook.functions.sales import extract_leaf_category
from tillbook.operators.columns import sum_where, zero_fill
from tillbook.operators.graph import find_ancestors
from tillbook.operators.itemsets import frequent_itemsets, frequent_pairs
from tillbook.operators.ranking import top_per_group
from tillbook.plans import orders
from tillbook.storage.scratch import materialize

# A product gets the first class whose limit exceeds the sales share (%) of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best-selling products per branch and month, net of returns."""
    keys = ["branch", "year_month"]
    product_sales = lines.groupBy(*keys, "product_name").agg(
        F.sum("total").alias("sales"), F.sum("quantity").alias("units")
    )
    ranked = top_per_group(product_sales, keys, [desc("sales"), "product_name"], top_n)
    return ranked.select(*keys, "position", "product_name", "sales", "units")


def abc_classes(lines: DataFrame) -> DataFrame:
    """Assign ABC classes to products by their cumulative share of each branch's sales.

    Each window partition has at most one row per product, regardless of sales volume.
    """
    branch_window = Window.partitionBy("branch")
    cumulative_window = branch_window.orderBy(desc("sales"), "product_name")
    when_clauses = " ".join(
        f"WHEN (so_far - sales) * 100BD < whole * {limit}BD THEN '{name}'"
        for name, limit in ABC_LIMITS.items()
    )
    return (
        lines.groupBy("branch", "product_name")
        .agg(F.sum("total").alias("sales"))
        .filter("sales > 0")
        .withColumn("so_far", F.sum("sales").over(cumulative_window))
        .withColumn("whole", F.sum("sales").over(branch_window))
        .withColumn("cumulative_share", ratio(col("so_far"), col("whole")))
        .withColumn("abc_class", expr(f"CASE {when_clauses} ELSE 'C' END"))
        .drop("so_far", "whole")
    )


def basket_contents(export: DataFrame) -> DataFrame:
    """Return the distinct paid-for products (``item``) in each latest order (``basket``)."""
    return (
        orders.order_lines(export)
        .filter("subtotal > 0 AND product_name IS NOT NULL")
        .join(materialize(orders.superseded_rows(export)), "order_row", "left_anti")
        .selectExpr("order_row AS basket", "product_name AS item")
        .distinct()
    )


def basket_pairs(export: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that are frequently bought together, with confidence and lift."""
    basket_items, basket_count = _materialize_baskets(export)
    return frequent_pairs(basket_items, min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together",
        "count_a",
        "count_b",
        "together / count_a AS confidence",
        f"double(together) * {basket_count} / (double(count_a) * count_b) AS lift",
    )


def frequent_baskets(
    export: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return itemsets in at least ``min_baskets`` baskets, with support >= ``1 / support_denominator``."""
    basket_items, basket_count = _materialize_baskets(export)
    min_count = max(
        min_baskets, (basket_count + support_denominator - 1) // support_denominator
    )
    return frequent_itemsets(basket_items, min_count).selectExpr(
        "items AS products",
        "size(items) AS set_size",
        "baskets AS basket_count",
        f"baskets / {basket_count} AS support",
    )


def category_tree_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return direct and subtree sales for each category. The hierarchy may contain cycles."""
    category_lookup = categories.groupBy("category_name").agg(
        F.min("category_id").alias("node")
    )
    direct_sales = (
        lines.groupBy(
            extract_leaf_category(col("product_category")).alias("category_name")
        )
        .agg(F.sum("total").alias("sales"))
        .join(category_lookup, "category_name")
    )
    ancestors = find_ancestors(categories.select("category_id", "parent_id"))
    subtree_totals = (
        zero_fill(ancestors.join(direct_sales, "node", "left"), ["sales"])
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            sum_where(expr("node = ancestor"), "sales").alias("own_sales"),
            count("*").alias("subtree_size"),
            F.sum("sales").alias("subtree_sales"),
        )
    )
    return categories.select("category_id", "category_name").join(
        subtree_totals, "category_id"
    )


def discount_response(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Regress quantity on discount percentage per category, for positive prices and quantities."""
    quantity_varies = "min(quantity) < max(quantity)"
    return (
        lines.filter("unit_price > 0 AND quantity > 0")
        .groupBy("product_category")
        .agg(
            count("*").alias("line_count"),
            expr(
                f"if({quantity_varies}, regr_slope(quantity, discount_pct), 0) AS slope"
            ),
            expr("regr_intercept(quantity, discount_pct) AS intercept"),
            expr(
                f"if({quantity_varies}, regr_r2(quantity, discount_pct), NULL) AS r_squared"
            ),
            expr("min(discount_pct) < max(discount_pct) AS has_contrast"),
        )
        .filter(col("has_contrast") & (col("line_count") >= min_lines))
        .drop("has_contrast")
    )


def _materialize_baskets(export: DataFrame) -> tuple[DataFrame, int]:
    basket_items = materialize(basket_contents(export))
    return basket_items, basket_items.select("basket").distinct().count()
