"""Product queries: best sellers, market basket analysis, categories and discount response."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans import products
from tillbook.plans.categorizer import suggest_categories
from tillbook.plans.lines import sales_lines
from tillbook.sources.tables import Tables


def top_products(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the best-selling products per branch and month."""
    return cast_decimals_to_double(
        products.top_products(sales_lines(Tables(spark, data_dir).export()), count)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's products as A, B or C by cumulative share of branch sales."""
    return cast_decimals_to_double(
        products.abc_classes(sales_lines(Tables(spark, data_dir).export()))
    )


def basket_pairs(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Return pairs of products bought together, with confidence and lift."""
    return products.basket_pairs(Tables(spark, data_dir).export(), min_baskets)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets in orders as candidates for product bundles."""
    return products.frequent_baskets(Tables(spark, data_dir).export())


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through a product category hierarchy of any depth."""
    tables = Tables(spark, data_dir)
    lines = sales_lines(tables.export())
    return cast_decimals_to_double(
        products.category_tree_sales(lines, tables.categories())
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quantity sold varies with discount percentage in each category."""
    return products.discount_response(sales_lines(Tables(spark, data_dir).export()))


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each product based only on its name."""
    return suggest_categories(Tables(spark, data_dir).export())
