"""Customer analytics queries for loyalty scheme targeting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import warehouse
from tillbook.operators.calendar import Period
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans import customer_models, customers, recommendations
from tillbook.plans.identity import resolve_customers
from tillbook.plans.orders import latest_headers, latest_orders, order_headers
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import scratch_location


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by recency, frequency and monetary value (RFM)."""
    orders = latest_orders(Tables(spark, data_dir).export(), "customer", "date")
    return cast_decimals_to_double(customers.customer_value(orders))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    orders = latest_orders(Tables(spark, data_dir).export(), "customer", "date")
    return cast_decimals_to_double(customers.cohorts(orders))


def grooming_revisits(
    spark: SparkSession, data_dir: str, *, as_of: str = "2021-12-31"
) -> DataFrame:
    """Compute each customer's grooming visit frequency and flag overdue customers."""
    export = Tables(spark, data_dir).export()
    return cast_decimals_to_double(
        customers.grooming_revisits(export, dt.date.fromisoformat(as_of))
    )


def approx_branch_customers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers by period, per branch and chain-wide, from stored sketches."""
    store_dir = store_dir or scratch_location(spark, "sketches")
    warehouse.store_customer_sketches(
        spark, Tables(spark, data_dir).export_location, store_dir
    )
    return customers.customer_reach(warehouse.read_customer_sketches(spark, store_dir))


def customer_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = "2021-10",
    last_month: str = "2021-12"
) -> DataFrame:
    """Return each customer's churn probability (no purchase in the period) and actual outcome."""
    orders = latest_headers(Tables(spark, data_dir).export(), "customer", "date")
    return customer_models.lapse_risk(
        orders, Period.month_range(first_month, last_month)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment customers by purchase frequency, grooming usage and discount usage."""
    features = customer_models.buying_habits(Tables(spark, data_dir).export())
    return customer_models.segment_customers(features, segments)


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: str = "2021-10-01", count: int = 5
) -> DataFrame:
    """Recommend new products to each customer as of ``cutoff`` and flag those later purchased."""
    export = Tables(spark, data_dir).export()
    purchases = recommendations.purchases(export, dt.date.fromisoformat(cutoff))
    return recommendations.recommend(purchases, count)


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manually entered customer name to a canonical customer."""
    orders = order_headers(Tables(spark, data_dir).export())
    return resolve_customers(orders.filter("customer IS NOT NULL"))
