"""Customer value, retention and reach metrics for the loyalty scheme.

Customers are identified by name only. ``orders`` holds the latest version of each order that has a
customer and a date. Orders are aggregated per customer before any sort, so the walk-in customer
does not cause skew.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    substring,
    trunc,
    unix_date,
    xxhash64,
)

from tillbook.functions.dates import leading_date, month_key, month_index
from tillbook.functions.numbers import sorted_median
from tillbook.functions.sales import branch_of
from tillbook.operators.ranking import with_quantile_scores
from tillbook.plans.orders import latest_headers, order_lines
from tillbook.plans.trends import ALL
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.storage.scratch import materialize

SCORE_BANDS = 5
# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def customer_value(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend (RFM) with quintile scores of 1 to 5."""
    customers = orders.groupBy("customer").agg(
        F.max("date").alias("last_date"),
        count("*").alias("order_count"),
        F.sum("amount").alias("spend"),
    )
    rfm_metrics = {
        "recency_score": unix_date("last_date"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    return with_quantile_scores(materialize(customers), rfm_metrics, SCORE_BANDS)


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each customer's first paid order."""
    first_month = F.min("month").over(Window.partitionBy("customer"))
    months_later = month_index(col("month")) - month_index(col("first_month"))
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        orders.filter("amount > 0")
        .groupBy("customer", trunc("date", "month").alias("month"))
        .agg(F.sum("amount").alias("sales"))
        .withColumn("first_month", first_month)
        .withColumns(
            {"cohort": month_key(col("first_month")), "months_later": months_later}
        )
        .groupBy("cohort", "months_later")
        .agg(count("*").alias("active_customers"), F.sum("sales").alias("sales"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
        .select(
            "cohort",
            "months_later",
            "cohort_size",
            "active_customers",
            "retention",
            "sales",
        )
    )


def grooming_revisits(
    export: DataFrame, as_of: dt.date, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each returning grooming customer's median gap between visits and an overdue flag.

    A customer is overdue after twice their median gap. Visits are distinct dates, so the size of
    each customer's collected set is bounded by the date range.
    """
    is_grooming = col("product_category") == rules.grooming_category
    grooming_lines = order_lines(export).filter(is_grooming).filter("subtotal > 0")
    gaps = expr(
        "sort_array(zip_with(slice(days, 2, size(days) - 1), slice(days, 1, size(days) - 1),"
        " (later, earlier) -> datediff(later, earlier)))"
    )
    days_since_visit = datediff(lit(as_of), "last_visit")
    return (
        latest_headers(export, "customer")
        .filter(col("date") <= as_of)
        .join(grooming_lines.select("order_row").distinct(), "order_row")
        .groupBy("customer")
        .agg(sort_array(collect_set("date")).alias("days"))
        .filter("size(days) > 1")
        .withColumn("gaps", gaps)
        .select(
            "customer",
            expr("bigint(size(days)) AS visit_count"),
            array_max("days").alias("last_visit"),
            sorted_median(col("gaps")).alias("median_gap"),
        )
        .withColumn("is_overdue", days_since_visit > 2 * col("median_gap"))
    )


def customer_sketches(export: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers per ``branch`` and ``year_month``."""
    return (
        export.filter("customer IS NOT NULL AND pos_name IS NOT NULL")
        .filter(leading_date(col("order_date")).isNotNull())
        .groupBy(
            branch_of(col("pos_name")).alias("branch"),
            substring("order_date", 1, 7).alias("year_month"),
        )
        # Hash first, because the sketch would otherwise ignore empty strings.
        .agg(hll_sketch_agg(xxhash64("customer"), SKETCH_BITS).alias("sketch"))
    )


def estimate_customers(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys`` and estimate the number of distinct ``customers``."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*keys).agg(estimate.alias("customers"))


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate customers by month, year and overall, per branch and chain-wide (null branch)."""
    exploded_df = sketches.selectExpr(
        f"explode(array(year_month, left(year_month, 4), '{ALL}')) AS period",
        "branch",
        "sketch",
    ).selectExpr("period", "explode(array(branch, NULL)) AS branch", "sketch")
    return estimate_customers(exploded_df, "period", "branch")
