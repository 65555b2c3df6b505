"""Management views of branch and salesperson performance over time.

Each view aggregates the lines before applying window functions, so window size depends on the
date range and the size of the chain rather than on sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    desc,
    explode,
    expr,
    ifnull,
    inline,
    lead,
    lit,
    percentile_approx,
    rank,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trunc,
)

from tillbook.functions.dates import month_key, month_index
from tillbook.functions.numbers import ratio, sorted_median
from tillbook.operators.columns import sum_where, sums
from tillbook.plans.totals import daily_sales
from tillbook.rules import GROOMING, MEASURES
from tillbook.storage.scratch import materialize

ALL = "all"


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up measures by month, quarter, year and all time, with branch and channel subtotals.

    Chain-wide totals have a null branch; all-channel and all-time totals are labelled ``all``.
    """
    month = col("month")
    year = substring(month_key(month), 1, 4)
    quarter = concat(year, lit("-Q"), F.quarter(month))
    return (
        lines.groupBy(trunc("date", "month").alias("month"), "branch", "channel")
        .agg(count("*").alias("line_count"), *sums(MEASURES))
        .withColumn("period", explode(array(month_key(month), quarter, year, lit(ALL))))
        .cube("period", "branch", "channel")
        .agg(*sums(["line_count", *MEASURES]))
        .filter("period IS NOT NULL")
        .fillna({"channel": ALL})
    )


def period_growth(lines: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth per branch and channel."""
    month, sales = col("month"), col("sales")
    month_window = Window.partitionBy("branch", "channel").orderBy("month_no")

    def lag_sales(months: int) -> Column:
        return F.max(sales).over(month_window.rangeBetween(-months, -months))

    def growth_rate(baseline_col: str) -> Column:
        return ratio(sales - col(baseline_col), col(baseline_col))

    return (
        lines.groupBy("branch", "channel", trunc("date", "month").alias("month"))
        .agg(F.sum("total").alias("sales"))
        .withColumn("month_no", month_index(month))
        .select(
            "branch",
            "channel",
            month_key(month).alias("year_month"),
            "sales",
            lag_sales(1).alias("prior_month_sales"),
            lag_sales(12).alias("prior_year_sales"),
        )
        .withColumn("month_growth", growth_rate("prior_month_sales"))
        .withColumn("year_growth", growth_rate("prior_year_sales"))
    )


def payment_mix(lines: DataFrame) -> DataFrame:
    """Compute each payment type's share of monthly sales per branch."""
    month_sales = F.sum("sales").over(Window.partitionBy("branch", "year_month"))
    return (
        lines.groupBy("branch", "year_month", "payment_type")
        .agg(
            count("*").alias("line_count"),
            F.sum("total").alias("sales"),
            *sums(["discount", "refunds"]),
        )
        .withColumn("share", ratio(col("sales"), month_sales))
    )


def salesperson_scorecard(lines: DataFrame) -> DataFrame:
    """Rank salespeople by sales within each branch and month."""
    keys = ["branch", "year_month", "salesperson"]
    rank_window = Window.partitionBy("branch", "year_month").orderBy(desc("sales"))
    return (
        lines.groupBy(*keys)
        .agg(
            # Track the days of the month in an integer bitmask to avoid a distinct count.
            expr("bigint(bit_count(bit_or(shiftleft(1L, day(date))))) AS days_worked"),
            F.sum("total").alias("sales"),
            sum_where(col("channel") == GROOMING, "total").alias("grooming_sales"),
            *sums(["discount", "refunds"]),
        )
        .withColumn("discount_rate", ratio(col("discount"), col("sales")))
        .withColumn("sales_rank", rank().over(rank_window))
    )


def idle_periods(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Find date gaps with no sales lines between a branch's first sale and the chain's last."""
    trading_days = materialize(lines.select("branch", "date").distinct())
    last_date = trading_days.agg(F.max("date")).scalar()
    next_date = lead("date").over(Window.partitionBy("branch").orderBy("date"))
    return (
        trading_days.withColumn("next_date", next_date)
        .withColumn("last_day", ifnull(date_sub("next_date", 1), last_date))
        .selectExpr(
            "branch",
            "date_add(date, 1) AS first_day",
            "last_day",
            "datediff(last_day, date) AS day_count",
            "next_date IS NULL AS is_open",
        )
        .filter(col("day_count") >= min_days)
    )


def outlier_days(lines: DataFrame, min_days: int = 8, max_mads: int = 5) -> DataFrame:
    """Detect daily sales outliers per branch and weekday using median absolute deviation (MAD)."""
    deviations = transform("days.sales", lambda sales: F.abs(sales - col("usual")))
    return (
        daily_sales(lines)
        .groupBy("branch", F.weekday("date"))
        .agg(sort_array(collect_list(struct("sales", "date"))).alias("days"))
        .filter(size("days") >= min_days)
        .withColumn("usual", sorted_median(col("days.sales")))
        .withColumn("deviations", sort_array(deviations))
        .withColumn("spread", sorted_median(col("deviations")))
        .select("branch", inline("days"), "usual", "spread")
        .filter(
            expr("spread > 0") & (expr("abs(sales - usual)") > col("spread") * max_mads)
        )
        .select("branch", "date", "sales", "usual", "spread")
        .withColumn("score", ratio(expr("sales - usual"), col("spread")))
    )


def hourly_traffic(orders: DataFrame) -> DataFrame:
    """Aggregate orders and sales by branch, weekday (Monday is 1) and hour (null if unknown)."""
    weekday = expr("weekday(date) + 1")
    hour = F.hour("ordered_at")
    return (
        orders.groupBy("branch", weekday.alias("weekday"), hour.alias("hour"))
        .agg(count("*").alias("order_count"), F.sum("amount").alias("sales"))
        .withColumn("average_order", ratio(col("sales"), col("order_count")))
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 order values by branch and year using mergeable sketches.

    Each estimate is an observed amount with a rank error of at most ``order_count / accuracy``.
    """
    quantiles = percentile_approx(expr("double(amount)"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("branch", F.year("date").alias("year"))
        .agg(count("*").alias("order_count"), quantiles.alias("at"))
        .selectExpr(
            "branch",
            "year",
            "order_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
