"""Daily sales forecasts per branch, used to set sales targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    median,
    sequence,
    weekday,
    when,
)

from tillbook.operators.calendar import Period
from tillbook.operators.columns import zero_fill
from tillbook.plans.totals import daily_sales
from tillbook.storage.scratch import materialize

# Half-life of the exponential decay that weights past days in a branch's sales level.
HALF_LIFE_DAYS = 42
# Bulk orders are rare, large outliers, so the level is a median over windows of this many days.
WINDOW_DAYS = 14
# A branch is considered closed once inactive for this multiple of its average gap between sales.
CLOSED_AFTER_GAPS = 21


def forecast_sales(lines: DataFrame, period: Period) -> DataFrame:
    """Forecast daily sales for ``period`` using only earlier data, and include the actuals.

    ``forecast`` is the branch's recent sales level times a chain-wide weekday factor, since a
    single branch has too little data to estimate its own factors. ``baseline`` is a seasonal naive
    benchmark that repeats the last week before the period.
    """
    daily_df = materialize(daily_sales(lines))
    first_day, last_day = period.bounds()
    history = daily_df.filter(col("date") < first_day).withColumns(
        {
            "sales": expr("greatest(double(sales), 0D)"),
            "age": datediff(first_day, "date") - 1,
        }
    )
    last_week = daily_df.filter(datediff(first_day, "date").between(1, 7)).selectExpr(
        "branch", "weekday(date) AS weekday", "sales AS baseline"
    )
    forecasts = (
        _branch_levels(history)
        .withColumn("date", explode(sequence(first_day, last_day)))
        .withColumn("weekday", weekday("date"))
        .join(_weekday_factors(history), "weekday", "left")
        .join(last_week, ["branch", "weekday"], "left")
        .join(daily_df.withColumnRenamed("sales", "actual"), ["branch", "date"], "left")
        .selectExpr(
            "branch",
            "date",
            "actual",
            "baseline",
            "round(level * factor, 3) AS forecast",
        )
    )
    return zero_fill(forecasts, ["actual", "baseline", "forecast"])


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each weekday's median chain-wide sales relative to the mean of those medians."""
    totals = history.groupBy("date").agg(F.sum("sales").alias("sales"))
    medians = totals.groupBy(weekday("date").alias("weekday")).agg(
        median("sales").alias("day")
    )
    return medians.selectExpr("weekday", "try_divide(day, avg(day) OVER ()) AS factor")


def _branch_levels(history: DataFrame) -> DataFrame:
    """Compute each branch's weighted median of mean daily sales per window.

    Days without sales count as 0.
    """
    avg_gap = (F.max("age") - F.min("age") + 1) / count("*")
    branches = history.groupBy("branch").agg(
        (F.max("age") + 1).alias("days_open"),
        (F.min("age") >= avg_gap * CLOSED_AFTER_GAPS).alias("is_closed"),
    )
    window_age = expr(f"age - age % {WINDOW_DAYS}").alias("age")
    window_sales = history.groupBy("branch", window_age).agg(
        F.sum("sales").alias("sales")
    )
    days_in_window = f"least({WINDOW_DAYS}, days_open - age)"
    weight = f"bigint(1e6 * {days_in_window} * pow(0.5, age / {HALF_LIFE_DAYS}))"
    level = expr(f"percentile(ifnull(sales, 0) / {days_in_window}, 0.5, {weight})")
    return (
        branches.withColumn(
            "age", expr(f"explode(sequence(0, days_open - 1, {WINDOW_DAYS}))")
        )
        .join(window_sales, ["branch", "age"], "left")
        .groupBy("branch", "is_closed")
        .agg(when(col("is_closed"), 0.0).otherwise(level).alias("level"))
    )
