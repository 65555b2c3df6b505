"""Sales performance against monthly targets entered manually by managers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, max_by, struct, trunc

from tillbook.functions.dates import month_key, parse_month_start
from tillbook.functions.numbers import ratio, read_amount, read_cell_number
from tillbook.operators.calendar import fill_calendar
from tillbook.operators.columns import zero_fill


def parse_target_cells(targets: DataFrame) -> DataFrame:
    """Parse each target as a number, keeping the original text if parsing fails."""
    parsed = targets.withColumn("num_value", read_cell_number(col("target_text")))
    return parsed.selectExpr(
        "target_id",
        "num_value",
        "if(num_value IS NULL, target_text, NULL) AS text_value",
    )


def current_targets(targets: DataFrame) -> DataFrame:
    """Return the latest valid ``target`` per ``branch``, ``year_month`` and ``channel``."""
    keys = ["branch", "year_month", "channel"]
    parsed_columns = {
        "year_month": month_key(
            parse_month_start(col("target_month"), col("target_year"))
        ),
        "target": read_amount(col("target_text")),
    }
    return (
        targets.withColumns(parsed_columns)
        .dropna(subset=[*keys, "target"])
        .groupBy(*keys)
        .agg(max_by("target", struct("entered_at", "target_id")).alias("target"))
    )


def branch_targets(targets: DataFrame) -> DataFrame:
    """Sum the current ``target`` across channels for each ``branch`` and ``year_month``."""
    by_month = current_targets(targets).groupBy("branch", "year_month")
    return by_month.agg(F.sum("target").alias("target"))


def target_attainment(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Return sales, target and their ratio for every branch, month and channel that has either."""
    keys = ["branch", "year_month", "channel"]
    sales = lines.groupBy(*keys).agg(F.sum("total").alias("sales"))
    joined = zero_fill(sales.join(current_targets(targets), keys, "full"), ["sales"])
    return joined.withColumn("attainment", ratio(col("sales"), col("target")))


def month_to_date_pacing(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Return daily month-to-date sales, prorated target and projection for months with sales."""
    keys = ["branch", "year_month"]
    daily_sales = lines.groupBy(*keys, "date").agg(F.sum("total").alias("sales"))
    running_total = F.sum("sales").over(Window.partitionBy(*keys).orderBy("date"))
    return (
        fill_calendar(daily_sales, keys, trunc("date", "month"), last_day("date"))
        .withColumn("month_to_date", running_total)
        .join(branch_targets(targets), keys, "left")
        .selectExpr(
            "branch",
            "date",
            "sales",
            "month_to_date",
            "double(month_to_date) * day(last_day(date)) / day(date) AS projected",
            "double(target) * day(date) / day(last_day(date)) AS target_to_date",
        )
    )
