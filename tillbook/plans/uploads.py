"""Validation and report generation for uploaded exports.

Each upload is an independent export, so values are never forward-filled across uploads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    collect_set,
    count,
    dayofmonth,
    expr,
    ifnull,
    isnotnull,
    isnull,
    last_day,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.functions.dates import month_key, parse_month_start
from tillbook.operators.calendar import fill_calendar
from tillbook.operators.columns import sum_where, sums
from tillbook.operators.layout import layout_cells
from tillbook.plans import report
from tillbook.plans.lines import MISSING_KEY, classify_export
from tillbook.plans.report import APP_BLOCK, APP_TOTAL, APP_TOTAL_HEADING, FIXED_BLOCKS
from tillbook.rules import APP, DEFAULT_RULES, MEASURES, SalesRules
from tillbook.sources.uploads import FILE_ORDERING, parse_uploads
from tillbook.storage.scratch import materialize

ACCEPTED = "accepted"


def with_period(uploads: DataFrame) -> DataFrame:
    """Add the requested month as ``year_month``, its bounds and length; all null if invalid."""
    first_day = col("first_day")
    return uploads.withColumn(
        "first_day", parse_month_start(col("month_select"), col("year_select"))
    ).withColumns(
        {
            "year_month": month_key(first_day),
            "last_day": last_day(first_day),
            "day_count": dayofmonth(last_day(first_day)),
        }
    )


def build_upload_digest(
    uploads: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Pre-aggregate each upload's records for validation and reporting in a single pass.

    Each upload has one ``file`` metadata row. Other rows with a ``reason`` are rejected records,
    one per ``record_no``. The rest are aggregated sales lines, with ``date`` set to null outside
    the month starting on ``first_day``. App sales also retain their original date and salesperson,
    which determine the order of the app columns.
    """
    is_app = col("channel") == APP
    # A dummy subtotal lets the metadata row survive cleaning; it has no values to forward-fill.
    rows = parse_uploads(with_period(uploads), keep=["first_day"]).withColumns(
        {
            "row_id": col("record_no"),
            "subtotal": expr("if(record_no = 0, '0', subtotal)"),
        }
    )
    return (
        classify_export(rows, rules, FILE_ORDERING)
        .filter("exclusion IS NULL")
        .groupBy(
            "upload_id",
            "first_day",
            "file",
            "branch",
            "channel",
            "payment_type",
            "reason",
            expr("if(trunc(date, 'month') = first_day, date, NULL)").alias("date"),
            when(is_app, col("date")).alias("app_date"),
            when(is_app, col("salesperson")).alias("app_salesperson"),
            expr("if(reason IS NULL, NULL, record_no)").alias("record_no"),
        )
        .agg(count("*").alias("row_count"), *sums(MEASURES))
    )


def upload_verdicts(digest: DataFrame) -> DataFrame:
    """Return one row per upload with its validation result and supporting metrics.

    ``verdict`` is the first match among ``bad_period``, ``unreadable``, ``bad_rows``,
    ``no_lines`` and ``accepted``. ``bad_records`` lists the records that cause ``bad_rows``.
    """
    is_line = isnull("reason")
    is_reject = col("record_no") > 0
    bad_record_no = when(is_reject & (col("reason") != MISSING_KEY), col("record_no"))
    metrics = digest.groupBy(
        "upload_id", month_key(col("first_day")).alias("year_month")
    ).agg(
        any_value("file", ignoreNulls=True).alias("file"),
        sum_where(is_reject, "row_count").alias("rejected_count"),
        sum_where(is_line, "row_count").alias("line_count"),
        count(bad_record_no).alias("bad_count"),
        sort_array(collect_list(bad_record_no)).alias("bad_records"),
        size(collect_set(when(is_line, col("branch"))))
        .cast("long")
        .alias("branch_count"),
        sum_where(is_line & isnotnull("date"), "total").alias("month_sales"),
    )
    verdict = (
        when(isnull("year_month"), "bad_period")
        .when(isnotnull("fault"), "unreadable")
        .when(col("bad_count") > 0, "bad_rows")
        .when(col("line_count") == 0, "no_lines")
        .otherwise(ACCEPTED)
    )
    return (
        metrics.select("*", "file.*")
        .withColumn("verdict", verdict)
        .drop("file", "bad_count")
    )


def rejected_uploads(verdicts: DataFrame) -> DataFrame:
    """Return uploads that failed validation, with the error details needed to fix them."""
    return verdicts.filter(col("verdict") != ACCEPTED).select(
        "upload_id",
        "file_name",
        "verdict",
        "fault",
        "missing_headings",
        ifnull("bad_records", array()).alias("bad_records"),
    )


def upload_days(
    digest: DataFrame, verdicts: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Build the daily sales report for each accepted upload's requested month.

    ``app_sales`` maps each app payment type in the upload to its sales, in sheet column order.
    """
    columns = {**report.counter_columns(rules), APP_TOTAL: report.app_total()}
    keys = ["upload_id", "first_day", "branch"]
    accepted = verdicts.filter(col("verdict") == ACCEPTED)
    sales = digest.filter("reason IS NULL").join(accepted, "upload_id", "left_semi")
    daily = sales.groupBy(*keys, "date").agg(
        *(c.alias(name) for name, c in columns.items())
    )

    app_sales = digest.filter(isnull("reason") & (col("channel") == APP))
    sort_key = struct("app_date", "branch", "app_salesperson", "payment_type")
    # Both collected lists are bounded by the few dozen payment types that the rules allow.
    app_types = (
        app_sales.groupBy("upload_id", "payment_type")
        .agg(F.min(sort_key).alias("first"))
        .groupBy("upload_id")
        .agg(sort_array(collect_list("first"))["payment_type"].alias("types"))
    )
    sales_by_type = (
        app_sales.groupBy(*keys, "date", "payment_type")
        .agg(F.sum("total").alias("total"))
        .groupBy(*keys, "date")
        .agg(
            map_from_entries(collect_list(struct("payment_type", "total"))).alias(
                "sales"
            )
        )
    )
    app_sales_map = expr(
        "map_from_entries(transform(ifnull(types, array()), t -> (t, ifnull(sales[t], 0))))"
    )
    first_day = col("first_day")
    return (
        fill_calendar(daily, keys, first_day, last_day(first_day))
        .join(sales_by_type, [*keys, "date"], "left")
        .join(app_types, "upload_id", "left")
        .withColumns({"year_month": month_key(first_day), "app_sales": app_sales_map})
        .select("upload_id", "year_month", "branch", "date", *columns, "app_sales")
    )


def upload_cells(
    digest: DataFrame, verdicts: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Convert :func:`upload_days` to worksheet cells. Each upload has its own app columns."""
    sheet_keys = ["upload_id", "branch"]
    daily_report = materialize(upload_days(digest, verdicts, rules))
    app_columns = daily_report.selectExpr(
        "*", "posexplode(concat(map_keys(app_sales), array(NULL))) AS (at, type)"
    ).withColumn("col_idx", col("at") + APP_BLOCK.column)
    amount_cells = app_columns.selectExpr(
        *sheet_keys,
        f"{APP_BLOCK.row} + day(date) AS row_idx",
        "col_idx",
        f"double(if(type IS NULL, {APP_TOTAL}, app_sales[type])) AS num_value",
    )
    header_cells = app_columns.filter("day(date) = 1").select(
        *sheet_keys,
        lit(APP_BLOCK.row).alias("row_idx"),
        "col_idx",
        ifnull("type", lit(APP_TOTAL_HEADING)).alias("text_value"),
    )
    return layout_cells(daily_report, FIXED_BLOCKS, sheet_keys, "date").unionByName(
        amount_cells.unionByName(header_cells, allowMissingColumns=True)
    )
