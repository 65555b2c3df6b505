"""Order headers and lines extracted from the flattened export.

A row with an ``external_id`` starts an order, which continues until the next such row. Unlike the
report, this view does not forward-fill values across orders. Orders are keyed by ``order_row``, the
``row_id`` of the header row, since the same ``external_id`` may be exported more than once.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tillbook.functions.dates import leading_date, whole_timestamp
from tillbook.functions.sales import branch_of
from tillbook.operators.columns import with_columns_no_inline, zero_fill
from tillbook.operators.ordered import Ordering, forward_fill
from tillbook.plans import cleaning
from tillbook.plans.lines import IS_REPORTABLE, classify_export
from tillbook.rules import DEFAULT_RULES, SalesRules

SUMMARY_COLUMNS = (
    "order_row",
    "external_id",
    "is_latest",
    "branch",
    "date",
    "status",
    "customer",
    "salesperson",
    "order_total",
    "line_count",
    "amount",
)

_IS_ORDER_HEADER = "external_id IS NOT NULL"
_LINE_FIELDS = (
    "row_id",
    "product_name",
    "product_category",
    *cleaning.LINE_NUMERIC_COLUMNS,
)


def order_headers(export: DataFrame) -> DataFrame:
    """Return one row per order, with ``is_latest`` flagging the latest per ``external_id``."""
    # Join on the unique order_row to avoid skew from heavily duplicated external IDs.
    latest = _latest_rows(export).withColumn("is_latest", lit(True))
    return (
        _extract_headers(export)
        .join(latest, "order_row", "left")
        .fillna({"is_latest": False})
    )


def latest_headers(export: DataFrame, *required: str) -> DataFrame:
    """Return the latest header per ``external_id``, unless a ``required`` field is null."""
    headers = _extract_headers(export).dropna(subset=["order_row", *required])
    return headers.join(_latest_rows(export), "order_row", "left_semi")


def order_lines(export: DataFrame) -> DataFrame:
    """Return order lines with a parseable subtotal, without forward-filling their values."""
    tagged = export.selectExpr(
        *_LINE_FIELDS, f"if({_IS_ORDER_HEADER}, row_id, NULL) AS order_row"
    )
    filled = forward_fill(tagged, ["order_row"], Ordering.by_id("row_id"))
    numeric_columns = {
        name: cleaning.exact_number(name) for name in cleaning.LINE_NUMERIC_COLUMNS
    }
    subtotal = {"subtotal": numeric_columns.pop("subtotal")}
    return (
        with_columns_no_inline(filled, subtotal)
        .filter("order_row IS NOT NULL AND subtotal IS NOT NULL")
        .withColumns(numeric_columns)
    )


def with_line_totals(
    headers: DataFrame,
    export: DataFrame,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each order's ``line_count``, ``amount`` and any ``extra_aggs`` over its lines."""
    aggregates = {
        "line_count": count("*"),
        "amount": F.sum("subtotal"),
        **(extra_aggs or {}),
    }
    totals = (
        order_lines(export)
        .groupBy("order_row")
        .agg(*(column.alias(name) for name, column in aggregates.items()))
    )
    return zero_fill(headers.join(totals, "order_row", "left"), aggregates)


def all_orders(export: DataFrame) -> DataFrame:
    """Return all orders, including duplicates, with their header fields and line totals."""
    return with_line_totals(order_headers(export), export)


def latest_orders(export: DataFrame, *required: str) -> DataFrame:
    """Return :func:`latest_headers` with line totals."""
    return with_line_totals(latest_headers(export, *required), export)


def order_rows(export: DataFrame) -> DataFrame:
    """Return the header row and lines of every order, each with ``order_row`` and ``row_id``.

    A header row has a ``header`` struct and a line has a ``subtotal``; one row may be both. Rows
    are shuffled once, by position, and stay in export order. An order never has to fit in a
    single partition, so it can be arbitrarily large.
    """
    tagged = export.filter(f"{_IS_ORDER_HEADER} OR subtotal IS NOT NULL").withColumn(
        "order_row", expr(f"if({_IS_ORDER_HEADER}, row_id, NULL)")
    )
    filled = forward_fill(tagged, ["order_row"], Ordering.by_id("row_id"))
    numeric_columns = {
        name: cleaning.exact_number(name) for name in cleaning.LINE_NUMERIC_COLUMNS
    }
    header_fields = (column.alias(name) for name, column in _header_columns().items())
    header = when(expr(_IS_ORDER_HEADER), struct(*header_fields))
    return (
        with_columns_no_inline(filled, numeric_columns)
        .filter(f"{_IS_ORDER_HEADER} OR order_row IS NOT NULL AND subtotal IS NOT NULL")
        .select("order_row", header.alias("header"), *_LINE_FIELDS)
    )


def summarize_orders(rows: DataFrame) -> DataFrame:
    """Aggregate materialized :func:`order_rows` to one row per order, with header and totals."""
    headers = rows.filter("row_id = order_row").select("header.*")
    totals = rows.groupBy("order_row").agg(
        count("subtotal").alias("line_count"),
        expr("ifnull(sum(subtotal), 0) AS amount"),
    )
    latest = headers.groupBy("external_id").agg(F.max("order_row").alias("order_row"))
    return (
        headers.join(totals, "order_row")
        .join(
            latest.select("order_row", lit(True).alias("is_latest")),
            "order_row",
            "left",
        )
        .fillna({"is_latest": False})
        .select(*SUMMARY_COLUMNS)
    )


def sales_lines_with_order(
    export: DataFrame,
    header_fields: Sequence[str] = (),
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the reportable lines, each with the ``order_row`` of its parent order, if any.

    Each of ``header_fields`` is copied from that order's header as ``own_<field>``. Order fields
    are forward-filled in the same pass as the report's fields, so lines are shuffled only once.
    """
    header = _header_columns()
    columns = [header[name].alias(f"own_{name}") for name in header_fields]
    order = when(
        expr(_IS_ORDER_HEADER), struct(col("row_id").alias("order_row"), *columns)
    )
    tagged = export.withColumn("_order", order)
    lines = classify_export(tagged, rules, marks=["_order"]).filter(IS_REPORTABLE)
    return lines.select("*", "_order.*").drop("_order")


def superseded_rows(export: DataFrame) -> DataFrame:
    """Return the ``order_row`` of every order superseded by a later one with the same ID."""
    header_rows = export.filter(_IS_ORDER_HEADER).selectExpr("row_id AS order_row")
    return header_rows.join(_latest_rows(export), "order_row", "left_anti")


def _extract_headers(export: DataFrame) -> DataFrame:
    columns = _header_columns()
    return (
        export.filter(_IS_ORDER_HEADER)
        .withColumns(columns)
        .selectExpr(
            *columns, "if(date IS NULL, NULL, left(order_date, 7)) AS year_month"
        )
    )


def _latest_rows(export: DataFrame) -> DataFrame:
    by_id = export.filter(_IS_ORDER_HEADER).groupBy("external_id")
    return by_id.agg(F.max("row_id").alias("order_row")).select("order_row")


@cache
def _header_columns() -> dict[str, Column]:
    order_date = col("order_date")
    return {
        "order_row": col("row_id"),
        "external_id": col("external_id"),
        "branch": branch_of(col("pos_name")),
        "date": leading_date(order_date),
        "ordered_at": whole_timestamp(order_date),
        "status": col("status"),
        "customer": col("customer"),
        "salesperson": col("salesperson"),
        "order_total": cleaning.exact_number("order_total"),
    }
