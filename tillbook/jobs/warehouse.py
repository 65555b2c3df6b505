"""Warehouse tables derived from an export, so analyses can reuse the cleaned data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillbook.jobs.quarantine import QUARANTINE
from tillbook.plans.customers import customer_sketches
from tillbook.plans.lines import LINE_COLUMNS, classify_export, with_raw_text
from tillbook.plans.orders import order_rows
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store
from tillbook.sources.tables import read_export

LINES = "lines"
ORDERS = "orders"
CUSTOMER_SKETCHES = "customer_sketches"

_REJECTED = "rejected"
_DERIVED_COLUMNS = ("year_month", "sale_type", "price_discount", "percent_discount")


def store_lines(
    spark: SparkSession,
    export_location: str,
    store_dir: str,
    rules: SalesRules = DEFAULT_RULES,
) -> None:
    """Overwrite the sales lines table, partitioned by month, and the quarantine table."""
    export = read_export(spark, export_location)
    rows = classify_export(export, rules).filter("exclusion IS NULL")
    store = Store(spark, store_dir)
    store.forget(LINES)
    # Write rejected rows to their own partition in the same pass. The forward fill has already
    # distributed the rows evenly, so no rebalance is needed.
    partition = when(isnull("reason"), col("year_month")).otherwise(_REJECTED)
    store.append(
        LINES,
        rows.select(*LINE_COLUMNS, *_DERIVED_COLUMNS, "reason"),
        partition,
        rebalance=False,
    )
    store.replace(QUARANTINE, with_raw_text(store.read(LINES, [_REJECTED]), export))
    store.forget(LINES, [_REJECTED])
    store.commit()


def read_lines(
    spark: SparkSession, store_dir: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read stored lines, optionally filtered by month, for use in any plan that takes lines."""
    return Store(spark, store_dir).read(LINES, months).drop("reason")


def store_orders(spark: SparkSession, export_location: str, store_dir: str) -> None:
    """Overwrite the orders table, keeping each order's lines in export order."""
    store = Store(spark, store_dir)
    store.replace(ORDERS, order_rows(read_export(spark, export_location)))
    store.commit()


def read_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored orders. See :func:`tillbook.plans.orders.order_rows` for the schema."""
    return Store(spark, store_dir).read(ORDERS)


def store_customer_sketches(
    spark: SparkSession, export_location: str, store_dir: str
) -> None:
    """Overwrite the sketches used to estimate distinct customers over any set of branch-months."""
    store = Store(spark, store_dir)
    store.replace(
        CUSTOMER_SKETCHES, customer_sketches(read_export(spark, export_location))
    )
    store.commit()


def read_customer_sketches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored sketches for :func:`tillbook.plans.customers.estimate_customers`."""
    return Store(spark, store_dir).read(CUSTOMER_SKETCHES)
