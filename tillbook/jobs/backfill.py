"""Resumable backfill of daily sales for a range of months."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_arrays

from tillbook.functions.dates import month_key
from tillbook.jobs.quarantine import publish_quarantine
from tillbook.operators.calendar import Period
from tillbook.plans.lines import classify_export, rejected_rows
from tillbook.plans.report import DailyReport, build_report_digest
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store
from tillbook.sources.tables import read_export
from tillbook.storage.scratch import materialize, scratch_scope

DAILY_SALES = "daily_sales"


def backfill_months(
    spark: SparkSession,
    export_location: str,
    store_dir: str,
    first_month: str,
    last_month: str,
    *,
    rebuild: bool = False,
    months_per_commit: int = 12,
    rules: SalesRules = DEFAULT_RULES,
) -> list[str]:
    """Backfill pending months in the range (all with ``rebuild``) and return the months built.

    The export is read once for all months. Months outside the range are left untouched.
    """
    store = Store(spark, store_dir)
    finished = set(store.progress.get("finished_months", []))
    requested = Period.month_range(first_month, last_month).month_keys()
    pending = [month for month in requested if rebuild or month not in finished]
    if not pending:
        return []

    export = read_export(spark, export_location)
    with scratch_scope(spark):
        period = Period.month_range(pending[0], pending[-1])
        digest = materialize(
            build_report_digest(classify_export(export, rules), period)
        )
        publish_quarantine(store, rejected_rows(digest), export)
        report = DailyReport(digest.filter("reason IS NULL"), period, rules)
        sales = materialize(_to_storage_schema(report))
        year_month = col("year_month")
        for start in range(0, len(pending), months_per_commit):
            batch = pending[start : start + months_per_commit]
            store.replace(
                DAILY_SALES,
                sales.filter(year_month.isin(batch)),
                year_month,
                only=batch,
            )
            finished.update(batch)
            store.commit(finished_months=sorted(finished))
    return pending


def read_months(
    spark: SparkSession, store_dir: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read daily sales, optionally filtered by month. ``app_sales`` maps payment type to sales."""
    return Store(spark, store_dir).read(DAILY_SALES, months)


def _to_storage_schema(report: DailyReport) -> DataFrame:
    """Collapse the report's app columns into a map column so all months share one schema."""
    labels = list(report.app_columns)
    column_names = list(report.app_columns.values())
    app_sales = map_from_arrays(
        lit(labels).cast("array<string>"),
        array(*column_names).cast("array<decimal(38,3)>"),
    )
    return (
        report.table()
        .select(
            month_key(col("date")).alias("year_month"),
            "*",
            app_sales.alias("app_sales"),
        )
        .drop(*column_names)
    )
