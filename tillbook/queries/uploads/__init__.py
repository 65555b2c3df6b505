"""Queries over user-uploaded export files."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import uploads as jobs
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.operators.ranking import split_by_range
from tillbook.plans import upload_overlaps
from tillbook.plans import uploads as plans
from tillbook.queries.defaults import resolve_template
from tillbook.sources import uploads as source
from tillbook.sources.schemas import NULL_VALUES
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import materialize, scratch_location


def scan_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    null_words: tuple[str, ...] = NULL_VALUES,
    store_dir: str | None = None,
) -> DataFrame:
    """Parse all uploads in file order, matching columns by header, and record unreadable files."""
    store_dir = store_dir or scratch_location(spark, "faults")
    return jobs.read_uploads(Tables(spark, data_dir).uploads(), store_dir, null_words)


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that yield no records, with the failure reason for each."""
    unreadable_df = source.find_unreadable_uploads(Tables(spark, data_dir).uploads())
    return unreadable_df.select("upload_id", "file_name", "fault")


def upload_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, date bounds and day count of each upload's requested month."""
    periods = plans.with_period(Tables(spark, data_dir).uploads())
    return periods.select(
        "upload_id", "year_month", "first_day", "last_day", "day_count"
    )


def upload_validation(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Validate that each upload can produce a report, and quarantine rejected uploads."""
    store_dir = store_dir or scratch_location(spark, "verdicts")
    validation_df = jobs.validate_uploads(Tables(spark, data_dir).uploads(), store_dir)
    return validation_df.select(
        "upload_id", "verdict", "record_count", "rejected_count", "line_count"
    )


def upload_sales_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store and return daily sales for each accepted upload's requested month."""
    store_dir = store_dir or scratch_location(spark, "sales")
    jobs.store_upload_sales(Tables(spark, data_dir).uploads(), store_dir)
    return cast_decimals_to_double(
        jobs.read_upload_sales(spark, store_dir).drop("app_sales")
    )


def upload_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report cells for each accepted upload, with app columns derived per upload."""
    digest = materialize(plans.build_upload_digest(Tables(spark, data_dir).uploads()))
    return plans.upload_cells(digest, plans.upload_verdicts(digest))


def upload_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    template: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Store a ZIP archive of branch workbooks for every accepted upload, and list its files."""
    store_dir = store_dir or scratch_location(spark, "archives")
    workbook_template = resolve_template(spark, data_dir, template)
    archives = jobs.build_upload_archives(
        Tables(spark, data_dir).uploads(), store_dir, workbook_template
    )
    return archives.selectExpr("upload_id", "explode(files) AS file_name")


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that are exact duplicates of an earlier upload."""
    return upload_overlaps.duplicate_uploads(Tables(spark, data_dir).uploads())


def merge_uploaded_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert uploads in batches into one export, keeping the latest version of each order."""
    store_dir = store_dir or scratch_location(spark, "merged")
    for batch in split_by_range(
        Tables(spark, data_dir).uploads(), "upload_id", batches
    ):
        jobs.merge_uploads(batch, store_dir)
    return jobs.read_merged_export(spark, store_dir)


def upload_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order changes between successive uploads to explain report differences."""
    return cast_decimals_to_double(
        upload_overlaps.order_changes(Tables(spark, data_dir).uploads())
    )


def overlapping_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads that share orders. Summing sales within a group would double count them."""
    return upload_overlaps.overlap_groups(Tables(spark, data_dir).uploads())
