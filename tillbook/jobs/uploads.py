"""Jobs that read, validate and merge uploaded exports and build reports from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tillbook.jobs.quarantine import QUARANTINE, UNREADABLE_FILES
from tillbook.jobs.standard_template import build_standard_template
from tillbook.plans.report import FIXED_BLOCKS
from tillbook.plans.upload_overlaps import order_versions
from tillbook.plans.uploads import (
    rejected_uploads,
    upload_cells,
    upload_days,
    build_upload_digest,
    upload_verdicts,
)
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store, get_distinct_partitions
from tillbook.sinks.workbook import build_workbook_archives
from tillbook.sinks.xlsx import Template
from tillbook.sources.schemas import EXPORT_COLUMNS, NULL_VALUES
from tillbook.sources.uploads import (
    select_data_records,
    select_invalid_files,
    parse_uploads,
)
from tillbook.storage.scratch import materialize, scratch_scope

VERDICTS = "verdicts"
ARCHIVES = "archives"
UPLOAD_SALES = "upload_sales"
MERGED_EXPORT = "merged_export"
MERGED_UPLOADS = "merged_uploads"

# Consecutive upload ids share a partition, so a batch of recent uploads touches few partitions.
_UPLOADS_PER_RUN = 4096
_UPLOAD_PARTITIONS = 256

# Columns that identify an order version and sort versions from oldest to newest.
_VERSION_COLUMNS = ["uploaded_at", "upload_id", "first_record"]


def read_uploads(
    uploads: DataFrame, store_dir: str, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Return the records of readable uploads, and store the list of unreadable ones with errors."""
    store = Store(uploads.sparkSession, store_dir)
    parsed = materialize(parse_uploads(uploads, null_values))
    store.replace(UNREADABLE_FILES, select_invalid_files(parsed))
    store.commit()
    return select_data_records(parsed)


def validate_uploads(
    uploads: DataFrame, store_dir: str, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Store and return each upload's validation result, and quarantine rejected uploads."""
    store = Store(uploads.sparkSession, store_dir)
    store.replace(VERDICTS, upload_verdicts(build_upload_digest(uploads, rules)))
    store.replace(QUARANTINE, rejected_uploads(store.read(VERDICTS)))
    store.commit()
    return store.read(VERDICTS)


def store_upload_sales(
    uploads: DataFrame, store_dir: str, rules: SalesRules = DEFAULT_RULES
) -> None:
    """Upsert each accepted upload's daily sales, and quarantine rejected uploads.

    Existing rows for these uploads are replaced, even if the validation result has changed.
    Rows for other uploads are left unchanged.
    """
    spark = uploads.sparkSession
    store = Store(spark, store_dir)
    with scratch_scope(spark):
        digest = materialize(build_upload_digest(uploads, rules))
        verdicts = materialize(upload_verdicts(digest))
        upload_ids = verdicts.select("upload_id")
        partition = upload_partition()
        store.upsert(
            UPLOAD_SALES, upload_days(digest, verdicts, rules), upload_ids, partition
        )
        store.upsert(QUARANTINE, rejected_uploads(verdicts), upload_ids, partition)
    store.commit()


def read_upload_sales(
    spark: SparkSession, store_dir: str, upload_id: int | None = None
) -> DataFrame:
    """Read daily sales for all accepted uploads, or for one upload using partition pruning."""
    store = Store(spark, store_dir)
    if upload_id is None:
        return store.read(UPLOAD_SALES)
    upload_ids = spark.range(1).select(lit(upload_id).alias("upload_id"))
    sales = store.read(
        UPLOAD_SALES, get_distinct_partitions(upload_ids, upload_partition())
    )
    return sales.filter(col("upload_id") == upload_id)


def upload_partition() -> Column:
    """Return the partition key derived from ``upload_id``."""
    return expr(f"string(pmod(upload_id div {_UPLOADS_PER_RUN}, {_UPLOAD_PARTITIONS}))")


def build_upload_archives(
    uploads: DataFrame,
    store_dir: str,
    template: Template | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Store and return a ZIP archive of branch workbooks for each accepted upload.

    Archives are stored as table rows rather than files because their number is unbounded.
    """
    spark = uploads.sparkSession
    store = Store(spark, store_dir)
    template = template or build_standard_template(FIXED_BLOCKS, rules)
    with scratch_scope(spark):
        digest = materialize(build_upload_digest(uploads, rules))
        cells = upload_cells(digest, upload_verdicts(digest), rules)
        store.replace(ARCHIVES, build_workbook_archives(cells, "upload_id", template))
    store.commit()
    return store.read(ARCHIVES)


def merge_uploads(uploads: DataFrame, store_dir: str) -> None:
    """Append uploaded orders to the merged export, where the latest version is resolved on read.

    Each stored row records its version, so batches can arrive out of order. Previously merged
    uploads are skipped. Existing orders are neither read nor rewritten.
    """
    spark = uploads.sparkSession
    store = Store(spark, store_dir)
    upload_key = struct("uploaded_at", "upload_id").alias("upload")
    if store.has(MERGED_EXPORT) and not store.has(MERGED_UPLOADS):
        # One-time backfill of the merged uploads table from the existing rows.
        store.append(
            MERGED_UPLOADS, store.read(MERGED_EXPORT).select(upload_key).distinct()
        )
    incoming = order_versions(uploads).select("*", upload_key)
    if store.has(MERGED_UPLOADS):
        incoming = incoming.join(store.read(MERGED_UPLOADS), "upload", "left_anti")
    with scratch_scope(spark):
        new_rows = materialize(incoming)
        store.append(MERGED_EXPORT, new_rows.drop("upload"))
        store.append(MERGED_UPLOADS, new_rows.select("upload").distinct())
    store.commit()


def read_merged_export(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each order's latest version, with rows numbered by ``line_no`` and no forward fill."""
    other_columns = [name for name in EXPORT_COLUMNS if name != "external_id"]
    # A struct join key still matches when the upload timestamp is null.
    rows = (
        Store(spark, store_dir)
        .read(MERGED_EXPORT)
        .withColumn("version", struct(*_VERSION_COLUMNS))
    )
    latest = (
        rows.filter("line_no = 1")
        .groupBy("external_id")
        .agg(F.max("version").alias("version"))
    )
    merged = rows.join(latest.select("version"), "version", "left_semi")
    return merged.select("external_id", "line_no", "upload_id", *other_columns)
