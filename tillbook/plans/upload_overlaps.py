"""Overlap detection for uploads: duplicate files and orders that appear in multiple uploads.

Content hashes, order IDs and group IDs can be heavily skewed join keys. Aggregates on these keys
are materialized before being joined back, which lets Spark split the skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ifnull, max_by, sha2, struct, unhex

from tillbook.functions.dates import time_slot
from tillbook.operators.graph import connected_components
from tillbook.operators.ordered import Ordering, forward_fill, lag_ignore_nulls
from tillbook.plans.cleaning import exact_number
from tillbook.sources.uploads import FILE_ORDERING, scan_uploads
from tillbook.storage.scratch import materialize


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find uploads that duplicate an earlier upload's text, shuffling hashes instead of text."""
    hashed = materialize(
        uploads.filter("csv_text IS NOT NULL").select(
            "upload_id",
            "uploaded_at",
            struct("month_select", "year_select").alias("request"),
            unhex(sha2("csv_text", 256)).alias("content"),
        )
    )
    originals = hashed.groupBy("content").agg(
        F.min(struct("uploaded_at", "upload_id", "request")).alias("original"),
        count("*").alias("copy_count"),
    )
    return (
        hashed.join(materialize(originals.filter("copy_count > 1")), "content")
        .filter("upload_id != original.upload_id")
        .selectExpr(
            "upload_id",
            "original.upload_id AS original_id",
            "copy_count",
            "request <=> original.request AS same_request",
        )
    )


def order_versions(uploads: DataFrame) -> DataFrame:
    """Return records that belong to an order, with ``line_no`` and forward-filled ``external_id``.

    An order version is identified by ``upload_id`` and ``first_record``. Versions sort from oldest
    to newest by ``uploaded_at``, then ``upload_id``, then ``first_record``.
    """
    records = scan_uploads(uploads, keep=["uploaded_at"]).withColumn(
        "first_record", expr("if(external_id IS NULL, NULL, record_no)")
    )
    return (
        forward_fill(records, ["external_id", "first_record"], FILE_ORDERING)
        .filter("first_record IS NOT NULL")
        .withColumn("line_no", expr("record_no - first_record + 1"))
        .drop("record_no")
    )


def order_changes(uploads: DataFrame) -> DataFrame:
    """Detect changes in an order's status, line count or amount between successive uploads."""
    version = struct("upload_id", "status", "line_count", "amount")
    versions = materialize(
        order_versions(uploads)
        .withColumn("subtotal", exact_number("subtotal"))
        .groupBy("upload_id", "uploaded_at", "external_id", "first_record")
        .agg(
            expr("max(if(line_no = 1, status, NULL)) AS status"),
            count("subtotal").alias("line_count"),
            expr("coalesce(sum(subtotal), 0) AS amount"),
        )
        .groupBy("upload_id", "uploaded_at", "external_id")
        .agg(max_by(version, "first_record").alias("new"))
    )
    version_ordering = Ordering(
        by=["uploaded_at", "upload_id"],
        blocks=[time_slot(col("uploaded_at"), minutes=60)],
        within=["external_id"],
    )
    diff_cols = ("status", "line_count", "amount")
    return (
        lag_ignore_nulls(
            versions.withColumn("old", col("new")), ["old"], version_ordering
        )
        .filter("old IS NOT NULL")
        .filter(" OR ".join(f"NOT old.{name} <=> new.{name}" for name in diff_cols))
        .selectExpr(
            "external_id",
            "upload_id",
            "old.upload_id AS previous_upload_id",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in diff_cols
                for side in ("old", "new")
            ),
        )
    )


def overlap_groups(uploads: DataFrame) -> DataFrame:
    """Group uploads that share orders, directly or transitively, into connected components.

    Each upload is linked only to the lowest upload ID containing each of its orders, so an order
    in n uploads produces n - 1 edges between uploads.
    """
    upload_orders = materialize(
        scan_uploads(uploads).select("upload_id", "external_id").distinct()
    ).dropna()
    first_uploads = materialize(
        upload_orders.groupBy("external_id").agg(
            F.min("upload_id").alias("first_upload")
        )
    )
    edges = upload_orders.join(first_uploads, "external_id").select(
        "upload_id", "first_upload"
    )
    components = connected_components(edges).toDF("upload_id", "group_id")
    new_order_counts = (
        first_uploads.groupBy("first_upload").count().toDF("upload_id", "orders")
    )
    members = materialize(
        uploads.select("upload_id")
        .join(components, "upload_id", "left")
        .join(new_order_counts, "upload_id", "left")
        .withColumn("group_id", ifnull("group_id", "upload_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), expr("coalesce(sum(orders), 0) AS group_orders")
    )
    return members.join(materialize(groups), "group_id").select(
        "upload_id", "group_id", "group_size", "group_orders"
    )
