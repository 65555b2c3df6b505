"""Quarantine rejected export rows with their raw text and rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbook.errors import RejectedRowsError
from tillbook.plans.lines import (
    MISSING_KEY,
    classify_export,
    rejected_rows,
    with_raw_text,
)
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store
from tillbook.sources.tables import read_export
from tillbook.storage.scratch import materialize

QUARANTINE = "quarantine"
UNREADABLE_FILES = "unreadable_files"


def validate_export(
    spark: SparkSession,
    export_location: str,
    store_dir: str,
    *,
    rules: SalesRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Quarantine an export's rejected rows and return them with their order ID and date."""
    export = read_export(spark, export_location)
    classified = classify_export(export, rules)
    rejects = materialize(
        rejected_rows(classified).select(
            "row_id", "reason", "external_id", "order_date"
        )
    )
    publish_quarantine(Store(spark, store_dir), rejects, export, strict=strict)
    return rejects


def publish_quarantine(
    store: Store, rejects: DataFrame, export: DataFrame, *, strict: bool = False
) -> None:
    """Overwrite the quarantine table and commit. Strict mode raises only after the commit."""
    store.replace(QUARANTINE, with_raw_text(rejects, export))
    store.commit()
    if strict:
        raise_on_rejects(rejects)


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise :class:`RejectedRowsError` for any rejection except a missing till or salesperson."""
    summary = (
        rejects.filter(col("reason") != MISSING_KEY)
        .groupBy("reason")
        .agg(count("*"), F.min("row_id"))
        .collect()
    )
    if summary:
        details = (
            f"{n} with {reason} (first: row {row})"
            for reason, n, row in sorted(summary)
        )
        raise RejectedRowsError("the export has rejected rows: " + ", ".join(details))
