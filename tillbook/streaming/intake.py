"""Streaming ingestion of uploaded exports: validate, report and record each one in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.quarantine import QUARANTINE
from tillbook.jobs.uploads import UPLOAD_SALES, upload_partition
from tillbook.plans import uploads
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store
from tillbook.sources.schemas import UPLOAD_SCHEMA
from tillbook.storage.scratch import materialize
from tillbook.streaming.runner import read_stream, start_stream

LEDGER_TABLE = "ledger"


def start_upload_intake(
    spark: SparkSession,
    upload_inbox: str,
    store_dir: str,
    interval: str | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Process each ``upload_id`` once, quarantining rejected uploads without failing the query."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        digest = materialize(uploads.build_upload_digest(batch, rules))
        verdicts = materialize(uploads.upload_verdicts(digest))
        is_accepted = col("verdict") == uploads.ACCEPTED
        metric_cols = [
            when(is_accepted, col(c)).alias(c) for c in ("branch_count", "month_sales")
        ]
        store.append(
            LEDGER_TABLE,
            verdicts.select("upload_id", "verdict", "year_month", *metric_cols),
        )
        store.append(
            UPLOAD_SALES,
            uploads.upload_days(digest, verdicts, rules),
            upload_partition(),
        )
        store.append(QUARANTINE, uploads.rejected_uploads(verdicts))

    new_uploads = read_stream(spark, upload_inbox, UPLOAD_SCHEMA).dropDuplicates(
        ["upload_id"]
    )
    return start_stream(new_uploads, store_dir, process_batch, interval, stateful=True)


def read_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per upload: its verdict and, if accepted, branch count and monthly sales."""
    return Store(spark, store_dir).read(LEDGER_TABLE)
