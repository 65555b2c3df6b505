"""Aggregate hourly takings from a payment stream with late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import truncate_to_hour, month_key
from tillbook.plans.payments import deduplicate_payments, with_report_keys
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store, get_distinct_partitions
from tillbook.sources.schemas import PAYMENT_SCHEMA
from tillbook.streaming.runner import read_stream, start_stream

HOURLY_TAKINGS_TABLE = "hourly_takings"
LATE_AFTER_HOURS = 24


def start_hourly_takings(
    spark: SparkSession,
    payment_inbox: str,
    store_dir: str,
    interval: str | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Aggregate deduplicated payments by the hour of ``paid_at``, however late they arrive."""
    group_keys = ["branch", "payment_type", "hour_start"]
    is_late = expr(f"received_at > paid_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
    month = month_key(col("hour_start"))

    def process_batch(store: Store, batch: DataFrame) -> None:
        batch_totals = batch.groupBy(*group_keys).agg(
            count("*").alias("payment_count"),
            count_if("is_late").alias("late_count"),
            F.sum("amount").alias("takings"),
        )
        store.accumulate(
            HOURLY_TAKINGS_TABLE,
            batch_totals,
            group_keys,
            month,
            get_distinct_partitions(batch, month),
        )

    raw_payments = read_stream(spark, payment_inbox, PAYMENT_SCHEMA)
    payments = deduplicate_payments(
        raw_payments, "pos_name", "journal", "amount", "paid_at", "received_at"
    )
    enriched_payments = (
        with_report_keys(payments, rules)
        .withColumns(
            {"hour_start": truncate_to_hour(col("paid_at")), "is_late": is_late}
        )
        .select(*group_keys, "is_late", "amount")
    )
    return start_stream(
        enriched_payments, store_dir, process_batch, interval, stateful=True
    )


def read_hourly_takings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return payment counts, late payment counts and takings by branch, payment type and hour."""
    return Store(spark, store_dir).read(HOURLY_TAKINGS_TABLE)
