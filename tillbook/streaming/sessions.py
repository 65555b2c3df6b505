"""Sessionize payments by till for cash reconciliation and shift checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import month_key
from tillbook.operators.intervals import merge_spans
from tillbook.plans.payments import deduplicate_payments
from tillbook.sinks.store import Store, get_distinct_partitions
from tillbook.sources.schemas import PAYMENT_SCHEMA
from tillbook.streaming.runner import read_stream, start_stream

TILL_SESSIONS_TABLE = "till_sessions"


def start_till_sessions(
    spark: SparkSession,
    payment_inbox: str,
    store_dir: str,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Group each till's payments into sessions with inactivity gaps of at most ``gap_minutes``.

    A late payment may extend a stored session or merge two, so sessions are never final. They are
    partitioned by start month, and the store's progress tracks each partition's latest end month.
    A micro-batch reads and overwrites only the partitions it can affect.
    """
    start_month = month_key(col("first_paid_at"))

    def process_batch(store: Store, batch: DataFrame) -> None:
        new_spans = batch.selectExpr(
            "pos_name",
            "paid_at AS first_paid_at",
            "paid_at AS last_paid_at",
            "1L AS payment_count",
            "cast(amount AS decimal(38,3)) AS takings",
        )
        partition_ends = store.progress.get("partition_ends", {})
        affected_months = _get_months_within_gap(batch, gap_minutes)
        partitions = [
            start
            for start, end in partition_ends.items()
            if any(start <= m <= end for m in affected_months)
        ]
        combined_spans = store.with_stored(TILL_SESSIONS_TABLE, new_spans, partitions)
        sessions = merge_spans(
            combined_spans, ["pos_name"], "first_paid_at", "last_paid_at", gap_minutes
        )
        store.replace(TILL_SESSIONS_TABLE, sessions, start_month, only=partitions)
        sessions_by_month = store.read(
            TILL_SESSIONS_TABLE, [*partitions, *affected_months]
        ).groupBy(start_month)
        updated_ends = sessions_by_month.agg(month_key(F.max("last_paid_at"))).collect()
        store.progress["partition_ends"] = partition_ends | dict(updated_ends)

    raw_payments = read_stream(spark, payment_inbox, PAYMENT_SCHEMA)
    payments = deduplicate_payments(
        raw_payments, "pos_name", "paid_at", optional=("amount",)
    )
    return start_stream(payments, store_dir, process_batch, interval, stateful=True)


def read_till_sessions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per session with first and last payment times, payment count and takings."""
    return Store(spark, store_dir).read(TILL_SESSIONS_TABLE)


def _get_months_within_gap(payments: DataFrame, gap_minutes: int) -> list[str]:
    """Return the months within ``gap_minutes`` of any payment."""
    gap = make_dt_interval(mins=lit(gap_minutes))
    first_month, last_month = (
        trunc(to_date(col("paid_at") + offset), "month") for offset in (-gap, gap)
    )
    months = explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))
    return get_distinct_partitions(
        payments.select(months.alias("month")), month_key(col("month"))
    )
