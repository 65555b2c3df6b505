"""Queries that run the streaming jobs by replaying the stored tables in batches.

If ``store_dir`` is given, results are persisted there. It must not already be in use by a stream.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.columns import cast_decimals_to_double
from tillbook.sinks.store import Store
from tillbook.sources.tables import Tables
from tillbook.storage.scratch import scratch_location
from tillbook.streaming import alerts, intake, order_payments, sales, sessions, takings
from tillbook.streaming.replay import Feed, replay


def stream_branch_day_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate streamed export rows into daily sales by branch and channel."""
    feed = _build_export_feed(spark, data_dir)
    store_dir = _resolve_store_dir(spark, store_dir)
    replay(
        [feed],
        partial(sales.start_branch_day_sales, spark, feed.inbox, store_dir),
        batches,
    )
    return cast_decimals_to_double(sales.read_branch_day_sales(spark, store_dir))


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Validate and report on each upload as it arrives, and return the upload ledger."""
    input_dir = scratch_location(spark, "inbox")
    store_dir = _resolve_store_dir(spark, store_dir)
    feed = Feed(Tables(spark, data_dir).uploads(), "uploaded_at", input_dir)
    replay(
        [feed],
        partial(intake.start_upload_intake, spark, input_dir, store_dir),
        batches,
    )
    return cast_decimals_to_double(intake.read_ledger(spark, store_dir))


def stream_hourly_takings(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Aggregate hourly takings from a payment stream with late and duplicate events."""
    feed = _build_payment_feed(spark, data_dir)
    store_dir = _resolve_store_dir(spark, store_dir)
    replay(
        [feed],
        partial(takings.start_hourly_takings, spark, feed.inbox, store_dir),
        batches,
    )
    return cast_decimals_to_double(takings.read_hourly_takings(spark, store_dir))


def stream_till_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Group each till's streamed payments into session windows."""
    feed = _build_payment_feed(spark, data_dir)
    store_dir = _resolve_store_dir(spark, store_dir)
    replay(
        [feed],
        partial(sessions.start_till_sessions, spark, feed.inbox, store_dir),
        batches,
    )
    return cast_decimals_to_double(sessions.read_till_sessions(spark, store_dir))


def stream_order_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Join the order and payment streams to get the amount paid within a day of each order."""
    feeds = [_build_export_feed(spark, data_dir), _build_payment_feed(spark, data_dir)]
    input_dirs = [feed.inbox for feed in feeds]
    store_dir = _resolve_store_dir(spark, store_dir)
    replay(
        feeds,
        partial(order_payments.start_order_payments, spark, *input_dirs, store_dir),
        batches,
    )
    return cast_decimals_to_double(order_payments.read_order_payments(spark, store_dir))


def stream_target_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per branch and month when cumulative takings reach the target."""
    feed = _build_payment_feed(spark, data_dir)
    store_dir = _resolve_store_dir(spark, store_dir)
    targets = Tables(spark, data_dir).targets()
    start_query = partial(
        alerts.start_target_alerts, spark, feed.inbox, targets, store_dir
    )
    replay([feed], start_query, batches)
    return cast_decimals_to_double(alerts.read_target_alerts(spark, store_dir))


def _resolve_store_dir(spark: SparkSession, store_dir: str | None) -> str:
    if store_dir and Store(spark, store_dir).progress:
        raise ValueError(
            f"{store_dir} is in use; the tables would be delivered to it twice"
        )
    return store_dir or scratch_location(spark, "store")


def _build_export_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        Tables(spark, data_dir).export(), "row_id", scratch_location(spark, "inbox")
    )


def _build_payment_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        Tables(spark, data_dir).payments(),
        "received_at",
        scratch_location(spark, "inbox"),
    )
