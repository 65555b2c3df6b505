"""Join order and payment streams to aggregate the payments made within 24 hours of each order.

Either stream may lag, so both are persisted in the store. Each micro-batch joins its orders to all
payments so far, and its payments to previously stored orders. Writes are append-only: the partial
aggregates are combined on read. Events are partitioned by week and a hash bucket of
``external_id``, so a batch reads only the partitions that could contain matches.

Stored events are also used to deduplicate payments. A duplicate shares its original's order ID and
timestamp, so the original is among the events the batch already reads and the stream is stateless.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    explode,
    lit,
    pmod,
    to_date,
    trunc,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import TillbookError
from tillbook.functions.dates import whole_timestamp
from tillbook.operators.columns import sums, zero_fill
from tillbook.operators.intervals import sum_next_24_hours
from tillbook.operators.sizing import bloom_prefilter
from tillbook.plans.payments import deduplicate_payments
from tillbook.sinks.store import Store, get_distinct_partitions
from tillbook.sources.schemas import EXPORT_SCHEMA, PAYMENT_SCHEMA
from tillbook.storage.scratch import materialize
from tillbook.streaming.runner import read_stream, start_stream

EVENTS_TABLE = "events"
RECEIPTS_TABLE = "receipts"

_IS_ORDER = "row_id IS NOT NULL"
_NUM_ID_BUCKETS = 2


def start_order_payments(
    spark: SparkSession,
    export_inbox: str,
    payment_inbox: str,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match orders that have a full timestamp to their payments in the following 24 hours.

    Raises:
        TillbookError: If the stored events lack the ``payment_id`` column needed for deduplication.
    """
    store = Store(spark, store_dir)
    if (
        store.has(EVENTS_TABLE)
        and "payment_id" not in store.read(EVENTS_TABLE, partitions=[]).columns
    ):
        raise TillbookError(
            f"{store_dir} holds no payment ids; stream the inboxes to a new store"
        )
    orders = (
        read_stream(spark, export_inbox, EXPORT_SCHEMA)
        .select(
            "row_id", "external_id", whole_timestamp(col("order_date")).alias("time")
        )
        .dropna()
    )
    payments = (
        read_stream(spark, payment_inbox, PAYMENT_SCHEMA)
        .selectExpr("external_id", "paid_at AS time", "amount", "payment_id")
        .dropna(subset=["external_id", "time"])
    )
    events = orders.unionByName(payments, allowMissingColumns=True)
    return start_stream(events, store_dir, partial(_match_batch, spark), interval)


def read_order_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per order with the count, total and earliest time of its matched payments."""
    store = Store(spark, store_dir)
    orders = store.read(EVENTS_TABLE).filter(_IS_ORDER)
    payment_totals = (
        store.read(RECEIPTS_TABLE)
        .groupBy("row_id")
        .agg(
            *sums(["payment_count", "paid"]),
            F.min("first_paid_at").alias("first_paid_at"),
        )
    )
    orders_with_totals = orders.selectExpr(
        "row_id", "external_id", "time AS ordered_at"
    ).join(payment_totals, "row_id", "left")
    return zero_fill(orders_with_totals, ["payment_count", "paid"])


def _match_batch(spark: SparkSession, store: Store, batch: DataFrame) -> None:
    batch_events = materialize(batch, spark)
    stored_events = (
        materialize(_read_candidate_events(store, batch_events))
        if store.has(EVENTS_TABLE)
        else batch_events.limit(0)
    )
    stored_orders, stored_payments = _split_orders_and_payments(stored_events)
    new_orders, batch_payments = _split_orders_and_payments(batch_events)
    unique_payments = deduplicate_payments(
        batch_payments, "external_id", "time", optional=("amount",)
    )
    new_payments = materialize(
        unique_payments.join(stored_payments, "payment_id", "left_anti")
    )

    # New payments match both stored and new orders; stored payments match only new orders.
    join_keys = ["external_id", "for_new_order"]
    orders = _union_with_new_order_flag(new_orders, stored_orders)
    payments = _union_with_new_order_flag(
        new_payments.unionByName(stored_payments),
        new_payments.join(stored_orders, "external_id", "left_semi"),
    )
    receipts = sum_next_24_hours(
        orders, payments, join_keys, keep=["row_id"]
    ).selectExpr(
        "row_id",
        "event_count AS payment_count",
        "amount AS paid",
        "first_event AS first_paid_at",
    )
    store.append(RECEIPTS_TABLE, receipts)
    new_events = new_orders.unionByName(new_payments, allowMissingColumns=True)
    store.append(
        EVENTS_TABLE, new_events, _partition_key(to_date("time"), _id_bucket())
    )


def _split_orders_and_payments(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = events.filter(_IS_ORDER).select("row_id", "external_id", "time")
    return orders, events.filter(f"NOT {_IS_ORDER}").drop("row_id")


def _union_with_new_order_flag(
    new_order_events: DataFrame, stored_order_events: DataFrame
) -> DataFrame:
    return new_order_events.withColumn("for_new_order", lit(True)).unionByName(
        stored_order_events.withColumn("for_new_order", lit(False))
    )


def _read_candidate_events(store: Store, batch: DataFrame) -> DataFrame:
    """Read stored events for the batch's IDs from weekly partitions within a day of its events."""
    day_buckets = batch.select(
        to_date("time").alias("day"), _id_bucket().alias("bucket")
    ).distinct()
    day_offsets = day_buckets.withColumn("shift", explode(lit([-1, 0, 1])))
    partitions = get_distinct_partitions(
        day_offsets, _partition_key(date_add("day", "shift"), col("bucket"))
    )
    batch_ids = batch.select("external_id")
    candidates = bloom_prefilter(
        store.read(EVENTS_TABLE, partitions), batch_ids, "external_id"
    )
    return candidates.join(batch_ids.distinct(), "external_id", "left_semi")


def _id_bucket() -> Column:
    return pmod(xxhash64("external_id"), _NUM_ID_BUCKETS)


def _partition_key(day: Column, bucket: Column) -> Column:
    return concat_ws("_", trunc(day, "week"), bucket)
