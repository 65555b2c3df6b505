"""Emit one alert per branch and month when cumulative takings first reach the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import month_key, time_slot
from tillbook.functions.sales import branch_of
from tillbook.operators.columns import sums
from tillbook.operators.ordered import Ordering, running_sum
from tillbook.plans.payments import deduplicate_payments
from tillbook.plans.targets import branch_targets
from tillbook.sinks.store import Store
from tillbook.sources.schemas import PAYMENT_SCHEMA
from tillbook.storage.scratch import materialize
from tillbook.streaming.runner import read_stream, start_stream

ALERTS_TABLE = "alerts"
MONTH_TAKINGS_TABLE = "month_takings"

_BRANCH_MONTH_KEYS = ["branch", "year_month"]


def start_target_alerts(
    spark: SparkSession,
    payment_inbox: str,
    targets: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the alert query. Payments must arrive ordered by ``received_at``, then ``payment_id``.

    ``targets`` holds the typed monthly targets; restart the query to pick up revisions. An alert is
    appended in the micro-batch that triggers it. Later refunds neither retract nor retrigger it.
    """
    positive_targets = materialize(branch_targets(targets).filter("target > 0"))

    def process_batch(store: Store, batch: DataFrame) -> None:
        pending_targets = positive_targets
        if store.has(ALERTS_TABLE):
            pending_targets = positive_targets.join(
                store.read(ALERTS_TABLE), _BRANCH_MONTH_KEYS, "left_anti"
            )
        batch_takings = batch.groupBy(*_BRANCH_MONTH_KEYS).agg(
            F.sum("amount").alias("takings")
        )
        prior_takings = (
            store.read(MONTH_TAKINGS_TABLE)
            if store.has(MONTH_TAKINGS_TABLE)
            else batch_takings.limit(0)
        )
        store.append(
            ALERTS_TABLE,
            _find_first_target_crossings(
                batch, pending_targets.join(prior_takings, _BRANCH_MONTH_KEYS, "left")
            ),
        )
        total_takings = (
            batch_takings.unionByName(prior_takings)
            .groupBy(*_BRANCH_MONTH_KEYS)
            .agg(*sums(["takings"]))
        )
        store.replace(MONTH_TAKINGS_TABLE, total_takings.to(batch_takings.schema))

    raw_payments = read_stream(spark, payment_inbox, PAYMENT_SCHEMA, in_order=True)
    payments = deduplicate_payments(
        raw_payments, "pos_name", "amount", "paid_at", "received_at"
    ).select(
        branch_of(col("pos_name")).alias("branch"),
        month_key(col("paid_at")).alias("year_month"),
        "received_at",
        "payment_id",
        "amount",
    )
    return start_stream(payments, store_dir, process_batch, interval, stateful=True)


def read_target_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return all alerts, each with its triggering payment and cumulative takings at that point."""
    return Store(spark, store_dir).read(ALERTS_TABLE)


def _find_first_target_crossings(payments: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the first payment per branch and month at which the running total reaches ``target``.

    The running total starts from the prior ``takings`` in ``targets``.
    """
    order_cols = ["received_at", "payment_id"]
    hour = time_slot(col("received_at"), minutes=60)
    arrival_order = Ordering(by=order_cols, blocks=[hour], within=_BRANCH_MONTH_KEYS)
    return (
        running_sum(payments, ["amount"], arrival_order)
        .join(targets, _BRANCH_MONTH_KEYS)
        .withColumn("takings", expr("ifnull(takings, 0) + amount"))
        .filter("takings >= target")
        .groupBy(*_BRANCH_MONTH_KEYS, "target")
        .agg(F.min(struct(*order_cols, "takings")).alias("first"))
        .select(
            *_BRANCH_MONTH_KEYS,
            "target",
            "first.payment_id",
            "first.received_at",
            "first.takings"
        )
    )
