"""Incrementally aggregate daily sales by branch and channel from a stream of export rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.incremental_totals import add_new_rows, read_totals
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks.store import Store
from tillbook.sources.schemas import EXPORT_SCHEMA
from tillbook.streaming.runner import read_stream, start_stream

OUT_OF_SEQUENCE = "out_of_sequence"

_LOG = logging.getLogger(__name__)


def start_branch_day_sales(
    spark: SparkSession,
    export_inbox: str,
    store_dir: str,
    interval: str | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Aggregate export rows as they arrive in ``row_id`` order, and quarantine rejected rows.

    A micro-batch may end partway through an order. The values to forward-fill into the next batch
    are kept in the store rather than in keyed streaming state, where a single key would send every
    row to one task. Duplicate and out-of-order rows cannot be aggregated. They are written to a
    separate table with a warning, and counted as ``uncounted_rows`` in the store's progress.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        out_of_sequence_rows = batch.filter(
            col("row_id") <= store.progress.get("last_row_id")
        )
        if count := out_of_sequence_rows.count():
            _LOG.warning(
                "%d rows were not counted; see the table %s", count, OUT_OF_SEQUENCE
            )
            store.progress["uncounted_rows"] = (
                store.progress.get("uncounted_rows", 0) + count
            )
            store.append(OUT_OF_SEQUENCE, out_of_sequence_rows)
        add_new_rows(store, batch, ("branch", "date", "channel"), rules)

    export = read_stream(spark, export_inbox, EXPORT_SCHEMA, in_order=True)
    return start_stream(export, store_dir, process_batch, interval)


def read_branch_day_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the sales totals as of the latest committed batch."""
    return read_totals(spark, store_dir)
