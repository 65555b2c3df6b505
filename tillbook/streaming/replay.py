"""Replay historical data through a streaming job to backfill or rebuild its store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.ranking import split_by_range
from tillbook.storage.files import unique_name


@dataclass(frozen=True)
class Feed:
    """Historical rows, their non-null arrival-order column, and the job's input directory."""

    rows: DataFrame
    arrival: str
    inbox: str


def replay(
    feeds: Sequence[Feed],
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write the feeds unchanged in consecutive batches, running the job to completion after each.

    ``start_query`` must start the job without a trigger interval, so that each run terminates and
    the next resumes from the checkpoint.
    """
    feed_splits = [
        split_by_range(feed.rows, feed.arrival, num_batches) for feed in feeds
    ]
    for batch_dfs in zip(*feed_splits):
        for feed, df in zip(feeds, batch_dfs):
            df.write.parquet(f"{feed.inbox}/{unique_name('replayed')}")
        start_query().awaitTermination()
