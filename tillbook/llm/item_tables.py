"""Count items in texts, such as words or byte n-grams, and sum per-item values for each text.

The item table grows with the corpus and stays distributed. A bounded number of its most frequent
rows are broadcast and serve nearly all lookups map-side. Only a document's rare items are joined
to the full table, which keeps the join small and free of skewed keys.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, octet_length

from tillbook.llm.batches import to_list_array, lengths_to_offsets, slice_batches
from tillbook.storage.scratch import materialize

# Splits a batch of texts into a flat array of items and an item count per text (at least one).
Splitter = Callable[[list[bytes]], tuple[np.ndarray, Sequence[int]]]

MAX_BROADCAST_ITEM_LENGTH = 64
_MAX_BUFFERED_COUNTS = 1 << 19


def count_items(texts: DataFrame, split: Splitter, item_type: str) -> DataFrame:
    """Count each distinct ``item`` in all texts (``seen``) and in training texts (``trained``).

    ``texts`` needs a binary ``text`` column and ``held_out``. Counts are pre-aggregated per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in slice_batches(batches):
            items, lengths = split(batch["text"].to_pylist())
            codes, uniques = pd.factorize(items)
            is_train = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
            )
            counts = np.bincount(codes)
            train_counts = np.bincount(codes[is_train], minlength=len(uniques))
            buffer.append(
                pa.table({"item": uniques, "seen": counts, "trained": train_counts})
            )
            if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_COUNTS:
                buffer = [_sum_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _sum_counts(buffer).to_batches()

    return materialize(
        texts.select("text", "held_out")
        .mapInArrow(count_partition, f"item {item_type}, seen long, trained long")
        .groupBy("item")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def collect_frequent_items(
    table: DataFrame, value_columns: Sequence[str], max_items: int
) -> pa.Table:
    """Collect ``item`` and ``value_columns`` for up to ``max_items`` top short items by ``seen``."""
    short_items = table.where(
        octet_length(col("item").cast("string")) <= MAX_BROADCAST_ITEM_LENGTH
    )
    banded = short_items.withColumn("band", floor(4 * log2("seen")))
    min_band, remaining = float("inf"), max_items
    for band, size in sorted(banded.groupBy("band").count().collect(), reverse=True):
        if (remaining := remaining - size) < 0:
            break
        min_band = band
    return (
        banded.where(col("band") >= min_band).select("item", *value_columns).toArrow()
    )


class FrequentLookup:
    """Per-task lookup index over the result of :func:`collect_frequent_items`."""

    def __init__(self, frequent_items: pa.Table) -> None:
        self._item_type = frequent_items["item"].type
        self._index = pd.Index(frequent_items["item"].to_numpy())
        # Missing items get index -1, which selects the appended 0.
        self._values = [
            np.append(column.to_numpy(), 0) for column in frequent_items.columns[1:]
        ]

    def sums(
        self, items: np.ndarray, lengths: Sequence[int]
    ) -> list[np.ndarray | pa.ListArray]:
        """Return per-text sums of each value over frequent items, followed by the rare items."""
        indices = self._index.get_indexer(items)
        offsets = lengths_to_offsets(lengths)
        misses = np.flatnonzero(indices < 0)
        rare_items = to_list_array(
            np.diff(np.searchsorted(misses, offsets)),
            pa.array(items[misses], self._item_type),
        )
        sums = [
            np.add.reduceat(values[indices], offsets[:-1]) for values in self._values
        ]
        return [*sums, rare_items]


def lookup_rare_items(df: DataFrame, rare_column: str, table: DataFrame) -> DataFrame:
    """Explode ``rare_column`` and join its items to ``table``, keeping the ``row`` id."""
    return df.select("row", explode(rare_column).alias("item")).join(table, "item")


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by("item", use_threads=False)
    sums = grouped.aggregate([("seen", "sum"), ("trained", "sum")])
    return sums.rename_columns({"seen_sum": "seen", "trained_sum": "trained"})
