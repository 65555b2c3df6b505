"""Utilities for processing Arrow batches of text with bounded memory."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``SLICE_BYTES`` of ``text`` each, without splitting any row."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
                // SLICE_BYTES
            )
            for start, end in iter_run_bounds(slice_ids):
                yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first position of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def iter_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys)).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])


def to_list_array(
    lengths: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
