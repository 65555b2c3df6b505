"""Scratch storage for intermediate results that must survive executor loss.

Results are written as Parquet tables under ``spark.checkpoint.dir``. Unlike a cached or
checkpointed DataFrame, a Parquet table supports column pruning and has a known size, which Spark
uses to decide whether to broadcast one side of a join.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.storage.files import Folder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, so sequential values take almost no space.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise TillbookError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Folder(spark, f"file://{tempfile.gettempdir()}")
    sc.setCheckpointDir(temp_dir.child(temp_dir.new_folder_until_exit("tillbook")))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) exits."""
    scope_dir = _current_scope.get()
    if scope_dir is None:
        root = Folder(spark, checkpoint_root(spark))
        scope_dir = root.child(root.new_folder_until_exit("scratch"))
    return f"{scope_dir}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not leak storage."""
    root = Folder(spark, checkpoint_root(spark))
    with root.new_temporary_folder("scratch") as name:
        token = _current_scope.set(root.child(name))
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, compact: bool = False
) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back, so it is computed only once.

    ``spark`` is the session used for reading and defaults to the DataFrame's own. Use ``compact``
    for large tables of free text and sequential integers, which compress poorly by default.
    """
    spark = spark or df.sparkSession
    location = scratch_location(spark, "table")
    df.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
