"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned JSON manifest then lists the folders that make up
each table, along with the job's progress. Readers use the latest manifest, so they never see
partial writes, and a run that fails before committing leaves the previous snapshot intact. Nothing
is deleted: :meth:`Store.unused_folders` lists the folders that a retention job can remove.
"""

import bisect
import itertools
import json
from collections.abc import Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook.errors import ConcurrentWriteError, TillbookError
from tillbook.operators.columns import sums
from tillbook.storage.files import Folder, unique_name

# Number of folders in one size tier that triggers compaction into a single folder of the next tier.
MERGE_FACTOR = 32

_TABLES_DIR = "tables"
_PARTITION_COLUMN = "store_partition"
_DEFAULT_PARTITION = "all"


class Store:
    """The latest committed snapshot of a store, plus the changes staged through this instance.

    Partition expressions must produce non-empty, low-cardinality strings, such as the month.
    A store supports only one writer at a time.

    Attributes:
        progress: The job's checkpoint metadata, persisted by :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._version = self._newest_version()
        manifest = (
            json.loads(self._folder.read(_commit_path(self._version)))
            if self._version
            else {}
        )
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table in self._schemas

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted(self._folders.get(table, {}))

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally pruning the scan to the given partitions."""
        if not self.has(table):
            raise TillbookError(f"{self._folder.location} holds no table {table!r}")
        folders = self._folders[table]
        selected = folders if partitions is None else sorted(set(partitions))
        return self._scan(
            table, [path for key in selected for path in folders.get(key, [])]
        )

    def with_stored(
        self, table: str, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Union ``df`` with the table's existing rows in the given partitions, if any."""
        return df.unionByName(self.read(table, partitions)) if self.has(table) else df

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Append rows. ``rebalance`` shuffles them into a few evenly sized files per partition."""
        output_path = self._new_folder(table)
        if partition_expr is None:
            df.write.parquet(self._folder.child(output_path))
            written_paths = {_DEFAULT_PARTITION: output_path}
        else:
            keyed_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
            if rebalance:
                keyed_df = keyed_df.hint("rebalance", _PARTITION_COLUMN)
            keyed_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                self._folder.child(output_path)
            )
            written_paths = self._folder.partitions(output_path)
        self._schemas[table] = df.schema.jsonValue()
        folders = self._folders.setdefault(table, {})
        for key, path in written_paths.items():
            folders.setdefault(key, []).append(path)
            self._merge_appended(table, folders[key])

    def forget(self, table: str, partitions: Iterable[str] | None = None) -> None:
        """Drop the given partitions (all by default) without deleting their files."""
        for key in self.partitions(table) if partitions is None else partitions:
            self._folders.get(table, {}).pop(key, None)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        only: Iterable[str] | None = None,
    ) -> None:
        """Overwrite the table, or just the partitions listed in ``only``, with ``df``."""
        self.forget(table, only)
        self.append(table, df, partition_expr)

    def upsert(
        self, table: str, df: DataFrame, keys_df: DataFrame, partition_expr: Column
    ) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``df``.

        ``partition_expr`` is evaluated on ``keys_df``; only the affected partitions are rewritten.
        """
        affected = get_distinct_partitions(keys_df, partition_expr)
        if self.has(table):
            df = df.unionByName(
                self.read(table, affected).join(keys_df, keys_df.columns, "left_anti")
            )
        self.replace(table, df, partition_expr, only=affected)

    def accumulate(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column,
        affected_partitions: Collection[str],
    ) -> None:
        """Upsert totals by adding the non-key columns of ``df`` to existing rows with the same keys.

        Only ``affected_partitions``, which must cover all rows of ``df``, are rewritten.
        """
        sum_exprs = sums(name for name in df.columns if name not in keys)
        merged_df = (
            self.with_stored(table, df, affected_partitions)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        # Cast back to the input schema; otherwise every run would widen the decimal precision.
        cast_exprs = (col(field.name).cast(field.dataType) for field in df.schema)
        self.replace(
            table,
            merged_df.select(*cast_exprs),
            partition_expr,
            only=affected_partitions,
        )

    def commit(self, **progress: Any) -> None:
        """Atomically commit all staged changes along with the given progress.

        Raises:
            ConcurrentWriteError: If another run has committed since this store was opened.
        """
        self.progress.update(progress)
        version = self._version + 1
        manifest = {
            "progress": self.progress,
            "schemas": self._schemas,
            "folders": self._folders,
        }
        try:
            self._folder.write(_commit_path(version), json.dumps(manifest).encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(f"another run has written {error}") from error
        self._version = version

    def unused_folders(self) -> list[str]:
        """Return the folders from earlier or aborted runs that no table references.

        Call only while no job is writing: the folders of an uncommitted run also look orphaned.
        """
        referenced_paths = {
            "/".join(path.split("/")[:3])
            for partitions in self._folders.values()
            for paths in partitions.values()
            for path in paths
        }
        all_paths = (
            f"{_TABLES_DIR}/{table}/{name}"
            for table in self._folder.entries(_TABLES_DIR)
            for name in self._folder.entries(f"{_TABLES_DIR}/{table}")
        )
        return [
            self._folder.child(path)
            for path in all_paths
            if path not in referenced_paths
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions.

        This avoids listing every commit.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def _new_folder(self, table: str, size_tier: int = 0) -> str:
        return f"{_TABLES_DIR}/{table}/" + unique_name(
            f"class{size_tier}-v{self._version + 1}"
        )

    def _scan(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._schemas[table])
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*map(self._folder.child, paths))

    def _merge_appended(self, table: str, paths: list[str]) -> None:
        """Run size-tiered compaction so streaming appends leave few folders per partition."""
        for size_tier in itertools.count():
            tier_prefix = f"{_TABLES_DIR}/{table}/class{size_tier}-"
            if len(paths) < MERGE_FACTOR or not paths[-MERGE_FACTOR].startswith(
                tier_prefix
            ):
                return
            output_path = self._new_folder(table, size_tier + 1)
            df = self._scan(table, paths[-MERGE_FACTOR:])
            df.hint("rebalance").write.parquet(self._folder.child(output_path))
            paths[-MERGE_FACTOR:] = [output_path]


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def get_distinct_partitions(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition values of ``df`` in sorted order."""
    return sorted(row[0] for row in df.select(partition_expr).distinct().collect())
