"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its document digests into runs with one entry per distinct text. At every
level, ``fan_in`` adjacent nodes range-partition their runs by digest, and each node merges one
range. Every digest thus moves up a binomial tree of that order while the load stays balanced:
no single root processes all the data, and a text contributes at most one entry per run to a
merge, regardless of its duplicate count.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from tillbook.errors import TillbookError
from tillbook.llm.documents import (
    doc_id,
    select_one_row_per_key,
    row_key,
    text_or_empty,
)
from tillbook.storage.scratch import materialize

# Entries sort by deduplication key, then by the tiebreakers that determine which row is kept.
_DEDUP_KEY_COLUMNS = ("digest", "n_bytes", "checksum")
_ENTRY = pa.struct(
    [
        ("digest", pa.binary()),
        ("n_bytes", pa.int32()),
        ("checksum", pa.int64()),
        ("lacks_id", pa.bool_()),
        ("rank", pa.int64()),
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("copies", pa.int64()),
    ]
)
_RUN_SCHEMA = """node long, digest_range long, run array<struct<
    digest: binary, n_bytes: int, checksum: long,
    lacks_id: boolean, rank: long, row: long, doc_id: long, copies: long>>"""
# Caps the broadcast table used to select collision check candidates at 2 ** 20 prefixes.
_PREFIX_BITS = 20


class DigestCollisionError(TillbookError):
    """Raised when different texts have the same digest, length and checksum."""


@dataclass(frozen=True)
class MergeTree:
    """Tree merge with up to ``run_rows`` entries per initial run and ``fan_in`` nodes per merge."""

    run_rows: int = 10_000
    fan_in: int = 16

    def merge(self, entries: DataFrame) -> DataFrame:
        """Return the first entry in sort order for each text, with its total copy count."""
        if self.run_rows < 1 or self.fan_in < 2:
            raise ValueError("run_rows must be at least 1 and fan_in at least 2")
        num_rows, num_levels = entries.count(), 1
        while self.run_rows * self.fan_in**num_levels < num_rows:
            num_levels += 1
        leaf = pmod(xxhash64("row"), self.fan_in**num_levels).alias("leaf")
        runs = entries.select(*_ENTRY.names, leaf).mapInArrow(
            self._first_runs, _RUN_SCHEMA
        )
        for level in range(1, num_levels + 1):
            runs = self._merge_level(runs, level)
        return runs.select(inline("run"))

    def _first_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, self.run_rows):
                *fields, leaves = batch.slice(start, self.run_rows).to_pydict().values()
                yield self._dealt_out(
                    _merge_duplicate_entries(sorted(zip(*fields))), leaves[0], level=0
                )

    def _merge_level(self, runs: DataFrame, level: int) -> DataFrame:
        def merge_runs(group: pa.Table) -> pa.Table:
            merged = _merge_duplicate_entries(
                heapq.merge(*map(_iter_entries, group["run"]))
            )
            return pa.table(self._dealt_out(merged, group["node"][0].as_py(), level))

        return runs.groupBy("node", "digest_range").applyInArrow(
            merge_runs, _RUN_SCHEMA
        )

    def _dealt_out(self, run: Iterable[tuple], node: int, level: int) -> pa.RecordBatch:
        """Partition a sorted run into the next level's digest ranges."""
        num_ranges = self.fan_in ** (level + 1)
        by_range = groupby(
            run, lambda entry: int.from_bytes(entry[0][:8], "big") * num_ranges >> 64
        )
        slices = {digest_range: list(entries) for digest_range, entries in by_range}
        return pa.record_batch(
            {
                "node": [node // self.fan_in] * len(slices),
                "digest_range": list(slices),
                "run": pa.array(slices.values(), pa.list_(_ENTRY)),
            }
        )


def find_exact_duplicate_groups(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    tree: MergeTree = MergeTree(),
    compare_texts: bool = True,
) -> DataFrame:
    """Group rows with identical text and mark one row per group to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key`` for each
    row. Exactly one row per group is ``kept``: the one with the smallest or largest id, or one
    copy of it if that row is duplicated. A null id is kept only if the group has no non-null id,
    and null text is treated as empty. Other columns are ignored, and empty input produces no rows.

    Every merge verifies matching SHA-256 digests against length and an independent checksum. With
    ``compare_texts``, duplicates are also compared byte for byte at the cost of shuffling their
    texts, and a collision raises :class:`DigestCollisionError` instead of dropping a distinct text.
    """
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    rank = {"smallest": doc_id(), "largest": bitwise_not(doc_id())}[keep]
    entries = materialize(
        docs.select(
            *_identity(text_or_empty()),
            doc_id().isNull().alias("lacks_id"),
            coalesce(rank, lit(0)).alias("rank"),
            monotonically_increasing_id().alias("row"),
            doc_id(),
            lit(1).cast("long").alias("copies"),
        )
    )
    groups = materialize(
        tree.merge(entries).selectExpr(
            *_DEDUP_KEY_COLUMNS,
            "row AS keep_row",
            "doc_id AS keep_id",
            "copies AS group_size",
        )
    )
    if compare_texts:
        _check_digest_collisions(docs, groups.filter("group_size > 1"))
    # Both sides are materialized, so Spark can split partitions skewed by heavily duplicated texts.
    return entries.join(groups, list(_DEDUP_KEY_COLUMNS)).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("row") == col("keep_row")).alias("kept"),
        "digest",
        struct("doc_id", col("checksum").alias("text_hash")).alias("row_key"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    groups = find_exact_duplicate_groups(docs, keep)
    return select_one_row_per_key(
        docs, materialize(groups.filter("kept").select("row_key"))
    )


def _identity(text: Column) -> list[Column]:
    values = (unhex(sha2(text, 256)), octet_length(text), xxhash64(text))
    return [value.alias(name) for value, name in zip(values, _DEDUP_KEY_COLUMNS)]


def _iter_entries(run: pa.ListScalar) -> Iterator[tuple]:
    return zip(*(field.to_pylist() for field in run.values.flatten()))


def _merge_duplicate_entries(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Merge consecutive entries with the same key, keeping the first and summing copy counts."""
    for _, group in groupby(entries, lambda entry: entry[: len(_DEDUP_KEY_COLUMNS)]):
        *first, copies = next(group)
        yield *first, copies + sum(entry[-1] for entry in group)


def _check_digest_collisions(docs: DataFrame, duplicate_groups: DataFrame) -> None:
    """Raise if different texts share a deduplication key found in ``duplicate_groups``."""
    prefix = shiftrightunsigned("checksum", 64 - _PREFIX_BITS).alias("prefix")
    candidates = (
        docs.select(text_or_empty(), *_identity(text_or_empty()))
        .select("text", prefix)
        .join(
            broadcast(duplicate_groups.select(prefix).distinct()), "prefix", "left_semi"
        )
    )
    text_counts = (
        candidates.select("text").distinct().groupBy(*_identity(col("text"))).count()
    )
    if collision := text_counts.filter("count > 1").first():
        raise DigestCollisionError(
            f"different texts have the digest {collision.digest.hex()}"
        )
