"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input.

Counters are partitioned into fixed-width shards, with all counters for a key in the same shard.
Each input block builds a sparse partial sketch. Partial sketches are summed per shard, and each
block receives only its counters whose total exceeds 1. The full sketch is therefore never
collected in one place, and a hot key costs only one update per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.batches import flatten_lists, to_list_array

PIECE_SCHEMA = "block long, shard long, cells array<int>, counts array<tinyint>"


def splitmix64_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash unsigned 64-bit keys with a seeded SplitMix64 finalizer."""
    mixed = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class ShardedSketch:
    """Sketch dimensions: ``shards`` shards, each with ``depth`` rows of ``width`` counters."""

    shards: int
    width: int = 1 << 20
    depth: int = 3

    @classmethod
    def for_keys(cls, num_keys: int, counters_per_key: int = 8) -> "ShardedSketch":
        """Size a sketch for ``num_keys`` unique keys, with about 0.2% false positives by default."""
        return cls(shards=num_keys * counters_per_key // cls.width + 1)

    @property
    def shard_cells(self) -> int:
        """The number of counters in a shard."""
        return self.width * self.depth

    def pieces(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Build a block's partial sketch, with one row per affected shard and counts capped at 2."""
        cells, counts = np.unique(self._cells(keys), return_counts=True)
        shards, sizes = np.unique(cells // self.shard_cells, return_counts=True)
        return pa.table(
            {
                "block": np.full(len(shards), block_id),
                "shard": shards,
                "cells": to_list_array(
                    sizes, (cells % self.shard_cells).astype(np.int32)
                ),
                "counts": to_list_array(sizes, np.minimum(counts, 2).astype(np.int8)),
            }
        )

    def merged(self, partial_sketches: DataFrame) -> DataFrame:
        """Merge partial sketches and list, per ``block``, the ``cells`` whose total exceeds 1.

        Each shard streams its partial sketches, so memory use is independent of their number.
        """

        def merge_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shard_offset = np.int64(key[0].as_py() * self.shard_cells)
            totals = np.zeros(self.shard_cells, np.int8)
            last_block = np.empty(self.shard_cells, np.int64)
            for batch in batches:
                cells, sizes = flatten_lists(batch["cells"])
                blocks = np.repeat(batch["block"].to_numpy(), sizes)
                unique_cells, inverse = np.unique(cells, return_inverse=True)
                # Cells at 1 are about to exceed it, so also emit them for the block that set them.
                seen_once = unique_cells[totals[unique_cells] == 1]
                increments = np.bincount(inverse, flatten_lists(batch["counts"])[0])
                totals[unique_cells] = np.minimum(totals[unique_cells] + increments, 2)
                is_repeated = totals[cells] > 1
                yield _group_cells_by_block(
                    np.concatenate((last_block[seen_once], blocks[is_repeated])),
                    shard_offset + np.concatenate((seen_once, cells[is_repeated])),
                )
                last_block[cells] = blocks

        return partial_sketches.groupBy("shard").applyInArrow(
            merge_shard, "block long, cells array<long>"
        )

    def may_repeat(self, keys: np.ndarray, repeated_cells: np.ndarray) -> np.ndarray:
        """Return whether each key's estimated count exceeds 1. There are no false negatives."""
        sorted_cells = np.append(np.sort(repeated_cells), np.iinfo(np.int64).max)
        cells = self._cells(keys)
        return (sorted_cells[np.searchsorted(sorted_cells, cells)] == cells).all(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's global counter index for every row of the sketch."""
        shard_offsets = splitmix64_hash(keys, 0) % self.shards * self.shard_cells
        rows = [
            shard_offsets
            + row * self.width
            + splitmix64_hash(keys, row + 1) % self.width
            for row in range(self.depth)
        ]
        return np.array(rows).astype(np.int64)


def _group_cells_by_block(blocks: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
    unique_blocks, sizes = np.unique(blocks, return_counts=True)
    return pa.record_batch(
        {"block": unique_blocks, "cells": to_list_array(sizes, cells[blocks.argsort()])}
    )
