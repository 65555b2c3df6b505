"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so exact copies add no comparisons. They are then bucketed by
fuzzy key, and candidates in each bucket are verified by Hamming distance. Each bucket emits a
spanning forest rather than all its edges, and oversized buckets are split into tiles.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    pmod,
    struct,
    xxhash64,
)

from tillbook.llm import golay
from tillbook.llm.batches import to_list_array, run_start_mask, iter_run_bounds
from tillbook.llm.documents import select_one_row_per_key, row_key, text_or_empty
from tillbook.operators.graph import connected_components
from tillbook.operators.sizing import repartition_for_skew_join
from tillbook.storage.scratch import materialize

SEED = 42
_BATCH_ROWS = 1 << 15
_SAMPLES_PER_PART = 64
# Up to this bucket size, one vectorized comparison per batch is faster than looping over buckets.
_SMALL_BUCKET_SIZE = 256


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text after lowercasing ASCII letters.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Text shorter
    than ``shingle_words`` is treated as a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BATCH_ROWS):
        bits = np.unpackbits(hashes[start : start + _BATCH_ROWS].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    chunk_size: int = 1 << 15,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key``.

    Groups are connected components, with edges between fingerprints at most ``max_distance`` bits
    apart. ``component_id`` is the group's smallest id, or null if all its ids are null. ``kept``
    flags that document and any duplicates of its row; ties on id are broken by text hash. Null and
    empty texts have fingerprint 0 and are grouped like any other. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(row_key(), _fingerprint_column(text_or_empty(), shingle_words))
    )
    sort_key = struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_fingerprint_edges(distinct_fingerprints, max_distance, chunk_size)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    canonical_keys = repartition_for_skew_join(
        members.groupBy("component").agg(F.min("first").row_key.alias("leader"))
    )
    groups = members.join(canonical_keys, "component").select("fingerprint", "leader")
    return fingerprints.join(groups, "fingerprint").select(
        "row_key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row_key") == col("leader")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return select_one_row_per_key(
        docs, materialize(groups.filter("kept").select("row_key"))
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, chunk_size: int
) -> DataFrame:
    """Return enough verified edges between distinct fingerprints to preserve connectivity.

    Each task holds one bucket, or two chunks of about ``chunk_size`` fingerprints each.
    """
    if not 0 <= max_distance <= golay.GUARANTEED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.GUARANTEED_DISTANCE}")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            keys, tiles, candidates = rows[:, _candidate_mask(*rows, max_distance)]
            edges = [
                (keys[start], *edge)
                for start, end in iter_run_bounds(keys, tiles)
                for edge in _spanning_forest_edges(candidates[start:end], max_distance)
            ]
            for start in range(0, len(edges), _BATCH_ROWS):
                key, src, dst = np.array(edges[start : start + _BATCH_ROWS]).T
                # A pair dropped here is still connected in the bucket of its smallest shared key.
                is_min_key = key == _smallest_shared_keys(src, dst)
                yield pa.record_batch(
                    {"one": src[is_min_key], "other": dst[is_min_key]}
                )

    return (
        _tile_buckets(fingerprints.select("fingerprint"), chunk_size)
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile", "fingerprint")
        .mapInArrow(verify_candidates, "one long, other long")
    )


def _fingerprint_column(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(text.cast("binary")).alias("fingerprint")


def _with_bucket_keys(df: DataFrame) -> DataFrame:
    @arrow_udf("array<long>")
    def fuzzy_keys_udf(fingerprints: pa.Array) -> pa.Array:
        keys = golay.compute_fuzzy_keys(fingerprints.to_numpy())
        is_valid = keys != golay.NO_KEY
        return to_list_array(is_valid.sum(axis=1), keys[is_valid])

    return df.select(explode(fuzzy_keys_udf("fingerprint")).alias("key"), "fingerprint")


def _tile_buckets(fingerprints: DataFrame, chunk_size: int) -> DataFrame:
    """Return ``key``, ``tile`` and ``fingerprint`` rows where every pair in a bucket shares a tile.

    Oversized buckets are split into chunks, with one tile per pair of chunks. Bucket sizes are
    estimated from a sample, which affects only load balancing, never the results.
    """
    stride = max(1, chunk_size // _SAMPLES_PER_PART)
    sampled = _with_bucket_keys(
        fingerprints.filter(pmod(xxhash64("fingerprint"), stride) == 0)
    )
    chunk_counts = sampled.groupBy("key").agg(
        ceil(count("*") * stride / chunk_size).alias("parts")
    )
    tiles_expr = """if(parts IS NULL, array(0L), transform(
        array_remove(sequence(0L, parts - 1), part),
        other -> least(part, other) * parts + greatest(part, other)))"""
    return (
        _with_bucket_keys(fingerprints)
        .join(materialize(chunk_counts.filter("parts > 1")), "key", "left")
        .withColumn("part", pmod(F.hash("fingerprint"), "parts"))
        .select("key", explode(expr(tiles_expr)).alias("tile"), "fingerprint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted keys, tiles and fingerprints so that no tile spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        in_last_tile = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield rows[:, ~in_last_tile]
        pending = rows[:, in_last_tile]
    yield pending


def _candidate_mask(
    keys: np.ndarray, tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a mask excluding fingerprints in small tiles with no match within ``max_distance``.

    In a large corpus this excludes nearly all fingerprints, since most share a key only by chance.
    """
    starts = np.flatnonzero(run_start_mask(keys, tiles))
    sizes = np.diff(starts, append=len(fingerprints))
    ends = np.repeat(starts + sizes, sizes)
    is_candidate = np.repeat(sizes > _SMALL_BUCKET_SIZE, sizes)
    idx, offset = np.flatnonzero(~is_candidate), 1
    while len(idx := idx[idx + offset < ends[idx]]):
        match_idx = idx[
            _hamming_distances(fingerprints[idx], fingerprints[idx + offset])
            <= max_distance
        ]
        is_candidate[match_idx] = is_candidate[match_idx + offset] = True
        offset += 1
    return is_candidate


def _hamming_distances(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _spanning_forest_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges of the near-duplicate graph, skipping visited fingerprints."""
    unvisited, stack = fingerprints, []
    while len(unvisited) + len(stack) > 1 and len(unvisited):
        if stack:
            current = stack.pop()
        else:
            current, unvisited = unvisited[0], unvisited[1:]
        is_neighbor = _hamming_distances(unvisited, current) <= max_distance
        if neighbors := unvisited[is_neighbor].tolist():
            yield from zip(repeat(current), neighbors)
            stack += neighbors
            unvisited = unvisited[~is_neighbor]


def _smallest_shared_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = np.sort(
        np.hstack((golay.compute_fuzzy_keys(left), golay.compute_fuzzy_keys(right)))
    )
    is_shared = (keys[:, :-1] == keys[:, 1:]) & (keys[:, 1:] != golay.NO_KEY)
    return keys[np.arange(len(keys)), is_shared.argmax(axis=1)]
