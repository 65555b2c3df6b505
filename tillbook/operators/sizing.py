"""Partitioning and join helpers that adapt to table and cluster size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 32 * 1024
_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# The Bloom filter holds at most 2^22 64-bit words.
_BLOOM_WORD_BITS = 22


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (very large if unknown) without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def effective_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, capped at the core count in local mode."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return min(configured, sc.defaultParallelism)
    return configured


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for work that is CPU-intensive relative to its input size.

    Otherwise Spark would coalesce the small partitions and leave cores idle.
    """
    max_partitions = estimated_bytes(df) // _MIN_TASK_BYTES + 1
    return df.repartition(
        min(effective_shuffle_partitions(df.sparkSession), max_partitions), *keys
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it is small; larger ones are shuffled."""
    return broadcast(df) if estimated_bytes(df) <= _MAX_BROADCAST_BYTES else df


def repartition_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on its grouping key.

    Spark's skew join optimization only applies when the join itself shuffles both sides.
    """
    return agg_df.hint("rebalance")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Each key sets three bits in one word of a bounded-size Bloom filter. The false positive rate is
    about 1 in 500 at ten million keys; more keys raise that rate but never cause false negatives.
    """
    hash_sql = f"xxhash64(cast({key} AS {df.schema[key].dataType.simpleString()}))"
    word_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _BLOOM_WORD_BITS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
