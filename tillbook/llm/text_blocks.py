"""Partition texts into blocks that each fit in a task's memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.storage.scratch import materialize

# At most 2 ** 20 hash slots, which bounds the broadcast table used to find heavily duplicated rows.
_SLOT_BITS = 20
_PARTS_PER_BLOCK = 8


def assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``doc_id``, ``text`` and assigned ``block``, and the total size in bytes.

    A block holds about ``block_bytes``, unless a single text is larger. Assignment depends only on
    row values, so it is deterministic across task retries. Hashing alone would send all duplicates
    of a row to one block, so heavily duplicated rows are counted and split into parts instead.
    """
    row_hash = xxhash64("doc_id", "text")
    sizes = materialize(
        texts.groupBy(row_hash.alias("row_hash")).agg(
            count("*").alias("repeats"), F.sum(_row_bytes()).alias("bytes")
        )
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    part_bytes = block_bytes // _PARTS_PER_BLOCK

    oversized = sizes.filter((col("repeats") > 1) & (col("bytes") > part_bytes))
    hot_slots = broadcast(
        oversized.select(_hash_slot(col("row_hash")).alias("slot")).distinct()
    )
    in_hot_slot = _hash_slot(row_hash) == col("slot")
    unsalted = texts.join(hot_slots, in_hot_slot, "left_anti").withColumn(
        "part", lit(0)
    )
    salted = _split_into_parts(
        texts.join(hot_slots, in_hot_slot, "left_semi"), part_bytes
    )

    block = pmod(xxhash64("doc_id", "text", "part"), total_bytes // block_bytes + 1)
    return (
        unsalted.unionByName(salted).select("doc_id", "text", block.alias("block")),
        total_bytes,
    )


def explode_parts(rows_per_part: Column) -> Column:
    """Explode a ``repeats`` count into one start offset for every ``rows_per_part`` duplicates."""
    return explode(sequence(lit(0), col("repeats") - 1, rows_per_part))


def explode_repeats(rows_per_part: Column) -> Column:
    """Explode a ``part`` produced by :func:`explode_parts` into one row per duplicate."""
    return explode(sequence("part", least(col("part") + rows_per_part, "repeats") - 1))


def _split_into_parts(texts: DataFrame, part_bytes: int) -> DataFrame:
    """Salt duplicate rows with a ``part``, each holding at most ``part_bytes`` or a single row."""
    rows_per_part = greatest(floor(part_bytes / _row_bytes()), lit(1))
    return (
        texts.groupBy("doc_id", "text")
        .agg(count("*").alias("repeats"))
        .withColumn("part", explode_parts(rows_per_part))
        .repartition("doc_id", "part")
        .withColumn("repeat", explode_repeats(rows_per_part))
        .select("doc_id", "text", "part")
    )


def _row_bytes() -> Column:
    return octet_length("text") + 8


def _hash_slot(row_hash: Column) -> Column:
    return shiftrightunsigned(row_hash, 64 - _SLOT_BITS)
