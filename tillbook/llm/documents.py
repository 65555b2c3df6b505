"""Shared document column expressions and helpers for joining results back to input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    xxhash64,
)

from tillbook.operators.columns import quoted

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``folds`` is ``fold``; false for null ids."""
    return (crc32(doc_id().cast("string").cast("binary")) % folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``row_key`` in ``keys``.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    Each task deduplicates locally before the only shuffle, which partitions by id and text so
    that heavily duplicated texts do not cause skew.
    """
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "row_rank")
    tiebreakers = [quoted(name) for name in docs.columns if name.lower() != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreakers).cast("string")
    )
    # Use string keys: a join casts struct keys to a common type, preventing window shuffle reuse.
    return (
        docs.withColumn(key_col, row_key().cast("string"))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            keys.select(col("row_key").cast("string").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )
