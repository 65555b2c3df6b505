"""Error codes and record parsing helpers shared by the two CSV readers."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillbook.functions import csv_text
from tillbook.operators.columns import with_columns_no_inline
from tillbook.sources.schemas import EXPORT_COLUMNS

NO_TEXT = "no_text"
MISSING_HEADING = "missing_heading"
BROKEN_QUOTING = "broken_quoting"
LONG_RECORD = "long_record"


def with_fields(records: DataFrame) -> DataFrame:
    """Split each ``record`` into its ``fields``."""
    return with_columns_no_inline(
        records, {"fields": csv_text.split_fields(col("record"))}
    )


def select_export_columns(
    records: DataFrame, keep: Sequence[str], null_values: Sequence[str]
) -> DataFrame:
    """Extract the 15 export columns from ``fields`` using each file's header ``positions``.

    Missing fields, empty strings and ``null_values`` become null. Other values are unchanged.
    """
    return records.select(*keep, *_extract_export_fields()).withColumns(
        _nullify_values(("", *null_values))
    )


@cache
def _extract_export_fields() -> list[Column]:
    return [
        csv_text.field_text(col("fields"), col("positions")[index]).alias(name)
        for index, name in enumerate(EXPORT_COLUMNS)
    ]


@cache
def _nullify_values(words: tuple[str, ...]) -> dict[str, Column]:
    literals = [lit(word) for word in words]
    return {name: when(~col(name).isin(literals), col(name)) for name in EXPORT_COLUMNS}
