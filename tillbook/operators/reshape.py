"""Operators for pivoting long tables to wide format and joining wide tables."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook.operators.columns import sums

EMPTY_LABEL_NAME = "unmatched"


def label_columns(
    labels: Iterable[str], prefix: str = "", reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each label to a sanitized column name: ``Credit|Note`` becomes ``credit_note``.

    Raises:
        ValueError: If a label's column name collides with another label's or a reserved name.
    """
    col_names = {
        label: prefix + (re.sub(r"\W", "_", label.lower()) or EMPTY_LABEL_NAME)
        for label in labels
    }
    name_counts = Counter([*col_names.values(), *set(reserved)])
    collisions = sorted(
        label for label, name in col_names.items() if name_counts[name] > 1
    )
    if collisions:
        raise ValueError(
            f"these labels do not get a column name of their own: {collisions}"
        )
    return col_names


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    columns: Mapping[str, str],
    *,
    rest: str | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys``, pivot on ``label_col`` and sum ``value_col`` in a single aggregation.

    Args:
        columns: Mapping of label to output column name. Cells with no matching rows are null.
        rest: Name of an optional catch-all column that sums all other labels.
        totals: Columns to sum across all labels, placed after the pivoted columns.
    """
    labels = col(label_col)
    values = col(value_col)
    conditions = {name: labels == label for label, name in columns.items()}
    if rest:
        conditions[rest] = labels.isNull() | ~labels.isin(*columns)
    pivot_aggs = [
        F.sum(when(cond, values)).alias(name) for name, cond in conditions.items()
    ]
    return df.groupBy(*keys).agg(*pivot_aggs, *sums(totals))


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "full",
) -> DataFrame:
    """Join two DataFrames on ``keys``, appending each side's suffix to its non-key columns.

    Suffixes are applied even when names do not collide, so output column names never depend on
    the other side's schema.
    """

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(name if name in keys else name + suffix for name in df.columns)
        )

    return add_suffix(left, suffixes[0]).join(
        add_suffix(right, suffixes[1]), list(keys), how
    )
